"""The prepared choice model: menu-sized lookup tables, and each respondent's terms as one row of arrays.

The coefficient table is the only input that grows with customers and terms. It is shuffled once, to bring
each respondent's terms together (see `terms`), and all scoring then runs where the respondents are.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menulogit.operators import prepare as P
from menulogit.operators.features import scale_feature
from menulogit.operators.terms import TermBook, arranged, term_book
from menulogit.functions.columns import bounded_table
from menulogit.settings import MarketSettings
from menulogit.sources.tables import Inputs, table_path


@dataclass(frozen=True)
class ChoiceModel:
    menu: DataFrame         # raw menu rows (menu-sized)
    items: DataFrame        # clean_items
    variants: DataFrame     # quantity_variants: priced item -> product, mul
    grid: DataFrame         # price_grid
    stats: DataFrame        # price_scale_stats
    components: DataFrame   # bundle_components
    calib: DataFrame        # market_calibration
    segments: DataFrame     # segment_code -> segment text (bounded)
    respondents: DataFrame  # prepared_respondents
    book: TermBook          # the terms, and each respondent's as arrays
    settings: MarketSettings
    sum_resp_wt: float
    # results that are worked out once per model; they go when the model does
    kept: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @property
    def terms(self) -> DataFrame:
        """One row per respondent and term."""
        return self.book.rows()

    def release(self) -> None:
        """Free the memory that the model's terms take."""
        self.book.respondents.unpersist()


def _interp_expr(price_col: str):
    """Interpolated log price of a row's price over its item's level segments (`_segs`)."""
    x = F.col(price_col)
    segs = F.col("_segs")
    hit = F.filter(segs, lambda s: (s["lo"] <= x) & (x <= s["hi"]))
    first = F.element_at(hit, 1)
    one_level = (F.size(segs) == 0) & (F.col("min_price") == x)
    return F.when(F.size(hit) > 0,
                  (F.ln(first["lo"]) * (first["hi"] - x) + F.ln(first["hi"]) * (x - first["lo"]))
                  / (first["hi"] - first["lo"])) \
        .when(one_level, F.ln(x))


def overrides_empty(items: DataFrame) -> DataFrame:
    from menulogit.sources.tables import SCHEMAS
    return items.sparkSession.createDataFrame([], SCHEMAS["traffic_overrides"])


def prepare_model(menu_items: DataFrame, respondents: DataFrame, coefficients: DataFrame,
                  overrides: DataFrame | None = None, settings: MarketSettings = MarketSettings()) -> ChoiceModel:
    """Clean every input and bring each respondent's terms together.

    Menu-sized tables are materialised as bounded local relations. The first job that
    scores also fills the kept table of respondents.
    """
    menu = bounded_table(menu_items, "menu_items")
    items = bounded_table(P.clean_items(menu), "items")
    grid = bounded_table(P.price_grid(menu), "price_grid")
    stats = bounded_table(P.price_scale_stats(grid), "price_scale_stats")
    segments = segment_codes(respondents)
    resp = P.prepared_respondents(respondents).join(F.broadcast(segments), "segment", "left")
    sum_resp_wt = settings.sum_resp_wt if settings.sum_resp_wt is not None else P.total_basket(respondents)
    if not sum_resp_wt:
        raise ValueError("total respondent weight is 0; pass settings.sum_resp_wt")

    per_key, per_cross = _reference_features_simple(items, grid, stats, overrides, settings.scale)

    def references(terms: DataFrame) -> DataFrame:
        found = terms.join(F.broadcast(per_key.withColumn("_ov", F.lit(True))), ["model_category", "item_id", "cross_effect_item_id"], "left") \
            .join(F.broadcast(per_cross.withColumnRenamed("ref_x", "base_x")), "cross_effect_item_id", "left")
        return found.select(*terms.columns, F.when(F.col("_ov").isNotNull(), F.col("ref_x")).otherwise(F.col("base_x")).alias("ref_x"))

    book = arranged(coefficients, resp, references, P.model_categories(coefficients))
    return _assembled(menu, resp, segments, book, float(sum_resp_wt), settings)


def _assembled(menu: DataFrame, respondents: DataFrame, segments: DataFrame, book: TermBook, sum_resp_wt: float,
               settings: MarketSettings) -> ChoiceModel:
    """A model from its terms, its respondents and the lookup tables that follow from the menu."""
    items = bounded_table(P.clean_items(menu), "items")
    grid = bounded_table(P.price_grid(menu), "price_grid")
    return ChoiceModel(
        menu=menu,
        items=items,
        variants=bounded_table(P.quantity_variants(menu), "quantity_variants"),
        grid=grid,
        stats=bounded_table(P.price_scale_stats(grid), "price_scale_stats"),
        components=bounded_table(P.bundle_components(items), "bundle_components"),
        calib=bounded_table(P.market_calibration(menu, sum_resp_wt, settings.calib_gc), "market_calibration"),
        respondents=respondents,
        segments=segments,
        book=book,
        settings=settings,
        sum_resp_wt=sum_resp_wt,
    )


STORED_PARTS = ("menu", "items", "respondents", "segments")


def _terms_table(spark: SparkSession, folder: str, buckets: int) -> tuple[str, str]:
    """Catalog name and full path of the terms stored in a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "terms"))
    whole = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"choice_terms_{buckets}_{hashlib.sha256(whole.encode()).hexdigest()[:16]}", whole


def store_model(model: ChoiceModel, folder: str) -> None:
    """Write a prepared model, so that later sessions need not prepare it again.

    Terms are stored in buckets by respondent, as an external table of the catalog, so that
    loading them needs no shuffle. Storing needs none either, as preparation left each
    respondent where its bucket is written.
    """
    spark = model.menu.sparkSession
    for name in STORED_PARTS:
        getattr(model, name).write.mode("overwrite").parquet(os.path.join(folder, name))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table, path = _terms_table(spark, folder, buckets)
    model.book.respondents.write.mode("overwrite").bucketBy(buckets, "resp_id") \
        .option("path", path).option("compression", "zstd").saveAsTable(table)
    spark.createDataFrame([(model.sum_resp_wt, buckets, json.dumps(model.book.keys))], "sum_resp_wt double, buckets int, term_keys string") \
        .write.mode("overwrite").parquet(os.path.join(folder, "weight"))


def stored_model(spark: SparkSession, folder: str, settings: MarketSettings = MarketSettings()) -> ChoiceModel:
    """The model that store_model wrote to the folder, in this or another session. Neither loading nor
    scoring exchanges terms. settings must name the scale that the model was prepared with."""
    read = lambda name: spark.read.parquet(os.path.join(folder, name))
    weight = read("weight").first()
    table, path = _terms_table(spark, folder, weight.buckets)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read("terms").schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (resp_id) INTO {weight.buckets} BUCKETS LOCATION '{place}'")
    spark.catalog.refreshTable(table)
    terms = spark.table(table).persist(StorageLevel.MEMORY_AND_DISK)
    return _assembled(bounded_table(read("menu"), "menu_items"), read("respondents"), bounded_table(read("segments"), "segments"),
                      term_book(json.loads(weight.term_keys), terms), weight.sum_resp_wt, settings)


def segment_codes(respondents: DataFrame, max_segments: int = 100_000) -> DataFrame:
    """(segment, segment_code): a small dictionary of the exact segment texts."""
    distinct = bounded_table(respondents.select("segment").distinct(), "segments", max_segments)
    return distinct.select("segment", F.row_number().over(Window.orderBy(F.col("segment").asc_nulls_first()))
                           .cast("int").alias("segment_code"))


def _reference_features_simple(items, grid, stats, overrides, scale):
    """Reference-price features keyed by (category, item, cross item) for overrides and
    by cross item for base prices. Menu-sized; log-log interpolates the log price."""
    if overrides is None:
        overrides = overrides_empty(items)
    per_key, per_cross = P.traffic_reference_table(items, grid, overrides)
    segs = (
        grid.filter(F.col("next_price").isNotNull())
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("level"), F.col("price").alias("lo"),
                                                  F.col("next_price").alias("hi")))).alias("_segs"))
    )
    look = stats.join(segs, "item_id", "left").withColumn(
        "_segs", F.coalesce("_segs", F.array().cast("array<struct<level:int,lo:double,hi:double>>"))) \
        .withColumnRenamed("item_id", "cross_effect_item_id")

    def feature(df: DataFrame, keys: list[str], price_col: str) -> DataFrame:
        d = df.join(F.broadcast(look), "cross_effect_item_id", "left")
        z = _interp_expr(price_col) if scale == "log-log" else F.col(price_col)
        return d.select(*keys, scale_feature(z, scale).alias("ref_x"))

    return (feature(per_key, ["model_category", "item_id", "cross_effect_item_id"], "override_price"),
            feature(per_cross, ["cross_effect_item_id"], "base_price"))


def load_model(inputs: Inputs, settings: MarketSettings = MarketSettings()) -> ChoiceModel:
    return prepare_model(inputs.menu_items, inputs.respondents, inputs.coefficients,
                         inputs.traffic_overrides, settings)


_SHARED: dict = {}
MODEL_TABLES = ("menu_items", "respondents", "coefficients", "traffic_overrides")


def stored_state(inputs: Inputs, tables: tuple[str, ...] = MODEL_TABLES) -> tuple:
    """Size and time of change of the tables, which differ once a table is rewritten."""
    jvm, conf = inputs.spark._jvm, inputs.spark._jsc.hadoopConfiguration()
    state = []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(inputs.root, name, inputs.fmt))
        fs = path.getFileSystem(conf)
        state.append((fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()))
    return tuple(state)


def shared_model(inputs: Inputs, settings: MarketSettings = MarketSettings()) -> ChoiceModel:
    """The prepared model of one folder of tables, built once per session and settings
    and reused by every job of the session until a table changes (its terms are persisted)."""
    key = (inputs.spark.sparkContext.applicationId, inputs.root, inputs.fmt, settings)
    state = stored_state(inputs)
    known, model = _SHARED.get(key, (None, None))
    if known != state:
        if model is not None:
            model.release()
        model = load_model(inputs, settings)
        _SHARED[key] = state, model
    return model

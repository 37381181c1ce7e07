"""Cleaning and preparation of the menu, the panel, the model and the overrides.

All functions are DataFrame -> DataFrame. Menu-sized results (items, levels,
components) stay small and are broadcast by the operators that read them;
respondent- and coefficient-sized results are never collected.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulogit.functions.columns import bounded_table, bounded_values, explode_values
from menulogit.settings import DEFAULT_CALIB_GC, NONE_ITEM_ID

UNUSED_LEVEL = 999.0


def price_columns(menu_items: DataFrame) -> dict[int, str]:
    """Columns of tested prices by level: p_1, p_2 and so on, however many the menu has."""
    found = {int(c[2:]): c for c in menu_items.columns if re.fullmatch(r"p_[0-9]+", c)}
    return dict(sorted(found.items()))


def used_price(column: str) -> Column:
    """A tested price, null where the level is not used."""
    c = F.col(column)
    return F.when((c != UNUSED_LEVEL) & ~F.isnan(c), c)


CLEAN_COEFFICIENT_COLUMNS = [
    "resp_id", "item_id", "model_category", "term_kind", "level", "estimate_value",
    "cross_effect_item_id", "pw_item_id", "wt", "model_calib_factor",
]

SPELLING = ["item_id", "model_category", "estimate_type", "cross_effect_item_id", "pw_item_id"]  # what names a coefficient's term


# ---------------------------------------------------------------- menu items

def clean_items(menu_items: DataFrame) -> DataFrame:
    """Menu items without the none row; bundle components parsed, defaults filled."""
    is_bundle = F.coalesce(F.col("is_combo") == 1, F.lit(False))
    parsed = F.from_json(F.col("combo_map"), "array<bigint>")
    components = F.when(is_bundle & (F.size(parsed) > 0), parsed)
    return menu_items.filter(F.col("item_id") != 0).select(
        "item_id",
        F.col("item_id_old").alias("product_id"),
        "item_name", "category", "price_base", "units_base", "item_calib_factor", "fp_cost",
        is_bundle.alias("is_bundle"),
        components.alias("components"),
        F.coalesce(F.col("weight_item"), F.lit(1.0)).alias("weight_item"),
    )


def quantity_variants(menu_items: DataFrame) -> DataFrame:
    """Quantity multiplier of each priced item: its 1-based rank within its product."""
    w = Window.partitionBy("item_id_old").orderBy("item_id")
    return (
        menu_items.filter(F.col("item_id_old").isNotNull() & (F.col("item_id") != 0))
        .select("item_id", F.col("item_id_old").alias("product_id"),
                F.row_number().over(w).cast("int").alias("mul"))
    )


def market_calibration(menu_items: DataFrame, sum_resp_wt: float,
                       calib_gc: float = DEFAULT_CALIB_GC) -> DataFrame:
    """Calibration factor scaled to market traffic; a missing factor is 1, unscaled."""
    scale = F.lit(float(calib_gc)) / F.lit(float(sum_resp_wt))
    return menu_items.filter(F.col("item_id") != 0).select(
        "item_id",
        F.when(F.col("item_calib_factor").isNotNull(), F.col("item_calib_factor") * scale)
        .otherwise(F.lit(1.0)).alias("calib"),
    )


def price_grid(menu_items: DataFrame) -> DataFrame:
    """One row per kept tested price level with the neighbouring levels and gaps."""
    levels = F.array(*[
        F.struct(F.lit(k).alias("level"), used_price(c).alias("price")) for k, c in price_columns(menu_items).items()
    ])
    long = (
        menu_items.filter(F.col("item_id") != 0)
        .select("item_id", F.explode(levels).alias("lv"))
        .select("item_id", F.col("lv.level").cast("int").alias("level"), F.col("lv.price").alias("price"))
        .filter(F.col("price").isNotNull())
    )
    w = Window.partitionBy("item_id").orderBy("level")
    return (
        long.withColumn("prev_price", F.lag("price").over(w))
        .withColumn("next_price", F.lead("price").over(w))
        .withColumn("gap_prev", F.col("price") - F.col("prev_price"))
        .withColumn("gap_next", F.col("next_price") - F.col("price"))
        .withColumn("n_levels", F.count(F.lit(1)).over(Window.partitionBy("item_id")).cast("int"))
    )


def price_scale_stats(grid: DataFrame) -> DataFrame:
    """Centre and spread of each item's tested prices under the three scales."""
    s = grid.groupBy("item_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.avg(F.ln("price")).alias("log_centre"),
    )
    return s.select(
        "item_id", "min_price", "max_price", "mean_price",
        F.col("mean_price").alias("linear_centre"),
        (F.col("max_price") - F.col("min_price")).alias("linear_spread"),
        ((F.col("max_price") + F.col("min_price")) / 2).alias("norm_centre"),
        ((F.col("max_price") - F.col("min_price")) / 2).alias("norm_spread"),
        "log_centre",
        F.coalesce(F.ln(F.col("max_price") / F.col("min_price")), F.lit(0.0)).alias("log_spread"),
    )


def bundle_components(items: DataFrame) -> DataFrame:
    """Which items receive each alternative's probability: a bundle credits each listed
    component (repeats kept, one row per listing); an ordinary item credits itself."""
    known = items.select(F.col("item_id").alias("component_id"))
    bundles = (
        items.filter("is_bundle")
        .select("item_id", F.posexplode("components").alias("pos", "component_id"))
        .select("item_id", (F.col("pos") + 1).cast("int").alias("listing"), "component_id")
        .join(F.broadcast(known), "component_id", "left_semi")
    )
    singles = items.filter(~F.col("is_bundle")).select(
        "item_id", F.lit(1).alias("listing"), F.col("item_id").alias("component_id"))
    return bundles.select("item_id", "listing", "component_id").unionByName(singles)


# ---------------------------------------------------------------- respondents

def prepared_respondents(respondents: DataFrame) -> DataFrame:
    """One row per respondent (repeated rows are copies), defaults filled."""
    return respondents.dropDuplicates(["resp_id"]).select(
        "resp_id", "basket_size", "segment",
        F.coalesce("weight_resp", F.lit(1.0)).alias("weight_resp"),
        F.coalesce("gc_resp", F.lit(1.0)).alias("gc_resp"),
        F.coalesce("gc_coeff", F.lit(0.0)).alias("gc_coeff"),
        "cluster",
    )


def total_basket(respondents: DataFrame) -> float:
    """Default total respondent weight: the basket sizes of distinct respondents."""
    row = prepared_respondents(respondents).agg(F.sum(F.coalesce("basket_size", F.lit(0.0)))).first()
    return float(row[0] or 0.0)


def segment_filter(respondents: DataFrame, coefficients: DataFrame, segment: str) -> DataFrame:
    """Respondents of one segment (exact text) with their count of coefficient rows.
    A segment no respondent has keeps everyone."""
    resp = respondents.select("resp_id", "segment").filter(F.col("resp_id").isNotNull())
    hit = resp.filter(F.col("segment") == F.lit(segment)).select("resp_id").distinct()
    everyone = resp.select("resp_id").distinct()
    has_hit = hit.limit(1).count() > 0
    kept = hit if has_hit else everyone
    counts = coefficients.filter(F.col("resp_id").isNotNull()).groupBy("resp_id").agg(
        F.count(F.lit(1)).alias("n_terms"))
    return kept.join(counts, "resp_id", "left").select(
        "resp_id", F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"))


# ---------------------------------------------------------------- coefficients

PARTWORTH_LABEL = r"^partworth-([2-9]|[1-9][0-9]{1,3})$"


def label_kind(column: str) -> Column:
    """Kind of term that a normalised label names; NULL if it is not known."""
    label = F.col(column)
    return F.when(label.rlike(PARTWORTH_LABEL), F.lit("partworth")).when(label.isin("asc", "log-linear", "av", "pos"), label)


def label_level(column: str) -> Column:
    """Price level of a part-worth's label."""
    return F.when(F.col(column).rlike(PARTWORTH_LABEL), F.regexp_extract(column, PARTWORTH_LABEL, 1).try_cast("int"))


def labelled_coefficients(coefficients: DataFrame, *others: str) -> DataFrame:
    """Coefficients with the none option recoded and labels normalised, in one
    projection; every input row kept, with `label` and a NULL `term_kind` for
    labels that are not known. others: further columns to keep."""
    is_none = F.col("item_id") == 0
    lab = F.lower(F.col("estimate_type"))
    lab = F.when(lab == "partworth-2 av", F.lit("av")).otherwise(lab)
    lab = F.when(~is_none & lab.endswith(" iv"), F.expr("substring(lower(estimate_type), 1, "
                                                         "length(estimate_type) - 3)")).otherwise(lab)
    item = F.when(is_none, F.lit(NONE_ITEM_ID).cast("long")).otherwise(F.col("item_id"))
    c = coefficients.select(
        "resp_id", item.alias("item_id"), "model_category", "estimate_value", "cross_effect_item_id",
        F.coalesce("pw_item_id", item).alias("pw_item_id"),
        F.coalesce("wt", F.lit(1.0)).alias("wt"),
        "model_calib_factor", lab.alias("label"), *others)
    return c.select("resp_id", "item_id", "model_category", label_kind("label").alias("term_kind"), label_level("label").alias("level"),
                    "estimate_value", "cross_effect_item_id", "pw_item_id", "wt", "model_calib_factor", "label", *others)


def marked_terms(coefficients: DataFrame) -> DataFrame:
    """Coefficients of known respondents; all but resp_id is NULL on rows that the model does not use, so that
    the rows still name every respondent."""
    lab = labelled_coefficients(coefficients).filter(F.col("resp_id").isNotNull())
    usable = F.col("term_kind").isNotNull() & ((F.col("item_id") == NONE_ITEM_ID) | (F.col("estimate_value") != 0))
    return lab.select("resp_id", *[F.when(usable, F.col(c)).alias(c) for c in CLEAN_COEFFICIENT_COLUMNS[1:]])


def counts_in_model() -> Column:
    """Whether a coefficient whose label is known counts: item rows of value zero don't."""
    return F.col("resp_id").isNotNull() & ((F.col("item_id") == 0) | (F.col("estimate_value") != 0))


def spelled_terms(coefficients: DataFrame) -> DataFrame:
    """What each way to name a term in SPELLING stands for, as a menu-sized table with the columns of
    `marked_terms` and `spelling`. Labels are read once for each of these instead of once for each coefficient."""
    spelled = bounded_table(coefficients.filter(counts_in_model()).select(*SPELLING).distinct(), "terms")
    empty = [F.lit(None).cast(kind).alias(c) for c, kind in (("resp_id", "long"), ("estimate_value", "double"), ("wt", "double"), ("model_calib_factor", "double"))]
    return labelled_coefficients(spelled.select("*", *empty, F.struct(*SPELLING).alias("spelling")), "spelling").filter("term_kind is not null")


def coefficient_groups(coefficients: DataFrame) -> DataFrame:
    """Usable terms with exact repeats collapsed: one row per distinct clean row and
    `copies`, the number of clean rows it stands for (1 on item rows, whose repeats
    are dropped; the repeat count on none-option rows, whose repeats are kept).

    The grouping runs with map-side combine, so a hot group of copies is reduced
    before it is shuffled.
    """
    usable = marked_terms(coefficients).filter(F.col("term_kind").isNotNull())
    g = usable.groupBy(*CLEAN_COEFFICIENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    copies = F.when(F.col("item_id") == NONE_ITEM_ID, F.col("_n")).otherwise(F.lit(1)).cast("long")
    return g.select(*CLEAN_COEFFICIENT_COLUMNS, copies.alias("copies"))


def clean_coefficients(coefficients: DataFrame) -> DataFrame:
    """Usable model terms: NULL respondents and unknown labels dropped; on item rows
    exact zeros and then exact repeats removed. None-option rows are kept as given."""
    g = coefficient_groups(coefficients)
    return g.select(*CLEAN_COEFFICIENT_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
                    .alias("_k")).select(*CLEAN_COEFFICIENT_COLUMNS)


def model_categories(coefficients: DataFrame, max_values: int = 10_000) -> list:
    """Distinct choice sets of the model (a one-column scan, size-checked)."""
    return bounded_values(coefficients, "model_category", max_values=max_values)


def none_option_terms(coefficients: DataFrame, clean: DataFrame | None = None,
                      respondents: DataFrame | None = None) -> DataFrame:
    """Terms of the none option: supplied none rows plus a zero constant for every
    respondent in every model category of the model.

    With `respondents`, their columns are attached to the generated rows (one row
    per respondent and category, so this join stays respondent-sized).
    """
    clean = clean_coefficients(coefficients) if clean is None else clean
    supplied = clean.filter(F.col("item_id") == NONE_ITEM_ID)
    categories = model_categories(coefficients)
    resp = coefficients.filter(F.col("resp_id").isNotNull()).select("resp_id").distinct()
    extra = []
    if respondents is not None:
        resp = resp.join(respondents, "resp_id", "left")
        extra = [c for c in respondents.columns if c != "resp_id"]
    zero = explode_values(resp, "model_category", categories).select(
        "resp_id",
        F.lit(NONE_ITEM_ID).cast("long").alias("item_id"),
        F.col("model_category").cast("long").alias("model_category"),
        F.lit("asc").alias("term_kind"),
        F.lit(None).cast("int").alias("level"),
        F.lit(0.0).alias("estimate_value"),
        F.lit(None).cast("long").alias("cross_effect_item_id"),
        F.lit(NONE_ITEM_ID).cast("long").alias("pw_item_id"),
        F.lit(1.0).alias("wt"),
        F.lit(1.0).alias("model_calib_factor"),
        *extra,
    )
    return supplied.select(*CLEAN_COEFFICIENT_COLUMNS).unionByName(zero, allowMissingColumns=True)


# ---------------------------------------------------------------- traffic overrides

def clean_traffic_overrides(overrides: DataFrame) -> DataFrame:
    """Overrides of the traffic model: AV rows dropped, none option recoded, repeats
    counted once; a key with two different multipliers is flagged as a conflict."""
    o = (
        overrides.filter(F.col("estimate_type") != "partworth-2 AV")
        .select(
            "model_category",
            F.when(F.col("item_id") == 0, F.lit(NONE_ITEM_ID).cast("long")).otherwise(F.col("item_id")).alias("item_id"),
            "cross_effect_item_id", "estimate_type", "multiplier",
        )
        .dropDuplicates()
    )
    w = Window.partitionBy("model_category", "item_id", "cross_effect_item_id")
    return o.withColumn("conflict", F.size(F.collect_set("multiplier").over(w)) > 1)


def traffic_reference_table(items: DataFrame, grid: DataFrame, overrides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reference prices of the traffic model.

    Returns (per_key, per_cross): per_key holds the override price of each
    (model_category, item_id, cross_effect_item_id) with exactly one multiplier;
    per_cross the base price of every cross item, used where no override applies.
    Both are menu-sized.
    """
    stats = grid.groupBy("item_id").agg(
        F.min("price").alias("mn"), F.max("price").alias("mx"), F.avg("price").alias("mean"))
    clean = (
        clean_traffic_overrides(overrides).filter(~F.col("conflict"))
        .groupBy("model_category", "item_id", "cross_effect_item_id").agg(F.min("multiplier").alias("multiplier"))
    )
    raw = (F.col("mx") - F.col("mn")) * F.col("multiplier") + F.col("mean")
    per_key = (
        clean.join(F.broadcast(stats).withColumnRenamed("item_id", "cross_effect_item_id"),
                   "cross_effect_item_id", "left")
        .select("model_category", "item_id", "cross_effect_item_id",
                F.when(raw >= 0, F.floor(raw)).otherwise(F.ceil(raw)).cast("double").alias("override_price"))
    )
    product_base = (
        items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.min_by("price_base", "item_id").alias("product_base"))
    )
    per_cross = (
        items.select(F.col("item_id").alias("cross_effect_item_id"), "product_id")
        .join(F.broadcast(product_base), "product_id", "left")
        .select("cross_effect_item_id", F.col("product_base").alias("base_price"))
    )
    return per_key, per_cross


def cross_effect_pairs(coefficients: DataFrame, menu_items: DataFrame, max_id: int = 100,
                       name_filter: str = "Choice") -> DataFrame:
    """Distinct named pairs of menu items linked by a cross-price effect."""
    pairs = (
        clean_coefficients(coefficients).filter(F.col("term_kind") == "log-linear")
        .select("item_id", F.col("cross_effect_item_id").alias("cross_item_id")).distinct()
        .filter((F.col("item_id") < max_id) & (F.col("cross_item_id") < max_id))
    )
    names = menu_items.filter(F.col("item_name").isNotNull() & ~F.col("item_name").contains(name_filter)) \
        .select("item_id", "item_name")
    cross_names = names.select(F.col("item_id").alias("cross_item_id"), F.col("item_name").alias("cross_item_name"))
    return (
        pairs.join(F.broadcast(names), "item_id")
        .join(F.broadcast(cross_names), "cross_item_id")
        .select("item_id", "item_name", "cross_item_id", "cross_item_name")
    )

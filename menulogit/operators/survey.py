"""Results that depend on who was surveyed: standard errors, late survey waves and segments.

A list's totals follow from a few sums over respondents, and sums of separate parts of the panel
add up. So each part is scored once, and totals of any parts together need no further scoring.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menulogit.operators import prepare as P
from menulogit.operators.choice import feature_batches
from menulogit.operators.features import product_prices
from menulogit.operators.metrics import base_price_list
from menulogit.operators.model import ChoiceModel, prepare_model
from menulogit.operators.shares import list_sums
from menulogit.session import cut_lineage
from menulogit.settings import NONE_ITEM_ID, MarketSettings

MONEY = ("units", "revenue", "margin")
SUMS = [*[f"{m}_{kind}" for m in MONEY for kind in ("scaled", "fixed")], "visited"]


def panel_sums(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None, part: Column | None = None) -> DataFrame:
    """(scenario_id, part, SUMS): what the respondents of each part add to a list's totals.

    visited is the basket sizes of those who visit. Items with a calibration factor are scaled to the
    market by the panel's weight and the others are not, so their sums stay apart.
    """
    sums = list_sums(model, feature_batches(model, prices, availability), part=F.lit(0) if part is None else part)
    credits = (
        sums.join(F.broadcast(model.components.select("item_id", "component_id")), "item_id", "left")
        .filter(F.col("component_id").isNotNull() | F.col("item_id").isNull())
        .groupBy("scenario_id", "part", F.col("component_id").alias("item_id"))
        .agg(F.sum("credit").alias("credit"), F.sum("basket").alias("visited"))
    )
    cost = model.menu.select("item_id", "fp_cost", F.col("item_calib_factor").alias("factor"))
    items = model.variants.join(cost, "item_id").withColumn("cost", F.max("fp_cost").over(Window.partitionBy("product_id")))
    priced = credits.join(F.broadcast(items.select("item_id", "product_id", "mul", "factor", "cost")), "item_id", "left") \
        .join(product_prices(prices).select("scenario_id", "product_id", "price"), ["scenario_id", "product_id"], "left")
    units, price = F.col("credit") * F.col("mul") * F.coalesce("factor", F.lit(1.0)), F.coalesce("price", F.lit(0.0))
    values = {"units": units, "revenue": units * price, "margin": units * (price - F.col("cost"))}
    sums = [F.sum(F.when(F.col("factor").isNotNull() == (kind == "scaled"), value)).alias(f"{m}_{kind}")
            for m, value in values.items() for kind in ("scaled", "fixed")]
    return priced.groupBy("scenario_id", "part").agg(*sums, F.sum("visited").alias("visited"))


def totals_from_sums(settings: MarketSettings, weight: Column) -> dict[str, Column]:
    """Units, revenue, margin and traffic from SUMS over respondents whose basket sizes add up to weight. Without weight all are null."""
    index = F.try_divide(F.col("visited"), weight * settings.base_gc)
    zero = F.lit(0.0)

    def total(m: str) -> Column:
        scaled, fixed = F.col(f"{m}_scaled"), F.col(f"{m}_fixed")
        market = F.coalesce(scaled, zero) * F.try_divide(F.lit(settings.calib_gc), weight) + F.coalesce(fixed, zero)
        return F.when(F.coalesce(scaled, fixed).isNotNull(), market * index)

    return {m: total(m) for m in MONEY} | {"traffic": index * settings.calib_gc}


def scenario_standard_errors(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None, groups: int = 20) -> DataFrame:
    """Change of each list's totals against base prices, with a standard error from the panel.

    Respondents fall into groups by id. The totals are worked out without each group in turn (a
    jackknife), and their spread gives the error; low and high hold the change in 95 of 100 surveys.
    Error and range are null if a change is undefined without some group, or with a single group.
    """
    part = F.pmod("resp_id", F.lit(groups)).cast("int")
    weights = dict(model.respondents.groupBy(part.alias("part")).agg(F.sum(F.coalesce("basket_size", F.lit(0.0)))).where("part is not null").collect())
    everyone = -1
    left_out = {g: sum((w for h, w in weights.items() if h != g), 0.0) for g in (everyone, *weights)}
    weight = model.menu.sparkSession.createDataFrame(list(left_out.items()), "left_out int, weight double")

    def totals(lists: DataFrame, sold_out: DataFrame | None) -> DataFrame:
        sums = cut_lineage(panel_sums(model, lists, sold_out, part))
        others = F.filter(F.array(*map(F.lit, left_out)), lambda g: g != F.col("part"))
        kept = sums.withColumn("left_out", F.explode(others)).groupBy("scenario_id", "left_out").agg(*[F.sum(c).alias(c) for c in SUMS])
        found = totals_from_sums(model.settings, F.col("weight"))
        metrics = F.array(*[F.struct(F.lit(m).alias("metric"), value.alias("value")) for m, value in found.items()])
        return kept.join(F.broadcast(weight), "left_out").select("scenario_id", "left_out", F.inline(metrics))

    base = totals(base_price_list(model), None).select("left_out", "metric", F.col("value").alias("base"))
    changes = totals(prices, availability).join(F.broadcast(base), ["left_out", "metric"], "left") \
        .withColumn("change", F.try_divide("value", "base") - 1)
    without = F.when(F.col("left_out") != everyone, F.col("change"))
    n = len(weights)
    error = F.when((F.count(without) == n) & F.lit(n > 1), F.sqrt((n - 1) * F.var_pop(without)))
    out = changes.groupBy("scenario_id", "metric").agg(
        F.max(F.when(F.col("left_out") == everyone, F.col("change"))).alias("change"), error.alias("std_error"))
    return out.select("*", (F.col("change") - 1.96 * F.col("std_error")).alias("low"), (F.col("change") + 1.96 * F.col("std_error")).alias("high"))


# ---------------------------------------------------------------- survey waves

STORED = "resp_id long, basket double, scenario_id string, " + ", ".join(f"{c} double" for c in SUMS)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(os.path.join(folder, "panel"))


def add_survey_wave(folder: str, menu_items: DataFrame, respondents: DataFrame, coefficients: DataFrame, overrides: DataFrame | None,
                    prices: DataFrame, availability: DataFrame | None = None, settings: MarketSettings = MarketSettings(), first: bool = False) -> None:
    """Score the wave's respondents for the price lists and add them to the panel stored in the folder.

    Respondents that the panel has already are left out, so a wave may come twice or in pieces, each
    respondent together with all their coefficients. Ids and sums are one write: a delivery that fails adds
    nothing. All waves must be scored for the same lists. first starts a panel in a new folder.
    """
    if not first:
        known = _stored(menu_items.sparkSession, folder).where("resp_id is not null").select("resp_id")
        respondents, coefficients = (t.join(known, "resp_id", "left_anti") for t in (respondents, coefficients))
    # The sums don't depend on the panel's weight, which changes with each wave.
    model = prepare_model(menu_items, respondents, coefficients, overrides,
                          MarketSettings(**{**vars(settings), "sum_resp_wt": 1.0}))
    ids = model.respondents.where("resp_id is not null").select("resp_id", F.coalesce("basket_size", F.lit(0.0)).alias("basket"))
    sums = panel_sums(model, prices, availability).drop("part")
    ids.unionByName(sums, allowMissingColumns=True).write.mode("error" if first else "append").parquet(os.path.join(folder, "panel"))
    model.release()


def stored_panel_totals(spark: SparkSession, folder: str, settings: MarketSettings = MarketSettings()) -> DataFrame:
    """(scenario_id, revenue_k, margin_k, units, traffic) of all waves stored so far, without scoring."""
    stored = _stored(spark, folder)
    weight = F.lit(stored.agg(F.sum("basket")).first()[0]).cast("double")
    sums = stored.where("scenario_id is not null").groupBy("scenario_id").agg(*[F.sum(c).alias(c) for c in SUMS])
    total = totals_from_sums(settings, weight)
    return sums.select("scenario_id", (total["revenue"] / 1000).alias("revenue_k"), (total["margin"] / 1000).alias("margin_k"),
                       total["units"].alias("units"), total["traffic"].alias("traffic"))


# ---------------------------------------------------------------- segments

def price_sensitivity_segments(coefficients: DataFrame, k: int = 5, starts: int = 10) -> DataFrame:
    """Respondents in k segments that react alike to prices; segment 1 shuns high prices most.

    A respondent's profile is the mean part-worth in each model category, 0 where there is none.
    Equal profiles are clustered as one row with a weight. The best of several k-means runs counts.
    With k or fewer different profiles each is a segment. Respondents without part-worths are left out.
    """
    categories = P.model_categories(coefficients)
    terms = P.clean_coefficients(coefficients).where((F.col("term_kind") == "partworth") & (F.col("item_id") != NONE_ITEM_ID))
    means = [F.coalesce(F.avg(F.when(F.col("model_category") == c, F.col("estimate_value"))), F.lit(0.0)) for c in categories]
    people = terms.groupBy("resp_id").agg(F.array(*means).alias("profile")).persist(StorageLevel.MEMORY_AND_DISK)
    profiles = people.groupBy("profile").agg(F.count("*").cast("double").alias("n")).withColumn("features", array_to_vector("profile")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    if profiles.count() <= k:
        placed = profiles.withColumn("cluster", F.xxhash64("profile"))
    else:
        runs = [KMeans(k=k, seed=seed, maxIter=100, weightCol="n", predictionCol="cluster").fit(profiles) for seed in range(starts)]
        placed = min(runs, key=lambda run: run.summary.trainingCost).transform(profiles)
    sensitivity = F.aggregate("profile", F.lit(0.0), lambda a, x: a + x) / F.size("profile")
    placed = cut_lineage(placed.select("profile", "n", "cluster", sensitivity.alias("sensitivity")))
    order = Window.orderBy(F.col("mean"), F.col("cluster"))  # over k rows
    names = placed.groupBy("cluster").agg((F.sum(F.col("n") * F.col("sensitivity")) / F.sum("n")).alias("mean")) \
        .select("cluster", F.row_number().over(order).alias("segment"))
    out = cut_lineage(people.join(placed.join(F.broadcast(names), "cluster"), "profile").select("resp_id", "segment", "sensitivity"))
    people.unpersist()
    profiles.unpersist()
    return out

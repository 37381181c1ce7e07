"""Traffic and demand: visits, units per item and per product.

Units and traffic come from one pass over the respondents, which leaves sums by scenario
and alternative. Crediting bundles to their components and everything after it works on
scenario x menu sized tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulogit.operators.choice import feature_batches, features_of, scenario_batches
from menulogit.operators.features import product_prices, scenario_item_prices
from menulogit.operators.model import ChoiceModel
from menulogit.operators.shares import (
    KIND_PRICE, base_job, bundle_parts, list_sums, questions, spend_of_respondents, visits_by_price, visits_by_spend)
from menulogit.session import cut_lineage


@dataclass(frozen=True)
class Demand:
    """Scenario demand: traffic per (scenario, traffic grain) and units per
    (scenario, item, grain)."""

    traffic: DataFrame  # scenario_id, *traffic_grain, visitors, traffic_index
    units: DataFrame    # scenario_id, item_id, *grain, units
    grain: tuple[str, ...]
    traffic_grain: tuple[str, ...]


def demand(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None,
           grain: tuple[str, ...] = (), traffic_grain: tuple[str, ...] = ()) -> Demand:
    """Threshold-mode demand of every scenario.

    grain: extra keys of the units (respondent attributes and/or model_category).
    traffic_grain: respondent attributes by which visits are counted separately
    (each group divided by the whole panel's weight).
    """
    if not set(traffic_grain) <= set(grain):
        raise ValueError("every traffic grain must also be a units grain")
    people = tuple(g for g in grain if g != "model_category")
    sums = list_sums(model, feature_batches(model, prices, availability), people)
    # One pass serves items and visits: rows of visits have a part of their own, without an item.
    visits = F.col("item_id").isNull()
    none = model.menu.sparkSession.createDataFrame([(None, None)], "part_of long, component_id long")
    parts = model.components.select(F.col("item_id").alias("part_of"), "component_id").unionByName(none)
    agg = sums.join(F.broadcast(parts), F.col("item_id").eqNullSafe(F.col("part_of"))).select(
        "scenario_id", visits.cast("int").alias("tag"), F.col("component_id").alias("item_id"),
        *[F.col(g) if g in traffic_grain else F.when(~visits, F.col(g)).alias(g) for g in grain], "credit", "basket", "visitors") \
        .groupBy("scenario_id", "tag", "item_id", *grain) \
        .agg(F.sum("credit").alias("credit"), F.sum("basket").alias("trf"), F.sum("visitors").alias("visitors"))

    # Traffic of each (scenario, traffic grain) reaches the item rows of that group
    # through a window over this scenario x menu sized table, and the result is
    # checkpointed, so units and traffic read one stored table and respondents are
    # scored once.
    s = model.settings
    t_keys = ["scenario_id", *traffic_grain]
    index = F.col("trf") / F.lit(model.sum_resp_wt) / F.lit(s.base_gc)
    agg = agg.withColumn("traffic_index", F.max(F.when(F.col("tag") == 1, index)).over(Window.partitionBy(*t_keys)))
    table = cut_lineage(agg)
    traffic = table.filter(F.col("tag") == 1).select(
        "scenario_id", *traffic_grain, F.col("visitors").cast("long").alias("visitors"), "traffic_index")
    units = (
        table.filter(F.col("tag") == 0)
        .join(F.broadcast(model.variants.select("item_id", "mul")), "item_id")
        .join(F.broadcast(model.calib), "item_id")
        .select("scenario_id", "item_id", *grain,
                (F.col("calib") * F.col("mul") * F.col("traffic_index") * F.col("credit")).alias("units"))
    )
    return Demand(traffic=traffic, units=units, grain=tuple(grain), traffic_grain=tuple(traffic_grain))


def traffic_threshold(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None) -> DataFrame:
    """Basket-weighted share of respondents who visit, per scenario."""
    return demand(model, prices, availability).traffic.select("scenario_id", "visitors", "traffic_index")


def item_units(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None) -> DataFrame:
    return demand(model, prices, availability).units


def product_rollup_from(model: ChoiceModel, prices: DataFrame, units: DataFrame) -> DataFrame:
    """Collapse item units to products: units summed, money at the product's price,
    margin at the highest variant cost."""
    cost = model.menu.filter(F.col("item_id_old").isNotNull() & (F.col("item_id") != 0)) \
        .groupBy(F.col("item_id_old").alias("product_id")).agg(F.max("fp_cost").alias("cost"))
    price = product_prices(prices).select("scenario_id", "product_id", F.coalesce("price", F.lit(0.0)).alias("price"))
    per_product = (
        units.join(F.broadcast(model.variants.select("item_id", "product_id")), "item_id")
        .groupBy("scenario_id", "product_id").agg(F.sum("units").alias("units"))
    )
    return (
        per_product.join(price, ["scenario_id", "product_id"], "left")
        .join(F.broadcast(cost), "product_id", "left")
        .select(
            "scenario_id", "product_id",
            F.coalesce("price", F.lit(0.0)).alias("price"),
            "units",
            (F.col("units") * F.coalesce("price", F.lit(0.0))).alias("revenue"),
            (F.col("units") * F.coalesce("price", F.lit(0.0)) - F.col("units") * F.col("cost")).alias("margin"),
        )
    )


def product_rollup(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None) -> DataFrame:
    return product_rollup_from(model, prices, item_units(model, prices, availability))


def demand_by_grain(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None,
                    grain: tuple[str, ...] = ("cluster", "model_category")) -> DataFrame:
    """Units and revenue by item and respondent attributes; groups add up to item_units."""
    d = demand(model, prices, availability, grain=tuple("segment_code" if g == "segment" else g for g in grain))
    ip = scenario_item_prices(prices, model.menu).select("scenario_id", "item_id", "price")
    units = d.units.join(F.broadcast(model.segments), "segment_code", "left") if "segment" in grain else d.units
    return (
        units.join(ip, ["scenario_id", "item_id"], "left")
        .select("scenario_id", "item_id", *grain, "units",
                (F.col("units") * F.coalesce("price", F.lit(0.0))).alias("revenue"))
    )


# ---------------------------------------------------------------- elasticity mode

def base_item_prices(model: ChoiceModel) -> dict[int, float]:
    return {r.item_id: r.price_base for r in model.menu.select("item_id", "price_base").filter("price_base is not null").collect()}


def baseline_shares(model: ChoiceModel, base_prices: DataFrame) -> DataFrame:
    """Per respondent, the base-price share total (P0, calibrated utilities, bundles
    credited) and the base spend sum(P0 x price_base)."""
    parts, prices = bundle_parts(model), base_item_prices(model)
    return base_job(model, feature_batches(model, base_prices), lambda q: spend_of_respondents(q, parts, prices),
                    "resp_id long, p0_total double, spend_base double")


def traffic_elasticity(model: ChoiceModel, prices: DataFrame, base_prices: DataFrame) -> DataFrame:
    """Elasticity-mode traffic: each respondent's visits move linearly with the price
    index of their base basket, sum(P0 x price) / sum(P0 x price_base)."""
    parts, base = bundle_parts(model), base_item_prices(model)
    visits = base_job(model, feature_batches(model, base_prices), lambda q: visits_by_price(q, parts, base), "item_id long, visits double") \
        .groupBy("item_id").agg(F.sum("visits").alias("w"))
    found = {r.item_id: r.w for r in visits.collect()}
    fixed = found.pop(None, None)
    weights = model.menu.sparkSession.createDataFrame([(i, w) for i, w in found.items() if i in base], "item_id long, w double")
    ip = scenario_item_prices(prices, model.menu).select("scenario_id", "item_id", F.col("price").alias("x"))
    return ip.join(F.broadcast(weights), "item_id").groupBy("scenario_id").agg(
        ((F.lit(fixed) + F.sum(F.col("w") * F.col("x"))) / F.lit(float(max(len(found), 1)))).alias("traffic"))


def elasticity_items(model: ChoiceModel, prices: DataFrame, base_prices: DataFrame, availability: DataFrame | None = None) -> DataFrame:
    """(scenario_id, item_id, product_id, price, fp_cost, units, ...) of every priced item in elasticity mode.

    A respondent's visits follow the price index of their base basket. An item's units are
    these visits times its share of the respondent's base-price share total, times basket
    size, scaled to the market. Respondents that the panel lacks add nothing.
    """
    menu = model.menu.select("item_id", "price_base", "fp_cost")
    base_price = base_item_prices(model)
    parts, (base,) = bundle_parts(model), questions(model, feature_batches(model, base_prices), True)
    item_prices = scenario_item_prices(prices, model.menu).select("scenario_id", "item_id", "price")
    features = [features_of(model, batch, availability).unionByName(scenario_item_prices(batch, model.menu).select(
        "scenario_id", F.lit(KIND_PRICE).alias("kind"), F.col("item_id").alias("source_item_id"), F.lit(0).alias("level"), F.col("price").alias("x")))
        for batch in scenario_batches(model, prices)]
    sums = list_sums(model, features, calibrated=True, weights=lambda q: visits_by_spend(q, base, parts, base_price), priced=base_price)
    per_item = sums.join(F.broadcast(model.components.select("item_id", "component_id")), "item_id") \
        .groupBy("scenario_id", F.col("component_id").alias("item_id")).agg(F.sum("credit").alias("credit"))
    weight = model.items.select("item_id", "weight_item")
    units = F.coalesce(F.col("credit"), F.lit(0.0)) * F.col("calib") * F.col("mul") * F.col("weight_item")
    return (
        per_item.join(F.broadcast(model.variants), "item_id").join(F.broadcast(model.calib.select("item_id", "calib")), "item_id")
        .join(F.broadcast(weight), "item_id").join(F.broadcast(menu), "item_id").join(item_prices, ["scenario_id", "item_id"], "left")
        .withColumn("units", units)
    )


def elasticity_scenario_summary(model: ChoiceModel, prices: DataFrame, base_prices: DataFrame,
                                availability: DataFrame | None = None) -> DataFrame:
    """Units, money and traffic per scenario and product in elasticity mode."""
    items = elasticity_items(model, prices, base_prices, availability)
    first = model.menu.filter(F.col("item_id_old").isNotNull() & (F.col("item_id") != 0)).groupBy(F.col("item_id_old").alias("product_id")).agg(
        F.min_by("item_name", "item_id").alias("item_name"), F.min_by("category", "item_id").alias("category"))
    margin = F.sum(F.col("units") * (F.col("price") - F.col("fp_cost"))) / 1000
    out = items.groupBy("scenario_id", "product_id").agg(
        F.max("price").alias("price"), F.sum("units").alias("units"),
        F.when(F.count("fp_cost") == F.count("*"), margin).alias("margin_k"))
    return out.join(F.broadcast(first), "product_id", "left").join(traffic_elasticity(model, prices, base_prices), "scenario_id", "left").select(
        "scenario_id", "product_id", "item_name", "category", "price", (F.col("units") * F.col("price") / 1000).alias("revenue_k"),
        "margin_k", "units", "traffic")

"""Financial metrics and reports over scored scenarios.

Everything here starts from one demand pass (operators.demand.demand) and works
on scenario x menu sized tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.operators.demand import Demand, demand, product_rollup_from
from menulogit.operators.features import scenario_item_prices
from menulogit.operators.model import ChoiceModel
from menulogit.session import cut_lineage

BASE_SCENARIO = "base"


@dataclass(frozen=True)
class Evaluation:
    """Demand of a set of price lists plus its product rollup."""

    prices: DataFrame
    demand: Demand
    rollup: DataFrame  # scenario_id, product_id, price, units, revenue, margin

    @property
    def traffic(self) -> DataFrame:
        return self.demand.traffic

    @property
    def units(self) -> DataFrame:
        return self.demand.units


def evaluate(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None) -> Evaluation:
    d = demand(model, prices, availability)
    return Evaluation(prices=prices, demand=d, rollup=product_rollup_from(model, prices, d.units))


def evaluate_variations(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None) -> Evaluation:
    """`evaluate` for lists that are asked about many times: the rollup is stored."""
    ev = evaluate(model, prices, availability)
    return replace(ev, rollup=cut_lineage(ev.rollup))


def base_price_list_from_menu(menu_items: DataFrame, scenario_id: str = BASE_SCENARIO) -> DataFrame:
    """One price list with every product at the base price of its first variant."""
    return (
        menu_items.filter(F.col("item_id_old").isNotNull() & (F.col("item_id") != 0))
        .groupBy(F.col("item_id_old").alias("product_id"))
        .agg(F.min_by("price_base", "item_id").alias("price"))
        .select(F.lit(scenario_id).alias("scenario_id"), "product_id", "price")
    )


def base_price_list(model: ChoiceModel, scenario_id: str = BASE_SCENARIO) -> DataFrame:
    return base_price_list_from_menu(model.menu, scenario_id)


def first_variant_names(model: ChoiceModel) -> DataFrame:
    return (
        model.menu.filter(F.col("item_id_old").isNotNull() & (F.col("item_id") != 0))
        .groupBy(F.col("item_id_old").alias("product_id"))
        .agg(F.min_by("item_name", "item_id").alias("item_name"), F.min_by("category", "item_id").alias("category"))
    )


def revenue(model: ChoiceModel, ev: Evaluation) -> DataFrame:
    """Revenue per scenario and item: units x the product price (not x quantity)."""
    ip = scenario_item_prices(ev.prices, model.menu).select("scenario_id", "item_id", "price")
    return ev.units.join(ip, ["scenario_id", "item_id"]).select(
        "scenario_id", "item_id", (F.col("units") * F.col("price")).alias("revenue"))


def gross_margin(ev: Evaluation) -> DataFrame:
    return ev.rollup.select("scenario_id", "product_id", "margin")


def scenario_summary(model: ChoiceModel, ev: Evaluation) -> DataFrame:
    """Per scenario and product: names, price, revenue and margin in thousands, units,
    and traffic scaled to the market."""
    calib_gc = F.lit(float(model.settings.calib_gc))
    return (
        ev.rollup.join(ev.traffic.select("scenario_id", "traffic_index"), "scenario_id")
        .join(F.broadcast(first_variant_names(model)), "product_id", "left")
        .select("scenario_id", "product_id", "item_name", "category", "price",
                (F.col("revenue") / 1000).alias("revenue_k"), (F.col("margin") / 1000).alias("margin_k"),
                "units", (F.col("traffic_index") * calib_gc).alias("traffic"))
    )


def summary_with_levels(model: ChoiceModel, prices: DataFrame) -> DataFrame:
    """scenario_summary with all items available, and n_levels, the number of tested prices of each product's first variant."""
    first = model.variants.filter("mul = 1").select("item_id", "product_id")
    levels = first.join(model.grid.groupBy("item_id").agg(F.count("*").cast("int").alias("n_levels")), "item_id", "left")
    return scenario_summary(model, evaluate(model, prices)).join(
        F.broadcast(levels.select("product_id", F.coalesce("n_levels", F.lit(0)).alias("n_levels"))), "product_id").select(
        "scenario_id", "product_id", "n_levels", "price", "revenue_k", "margin_k", "units", "traffic")


def scenario_totals(summary: DataFrame) -> DataFrame:
    return summary.groupBy("scenario_id").agg(
        F.sum("revenue_k").alias("revenue_k"), F.sum("margin_k").alias("margin_k"),
        F.sum("units").alias("units"), F.max("traffic").alias("traffic"))


def baseline(model: ChoiceModel) -> Evaluation:
    """Modelled demand with every product at its base price, scored once per model
    (the scored tables are checkpointed and small)."""
    if "baseline" not in model.kept:
        model.kept["baseline"] = evaluate(model, base_price_list(model))
    return model.kept["baseline"]


def baseline_metrics(model: ChoiceModel, base: Evaluation | None = None) -> DataFrame:
    base = baseline(model) if base is None else base
    return base.rollup.join(base.traffic.select("scenario_id", "traffic_index"), "scenario_id").select(
        "product_id", "price", "units", "revenue", "margin", "traffic_index")


def _base_item_units(base: Evaluation) -> DataFrame:
    return base.units.select("item_id", F.col("units").alias("w"))


def weighted_average_price(model: ChoiceModel, ev: Evaluation, base: Evaluation | None = None) -> DataFrame:
    """Scenario price and base price of each scenario, averaged with base-unit weights."""
    base = baseline(model) if base is None else base
    ip = scenario_item_prices(ev.prices, model.menu).select("scenario_id", "item_id", "price")
    pb = model.menu.select("item_id", "price_base")
    return (
        ip.join(F.broadcast(_base_item_units(base)), "item_id")
        .join(F.broadcast(pb), "item_id", "left")
        .groupBy("scenario_id")
        .agg(F.try_divide(F.sum(F.col("w") * F.col("price")), F.sum("w")).alias("wap"),
             F.try_divide(F.sum(F.col("w") * F.col("price_base")), F.sum("w")).alias("wap_base"))
    )


def scenario_deltas(model: ChoiceModel, ev: Evaluation, baseline_kind: str = "observed",
                    delta_type: str = "abs", base: Evaluation | None = None) -> DataFrame:
    """Change of each scenario against base in WAP, traffic, revenue and item units.

    baseline_kind: 'observed' (menu units_base and price_base, traffic 1) or
    'modelled' (the base price list scored by the model). Traffic is an index whose
    base is 1 for either.
    """
    if baseline_kind not in ("observed", "modelled"):
        raise ValueError(baseline_kind)
    if delta_type not in ("abs", "rel"):
        raise ValueError(delta_type)
    ip = scenario_item_prices(ev.prices, model.menu).select("scenario_id", "item_id", "price")
    pb = model.menu.select("item_id", "price_base", "units_base")
    if baseline_kind == "observed":
        w = pb.select("item_id", F.col("units_base").alias("w"))
        base_rev = pb.agg(F.sum(F.col("units_base") * F.col("price_base"))).first()[0]
        base_units = pb.select("item_id", F.col("units_base").alias("base"))
    else:
        base = baseline(model) if base is None else base
        w = _base_item_units(base)
        base_rev = base.rollup.agg(F.sum("revenue")).first()[0]
        base_units = base.units.select("item_id", F.col("units").alias("base"))
    wap = (
        ip.join(F.broadcast(w), "item_id").join(F.broadcast(pb.select("item_id", "price_base")), "item_id", "left")
        .groupBy("scenario_id")
        .agg(F.try_divide(F.sum(F.col("w") * F.col("price")), F.sum("w")).alias("value"),
             F.try_divide(F.sum(F.col("w") * F.col("price_base")), F.sum("w")).alias("base"))
        .select("scenario_id", F.lit("wap").alias("metric"), "value", "base")
    )
    traffic = ev.traffic.select("scenario_id", F.col("traffic_index").alias("value"))
    traffic = traffic.select("scenario_id", F.lit("traffic").alias("metric"), "value",
                             F.lit(1.0).alias("base"))
    rev = (
        revenue(model, ev).groupBy("scenario_id").agg(F.sum("revenue").alias("value"))
        .select("scenario_id", F.lit("revenue").alias("metric"), "value",
                F.lit(base_rev).cast("double").alias("base"))
    )
    units = (
        ev.units.join(F.broadcast(base_units), "item_id", "left")
        .select("scenario_id", F.concat(F.lit("units_"), F.col("item_id").cast("string")).alias("metric"),
                F.col("units").alias("value"), "base")
    )
    out = wap.unionByName(traffic).unionByName(rev).unionByName(units)
    delta = (F.col("value") - F.col("base")) if delta_type == "abs" else \
        F.when(F.col("base") != 0, F.col("value") / F.col("base") - 1)
    return out.select("scenario_id", "metric", "value", "base", delta.alias("delta"))

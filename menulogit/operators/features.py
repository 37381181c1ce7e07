"""Scenario features: what each model term is multiplied by under each price list.

A scenario is a set of rows (scenario_id, product_id, price). Everything here is
sized by scenarios x menu, never by respondents, so the feature table of a batch
of scenarios is small enough to broadcast onto the coefficient table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.functions.columns import bounded_values, explode_values
from menulogit.operators.prepare import price_columns, used_price

# Codes of the term keys the scorer joins on.
KIND_BASE, KIND_PARTWORTH, KIND_CROSS = 0, 1, 2


def product_prices(prices: DataFrame) -> DataFrame:
    """One price per (scenario_id, product_id): the lowest non-NULL one; NULL when the
    list only holds NULL prices for the product."""
    return prices.groupBy("scenario_id", "product_id").agg(F.min("price").alias("price"))


def scenario_ids(prices: DataFrame) -> DataFrame:
    return prices.select("scenario_id").distinct()


def scenario_item_prices(prices: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Each scenario's product price copied to every quantity variant of the product.
    A product missing from a list, or priced NULL, gets price 0 and missing = true."""
    variants = menu_items.filter(F.col("item_id_old").isNotNull() & (F.col("item_id") != 0)).select(
        "item_id", F.col("item_id_old").alias("product_id"))
    products = bounded_values(variants, "product_id")
    grid = explode_values(scenario_ids(prices), "product_id", products)
    joined = grid.join(product_prices(prices), ["scenario_id", "product_id"], "left")
    return (
        joined.join(F.broadcast(variants), "product_id")
        .select(
            "scenario_id", "item_id", "product_id",
            F.coalesce("price", F.lit(0.0)).alias("price"),
            F.col("price").isNull().alias("missing"),
        )
    )


def tested_prices(menu_items: DataFrame, grid: DataFrame) -> DataFrame:
    """(product_id, p_lo, p_hi): lowest and highest tested price of each product's first variant."""
    first = menu_items.filter(F.col("item_id_old").isNotNull() & (F.col("item_id") != 0)) \
        .groupBy(F.col("item_id_old").alias("product_id")).agg(F.min("item_id").alias("item_id"))
    return grid.groupBy("item_id").agg(F.min("price").alias("p_lo"), F.max("price").alias("p_hi")) \
        .join(F.broadcast(first), "item_id").select("product_id", "p_lo", "p_hi")


def nearest_tested(item_prices: DataFrame, menu_items: DataFrame, grid: DataFrame) -> DataFrame:
    """item_prices with untested prices moved to the nearest tested one; missing prices stay."""
    near = F.least(F.greatest("price", "p_lo"), "p_hi")
    return item_prices.join(F.broadcast(tested_prices(menu_items, grid)), "product_id", "left").select(
        "scenario_id", "item_id", "product_id",
        F.when(F.col("missing") | F.col("p_lo").isNull(), F.col("price")).otherwise(near).alias("price"), "missing")


def partworth_weights(item_prices: DataFrame, grid: DataFrame) -> DataFrame:
    """Interpolation weight of every tested level k >= 2 at each scenario price."""
    bounds = grid.groupBy("item_id").agg(F.min("price").alias("p_lo"), F.max("price").alias("p_hi"))
    x = F.col("x")
    w = (
        F.when((F.col("prev_price") <= x) & (x <= F.col("price")),
               F.try_divide(x - F.col("prev_price"), F.col("price") - F.col("prev_price")))
        .when((F.col("price") < x) & (x <= F.col("next_price")),
              F.try_divide(F.col("next_price") - x, F.col("next_price") - F.col("price")))
        .otherwise(F.lit(0.0))
    )
    return (
        item_prices.select("scenario_id", "item_id", F.col("price").alias("x"))
        .join(F.broadcast(grid.filter(F.col("level") >= 2)), "item_id")
        .join(F.broadcast(bounds), "item_id")
        .select(
            "scenario_id", "item_id", "level", w.alias("weight"),
            ((F.col("p_lo") <= x) & (x <= F.col("p_hi"))).alias("in_range"),
        )
    )


def log_price_interpolation(item_prices: DataFrame, grid: DataFrame) -> DataFrame:
    """Piecewise-linear interpolation of log price between tested levels; NULL outside
    the tested range."""
    x = F.col("x")
    seg = grid.select("item_id", "level", F.col("price").alias("lo"), F.col("next_price").alias("hi"), "n_levels")
    z = F.when(
        F.col("hi").isNotNull() & (F.col("lo") <= x) & (x <= F.col("hi")),
        (F.ln("lo") * (F.col("hi") - x) + F.ln("hi") * (x - F.col("lo"))) / (F.col("hi") - F.col("lo")),
    ).when((F.col("n_levels") == 1) & (x == F.col("lo")), F.ln("lo"))
    cand = (
        item_prices.select("scenario_id", "item_id", F.col("price").alias("x"))
        .join(F.broadcast(seg), "item_id", "left")
        .select("scenario_id", "item_id", "level", z.alias("z"))
    )
    return cand.groupBy("scenario_id", "item_id").agg(
        F.min_by("z", F.when(F.col("z").isNotNull(), F.col("level"))).alias("log_price"))


def item_levels(menu_items: DataFrame) -> DataFrame:
    """Count of kept levels and highest tested price of every menu item."""
    kept = F.filter(F.array(*[used_price(c) for c in price_columns(menu_items).values()]), lambda p: p.isNotNull())
    return menu_items.select("item_id", F.size(kept).alias("n"), F.array_max(kept).alias("p_n"))


def item_availability(availability: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Items sold out in a scenario: the part-worth level they are forced to (the first
    unused level) and the price cross effects see (the highest tested price)."""
    most = len(price_columns(menu_items))
    out = (
        availability.groupBy("scenario_id", "item_id")
        .agg(F.bool_or(F.col("availability") == F.lit(False)).alias("any_off"))
        .filter("any_off")
        .join(F.broadcast(item_levels(menu_items)), "item_id", "left")
    )
    return out.select(
        "scenario_id", "item_id",
        F.when(F.col("n") < most, F.col("n") + 1).cast("int").alias("forced_level"),
        F.col("p_n").alias("cross_price"),
        F.coalesce(F.col("n") >= most, F.lit(True)).alias("no_unused_level"),
    )


def scale_feature(z: F.Column, scale: str) -> F.Column:
    """(z - centre) / spread for one scale, from columns of price_scale_stats;
    zero spread gives 0 and NULL z gives NULL."""
    prefix = {"linear": "linear", "norm": "norm", "log-log": "log"}[scale]
    centre, spread = F.col(f"{prefix}_centre"), F.col(f"{prefix}_spread")
    return F.when(z.isNull(), F.lit(None).cast("double")) \
        .when(spread == 0, F.lit(0.0)) \
        .otherwise((z - centre) / spread)


def scaled_cross_effects(prices: DataFrame, menu_items: DataFrame, grid: DataFrame, stats: DataFrame,
                         availability: DataFrame | None = None, scale: str = "linear") -> DataFrame:
    """Scaled price feature of every priced item in every scenario; a sold-out item
    is seen at its highest tested price."""
    item_prices = scenario_item_prices(prices, menu_items)
    unavailable = _unavailable_items(prices, availability, menu_items)
    return cross_features(item_prices, grid, stats, unavailable, scale)


def _unavailable_items(prices: DataFrame, availability: DataFrame | None, menu_items: DataFrame):
    if availability is None:
        return None
    listed = scenario_ids(prices)
    return item_availability(availability.join(listed, "scenario_id", "left_semi"), menu_items)


def _cross_prices(item_prices: DataFrame, unavailable: DataFrame | None) -> DataFrame:
    if unavailable is None:
        return item_prices
    off = unavailable.select("scenario_id", "item_id", F.lit(True).alias("_off"), "cross_price")
    return (
        item_prices.join(off, ["scenario_id", "item_id"], "left")
        .select("scenario_id", "item_id", "product_id", "missing",
                F.when(F.col("_off").isNotNull(), F.col("cross_price")).otherwise(F.col("price")).alias("price"))
    )


def cross_features(item_prices: DataFrame, grid: DataFrame, stats: DataFrame,
                   unavailable: DataFrame | None, scale: str) -> DataFrame:
    """Feature of every priced item's price as a cross effect, sold-out items at p_n."""
    p = _cross_prices(item_prices, unavailable)
    if scale == "log-log":
        z = log_price_interpolation(p, grid).withColumnRenamed("log_price", "z")
    else:
        z = p.select("scenario_id", "item_id", F.col("price").alias("z"))
    return (
        z.join(F.broadcast(stats), "item_id", "left")
        .select("scenario_id", "item_id", scale_feature(F.col("z"), scale).alias("feature"))
    )


def part_worth_multipliers(item_prices: DataFrame, grid: DataFrame,
                           unavailable: DataFrame | None) -> DataFrame:
    """(scenario_id, item_id, level, multiplier) for part-worth terms: the interpolation
    weight, or for a sold-out item 1 at its forced level and 0 elsewhere."""
    w = partworth_weights(item_prices, grid).select("scenario_id", "item_id", "level",
                                                     F.col("weight").alias("multiplier"))
    if unavailable is None:
        return w
    off = unavailable.select("scenario_id", "item_id", "forced_level")
    kept = w.join(off, ["scenario_id", "item_id"], "left_anti")
    forced = off.filter(F.col("forced_level").isNotNull()).select(
        "scenario_id", "item_id", F.col("forced_level").alias("level"), F.lit(1.0).alias("multiplier"))
    return kept.unionByName(forced)


def sparse_features(prices: DataFrame, menu_items: DataFrame, grid: DataFrame, stats: DataFrame,
                    availability: DataFrame | None = None, scale: str = "linear",
                    untested_prices: str = "zero") -> DataFrame:
    """The feature table the scorer broadcasts: (scenario_id, kind, source_item_id, level, x).

    Only non-zero multipliers are kept: a base row (x = 1) per scenario, the at most
    two non-zero part-worth weights of each item, and each priced item's cross-effect
    feature. A term without a row contributes 0, exactly like a zero multiplier.
    """
    item_prices = scenario_item_prices(prices, menu_items)
    unavailable = _unavailable_items(prices, availability, menu_items)
    base = scenario_ids(prices).select(
        "scenario_id", F.lit(KIND_BASE).alias("kind"), F.lit(0).cast("long").alias("source_item_id"),
        F.lit(0).alias("level"), F.lit(1.0).alias("x"))
    seen = nearest_tested(item_prices, menu_items, grid) if untested_prices == "clamp" else item_prices
    pw = part_worth_multipliers(seen, grid, unavailable).filter(
        F.col("multiplier").isNotNull() & (F.col("multiplier") != 0)).select(
        "scenario_id", F.lit(KIND_PARTWORTH).alias("kind"), F.col("item_id").alias("source_item_id"),
        F.col("level").cast("int").alias("level"), F.col("multiplier").alias("x"))
    cross = cross_features(item_prices, grid, stats, unavailable, scale).filter(
        F.col("feature").isNotNull() & (F.col("feature") != 0)).select(
        "scenario_id", F.lit(KIND_CROSS).alias("kind"), F.col("item_id").alias("source_item_id"),
        F.lit(0).alias("level"), F.col("feature").alias("x"))
    return base.unionByName(pw).unionByName(cross)


def term_multipliers(prices: DataFrame, menu_items: DataFrame, grid: DataFrame, stats: DataFrame,
                     clean: DataFrame, availability: DataFrame | None = None,
                     scale: str = "linear") -> DataFrame:
    """Multiplier of every term key of the model in every scenario, dense: keys with
    nothing applicable get 0 (NULL only for a NULL cross feature)."""
    item_prices = scenario_item_prices(prices, menu_items)
    unavailable = _unavailable_items(prices, availability, menu_items)
    source = (
        F.when(F.col("term_kind") == "partworth", F.col("pw_item_id"))
        .when(F.col("term_kind") == "log-linear", F.col("cross_effect_item_id"))
        .otherwise(F.lit(0).cast("long"))
    )
    lvl = F.when(F.col("term_kind") == "partworth", F.col("level")).otherwise(F.lit(0))
    keys = clean.select("term_kind", source.alias("source_item_id"), lvl.cast("int").alias("level")).distinct()
    keys = _keys_by_scenario(keys, prices)
    pw = part_worth_multipliers(item_prices, grid, unavailable).select(
        "scenario_id", F.lit("partworth").alias("term_kind"), F.col("item_id").alias("source_item_id"),
        F.col("level").cast("int").alias("level"), F.col("multiplier").alias("pw_x"))
    cross = cross_features(item_prices, grid, stats, unavailable, scale).select(
        "scenario_id", F.lit("log-linear").alias("term_kind"), F.col("item_id").alias("source_item_id"),
        F.lit(0).alias("level"), F.col("feature").alias("ll_x"), F.lit(True).alias("has_ll"))
    out = (
        keys.join(pw, ["scenario_id", "term_kind", "source_item_id", "level"], "left")
        .join(cross, ["scenario_id", "term_kind", "source_item_id", "level"], "left")
    )
    mult = (
        F.when(F.col("term_kind") == "asc", F.lit(1.0))
        .when(F.col("term_kind") == "partworth", F.coalesce("pw_x", F.lit(0.0)))
        .when(F.col("term_kind") == "log-linear",
              F.when(F.col("has_ll").isNotNull(), F.col("ll_x")).otherwise(F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )
    return out.select("scenario_id", "term_kind", "source_item_id", "level", mult.alias("multiplier"))


def _keys_by_scenario(keys: DataFrame, prices: DataFrame) -> DataFrame:
    """Every model term key (a menu-sized, size-checked list) for every scenario."""
    rows = keys.limit(100_001).collect()
    if len(rows) > 100_000:
        raise ValueError("more than 100000 distinct term keys")
    structs = [F.struct(F.lit(r.term_kind).alias("term_kind"),
                        F.lit(r.source_item_id).cast("long").alias("source_item_id"),
                        F.lit(r.level).cast("int").alias("level")) for r in rows]
    if not structs:
        return scenario_ids(prices).select("scenario_id", F.lit(None).cast("string").alias("term_kind"),
                                           F.lit(None).cast("long").alias("source_item_id"),
                                           F.lit(None).cast("int").alias("level")).filter(F.lit(False))
    return scenario_ids(prices).select("scenario_id", F.explode(F.array(*structs)).alias("k")) \
        .select("scenario_id", "k.*")

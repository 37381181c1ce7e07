"""Price rules and guardrails, evaluated over whole tables of price lists.

Every check returns a slack; a slack below 0 (after rounding to 9 places) is a
violation. Rules and policies are configuration tables; the price lists are the
large side, and the rule tables are broadcast onto them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulogit.functions.columns import bounded_values, explode_values, round2_even, round9, search_rounding
from menulogit.operators.features import product_prices, scenario_ids
from menulogit.operators.prepare import price_columns, used_price
from menulogit.settings import LADDER_MIN_UNIT

_TERM = r"\d+([*/]\d+)?"
_SIDE = rf"{_TERM}(\+{_TERM})*"
RULE_PATTERN = rf"^{_SIDE}(<=|>=|<|>){_SIDE}$"


def _products(menu_items: DataFrame) -> DataFrame:
    """Products with base price and tested range of their first variant."""
    levels = F.array(*[used_price(c) for c in price_columns(menu_items).values()])
    v = menu_items.filter(F.col("item_id_old").isNotNull() & (F.col("item_id") != 0)).select(
        F.col("item_id_old").alias("product_id"), "item_id", "price_base",
        F.array_min(levels).alias("p_1"), F.array_max(levels).alias("p_n"))
    return v.groupBy("product_id").agg(
        F.min_by("price_base", "item_id").alias("base"),
        F.min_by("p_1", "item_id").alias("p_1"),
        F.min_by("p_n", "item_id").alias("p_n"))


def with_policies(df: DataFrame, policies: DataFrame, condition=None) -> DataFrame:
    """Every row of `df` once per policy (policies is a small configuration table), or
    with its own policy alone when `df` names one."""
    p = policies if condition is None else policies.filter(condition)
    if "policy_id" in df.columns:
        return df.join(F.broadcast(p), "policy_id")
    ids = bounded_values(p, "policy_id", max_values=100_000)
    return explode_values(df, "policy_id", ids).join(F.broadcast(p), "policy_id")


# ---------------------------------------------------------------- bounds

def price_bounds(policies: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Lower and upper price bound of each product under each policy."""
    products = _products(menu_items)
    pol = policies.select(
        "policy_id", "min_price", "max_price", "items_to_hold", "limit_type",
        (F.lower(F.col("limit_type")) == "abs").alias("_abs"))
    x = with_policies(products, pol)
    is_abs = F.coalesce(F.col("_abs"), F.lit(False))
    lo = F.when(is_abs, F.col("base") - F.col("min_price")).otherwise(F.col("base") * (1 - F.col("min_price")))
    hi = F.when(is_abs, F.col("base") + F.col("max_price")).otherwise(F.col("base") * (1 + F.col("max_price")))
    held = F.coalesce(F.array_contains(F.col("items_to_hold"), (F.col("product_id") - 1).cast("int")), F.lit(False))
    lower = F.when(held, F.col("base")).otherwise(F.greatest(lo, F.col("p_1")))
    upper = F.when(held, F.col("base")).otherwise(F.least(hi, F.col("p_n")))
    return x.select(
        "policy_id", "product_id", lower.alias("lower"), round2_even(upper).alias("upper"),
        held.alias("held"),
        (F.col("limit_type").isNotNull() & ~F.col("limit_type").isin("per", "abs")).alias("unknown_limit_type"),
    )


def bounds_check(prices: DataFrame, bounds: DataFrame) -> DataFrame:
    """Slack of each priced product of each list to each policy's bounds."""
    p = product_prices(prices).filter(F.col("price").isNotNull())
    return p.join(F.broadcast(bounds.select("policy_id", "product_id", "lower", "upper")), "product_id").select(
        "scenario_id", "policy_id", "product_id",
        (F.col("price") - F.col("lower")).alias("slack_lower"),
        (F.col("upper") - F.col("price")).alias("slack_upper"))


def own_bounds_check(prices: DataFrame, bounds: DataFrame) -> DataFrame:
    """bounds_check of lists that name the one policy (policy_id) each belongs to."""
    return prices.join(F.broadcast(bounds), ["policy_id", "product_id"]).select(
        "scenario_id", "policy_id", "product_id",
        (F.col("price") - F.col("lower")).alias("slack_lower"), (F.col("upper") - F.col("price")).alias("slack_upper"))


# ---------------------------------------------------------------- ladder rules

def ladder_terms(rules: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Parse rules such as `0 < 23+15+26` into signed, weighted position terms.

    The larger side (right of < and <=, left of > and >=) gets sign +1. A rule that
    does not parse, or names a position not on the menu, gives one row with
    valid = false and NULL term columns.
    """
    r = F.regexp_replace(F.col("rule"), r"\s+", "")
    base = rules.select("rule_id", r.alias("r")).withColumn("syntax_ok", F.col("r").rlike(RULE_PATTERN))
    op = F.regexp_extract(F.col("r"), r"(<=|>=|<|>)", 1)
    left = F.regexp_extract(F.col("r"), r"^([0-9*/+]+)(<=|>=|<|>)", 1)
    right = F.regexp_extract(F.col("r"), r"(<=|>=|<|>)([0-9*/+]+)$", 2)
    left_sign = F.when(op.isin("<", "<="), F.lit(-1)).otherwise(F.lit(1))
    sides = F.concat(
        F.transform(F.split(left, r"\+"), lambda t: F.struct(t.alias("t"), left_sign.alias("sign"))),
        F.transform(F.split(right, r"\+"), lambda t: F.struct(t.alias("t"), (-left_sign).alias("sign"))),
    )
    parsed = (
        base.filter("syntax_ok")
        .select("rule_id", op.isin("<", ">").alias("strict"), F.posexplode(sides).alias("pos", "term"))
        .select(
            "rule_id", "strict", (F.col("pos") + 1).cast("int").alias("term_no"),
            F.regexp_extract("term.t", r"^(\d+)", 1).try_cast("int").alias("position"),
            F.col("term.sign").cast("int").alias("sign"),
            F.regexp_extract("term.t", r"^\d+([*/])", 1).alias("_op"),
            F.regexp_extract("term.t", r"[*/](\d+)$", 1).try_cast("double").alias("_k"),
        )
        .withColumn("weight", F.when(F.col("_op") == "*", F.col("_k"))
                    .when(F.col("_op") == "/", F.try_divide(F.lit(1.0), F.col("_k")))
                    .otherwise(F.lit(1.0)))
    )
    known = _products(menu_items).select((F.col("product_id") - 1).cast("int").alias("position"),
                                         F.lit(True).alias("_known"))
    checked = parsed.join(F.broadcast(known), "position", "left")
    ok = checked.groupBy("rule_id").agg(
        F.bool_and(F.col("_known").isNotNull() & F.col("weight").isNotNull()).alias("terms_ok"))
    status = base.join(ok, "rule_id", "left").select(
        "rule_id", (F.col("syntax_ok") & F.coalesce("terms_ok", F.lit(False))).alias("valid"))
    good = checked.join(status.filter("valid"), "rule_id").select(
        "rule_id", "term_no", "position", "sign", "weight", "strict", "valid")
    bad = status.filter(~F.col("valid")).select(
        "rule_id", F.lit(None).cast("int").alias("term_no"), F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("int").alias("sign"), F.lit(None).cast("double").alias("weight"),
        F.lit(None).cast("boolean").alias("strict"), F.lit(False).alias("valid"))
    return good.unionByName(bad)


def ladder_check(prices: DataFrame, terms: DataFrame, min_unit: float = LADDER_MIN_UNIT) -> DataFrame:
    """Slack of each valid rule under each list; a missing or NULL price gives NULL."""
    valid = terms.filter("valid")
    n_terms = valid.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_terms"), F.first("strict").alias("strict"))
    p = product_prices(prices).filter(F.col("price").isNotNull()).select(
        "scenario_id", (F.col("product_id") - 1).cast("int").alias("position"), "price")
    contrib = (
        p.join(F.broadcast(valid.select("rule_id", "position", "sign", "weight")), "position")
        .groupBy("scenario_id", "rule_id")
        .agg(F.sum(F.col("sign") * F.col("weight") * F.col("price")).alias("total"),
             F.count(F.lit(1)).alias("n_priced"))
    )
    rule_ids = bounded_values(n_terms, "rule_id")
    grid = explode_values(scenario_ids(prices), "rule_id", rule_ids).join(F.broadcast(n_terms), "rule_id")
    out = grid.join(contrib, ["scenario_id", "rule_id"], "left")
    slack = F.when(F.col("n_priced") == F.col("n_terms"),
                   F.col("total") - F.when(F.col("strict"), F.lit(min_unit)).otherwise(F.lit(0.0)))
    return out.select("scenario_id", "rule_id", slack.alias("slack"))


def ladder_base_audit(rules: DataFrame, menu_items: DataFrame, base_prices: DataFrame) -> DataFrame:
    """Valid rules that base prices already break, with their slack."""
    slack = ladder_check(base_prices, ladder_terms(rules, menu_items))
    return slack.filter(round9(F.col("slack")) < 0).join(rules, "rule_id").select("rule_id", "rule", "slack")


# ---------------------------------------------------------------- price groups

def upcharge_alignment(prices: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every upcharge group one price per list: its members' minimum if that is
    below the group's base price, else their maximum."""
    members = (
        groups.filter(F.col("group_kind") == "upcharge")
        .select("group_id", "base_price", F.explode("positions").alias("position"))
        .select("group_id", "base_price", (F.col("position") + 1).cast("long").alias("product_id"))
        .dropDuplicates(["product_id"])
    )
    p = product_prices(prices)
    tagged = p.join(F.broadcast(members), "product_id", "left")
    w = Window.partitionBy("scenario_id", "group_id")
    m, mx = F.min("price").over(w), F.max("price").over(w)
    aligned = F.when(F.col("group_id").isNull(), F.col("price")) \
        .when(m < F.col("base_price"), m).otherwise(mx)
    return tagged.select("scenario_id", "product_id", aligned.alias("price"))


def line_groups(groups: DataFrame) -> DataFrame:
    """(component, product_id) of line groups such as `3=7=9`, with overlapping groups
    merged into connected components (labelled by their smallest position)."""
    edges = (
        groups.filter(F.col("group_kind") == "line")
        .select("group_id", F.explode(F.split(F.regexp_replace("members", r"\s+", ""), "=")).alias("m"))
        .filter(F.col("m") != "")
        .select("group_id", F.col("m").try_cast("int").alias("position"))
        .filter(F.col("position").isNotNull())
        .distinct()
    )
    label = edges.groupBy("group_id").agg(F.min("position").alias("label"))
    while True:
        by_pos = edges.join(label, "group_id").groupBy("position").agg(F.min("label").alias("label"))
        new = edges.join(by_pos, "position").groupBy("group_id").agg(F.min("label").alias("label"))
        changed = new.join(label.withColumnRenamed("label", "old"), "group_id") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        label = new
        if changed == 0:
            break
    return (
        edges.join(label, "group_id")
        .select(F.col("label").alias("component"), (F.col("position") + 1).cast("long").alias("product_id"))
        .distinct()
    )


def line_pricing(prices: DataFrame, groups: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """Every member of a line group takes the price of the group's lowest position
    that has a price in the list; other products keep theirs. `components` may hold
    line_groups(groups) computed beforehand."""
    comp = line_groups(groups) if components is None else components
    p = product_prices(prices)
    tagged = p.join(F.broadcast(comp), "product_id", "left")
    w = Window.partitionBy("scenario_id", "component")
    lead_price = F.min_by(F.col("price"), F.when(F.col("price").isNotNull(), F.col("product_id"))).over(w)
    new = F.when(F.col("component").isNull(), F.col("price")).otherwise(F.coalesce(lead_price, F.col("price")))
    return tagged.select("scenario_id", "product_id", new.alias("price"))


def price_rounding(prices: DataFrame, tick: float | None = None) -> DataFrame:
    return prices.select("scenario_id", "product_id", "price",
                         search_rounding(F.col("price"), tick).alias("rounded"))


# ---------------------------------------------------------------- guardrails

def guardrail_wap(wap: DataFrame, policies: DataFrame) -> DataFrame:
    x = with_policies(wap, policies.select("policy_id", "max_wap_hike"), F.col("max_wap_hike").isNotNull())
    return x.select("scenario_id", "policy_id",
                    (F.col("max_wap_hike") + 1 - F.try_divide(F.col("wap"), F.col("wap_base"))).alias("slack"))


def guardrail_traffic(traffic: DataFrame, policies: DataFrame) -> DataFrame:
    x = with_policies(traffic, policies.select("policy_id", "max_gc_drop"), F.col("max_gc_drop").isNotNull())
    return x.select("scenario_id", "policy_id", (F.col("traffic_index") - 1 + F.col("max_gc_drop")).alias("slack"))


def guardrail_total_units(rollup: DataFrame, base_rollup: DataFrame, policies: DataFrame) -> DataFrame:
    base = base_rollup.select("product_id", F.col("units").alias("base_units"))
    own = [c for c in ("policy_id",) if c in rollup.columns]
    totals = rollup.join(F.broadcast(base), "product_id", "left").groupBy("scenario_id", *own).agg(
        F.sum("units").alias("u"), F.sum("base_units").alias("b"))
    x = with_policies(totals, policies.select("policy_id", "max_units_drop"), F.col("max_units_drop").isNotNull())
    return x.select("scenario_id", "policy_id",
                    (F.try_divide(F.col("u"), F.col("b")) - 1 + F.col("max_units_drop")).alias("slack"))


def guardrail_product_units(rollup: DataFrame, base_rollup: DataFrame, policies: DataFrame) -> DataFrame:
    base = base_rollup.select("product_id", F.col("units").alias("base_units"))
    per = rollup.join(F.broadcast(base), "product_id", "left").drop("price", "revenue", "margin")
    x = with_policies(per, policies.select("policy_id", "max_units_drop_item"),
                      F.col("max_units_drop_item").isNotNull())
    slack = F.when(F.col("base_units") != 0,
                   F.col("units") / F.col("base_units") - 1 + F.col("max_units_drop_item"))
    x = x.select("scenario_id", "policy_id", "product_id", slack.alias("slack"))
    w = Window.partitionBy("scenario_id", "policy_id")
    return x.withColumn("violations", F.count(F.when(round9(F.col("slack")) < 0, 1)).over(w).cast("long"))

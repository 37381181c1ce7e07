"""What price searches rest on: objectives and checks of whole tables of price lists, product
priorities, warm starts and candidate moves. `compass` holds the searches themselves."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menulogit.functions.columns import bounded_table, round9
from menulogit.operators import rules as R
from menulogit.operators.features import product_prices, scenario_ids
from menulogit.operators.metrics import Evaluation, base_price_list, baseline, evaluate, weighted_average_price
from menulogit.operators.model import ChoiceModel
from menulogit.settings import INFEASIBLE_PENALTY, STEP_SCHEDULES


# ---------------------------------------------------------------- objective and checks

@dataclass(frozen=True)
class Context:
    """Everything a candidate score needs that does not depend on the candidates."""

    model: ChoiceModel
    policies: DataFrame
    bounds: DataFrame
    terms: DataFrame
    base: Evaluation
    base_revenue: float


def make_context(model: ChoiceModel, policies: DataFrame, rules: DataFrame, waive_broken: bool = False) -> Context:
    """Policies, bounds, parsed rules and the modelled base, each materialised once
    (all are configuration- or menu-sized). waive_broken leaves out ladder rules that base
    prices already break."""
    policies = bounded_table(policies, "pricing_policies")
    base = baseline(model)
    base_revenue = base.rollup.agg(F.sum("revenue")).first()[0] or 0.0
    if waive_broken:
        broken = R.ladder_base_audit(rules, model.menu, base_price_list(model))
        rules = rules.join(broken.select("rule_id"), "rule_id", "left_anti")
    return Context(model, policies, bounded_table(R.price_bounds(policies, model.menu), "price_bounds"),
                   bounded_table(R.ladder_terms(rules, model.menu), "ladder_terms"), base, float(base_revenue))


def check_slacks(ctx: Context, prices: DataFrame, ev: Evaluation) -> DataFrame:
    """(scenario_id, policy_id, check, slack) for every check of every policy. When
    `prices` has a policy_id column, each list is checked against that policy only."""
    pol = ctx.policies
    own = prices.select("scenario_id", "policy_id").distinct() if "policy_id" in prices.columns else None
    plain = prices.drop("policy_id")

    def listed(df: DataFrame) -> DataFrame:
        return df if own is None else df.join(own, "scenario_id")

    bc = R.bounds_check(plain, ctx.bounds) if own is None else R.own_bounds_check(prices, ctx.bounds)
    bounds = bc.select("scenario_id", "policy_id", F.inline(F.array(
        F.struct(F.lit("bound_lower").alias("check"), F.col("slack_lower").alias("slack")),
        F.struct(F.lit("bound_upper").alias("check"), F.col("slack_upper").alias("slack")))))
    ladder = R.with_policies(listed(R.ladder_check(plain, ctx.terms)), pol.select("policy_id")).select(
        "scenario_id", "policy_id", F.lit("ladder").alias("check"), "slack")
    rollup = listed(ev.rollup)
    wap = R.guardrail_wap(listed(weighted_average_price(ctx.model, ev, ctx.base)), pol)
    trf = R.guardrail_traffic(listed(ev.traffic), pol)
    tot = R.guardrail_total_units(rollup, ctx.base.rollup, pol)
    prod = R.guardrail_product_units(rollup, ctx.base.rollup, pol)
    return (
        bounds.unionByName(ladder)
        .unionByName(wap.select("scenario_id", "policy_id", F.lit("wap").alias("check"), "slack"))
        .unionByName(trf.select("scenario_id", "policy_id", F.lit("traffic").alias("check"), "slack"))
        .unionByName(tot.select("scenario_id", "policy_id", F.lit("total_units").alias("check"), "slack"))
        .unionByName(prod.select("scenario_id", "policy_id", F.lit("product_units").alias("check"), "slack"))
    )


def candidate_scores(ctx: Context, prices: DataFrame, availability: DataFrame | None = None,
                     metric: str = "revenue", evaluated_by=evaluate) -> DataFrame:
    """Objective of each price list under each policy (or its own policy when `prices`
    has a policy_id column), with the flat penalty when any check fails. failed_checks
    counts kinds of checks, both price bounds as one; slacks lists every single slack."""
    if metric not in ("revenue", "margin"):
        raise ValueError(metric)
    plain = prices.drop("policy_id") if "policy_id" in prices.columns else prices
    ev = evaluated_by(ctx.model, plain, availability)
    slacks = check_slacks(ctx, prices, ev)
    r9 = round9(F.col("slack"))
    agg = slacks.groupBy("scenario_id", "policy_id").agg(
        F.size(F.collect_set(F.when(r9 < 0, F.regexp_replace("check", "^bound_.*", "bounds")))).alias("failed_checks"),
        F.sort_array(F.collect_list(F.struct("check", "slack"))).alias("slacks"),
        F.sum(F.when(r9 < 0, -F.col("slack")).otherwise(F.lit(0.0))).alias("violation"))
    objective = ev.rollup.groupBy("scenario_id").agg((-F.sum(metric)).alias("objective"))
    if "policy_id" in prices.columns:
        pairs = prices.select("scenario_id", "policy_id").distinct()
    else:
        pairs = R.with_policies(scenario_ids(prices), ctx.policies.select("policy_id"))
    out = pairs.join(objective, "scenario_id", "left").join(agg, ["scenario_id", "policy_id"], "left")
    feasible = F.coalesce(F.col("failed_checks"), F.lit(0)) == 0
    penalty = F.lit(INFEASIBLE_PENALTY * ctx.base_revenue)
    return out.select(
        "scenario_id", "policy_id", "objective", feasible.alias("feasible"),
        F.coalesce("violation", F.lit(0.0)).alias("violation"),
        F.when(feasible, F.col("objective")).otherwise(F.col("objective") + penalty).alias("score"),
        F.coalesce("failed_checks", F.lit(0)).cast("long").alias("failed_checks"), "slacks",
    )


def top_scenarios_per_policy(scores: DataFrame, k: int = 5) -> DataFrame:
    """The k best feasible lists per policy, by score then scenario_id (a top-k report)."""
    w = Window.partitionBy("policy_id").orderBy("score", "scenario_id")
    return (
        scores.filter("feasible").withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k).select("policy_id", "rank", "scenario_id", "score")
    )


# ---------------------------------------------------------------- priorities and starts

def product_priority(metrics: DataFrame, menu_items: DataFrame, order: str = "default") -> DataFrame:
    """Order of products for a search: as listed (position), by descending revenue or
    by descending signed elasticity; missing values last, ties by position."""
    products = R._products(menu_items).select("product_id")
    x = products.join(F.broadcast(metrics), "product_id", "left")
    if order == "default":
        keys = [F.col("product_id")]
    elif order == "revenue":
        keys = [F.col("revenue").desc_nulls_last(), F.col("product_id")]
    elif order == "elasticity":
        keys = [F.col("elasticity").desc_nulls_last(), F.col("product_id")]
    else:
        raise ValueError(order)
    w = Window.orderBy(*keys)
    return x.select("product_id", F.row_number().over(w).cast("int").alias("rank"))


def spectrum_products(spectrum: DataFrame, menu_items: DataFrame) -> DataFrame:
    names = menu_items.filter(F.col("item_id_old").isNotNull()).select(
        F.col("item_name").alias("product_name"), F.col("item_id_old").alias("product_id")).distinct()
    return spectrum.join(F.broadcast(names), "product_name", "left")


def product_priority_custom(spectrum: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Products with a units change and a revenue gain first, by their lowest revenue
    change per unit change; then every other product by position."""
    s = spectrum_products(spectrum, menu_items).filter(
        F.col("product_id").isNotNull() & (F.col("pct_change_units") != 0) & (F.col("pct_change_revenue") > 0))
    ratio = s.groupBy("product_id").agg(F.min(F.col("pct_change_revenue") / F.col("pct_change_units")).alias("ratio"))
    products = R._products(menu_items).select("product_id")
    x = products.join(F.broadcast(ratio), "product_id", "left")
    w = Window.orderBy(F.col("ratio").isNull(), F.col("ratio"), F.col("product_id"))
    return x.select("product_id", "ratio", F.row_number().over(w).cast("int").alias("rank"))


def unknown_spectrum_names(spectrum: DataFrame, menu_items: DataFrame) -> DataFrame:
    return spectrum_products(spectrum, menu_items).filter(F.col("product_id").isNull()).select("product_name").distinct()


def warm_start(policies: DataFrame, prior_runs: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Starting prices of each policy: the saved result of its highest-revenue
    dependency (ties: first listed) when that revenue is positive, else base prices."""
    totals = prior_runs.groupBy("policy_id").agg(F.sum("revenue").alias("total"))
    deps = policies.select(F.col("policy_id"), F.posexplode("dependency").alias("pos", "dep"))
    best = (
        deps.join(F.broadcast(totals.withColumnRenamed("policy_id", "dep")), "dep")
        .withColumn("rn", F.row_number().over(Window.partitionBy("policy_id").orderBy(F.col("total").desc(), "pos")))
        .filter((F.col("rn") == 1) & (F.col("total") > 0))
        .select("policy_id", F.col("dep").alias("source_policy"))
    )
    base = R._products(menu_items).select("product_id", "base")
    grid = R.with_policies(base, policies.select("policy_id")).join(F.broadcast(best), "policy_id", "left")
    saved = prior_runs.select(F.col("policy_id").alias("source_policy"), "product_id", F.col("price").alias("saved"))
    out = grid.join(F.broadcast(saved), ["source_policy", "product_id"], "left")
    return out.select(
        "policy_id", "product_id",
        F.when(F.col("source_policy").isNotNull(), F.coalesce("saved", "base")).otherwise(F.col("base"))
        .alias("start_price"),
        F.col("source_policy").cast("int").alias("source_policy"))


# ---------------------------------------------------------------- candidates

def candidate_moves(incumbent: DataFrame, steps: DataFrame, bounds: DataFrame, groups: DataFrame,
                    step_unit: float = 0.10, tick: float | None = None,
                    line_components: DataFrame | None = None, order: DataFrame | None = None) -> DataFrame:
    """Neighbouring price lists of each policy's incumbent for its current step.

    incumbent: (policy_id, product_id, price); steps: (policy_id, step). Candidate 0
    is the incumbent; candidates 2k-1 and 2k move the k-th free product up and down
    by |step| x step_unit. Each list is clipped to the policy's bounds, then upcharge
    alignment, line pricing and rounding are applied in that order. Free products are
    numbered by their rank in order (product_id, rank), or by product_id.
    """
    ranks = bounds.select("product_id", F.col("product_id").alias("rank")).distinct() if order is None else order
    free = (
        incumbent.join(F.broadcast(bounds.select("policy_id", "product_id", "held")), ["policy_id", "product_id"])
        .filter(~F.col("held"))
        .join(F.broadcast(ranks.select("product_id", "rank")), "product_id", "left")
        .withColumn("k", F.row_number().over(Window.partitionBy("policy_id").orderBy(F.col("rank").asc_nulls_last(), "product_id")))
        .join(F.broadcast(steps), "policy_id")
        .select("policy_id", F.col("product_id").alias("moved"), "k",
                (F.abs(F.col("step")) * F.lit(step_unit)).alias("delta"))
    )
    moves = free.select("policy_id", "moved", F.explode(F.array(
        F.struct((2 * F.col("k") - 1).cast("long").alias("candidate_id"), F.col("delta").alias("d")),
        F.struct((2 * F.col("k")).cast("long").alias("candidate_id"), (-F.col("delta")).alias("d")),
    )).alias("m")).select("policy_id", "moved", "m.candidate_id", "m.d")
    stay = incumbent.select("policy_id").distinct().select(
        "policy_id", F.lit(None).cast("long").alias("moved"), F.lit(0).cast("long").alias("candidate_id"),
        F.lit(0.0).alias("d"))
    lists = (
        moves.unionByName(stay)
        .join(incumbent, "policy_id")
        .select("policy_id", "candidate_id", "product_id",
                (F.col("price") + F.when(F.col("product_id") == F.col("moved"), F.col("d")).otherwise(0.0))
                .alias("price"))
    )
    return allowed_prices(lists, bounds, groups, tick, line_components)


def allowed_prices(lists: DataFrame, bounds: DataFrame, groups: DataFrame, tick: float | None = None,
                   line_components: DataFrame | None = None) -> DataFrame:
    """Lists (policy_id, candidate_id, product_id, price) clipped to their policy's bounds,
    then with upcharge alignment, line pricing and rounding applied in that order."""
    clipped = lists.join(F.broadcast(bounds.select("policy_id", "product_id", "lower", "upper")),
                         ["policy_id", "product_id"], "left").select(
        F.struct("policy_id", "candidate_id").alias("scenario_id"), "product_id",
        F.least(F.greatest(F.col("price"), F.col("lower")), F.col("upper")).alias("price"))
    shaped = R.line_pricing(R.upcharge_alignment(clipped, groups), groups, line_components)
    return R.price_rounding(shaped, tick).select("scenario_id.*", "product_id", F.col("rounded").alias("price"))


def schedule_table(spark: SparkSession) -> DataFrame:
    """(rho, stage, step) of every defined step schedule."""
    rows = [(int(r), i, int(v)) for r, steps in STEP_SCHEDULES.items() for i, v in enumerate(steps)]
    return spark.createDataFrame(rows, "rho int, stage int, step int")


def first_steps(policies: DataFrame) -> DataFrame:
    """(policy_id, step): the first step of each policy's schedule; policies naming an
    undefined schedule are left out."""
    sched = schedule_table(policies.sparkSession).filter(F.col("stage") == 0)
    return policies.join(F.broadcast(sched), "rho").select("policy_id", "step")

"""Whole jobs: read, clean, score or search, and store results.

Each job writes under an output folder it is given and returns the stored rows
read back. Writes are partitioned by scenario or policy with dynamic partition
overwrite, so a rerun for some scenarios or policies replaces only those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulogit.functions.columns import bounded_table, round9
from menulogit.operators import compass as K
from menulogit.operators import metrics as M
from menulogit.operators import rules as R
from menulogit.operators import search as S
from menulogit.operators.features import scenario_ids as scenario_ids_of
from menulogit.operators.model import shared_model, store_model, stored_model
from menulogit.operators.proposals import proposed_lists
from menulogit.operators.validation import coefficient_reasons, missing_scenario_products, prepare_counts
from menulogit.session import cut_lineage
from menulogit.settings import MarketSettings
from menulogit.sources.results import read_results, write_partitioned, write_results
from menulogit.sources.tables import Inputs

SUMMARY_COLUMNS = ["scenario_id", "product_id", "item_name", "category", "price", "revenue_k", "margin_k",
                   "units", "traffic"]


def quarantine_coefficients(coefficients: DataFrame) -> DataFrame:
    """Coefficient rows that scoring drops, with the reason and how many copies each
    stands for (repeats are grouped, so a hot group of copies stays one row)."""
    reasons = coefficient_reasons(coefficients)
    columns = [c for c in reasons.columns if c not in ("reason", "rows", "duplicates")]
    found = F.array(F.struct("reason", F.col("rows").alias("copies")), F.struct(F.lit("duplicate").alias("reason"), F.col("duplicates").alias("copies")))
    return reasons.select(*columns, F.inline(found)).filter((F.col("reason") != "kept") & (F.col("copies") > 0))


def prepare_choice_model(spark: SparkSession, root: str, out_dir: str,
                         settings: MarketSettings = MarketSettings()) -> DataFrame:
    """Prepare the model once and store it for stored_model to read, with the quarantined
    coefficient rows beside it. Returns rows kept and dropped per table and reason."""
    inputs = Inputs(spark, root)
    model = shared_model(inputs, settings)
    store_model(model, out_dir)
    path = os.path.join(out_dir, "quarantine")
    quarantine_coefficients(inputs.coefficients).write.mode("overwrite").parquet(path)
    return prepare_counts(inputs, spark.read.parquet(path))


def what_if_scenario_run(spark: SparkSession, root: str, out_dir: str, scenario_ids: list[str] | None = None,
                         settings: MarketSettings = MarketSettings()) -> DataFrame:
    """Score every price list (or the listed ones) in threshold mode and store the
    per-product summary partitioned by scenario; rerun scenarios are replaced."""
    inputs = Inputs(spark, root)
    model = shared_model(inputs, settings)
    prices = inputs.price_scenarios
    if scenario_ids is not None:
        prices = prices.filter(F.col("scenario_id").isin(list(scenario_ids)))
    quarantine_coefficients(inputs.coefficients).filter(F.col("reason").isin("null_resp", "unknown_label")) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    # a complete list has one row without a product, which replaces what an earlier run reported
    missing = scenario_ids_of(prices).join(missing_scenario_products(prices, inputs.menu_items), "scenario_id", "left")
    write_partitioned(missing, os.path.join(out_dir, "missing_products"), "scenario_id")
    ev = M.evaluate(model, prices, inputs.scenario_availability)
    summary = M.scenario_summary(model, ev)
    path = os.path.join(out_dir, "summary")
    write_partitioned(summary, path, "scenario_id")
    return spark.read.schema(summary.schema).parquet(path).select(*SUMMARY_COLUMNS)


def results_of(ctx: S.Context, chosen: DataFrame) -> DataFrame:
    """Saved-result rows (prior_runs layout) for chosen price lists per policy."""
    model = ctx.model
    lists = chosen.select(F.format_string("%d", F.col("policy_id")).alias("scenario_id"), "product_id", "price")
    ev = M.evaluate(model, lists)
    names = M.first_variant_names(model)
    calib_gc = float(model.settings.calib_gc)
    return (
        ev.rollup.join(ev.traffic.select("scenario_id", "traffic_index"), "scenario_id")
        .join(F.broadcast(names), "product_id", "left")
        .select(F.col("scenario_id").cast("int").alias("policy_id"), "product_id", "category", "item_name",
                "price", "revenue", "units", F.col("margin").alias("gm"),
                (F.col("traffic_index") * F.lit(calib_gc)).alias("gc"))
    )


def search_from_tables(inputs: Inputs, state_dir: str, policy_ids: list[int] | None = None, metric: str = "revenue",
                       settings: MarketSettings = MarketSettings(), stop_after: int | None = None,
                       order_by: str = "revenue") -> tuple[S.Context, K.SearchResult]:
    """Warm start, bounds and rules, then the compass search of each requested policy. Equally
    good moves are settled by the products' order: default, revenue or elasticity. Candidate
    lists are new lists, so no sold-out rows apply. Ladder rules that base prices already
    break are waived, as no list near base prices could keep them."""
    ctx = S.make_context(shared_model(inputs, settings), inputs.pricing_policies, inputs.ladder_rules, waive_broken=True)
    start = S.warm_start(inputs.pricing_policies, inputs.prior_runs, inputs.menu_items)
    order = bounded_table(S.product_priority(inputs.product_metrics, inputs.menu_items, order_by), "product_priority")
    return ctx, K.price_search(ctx, inputs.price_groups, start, policy_ids=policy_ids, metric=metric, state_dir=state_dir,
                               stop_after=stop_after, order=order)


def price_optimization_run(spark: SparkSession, root: str, out_dir: str, policy_ids: list[int] | None = None,
                           metric: str = "revenue",
                           settings: MarketSettings = MarketSettings(), stop_after: int | None = None,
                           order_by: str = "revenue", state_dir: str | None = None) -> DataFrame:
    """Search the requested policies and store the results, one partition per policy. The
    search's state goes to state_dir, or to `state` in the output folder."""
    ctx, result = search_from_tables(Inputs(spark, root), state_dir or os.path.join(out_dir, "state"), policy_ids, metric,
                                     settings, stop_after, order_by)
    results_path = os.path.join(out_dir, "results")
    write_results(results_of(ctx, result.incumbent), results_path)
    return read_results(spark, results_path)


def policy_chain_run(spark: SparkSession, root: str, out_dir: str, metric: str = "revenue",
                     settings: MarketSettings = MarketSettings()) -> DataFrame:
    """Search all policies in the order of their dependencies. Results are stored one partition per policy, which
    replaces an earlier one, and the trace of all scored lists with their failed checks beside them."""
    inputs = Inputs(spark, root)
    ctx = S.make_context(shared_model(inputs, settings), inputs.pricing_policies, inputs.ladder_rules, waive_broken=True)
    results = K.policy_chain_search(ctx, metric, os.path.join(out_dir, "search"))
    path = os.path.join(out_dir, "results")
    write_partitioned(results, path, "policy_id")
    return spark.read.schema(results.schema).parquet(path).select(*results.columns)


def price_change_rollout(spark: SparkSession, root: str, out_dir: str,
                         settings: MarketSettings = MarketSettings()) -> DataFrame:
    """Approve proposed price changes: each policy's feasible proposal with the highest revenue
    becomes its full price list, stored one partition per policy.

    Ladder rules that base prices already break are waived. Beside the lists, the output folder
    holds the prepared model, the waived rules, the failed checks of each rejected proposal
    and the proposed products that the menu lacks.
    """
    inputs = Inputs(spark, root)
    part = lambda name: os.path.join(out_dir, name)
    store_model(shared_model(inputs, settings), part("model"))
    model = stored_model(spark, part("model"), settings)
    proposals, menu = inputs.price_proposals, model.menu
    R.ladder_base_audit(inputs.ladder_rules, menu, M.base_price_list(model)).write.mode("overwrite").parquet(part("waived_rules"))
    proposals.join(F.broadcast(model.variants), "product_id", "left_anti").distinct() \
        .write.mode("overwrite").parquet(part("unknown_products"))

    ctx = S.make_context(model, inputs.pricing_policies, inputs.ladder_rules, waive_broken=True)
    lists = cut_lineage(proposed_lists(proposals, model))
    ev = M.evaluate_variations(model, lists)
    scores = cut_lineage(S.candidate_scores(ctx, lists, evaluated_by=lambda *_: ev))
    scores.filter(~F.col("feasible")).select(F.col("scenario_id").alias("proposal_id"), "policy_id", F.inline("slacks")) \
        .filter(round9(F.col("slack")) < 0).write.mode("overwrite").parquet(part("failed_checks"))

    best = scores.filter("feasible").groupBy("policy_id").agg(
        F.min_by("scenario_id", F.struct(F.round("objective", 2), "scenario_id")).alias("scenario_id"))
    money = ev.rollup.select("scenario_id", "product_id", "units", "revenue")
    base = M.base_price_list(model).select("product_id", F.col("price").alias("old_price"))
    chosen = (
        best.join(lists, "scenario_id").join(F.broadcast(base), "product_id").join(money, ["scenario_id", "product_id"], "left")
        .select("policy_id", "product_id", F.col("scenario_id").alias("proposal_id"), "old_price", F.col("price").alias("new_price"),
                F.coalesce("units", F.lit(0.0)).alias("units"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    )
    # a policy without a feasible proposal has one row without a product, which replaces its earlier list
    published = inputs.pricing_policies.select("policy_id").join(chosen, "policy_id", "left")
    write_partitioned(published, part("price_lists"), "policy_id")
    model.release()
    return spark.read.schema(chosen.schema).parquet(part("price_lists")).filter("product_id is not null").select(*chosen.columns)


def write_and_read_results(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Store saved results one partition per policy, rewrite the first policy alone
    (which must leave the others untouched), and read everything back."""
    inputs = Inputs(spark, root)
    runs = inputs.prior_runs
    write_results(runs, out_dir)
    first = runs.agg(F.min("policy_id")).first()[0]
    if first is not None:
        write_results(runs.filter(F.col("policy_id") == first), out_dir)
    return read_results(spark, out_dir)

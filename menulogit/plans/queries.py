"""Named jobs over a folder of input tables: each takes (spark, root) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the tables it
needs from `root` with declared schemas, prepares what it needs and returns a lazy
DataFrame; nothing is collected except small dimension lists and scalars.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulogit.operators import choice as C
from menulogit.operators import demand as D
from menulogit.operators import features as FT
from menulogit.operators import metrics as M
from menulogit.operators import prepare as P
from menulogit.operators import repair as RE
from menulogit.operators import rules as R
from menulogit.operators import search as S
from menulogit.operators import survey as SV
from menulogit.operators import validation as V
from menulogit.plans import jobs as J
from menulogit.session import ensure_checkpoint_dir
from menulogit.operators.model import ChoiceModel, shared_model, stored_state
from menulogit.settings import MarketSettings
from menulogit.sources.tables import Inputs


def _setup(spark: SparkSession, root: str, settings: MarketSettings = MarketSettings()) -> tuple[Inputs, ChoiceModel]:
    inputs = Inputs(spark, root)
    return inputs, shared_model(inputs, settings)


# ---------------------------------------------------------------- preparation

def clean_items(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_items(Inputs(spark, root).menu_items)


def quantity_variants(spark: SparkSession, root: str) -> DataFrame:
    return P.quantity_variants(Inputs(spark, root).menu_items)


def market_calibration(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return P.market_calibration(inputs.menu_items, P.total_basket(inputs.respondents))


def price_grid(spark: SparkSession, root: str) -> DataFrame:
    return P.price_grid(Inputs(spark, root).menu_items).select(
        "item_id", "level", "price", "prev_price", "next_price", "gap_prev", "gap_next", "n_levels")


def price_scale_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.price_scale_stats(P.price_grid(Inputs(spark, root).menu_items))


def bundle_components(spark: SparkSession, root: str) -> DataFrame:
    return P.bundle_components(P.clean_items(Inputs(spark, root).menu_items)).select(
        "item_id", "listing", "component_id")


def segment_filter(spark: SparkSession, root: str, segment: str = "Instore") -> DataFrame:
    inputs = Inputs(spark, root)
    return P.segment_filter(inputs.respondents, inputs.coefficients, segment)


def prepared_respondents(spark: SparkSession, root: str) -> DataFrame:
    return P.prepared_respondents(Inputs(spark, root).respondents)


def clean_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_coefficients(Inputs(spark, root).coefficients)


def none_option_terms(spark: SparkSession, root: str) -> DataFrame:
    return P.none_option_terms(Inputs(spark, root).coefficients)


def clean_traffic_overrides(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_traffic_overrides(Inputs(spark, root).traffic_overrides)


def traffic_reference_prices(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    menu = inputs.menu_items
    items, grid = P.clean_items(menu), P.price_grid(menu)
    per_key, per_cross = P.traffic_reference_table(items, grid, inputs.traffic_overrides)
    conflicts = (
        P.clean_traffic_overrides(inputs.traffic_overrides).filter("conflict")
        .select("model_category", "item_id", "cross_effect_item_id").distinct()
        .withColumn("_conflict", F.lit(True))
    )
    keys = (
        P.clean_coefficients(inputs.coefficients).filter(F.col("term_kind") == "log-linear")
        .select("model_category", "item_id", "cross_effect_item_id").distinct()
    )
    k3 = ["model_category", "item_id", "cross_effect_item_id"]
    out = (
        keys.join(F.broadcast(per_key.withColumn("_ov", F.lit(True))), k3, "left")
        .join(F.broadcast(conflicts), k3, "left")
        .join(F.broadcast(per_cross), "cross_effect_item_id", "left")
    )
    return out.select(
        *k3,
        F.when(F.col("_ov").isNotNull(), F.col("override_price")).otherwise(F.col("base_price")).alias("ref_price"),
        F.when(F.col("_ov").isNotNull(), F.lit("override"))
        .when(F.col("_conflict").isNotNull(), F.lit("conflict")).otherwise(F.lit("base")).alias("source"),
    )


def cross_effect_pairs(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    menu = inputs.menu_items
    named = menu.join(
        menu.filter(F.col("item_id_old").isNotNull()).groupBy("item_id_old")
        .agg(F.max("item_name").alias("_product_name")), "item_id_old", "left"
    ).select("item_id", F.coalesce("_product_name", "item_name").alias("item_name"))
    return P.cross_effect_pairs(inputs.coefficients, named)


# ---------------------------------------------------------------- scenario features

def scenario_item_prices(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return FT.scenario_item_prices(inputs.price_scenarios, inputs.menu_items)


def partworth_weights(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    ip = FT.scenario_item_prices(inputs.price_scenarios, inputs.menu_items)
    return FT.partworth_weights(ip, P.price_grid(inputs.menu_items))


def log_price_interpolation(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    ip = FT.scenario_item_prices(inputs.price_scenarios, inputs.menu_items)
    return FT.log_price_interpolation(ip, P.price_grid(inputs.menu_items))


def item_availability(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return FT.item_availability(inputs.scenario_availability, inputs.menu_items)


def scaled_cross_effects(spark: SparkSession, root: str, scale: str = "linear") -> DataFrame:
    inputs = Inputs(spark, root)
    grid = P.price_grid(inputs.menu_items)
    return FT.scaled_cross_effects(inputs.price_scenarios, inputs.menu_items, grid, P.price_scale_stats(grid),
                                   inputs.scenario_availability, scale)


def term_multipliers(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    grid = P.price_grid(inputs.menu_items)
    return FT.term_multipliers(inputs.price_scenarios, inputs.menu_items, grid, P.price_scale_stats(grid),
                               P.clean_coefficients(inputs.coefficients), inputs.scenario_availability)


def missing_scenario_products(spark: SparkSession, root: str) -> DataFrame:
    from menulogit.operators.validation import missing_scenario_products as msp
    inputs = Inputs(spark, root)
    return msp(inputs.price_scenarios, inputs.menu_items)


# ---------------------------------------------------------------- scoring

def item_utilities(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return C.item_utilities(model, inputs.price_scenarios, inputs.scenario_availability)


def calibrated_utilities(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return C.item_utilities(model, inputs.price_scenarios, inputs.scenario_availability, calibrated=True)


def choice_probabilities(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return C.choice_probabilities(model, inputs.price_scenarios, inputs.scenario_availability)


def no_buy_probabilities(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return C.no_buy_probabilities(model, inputs.price_scenarios, inputs.scenario_availability)


def bundle_redistribution(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return C.bundle_redistribution(model, inputs.price_scenarios, inputs.scenario_availability)


def existing_item_weighting(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return C.existing_item_weighting(model, inputs.price_scenarios, inputs.scenario_availability)


def traffic_threshold(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return D.traffic_threshold(model, inputs.price_scenarios, inputs.scenario_availability)


def item_units(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return D.item_units(model, inputs.price_scenarios, inputs.scenario_availability)


def product_rollup(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return D.product_rollup(model, inputs.price_scenarios, inputs.scenario_availability)


def demand_by_grain(spark: SparkSession, root: str, grain: tuple[str, ...] = ("cluster", "model_category")) -> DataFrame:
    inputs, model = _setup(spark, root)
    return D.demand_by_grain(model, inputs.price_scenarios, inputs.scenario_availability, tuple(grain))


def baseline_shares(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return D.baseline_shares(model, M.base_price_list(model))


def traffic_elasticity(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return D.traffic_elasticity(model, inputs.price_scenarios, M.base_price_list(model))


# ---------------------------------------------------------------- metrics

def _evaluation(spark: SparkSession, root: str):
    inputs, model = _setup(spark, root)
    return inputs, model, M.evaluate(model, inputs.price_scenarios, inputs.scenario_availability)


def revenue(spark: SparkSession, root: str) -> DataFrame:
    _, model, ev = _evaluation(spark, root)
    return M.revenue(model, ev)


def gross_margin(spark: SparkSession, root: str) -> DataFrame:
    _, _, ev = _evaluation(spark, root)
    return M.gross_margin(ev)


def scenario_summary(spark: SparkSession, root: str) -> DataFrame:
    _, model, ev = _evaluation(spark, root)
    return M.scenario_summary(model, ev)


def scenario_totals(spark: SparkSession, root: str) -> DataFrame:
    _, model, ev = _evaluation(spark, root)
    return M.scenario_totals(M.scenario_summary(model, ev))


def elasticity_scenario_summary(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return D.elasticity_scenario_summary(model, inputs.price_scenarios, M.base_price_list(model), inputs.scenario_availability)


def baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    _, model = _setup(spark, root)
    return M.baseline_metrics(model)


def weighted_average_price(spark: SparkSession, root: str) -> DataFrame:
    _, model, ev = _evaluation(spark, root)
    return M.weighted_average_price(model, ev)


def scenario_deltas(spark: SparkSession, root: str) -> DataFrame:
    _, model, ev = _evaluation(spark, root)
    return M.scenario_deltas(model, ev)


# ---------------------------------------------------------------- rules and guardrails

def price_bounds(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.price_bounds(inputs.pricing_policies, inputs.menu_items)


def bounds_check(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.bounds_check(inputs.price_scenarios, R.price_bounds(inputs.pricing_policies, inputs.menu_items))


def ladder_terms(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.ladder_terms(inputs.ladder_rules, inputs.menu_items)


def ladder_check(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.ladder_check(inputs.price_scenarios, R.ladder_terms(inputs.ladder_rules, inputs.menu_items))


def ladder_base_audit(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    menu = inputs.menu_items
    return R.ladder_base_audit(inputs.ladder_rules, menu, M.base_price_list_from_menu(menu))


def upcharge_alignment(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.upcharge_alignment(inputs.price_scenarios, inputs.price_groups)


def line_pricing(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return R.line_pricing(inputs.price_scenarios, inputs.price_groups)


def price_rounding(spark: SparkSession, root: str) -> DataFrame:
    return R.price_rounding(Inputs(spark, root).price_scenarios)


def attainable_price_ranges(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return RE.attainable_ranges(inputs.pricing_policies, inputs.menu_items, inputs.ladder_rules)


def price_list_repair(spark: SparkSession, root: str) -> DataFrame:
    """Nearest allowed list of every price list and policy; what had to be waived is stored as a report."""
    inputs = Inputs(spark, root)
    book = RE.rulebook(inputs.pricing_policies, inputs.menu_items, inputs.ladder_rules, inputs.price_groups)
    RE.repair_report(spark, book).write.parquet(scratch_dir(spark, "waived-rules"))
    return RE.price_list_repair(inputs.price_scenarios, book)


def _context(spark: SparkSession, root: str) -> tuple[Inputs, S.Context]:
    inputs, model = _setup(spark, root)
    return inputs, S.make_context(model, inputs.pricing_policies, inputs.ladder_rules)


def guardrail_wap(spark: SparkSession, root: str) -> DataFrame:
    inputs, ctx = _context(spark, root)
    ev = M.evaluate(ctx.model, inputs.price_scenarios, inputs.scenario_availability)
    return R.guardrail_wap(M.weighted_average_price(ctx.model, ev, ctx.base), inputs.pricing_policies)


def guardrail_traffic(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    ev = M.evaluate(model, inputs.price_scenarios, inputs.scenario_availability)
    return R.guardrail_traffic(ev.traffic, inputs.pricing_policies)


def guardrail_total_units(spark: SparkSession, root: str) -> DataFrame:
    inputs, ctx = _context(spark, root)
    ev = M.evaluate(ctx.model, inputs.price_scenarios, inputs.scenario_availability)
    return R.guardrail_total_units(ev.rollup, ctx.base.rollup, inputs.pricing_policies)


def guardrail_product_units(spark: SparkSession, root: str) -> DataFrame:
    inputs, ctx = _context(spark, root)
    ev = M.evaluate(ctx.model, inputs.price_scenarios, inputs.scenario_availability)
    return R.guardrail_product_units(ev.rollup, ctx.base.rollup, inputs.pricing_policies)


SCORE_COLUMNS = ["scenario_id", "policy_id", "objective", "feasible", "violation", "score"]


def _scores(spark: SparkSession, root: str, metric: str = "revenue") -> DataFrame:
    inputs, ctx = _context(spark, root)
    return S.candidate_scores(ctx, inputs.price_scenarios, inputs.scenario_availability, metric)


def candidate_scores(spark: SparkSession, root: str, metric: str = "revenue") -> DataFrame:
    return _scores(spark, root, metric).select(*SCORE_COLUMNS)


def policy_feasibility_matrix(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root).select("scenario_id", "policy_id", "feasible", "violation", "failed_checks")


def top_scenarios_per_policy(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Ladder rules that base prices already break are waived."""
    inputs, ctx = _waived_context(spark, root)
    return S.top_scenarios_per_policy(S.candidate_scores(ctx, inputs.price_scenarios, inputs.scenario_availability), k)


# ---------------------------------------------------------------- search

def product_priority(spark: SparkSession, root: str, order: str = "default") -> DataFrame:
    inputs = Inputs(spark, root)
    return S.product_priority(inputs.product_metrics, inputs.menu_items, order)


def product_priority_custom(spark: SparkSession, root: str) -> DataFrame:
    """Custom product order. Names that are not on the menu are stored as a report."""
    inputs = Inputs(spark, root)
    S.unknown_spectrum_names(inputs.price_spectrum, inputs.menu_items).write.parquet(scratch_dir(spark, "unknown-products"))
    return S.product_priority_custom(inputs.price_spectrum, inputs.menu_items)


def warm_start(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return S.warm_start(inputs.pricing_policies, inputs.prior_runs, inputs.menu_items)


def candidate_moves(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of every policy with a defined schedule, at the first step of its
    schedule, around its warm start."""
    inputs = Inputs(spark, root)
    policies = inputs.pricing_policies
    start = S.warm_start(policies, inputs.prior_runs, inputs.menu_items).select(
        "policy_id", "product_id", F.col("start_price").alias("price"))
    steps = S.first_steps(policies)
    bounds = R.price_bounds(policies, inputs.menu_items)
    return S.candidate_moves(start.join(steps.select("policy_id"), "policy_id", "left_semi"), steps, bounds,
                             inputs.price_groups)


SEARCH_TABLES = ("pricing_policies", "ladder_rules", "price_groups", "prior_runs", "product_metrics")
_SEARCH_STATES: dict = {}


def search_state(spark: SparkSession, root: str) -> str:
    """Where the session keeps its search over these tables. Jobs that need the search go on
    from its last round, or read its result; changed tables start a new one."""
    inputs = Inputs(spark, root)
    key = spark.sparkContext.applicationId, root, stored_state(inputs), stored_state(inputs, SEARCH_TABLES)
    if key not in _SEARCH_STATES:
        _SEARCH_STATES[key] = scratch_dir(spark, "price-search")
    return _SEARCH_STATES[key]


def _waived_context(spark: SparkSession, root: str) -> tuple[Inputs, S.Context]:
    """Ladder rules that base prices already break are waived."""
    inputs, model = _setup(spark, root)
    return inputs, S.make_context(model, inputs.pricing_policies, inputs.ladder_rules, waive_broken=True)


def policy_chain_search(spark: SparkSession, root: str, metric: str = "revenue") -> DataFrame:
    """Search every policy from the best result of those it depends on; results and trace are stored."""
    return J.policy_chain_run(spark, root, scratch_dir(spark, "policy-chain"), metric)


# ---------------------------------------------------------------- proposals and offers


# ---------------------------------------------------------------- reports


def scenario_standard_errors(spark: SparkSession, root: str) -> DataFrame:
    inputs, model = _setup(spark, root)
    return SV.scenario_standard_errors(model, inputs.price_scenarios, inputs.scenario_availability)


def price_sensitivity_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return SV.price_sensitivity_segments(Inputs(spark, root).coefficients, k)


# ---------------------------------------------------------------- whole jobs

def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's output under the session's checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_inputs(Inputs(spark, root))


def prepare_choice_model(spark: SparkSession, root: str) -> DataFrame:
    return J.prepare_choice_model(spark, root, scratch_dir(spark, "prepared-model"))


def what_if_scenario_run(spark: SparkSession, root: str) -> DataFrame:
    return J.what_if_scenario_run(spark, root, scratch_dir(spark, "what-if"))


def write_results(spark: SparkSession, root: str) -> DataFrame:
    return J.write_and_read_results(spark, root, scratch_dir(spark, "results"))


def price_optimization_run(spark: SparkSession, root: str) -> DataFrame:
    return J.price_optimization_run(spark, root, scratch_dir(spark, "price-optimization"), state_dir=search_state(spark, root))


def price_change_rollout(spark: SparkSession, root: str) -> DataFrame:
    return J.price_change_rollout(spark, root, scratch_dir(spark, "price-rollout"))

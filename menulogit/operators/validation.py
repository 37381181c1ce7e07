"""Input validation: rows and values that later jobs would otherwise skip silently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.functions.columns import bounded_values, explode_values
from menulogit.operators import prepare as P
from menulogit.operators import rules as R
from menulogit.operators.features import item_availability, product_prices, scenario_ids
from menulogit.operators.search import unknown_spectrum_names
from menulogit.settings import NONE_ITEM_ID, STEP_SCHEDULES


def missing_scenario_products(prices: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Products a price list leaves out ('absent') or prices only as NULL
    ('null_price'), and listed products that are not on the menu ('unknown_product')."""
    products = menu_items.filter(F.col("item_id_old").isNotNull()).select(
        F.col("item_id_old").alias("product_id")).distinct()
    ids = bounded_values(products, "product_id")
    pp = product_prices(prices)
    grid = explode_values(scenario_ids(prices), "product_id", ids)
    listed = pp.select("scenario_id", "product_id", F.lit(True).alias("_listed"))
    known = grid.join(pp, ["scenario_id", "product_id"], "left").join(
        listed, ["scenario_id", "product_id"], "left").filter(F.col("price").isNull()).select(
        "scenario_id", "product_id",
        F.when(F.col("_listed").isNull(), F.lit("absent")).otherwise(F.lit("null_price")).alias("reason"))
    unknown = pp.join(F.broadcast(products), "product_id", "left_anti").select(
        "scenario_id", "product_id", F.lit("unknown_product").alias("reason"))
    return known.unionByName(unknown)


def _count(df: DataFrame, check: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.col("count").cast("long"))


def validate_inputs(inputs) -> DataFrame:
    """One row per (check, table_name) with a positive count of offending rows."""
    menu = inputs.menu_items
    coef = inputs.coefficients
    labelled = P.labelled_coefficients(coef)
    items = P.clean_items(menu)
    comp = items.filter("is_bundle").select("item_id", F.explode("components").alias("c"))
    missing_comp = comp.join(F.broadcast(menu.select(F.col("item_id").alias("c"))), "c", "left_anti") \
        .select("item_id").distinct()
    overrides = P.clean_traffic_overrides(inputs.traffic_overrides).filter("conflict")
    pol = inputs.pricing_policies
    terms = R.ladder_terms(inputs.ladder_rules, menu)
    known_pol = pol.select(F.col("policy_id").alias("dep"))
    bad_dep = pol.select("policy_id", F.explode("dependency").alias("dep")) \
        .join(F.broadcast(known_pol), "dep", "left_anti").select("policy_id").distinct()
    missing = missing_scenario_products(inputs.price_scenarios, menu).filter(F.col("reason") != "unknown_product")
    avail = item_availability(inputs.scenario_availability, menu).filter(
        F.col("no_unused_level") & F.col("forced_level").isNull())
    from menulogit.operators.metrics import base_price_list_from_menu
    audit = R.ladder_base_audit(inputs.ladder_rules, menu, base_price_list_from_menu(menu))
    checks = [
        _count(coef.filter(F.col("resp_id").isNull()), "null_resp", "coefficients"),
        _count(labelled.filter(F.col("term_kind").isNull()), "unknown_label", "coefficients"),
        _count(missing_comp, "bundle_missing_component", "menu_items"),
        _count(overrides, "conflicting_override", "traffic_overrides"),
        _count(terms.filter(~F.col("valid")), "invalid_rule", "ladder_rules"),
        _count(pol.filter(~F.col("rho").isin(list(STEP_SCHEDULES))), "unknown_schedule", "pricing_policies"),
        _count(bad_dep, "unknown_dependency", "pricing_policies"),
        _count(pol.filter(F.col("limit_type").isNotNull() & ~F.col("limit_type").isin("per", "abs")),
               "unknown_limit_type", "pricing_policies"),
        _count(missing, "missing_price", "price_scenarios"),
        _count(avail, "no_unused_level", "scenario_availability"),
        _count(audit, "base_breaks_rule", "ladder_rules"),
        _count(inputs.price_spectrum.join(unknown_spectrum_names(inputs.price_spectrum, menu), "product_name",
                                          "left_semi"), "unknown_spectrum_name", "price_spectrum"),
    ]
    return reduce(DataFrame.unionByName, checks).filter(F.col("count") > 0)


def coefficient_reasons(coefficients: DataFrame) -> DataFrame:
    """Every coefficient row with the reason it is kept or dropped, checked in the
    order null_resp, zero_value, duplicate, unknown_label. Repeats are grouped: one
    row per distinct row with `copies` (how many input rows it stands for)."""
    lab = P.labelled_coefficients(coefficients)
    cols = ["resp_id", "item_id", "model_category", "label", "level", "estimate_value", "cross_effect_item_id",
            "pw_item_id", "wt", "model_calib_factor", "term_kind"]
    # the label tells kind and level, so these need not travel
    grouped = lab.groupBy(*[c for c in cols if c not in ("level", "term_kind")]).agg(F.count(F.lit(1)).alias("copies")) \
        .withColumns({"term_kind": P.label_kind("label"), "level": P.label_level("label")})
    is_item = F.col("item_id") != NONE_ITEM_ID
    first = (
        F.when(F.col("resp_id").isNull(), F.lit("null_resp"))
        .when(is_item & (F.col("estimate_value") == 0), F.lit("zero_value"))
        .when(F.col("term_kind").isNull(), F.lit("unknown_label"))
        .otherwise(F.lit("kept"))
    )
    # None-option rows keep their repeats; item rows keep one copy of each.
    dup = F.when(is_item & (first.isin("kept", "unknown_label")), F.col("copies") - 1).otherwise(F.lit(0))
    kept_rows = F.when(dup > 0, F.lit(1)).otherwise(F.col("copies"))
    return grouped.select(*cols, first.alias("reason"), kept_rows.alias("rows"), dup.alias("duplicates"))


def prepare_counts(inputs, quarantine: DataFrame) -> DataFrame:
    """Rows kept and dropped per reason for each input table (rows > 0 only). Of the coefficients, all
    rows are kept that the quarantine does not count."""
    dropped = quarantine.groupBy("reason").agg(F.sum("copies").alias("rows"))
    coef = dropped.unionByName(
        inputs.coefficients.agg(F.count(F.lit(1)).alias("n")).join(dropped.agg(F.sum("rows").alias("dropped")))
        .select(F.lit("kept").alias("reason"), (F.col("n") - F.coalesce("dropped", F.lit(0))).alias("rows")))
    coef = coef.select(F.lit("coefficients").alias("table_name"), "reason", F.col("rows").cast("long"))
    resp = inputs.respondents
    resp_counts = resp.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("resp_id").alias("d"))
    resp_rows = resp_counts.select(F.explode(F.array(
        F.struct(F.lit("kept").alias("reason"), F.col("d").alias("rows")),
        F.struct(F.lit("duplicate").alias("reason"), (F.col("n") - F.col("d")).alias("rows")))).alias("x")) \
        .select(F.lit("respondents").alias("table_name"), "x.reason", F.col("x.rows").cast("long").alias("rows"))
    menu = inputs.menu_items.groupBy(F.when(F.col("item_id") == 0, "none_row").otherwise("kept").alias("reason")) \
        .agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit("menu_items").alias("table_name"), "*")
    ov = inputs.traffic_overrides
    av = ov.filter(F.col("estimate_type") == "partworth-2 AV")
    kept = P.clean_traffic_overrides(ov)
    non_av = ov.filter(F.col("estimate_type") != "partworth-2 AV")
    n_non_av = non_av.count()
    n_kept = kept.count()
    n_av = av.count()
    spark = inputs.spark
    ov_rows = spark.createDataFrame(
        [("traffic_overrides", "kept", n_kept), ("traffic_overrides", "av_row", n_av),
         ("traffic_overrides", "duplicate", n_non_av - n_kept)],
        "table_name string, reason string, rows long")
    return reduce(DataFrame.unionByName, [coef, resp_rows, menu, ov_rows]).filter(F.col("rows") > 0)

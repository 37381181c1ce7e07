"""Preparation, reports and jobs on small tables whose results are worked out by hand."""

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from menulogit.operators import features as FT
from menulogit.operators import prepare as P
from menulogit.operators.model import shared_model
from menulogit.plans import jobs as J
from menulogit.sources.tables import SCHEMAS, Inputs, read_table
from oracle import data_dir, table


@pytest.fixture(scope="module")
def menu(spark):
    prices = lambda *p: {f"p_{k}": float(v) for k, v in enumerate([*p, *[999] * (7 - len(p))], 1)}
    return table(spark, "menu_items", [
        {"item_id": 0, "item_name": "None", **prices()},
        {"item_id": 1, "item_id_old": 1, "item_name": "Burger", "price_base": 10.0, "item_calib_factor": 2.0, **prices(8, 12)},
        {"item_id": 2, "item_id_old": 2, "item_name": "Fries", "price_base": 5.0, "weight_item": 3.0, **prices(4, 6, 8)},
        {"item_id": 49, "item_id_old": 1, "item_name": "Burger", "price_base": 10.0, **prices(8, 12)},
        {"item_id": 101, "item_name": "Meal", "is_combo": 1, "combo_map": "[1, 2, 2, 77]", **prices()}])


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_menu_tables(menu):
    items = P.clean_items(menu)
    assert rows(items, "item_id", "is_bundle", "weight_item") == [(1, False, 1.0), (101, True, 1.0), (2, False, 3.0), (49, False, 1.0)]
    assert rows(P.quantity_variants(menu), "item_id", "product_id", "mul") == [(1, 1, 1), (2, 2, 1), (49, 1, 2)]
    assert rows(P.bundle_components(items).filter("item_id = 101"), "listing", "component_id") == [(1, 1), (2, 2), (3, 2)]
    assert rows(P.market_calibration(menu, 4.0, 8.0), "item_id", "calib") == [(1, 4.0), (101, 1.0), (2, 1.0), (49, 1.0)]


def test_tested_prices(menu):
    grid = P.price_grid(menu)
    assert rows(grid.filter("item_id = 2"), "level", "price", "prev_price", "next_price", "n_levels") == [
        (1, 4.0, None, 6.0, 3), (2, 6.0, 4.0, 8.0, 3), (3, 8.0, 6.0, None, 3)]
    stats = P.price_scale_stats(grid).filter("item_id = 2").first()
    assert (stats.linear_centre, stats.linear_spread, stats.norm_centre, stats.norm_spread) == (6.0, 4.0, 6.0, 2.0)
    assert stats.log_spread == pytest.approx(math.log(2))


def test_interpolation_between_tested_prices(spark, menu):
    prices = spark.createDataFrame([("a", 2, 5.0), ("b", 2, 9.0), ("c", 2, 8.0)], "scenario_id string, item_id long, price double")
    logs = {r.scenario_id: r.log_price for r in FT.log_price_interpolation(prices, P.price_grid(menu)).collect()}
    assert logs == {"a": pytest.approx((math.log(4) + math.log(6)) / 2), "b": None, "c": pytest.approx(math.log(8))}
    weights = rows(FT.partworth_weights(prices, P.price_grid(menu)), "scenario_id", "level", "weight")
    assert weights == [("a", 2, 0.5), ("a", 3, 0.0), ("b", 2, 0.0), ("b", 3, 0.0), ("c", 2, 0.0), ("c", 3, 1.0)]


@pytest.fixture(scope="module")
def coefficients(spark):
    row = lambda resp, item, kind, value, cross=None: {
        "resp_id": resp, "item_id": item, "model_category": 1, "estimate_type": kind, "estimate_value": value,
        "cross_effect_item_id": cross, "model_calib_factor": 1.0}
    return table(spark, "coefficients", [
        row(1, 1, "ASC", 2.0), row(1, 1, "ASC", 2.0), row(1, 2, "asc", 0.0), row(None, 1, "asc", 1.0), row(1, 2, "slope", 1.0),
        row(1, 2, "partworth-3 IV", 0.5), row(2, 2, "partworth-2 AV", 0.4), row(1, 2, "log-linear", -0.3, 1),
        row(1, 0, "asc", 0.7), row(1, 0, "asc", 0.7)])


def test_model_terms(coefficients, menu):
    clean = P.clean_coefficients(coefficients)
    assert rows(clean, "resp_id", "item_id", "term_kind", "level", "estimate_value") == sorted([
        (1, 1, "asc", None, 2.0), (1, 2, "partworth", 3, 0.5), (2, 2, "av", None, 0.4), (1, 2, "log-linear", None, -0.3),
        (1, -99, "asc", None, 0.7), (1, -99, "asc", None, 0.7)], key=str)
    none = P.none_option_terms(coefficients)
    assert rows(none, "resp_id", "estimate_value") == [(1, 0.0), (1, 0.7), (1, 0.7), (2, 0.0)]
    assert rows(P.cross_effect_pairs(coefficients, menu), "item_name", "cross_item_name") == [("Fries", "Burger")]


def test_lists_are_read_from_csv(spark, tmp_path):
    (tmp_path / "pricing_policies.csv").write_text(
        "policy_id,min_price,max_price,max_units_drop_item,max_units_drop,max_gc_drop,max_wap_hike,dependency,rho,items_to_hold,limit_type\n"
        '3,0.1,0.2,,,,,"[1, 2]",4,[],per\n')
    row = read_table(spark, str(tmp_path), "pricing_policies", "csv").first()
    assert (row.policy_id, row.dependency, row.items_to_hold, row.max_gc_drop) == (3, [1, 2], [], None)


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in SCHEMAS:
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), root)
    return root


def test_rerun_replaces_reports_and_keeps_text_ids(spark, folder, tmp_path):
    products = Inputs(spark, data_dir("sf0.001")).menu_items.filter("item_id_old is not null").select(
        F.lit("007").alias("scenario_id"), F.col("item_id_old").alias("product_id"), F.lit(9.0).alias("price")).distinct()
    out = str(tmp_path / "out")
    missing = []
    for k, prices in enumerate((products.filter("product_id <> 5"), products)):
        root = tmp_path / f"run{k}"
        shutil.copytree(folder, root, ignore=shutil.ignore_patterns("price_scenarios*"))
        prices.write.parquet(str(root / "price_scenarios.parquet"))
        stored = J.what_if_scenario_run(spark, str(root), out)
        assert {r.scenario_id for r in stored.select("scenario_id").collect()} == {"007"}
        missing.append([r.product_id for r in spark.read.parquet(f"{out}/missing_products").collect()])
    assert missing == [[5], [None]]


def test_changed_tables_give_a_new_model(spark, folder):
    total = lambda: shared_model(Inputs(spark, str(folder))).terms.agg(F.sum("beta")).first()[0]
    before = total()
    assert total() == before
    changed = Inputs(spark, data_dir("sf0.001")).coefficients.withColumn("estimate_value", 2 * F.col("estimate_value"))
    (folder / "coefficients.parquet").rename(folder / "old.parquet")
    changed.write.parquet(str(folder / "coefficients.parquet"))
    assert total() == pytest.approx(2 * before)

"""Price rules on small hand-built tables: parsing, rounding, bounds and groups."""

import pytest
from pyspark.sql import functions as F

from menulogit.operators import rules as R
from menulogit.sources.tables import SCHEMAS


def _menu(spark, rows):
    """Menu rows (item_id, product_id, base, p_1..p_3); other columns NULL."""
    full = []
    for item_id, product_id, base, p1, p2, p3 in rows:
        r = {f.name: None for f in SCHEMAS["menu_items"].fields}
        r.update(item_id=item_id, item_id_old=product_id, item_name=f"n{product_id}", price_base=base,
                 p_1=p1, p_2=p2, p_3=p3, p_4=999.0, p_5=999.0, p_6=999.0, p_7=999.0)
        full.append(r)
    return spark.createDataFrame(full, SCHEMAS["menu_items"])


@pytest.fixture(scope="module")
def menu(spark):
    return _menu(spark, [
        (0, None, None, 999.0, 999.0, 999.0),
        (1, 1, 10.0, 8.0, 10.0, 12.0),
        (2, 2, 5.0, 4.0, 5.0, 6.0),
        (3, 3, 7.0, 6.0, 7.0, 9.0),
        (4, 1, 10.0, 8.0, 10.0, 12.0),
    ])


def test_ladder_terms_parse_and_invalid(spark, menu):
    rules = spark.createDataFrame(
        [(1, "0 < 1+2*2"), (2, "1/2 >= 0"), (3, "0 <"), (4, ""), (5, "0 < 7"), (6, " 2 <=  1 ")],
        SCHEMAS["ladder_rules"])
    t = R.ladder_terms(rules, menu).collect()
    valid = {(r.rule_id, r.term_no): (r.position, r.sign, r.weight, r.strict) for r in t if r.valid}
    assert valid == {
        (1, 1): (0, -1, 1.0, True), (1, 2): (1, 1, 1.0, True), (1, 3): (2, 1, 2.0, True),
        (2, 1): (1, 1, 0.5, False), (2, 2): (0, -1, 1.0, False),
        (6, 1): (2, -1, 1.0, False), (6, 2): (1, 1, 1.0, False),
    }
    invalid = sorted(r.rule_id for r in t if not r.valid)
    assert invalid == [3, 4, 5]


def test_ladder_check_slack(spark, menu):
    rules = spark.createDataFrame([(1, "0 < 1+2*2"), (2, "1 >= 0")], SCHEMAS["ladder_rules"])
    prices = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 2, 5.0), ("a", 3, 7.0), ("b", 1, 10.0), ("b", 2, None), ("b", 3, 7.0)],
        SCHEMAS["price_scenarios"])
    got = {(r.scenario_id, r.rule_id): r.slack for r in R.ladder_check(prices, R.ladder_terms(rules, menu)).collect()}
    assert got[("a", 1)] == pytest.approx(5.0 + 14.0 - 10.0 - 0.05)
    assert got[("a", 2)] == pytest.approx(5.0 - 10.0)
    assert got[("b", 1)] is None and got[("b", 2)] is None


def test_price_rounding_cases(spark):
    prices = spark.createDataFrame(
        [("s", 1, 10.237), ("s", 2, 10.26), ("s", 3, 0.125), ("s", 4, 1.005), ("s", 5, None)],
        SCHEMAS["price_scenarios"])
    got = {r.product_id: r.rounded for r in R.price_rounding(prices).collect()}
    assert got[1] == pytest.approx(10.24) and got[2] == pytest.approx(10.26)
    assert got[5] is None
    assert got[3] == pytest.approx(0.12) and got[4] == pytest.approx(1.01)
    ticked = {r.product_id: r.rounded for r in R.price_rounding(prices, tick=0.05).collect()}
    assert ticked[1] == pytest.approx(10.25)


def test_price_bounds_kinds(spark, menu):
    pol = spark.createDataFrame([
        (1, 0.1, 0.1, None, None, None, None, [], 1, [], "per"),
        (2, 1.0, 1.0, None, None, None, None, [], 1, [1], "ABS"),
        (3, None, None, None, None, None, None, [], 1, [], None),
        (4, 0.1, 0.1, None, None, None, None, [], 1, [], "pct"),
    ], SCHEMAS["pricing_policies"])
    b = {(r.policy_id, r.product_id): r for r in R.price_bounds(pol, menu).collect()}
    assert (b[(1, 1)].lower, b[(1, 1)].upper) == (pytest.approx(9.0), pytest.approx(11.0))
    assert (b[(2, 1)].lower, b[(2, 1)].upper) == (pytest.approx(9.0), pytest.approx(11.0))
    assert b[(2, 2)].held and (b[(2, 2)].lower, b[(2, 2)].upper) == (5.0, 5.0)
    assert (b[(3, 3)].lower, b[(3, 3)].upper) == (6.0, 9.0)
    assert b[(4, 1)].unknown_limit_type and not b[(1, 1)].unknown_limit_type


def test_line_groups_merge_overlaps(spark):
    groups = spark.createDataFrame([
        (1, "line", "0 = 2", None, None), (2, "line", "2=3", None, None), (3, "line", "5=6", None, None),
        (4, "upcharge", None, [0, 1], 10.0),
    ], SCHEMAS["price_groups"])
    prices = spark.createDataFrame(
        [("s", 1, 3.0), ("s", 3, 4.0), ("s", 4, 5.0), ("s", 6, 9.0), ("s", 7, 1.0), ("s", 2, 2.0)],
        SCHEMAS["price_scenarios"])
    got = {r.product_id: r.price for r in R.line_pricing(prices, groups).collect()}
    assert got == {1: 3.0, 3: 3.0, 4: 3.0, 6: 9.0, 7: 9.0, 2: 2.0}
    up = {r.product_id: r.price for r in R.upcharge_alignment(prices, groups).collect()}
    assert up[1] == 2.0 and up[2] == 2.0


def test_product_units_zero_base_never_fails(spark):
    rollup = spark.createDataFrame([("s", 1, 5.0), ("s", 2, 1.0)], "scenario_id string, product_id bigint, units double")
    base = spark.createDataFrame([(1, 0.0), (2, 2.0)], "product_id bigint, units double")
    pol = spark.createDataFrame([(1, None, None, 0.1, None, None, None, [], 1, [], None)], SCHEMAS["pricing_policies"])
    got = {r.product_id: r for r in R.guardrail_product_units(rollup, base, pol).collect()}
    assert got[1].slack is None
    assert got[2].slack == pytest.approx(0.5 - 1 + 0.1)
    assert got[2].violations == 1

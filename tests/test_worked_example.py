"""Two guests and two products, with every figure worked out in plain arithmetic."""

from math import exp

import pytest
from pyspark.sql import functions as F

from menulogit.operators import metrics as M
from menulogit.operators import prepare as P
from menulogit.operators import rules as R
from menulogit.operators import search as S
from menulogit.operators.model import prepare_model
from menulogit.settings import MarketSettings
from oracle import table

LEVELS = {f"p_{k}": 999.0 for k in range(3, 8)}


@pytest.fixture(scope="module")
def model(spark):
    """Guest 1 (basket 2) always comes, guest 2 (basket 1) never does. Guest 1 likes burgers less at 12 than at 8."""
    menu = table(spark, "menu_items", [
        {"item_id": 0, "item_name": "None"},
        {"item_id": 1, "item_id_old": 1, "item_name": "Burger", "category": "Mains", "price_base": 10.0, "item_calib_factor": 2.0, "fp_cost": 4.0, "units_base": 50.0,
         "p_1": 8.0, "p_2": 12.0, **LEVELS},
        {"item_id": 2, "item_id_old": 2, "item_name": "Fries", "category": "Sides", "price_base": 5.0, "fp_cost": 1.0, "units_base": 10.0, "p_1": 4.0, "p_2": 6.0, **LEVELS}])
    guests = table(spark, "respondents", [{"resp_id": 1, "basket_size": 2.0, "segment": "a"}, {"resp_id": 2, "basket_size": 1.0, "segment": "b"}])
    term = lambda guest, item, kind, value: {"resp_id": guest, "item_id": item, "model_category": 1, "estimate_type": kind, "estimate_value": value, "model_calib_factor": 1.0}
    terms = table(spark, "coefficients", [term(1, 1, "asc", 2.0), term(1, 1, "partworth-2", -1.0), term(1, 2, "asc", 1.0), term(2, 1, "asc", -3.0), term(2, 2, "asc", -4.0)])
    return prepare_model(menu, guests, terms, settings=MarketSettings(calib_gc=300.0, base_gc=0.5))


def units(burger_price):
    """Units of both products: only guest 1 visits; 2 of 3 baskets over the base rate give the traffic index."""
    sold = lambda burger, sides, guest: [x / (1 + burger + sides) * guest for x in (burger, sides)]
    one = sold(exp(2 - (burger_price - 8) / 4), exp(1), 2)
    two = sold(exp(-3), exp(-4), 1)
    traffic = 2 / 3 / 0.5
    return [200 * traffic * (one[0] + two[0]), 1 * traffic * (one[1] + two[1])]


@pytest.fixture(scope="module")
def scored(spark, model):
    prices = spark.createDataFrame([("up", 1, 12.0), ("up", 2, 5.0)], "scenario_id string, product_id long, price double")
    return M.evaluate(model, prices)


def test_money_and_average_price(model, scored):
    burgers, fries = units(12)
    rows = {r.product_id: r for r in scored.rollup.collect()}
    assert (rows[1].units, rows[2].units) == (pytest.approx(burgers), pytest.approx(fries))
    assert (rows[1].revenue, rows[1].margin, rows[2].margin) == (pytest.approx(12 * burgers), pytest.approx(8 * burgers), pytest.approx(4 * fries))
    traffic = scored.traffic.first()
    assert (traffic.visitors, traffic.traffic_index) == (1, pytest.approx(4 / 3))
    b, f = units(10)
    average = M.weighted_average_price(model, scored).first()
    assert (average.wap, average.wap_base) == (pytest.approx((12 * b + 5 * f) / (b + f)), pytest.approx((10 * b + 5 * f) / (b + f)))
    base = {r.product_id: r for r in M.baseline_metrics(model).collect()}
    assert (base[1].price, base[1].units, base[2].revenue) == (10.0, pytest.approx(b), pytest.approx(5 * f))


def test_changes_against_observed_sales(model, scored):
    burgers, fries = units(12)
    delta = {r.metric: r.delta for r in M.scenario_deltas(model, scored).collect()}
    assert delta == {"wap": pytest.approx(50 * 2 / 60), "traffic": pytest.approx(1 / 3), "revenue": pytest.approx(12 * burgers + 5 * fries - 550),
                     "units_1": pytest.approx(burgers - 50), "units_2": pytest.approx(fries - 10)}


def test_guardrails_and_scores(spark, model, scored):
    policies = table(spark, "pricing_policies", [
        {"policy_id": 1, "min_price": 0.1, "max_price": 0.1, "max_wap_hike": 0.1, "max_gc_drop": 0.0, "max_units_drop": 0.2, "max_units_drop_item": 0.01, "dependency": [], "items_to_hold": []},
        {"policy_id": 2, "dependency": [], "items_to_hold": []}])
    (b, f), (burgers, fries) = units(10), units(12)
    one = lambda df: [r.slack for r in df.filter("policy_id = 1").collect()]
    base = M.baseline(model).rollup
    wap = (12 * b + 5 * f) / (10 * b + 5 * f)
    assert one(R.guardrail_wap(M.weighted_average_price(model, scored), policies)) == [pytest.approx(1.1 - wap)]
    assert one(R.guardrail_traffic(scored.traffic, policies)) == [pytest.approx(1 / 3)]
    total = (burgers + fries) / (b + f) - 1 + 0.2
    assert one(R.guardrail_total_units(scored.rollup, base, policies)) == [pytest.approx(total)]
    own = [burgers / b - 1 + 0.01, fries / f - 1 + 0.01]
    assert sorted(one(R.guardrail_product_units(scored.rollup, base, policies))) == pytest.approx(sorted(own))

    ctx = S.make_context(model, policies, table(spark, "ladder_rules", [{"rule_id": 1, "rule": "1 < 0"}]))
    scores = {r.policy_id: r for r in S.candidate_scores(ctx, scored.prices).collect()}
    revenue, at_base = 12 * burgers + 5 * fries, 10 * b + 5 * f
    assert (scores[2].feasible, scores[2].score) == (True, pytest.approx(-revenue))
    failed = [x for x in (11 - 12, 1.1 - wap, total, *own) if x < 0]  # the first is the burger's upper bound
    assert (scores[1].feasible, scores[1].violation) == (False, pytest.approx(-sum(failed)))
    assert scores[1].score == pytest.approx(10 * at_base - revenue)


def test_reference_prices_of_the_traffic_model(spark, model):
    override = lambda m, **more: {"model_category": 1, "item_id": 1, "cross_effect_item_id": 2, "estimate_type": "log-linear", "multiplier": m, "estimated_mul": 9.0, **more}
    overrides = table(spark, "traffic_overrides", [override(0.9), override(0.9), override(0.5, item_id=2), override(0.6, item_id=2), override(3.0, estimate_type="partworth-2 AV")])
    per_key, per_cross = P.traffic_reference_table(model.items, model.grid, overrides)
    assert [(r.item_id, r.override_price) for r in per_key.collect()] == [(1, 6.0)]  # 2 x 0.9 + 5 = 6.8, cut to 6; item 2 has two multipliers
    assert {r.cross_effect_item_id: r.base_price for r in per_cross.collect()} == {1: 10.0, 2: 5.0}


def test_any_number_of_price_levels(spark):
    """Levels are read by number, so p_10 follows p_9."""
    menu = spark.createDataFrame([(1, 10.0, 1.0, 2.0, 9.0, 999.0)], "item_id long, p_10 double, p_1 double, p_2 double, p_9 double, p_11 double")
    grid = P.price_grid(menu).orderBy("level").collect()
    assert [(r.level, r.price, r.next_price, r.n_levels) for r in grid] == [(1, 1.0, 2.0, 4), (2, 2.0, 9.0, 4), (9, 9.0, 10.0, 4), (10, 10.0, None, 4)]
    labels = spark.createDataFrame([(1, 1, 1, "partworth-12 IV", 1.0, None, None, None, 1.0)],
                                   "resp_id long, item_id long, model_category long, estimate_type string, estimate_value double, cross_effect_item_id long, pw_item_id long, wt double, model_calib_factor double")
    assert P.clean_coefficients(labels).select(F.max("level")).first()[0] == 12

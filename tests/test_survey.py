"""Standard errors, survey waves and segments, compared with scoring smaller panels anew."""

import pytest
from pyspark.sql import functions as F

from menulogit.operators import metrics as M
from menulogit.operators import survey as SV
from menulogit.operators.model import prepare_model, shared_model
from menulogit.sources.tables import Inputs
from oracle import data_dir, table


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def lists(inputs):
    few = [r.scenario_id for r in inputs.price_scenarios.select("scenario_id").distinct().orderBy("scenario_id").limit(3).collect()]
    return inputs.price_scenarios.where(F.col("scenario_id").isin(few))


def totals(model, prices, availability=None):
    found = M.scenario_totals(M.scenario_summary(model, M.evaluate(model, prices, availability))).collect()
    return {r.scenario_id: {"revenue": r.revenue_k * 1000, "margin": r.margin_k * 1000, "units": r.units, "traffic": r.traffic} for r in found}


def test_errors_equal_panels_without_each_group(inputs, lists):
    def changes(model):
        base = totals(model, M.base_price_list(model))["base"]
        return {(s, m): x / base[m] - 1 for s, row in totals(model, lists, inputs.scenario_availability).items() for m, x in row.items()}

    found = SV.scenario_standard_errors(shared_model(inputs), lists, inputs.scenario_availability, groups=2).collect()
    whole, parts = changes(shared_model(inputs)), []
    for g in range(2):
        stay = F.col("resp_id") % 2 != g
        parts.append(changes(prepare_model(inputs.menu_items, inputs.respondents.where(stay), inputs.coefficients.where(stay), inputs.traffic_overrides)))
    assert {(r.scenario_id, r.metric) for r in found} == set(whole)
    for r in found:
        a, b = (p[r.scenario_id, r.metric] for p in parts)
        assert r.change == pytest.approx(whole[r.scenario_id, r.metric], abs=1e-9)
        assert r.std_error == pytest.approx(abs(a - b) / 2, abs=1e-9)  # sqrt(1/2 * 2 * (half the distance)^2)
        assert r.high - r.low == pytest.approx(2 * 1.96 * r.std_error, abs=1e-9)


def test_base_prices_have_no_error_and_one_group_has_none(inputs):
    model = shared_model(inputs)
    same = SV.scenario_standard_errors(model, M.base_price_list(model, "same")).collect()
    assert [(r.change, r.std_error) for r in same] == [(pytest.approx(0, abs=1e-12), pytest.approx(0, abs=1e-12))] * 4
    one = SV.scenario_standard_errors(model, M.base_price_list(model, "same"), groups=1).collect()
    assert {(r.std_error, r.low, r.high) for r in one} == {(None, None, None)}


def test_waves_add_up_to_the_whole_panel(spark, inputs, lists, tmp_path):
    folder = str(tmp_path)

    def deliver(rows, first=False):
        SV.add_survey_wave(folder, inputs.menu_items, inputs.respondents.where(rows), inputs.coefficients.where(rows), inputs.traffic_overrides,
                           lists, inputs.scenario_availability, first=first)

    deliver("resp_id % 3 = 0", first=True)
    deliver("resp_id % 3 = 1")
    deliver("resp_id % 3 > 0")  # a part of it is known already
    want = totals(shared_model(inputs), lists, inputs.scenario_availability)
    got = SV.stored_panel_totals(spark, folder).collect()
    assert {r.scenario_id: {"revenue": r.revenue_k * 1000, "margin": r.margin_k * 1000, "units": r.units, "traffic": r.traffic} for r in got} == {
        s: pytest.approx(row) for s, row in want.items()}


def test_segments(spark):
    def term(guest, category, value, level=2, item=1):
        return {"resp_id": guest, "item_id": item, "model_category": category, "estimate_type": f"partworth-{level}", "estimate_value": value}

    values = {1: -9.0, 2: -9.2, 3: 0.1, 4: 0.3, 5: 7.0}
    rows = [term(g, 1, v) for g, v in values.items()] + [term(1, 1, -9.0), term(5, 2, 1.0), term(5, 2, 3.0, level=3), term(6, 2, 5.0, item=0)]
    found = SV.price_sensitivity_segments(table(spark, "coefficients", rows), k=3).collect()
    assert {r.resp_id: r.segment for r in found} == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}
    assert {r.resp_id: r.sensitivity for r in found} == pytest.approx({1: -4.5, 2: -4.6, 3: 0.05, 4: 0.15, 5: 4.5})
    each = SV.price_sensitivity_segments(table(spark, "coefficients", rows), k=5).collect()
    assert {r.resp_id: r.segment for r in each} == {2: 1, 1: 2, 3: 3, 4: 4, 5: 5}
    assert SV.price_sensitivity_segments(table(spark, "coefficients", [term(None, 1, 1.0)])).count() == 0

"""The scoring chain against reference SQL that restates the definitions term by term."""

import pytest

from menulogit.operators import scoring_sql as S
from menulogit.plans import queries as Q
from oracle import assert_same, data_dir, duck

CASES = [
    ("item_utilities", S.ITEM_UTILITIES_SQL),
    ("calibrated_utilities", S.CALIBRATED_UTILITIES_SQL),
    ("choice_probabilities", S.CHOICE_PROBABILITIES_SQL),
    ("no_buy_probabilities", S.NO_BUY_PROBABILITIES_SQL),
    ("bundle_redistribution", S.BUNDLE_REDISTRIBUTION_SQL),
    ("traffic_threshold", S.TRAFFIC_THRESHOLD_SQL),
    ("item_units", S.ITEM_UNITS_SQL),
    ("product_rollup", S.PRODUCT_ROLLUP_SQL),
    ("gross_margin", S.GROSS_MARGIN_SQL),
    ("revenue", S.REVENUE_SQL),
    ("scenario_summary", S.SCENARIO_SUMMARY_SQL),
    ("scenario_totals", S.SCENARIO_TOTALS_SQL),
    ("scenario_item_prices", S.SCENARIO_ITEM_PRICES_SQL),
    ("partworth_weights", S.PARTWORTH_WEIGHTS_SQL),
    ("scaled_cross_effects", S.SCALED_CROSS_EFFECTS_SQL),
    ("item_availability", S.ITEM_AVAILABILITY_SQL),
    ("demand_by_grain", S.DEMAND_BY_GRAIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    root = data_dir(folder)
    got = getattr(Q, name)(spark, root)
    assert_same(got, duck(root, sql), rel=1e-7, abs_=1e-7)

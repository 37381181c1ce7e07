"""Whole jobs: stored results, the scenario stream and the preparation counts."""

import os
from menulogit.plans import jobs as J
from menulogit.sources.tables import Inputs
from oracle import data_dir


def test_prepare_counts_add_up(spark, tmp_path):
    root = data_dir("odd")
    counts = {(r.table_name, r.reason): r.rows for r in
              J.prepare_choice_model(spark, root, str(tmp_path / "m")).collect()}
    inputs = Inputs(spark, root)
    for table in ("coefficients", "respondents", "menu_items", "traffic_overrides"):
        total = sum(v for (t, _), v in counts.items() if t == table)
        assert total == getattr(inputs, table).count(), table
    assert os.path.isdir(str(tmp_path / "m" / "terms"))

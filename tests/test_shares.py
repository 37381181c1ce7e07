"""Scoring many price lists leaves the respondents where they are."""

from dataclasses import replace

import pytest

from menulogit.plans import queries as Q
from oracle import data_dir

BY_RESPONDENT = ["choice_probabilities", "calibrated_utilities", "no_buy_probabilities", "bundle_redistribution", "existing_item_weighting"]


@pytest.mark.parametrize("name", BY_RESPONDENT)
def test_rows_of_respondents_are_neither_joined_nor_shuffled(spark, capsys, name):
    getattr(Q, name)(spark, data_dir("sf0.001")).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("InMemoryRelation")[0]
    assert not any(step in plan for step in ("Join", "Window", "Aggregate", "Repartition"))


def test_units_and_visits_come_from_one_pass_over_the_respondents(spark, capsys, monkeypatch):
    from menulogit.operators import demand as D

    inputs, model = Q._setup(spark, data_dir("sf0.001"))
    kept = []
    monkeypatch.setattr(D, "cut_lineage", lambda df: kept.append(df) or df)
    D.demand(model, inputs.price_scenarios, inputs.scenario_availability, grain=("cluster", "model_category"))
    kept[0].explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("InMemoryRelation") == 1

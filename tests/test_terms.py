"""The model's terms move between machines once, and base baskets not at all."""

import pytest
from pyspark.sql import functions as F

from menulogit.operators import metrics as M
from menulogit.operators.demand import baseline_shares
from menulogit.operators.model import prepare_model, shared_model
from menulogit.sources.tables import Inputs
from oracle import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.001"))


def test_terms_are_shuffled_once(inputs, capsys):
    model = prepare_model(inputs.menu_items, inputs.respondents, inputs.coefficients, inputs.traffic_overrides)
    rows = model.book.respondents.unpersist()
    rows.explain("extended")
    steps = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()
    packed = next(k for k, step in enumerate(steps) if "packed" in step)
    assert sum("Repartition" in step for step in steps[:packed]) == 1
    assert not any("Aggregate" in step for step in steps[:packed])


def test_labels_are_read_once_for_each_term(inputs, capsys):
    model = prepare_model(inputs.menu_items, inputs.respondents, inputs.coefficients, inputs.traffic_overrides)
    model.book.respondents.unpersist().explain("extended")
    steps = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].lower()
    assert "packed" in steps and "rlike" not in steps and "regexp" not in steps


def test_repeats_far_apart_count_once(spark, inputs):
    """Repeats that different tasks read collapse like neighbouring ones; those of the none option add up."""
    coefficients = inputs.coefficients.filter("resp_id is not null")
    again = coefficients.filter("item_id <> 0").repartition(7)
    terms = lambda c: prepare_model(inputs.menu_items, inputs.respondents, c, inputs.traffic_overrides).terms.select(
        "resp_id", "model_category", "item_id", "kind", "source_item_id", "level", F.round("beta", 9).alias("beta"))
    once, twice = terms(coefficients), terms(coefficients.unionByName(again))
    assert once.count() == twice.count() > 0 and once.exceptAll(twice).isEmpty()


def test_base_baskets_stay_with_their_respondents(inputs, capsys):
    model = shared_model(inputs)
    found = baseline_shares(model, M.base_price_list(model))
    found.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("InMemoryRelation")[0]
    assert not any(step in plan for step in ("Join", "Aggregate", "Repartition"))
    assert found.count() == found.select("resp_id").distinct().count() > 0

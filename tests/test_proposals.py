"""Price proposals, multi-buy offers, untested prices, recalibration and stored models."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from menulogit.operators import metrics as M
from menulogit.operators.model import shared_model, store_model, stored_model
from menulogit.sources.tables import SCHEMAS, Inputs
from oracle import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def model(inputs):
    return shared_model(inputs)


@pytest.fixture(scope="module")
def base(model):
    return {r.product_id: r.price for r in M.base_price_list(model).collect()}


@pytest.fixture(scope="module")
def proposals(spark, base):
    return spark.createDataFrame([
        ("up", 1, base[1] + 1), ("up", 1, base[1] + 1), ("up", 1, base[1] + 2), ("up", 3, None), ("same", 2, base[2]), ("unknown", 999, 1.0),
        ("two", 4, base[4] - 0.5), ("two", 5, base[5] + 0.5)], SCHEMAS["price_proposals"])


def test_stored_model_scores_like_the_prepared_one(spark, model, tmp_path):
    store_model(model, str(tmp_path))
    units = lambda m: {r.item_id: r.units for r in M.evaluate(m, M.base_price_list(m)).units.collect()}
    assert units(stored_model(spark, str(tmp_path))) == pytest.approx(units(model), rel=1e-12)


def test_stored_terms_need_no_shuffle_in_a_new_session(spark, model, tmp_path):
    folder = str(tmp_path / "it's a model")
    store_model(model, folder)
    for table in spark.catalog.listTables():  # a new session has an empty catalog; the files stay
        if table.name.startswith("choice_terms_"):
            spark.sql(f"DROP TABLE {table.name}")
    terms = stored_model(spark, folder).terms
    per_respondent = terms.groupBy("resp_id", "item_id").agg(F.sum("beta"))
    per_respondent.collect()
    assert "Exchange" not in per_respondent._jdf.queryExecution().executedPlan().toString()
    assert terms.exceptAll(model.terms).isEmpty() and terms.count() == model.terms.count()


def test_storing_a_prepared_model_shuffles_nothing(spark, model, tmp_path):
    model.book.respondents.count()
    small = replace(model, respondents=model.items, segments=model.items)  # tables that need no shuffle of their own
    spark.sparkContext.setJobGroup("storing", "store a model")
    store_model(small, str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # each table is written by one job; a shuffle before it would be another one
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("storing")) == len(list(tmp_path.iterdir()))

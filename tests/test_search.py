"""Searches and what they rest on: priorities, warm starts, moves, scores of many lists, resumption."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from menulogit.operators import rules as R
from menulogit.operators import search as S
from menulogit.plans import queries as Q
from menulogit.sources.tables import Inputs
from oracle import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.001"))


def test_priority_orders(spark, inputs):
    menu = inputs.menu_items
    metrics = spark.createDataFrame([(2, 5.0, -1.0), (3, 9.0, None), (1, None, 2.0)],
                                    "product_id bigint, revenue double, elasticity double")
    by_rev = [r.product_id for r in S.product_priority(metrics, menu, "revenue").orderBy("rank").collect()]
    assert by_rev[:3] == [3, 2, 1] or by_rev[:2] == [3, 2]
    ranks = [r.rank for r in S.product_priority(metrics, menu, "default").orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_warm_start_picks_best_dependency(spark, inputs):
    pol = inputs.pricing_policies
    prior = inputs.prior_runs
    ws = S.warm_start(pol, prior, inputs.menu_items)
    totals = {r.policy_id: r.t for r in prior.groupBy("policy_id").agg(F.sum("revenue").alias("t")).collect()}
    for p in pol.collect():
        deps = [d for d in p.dependency if d in totals]
        best = None
        for d in deps:
            if best is None or totals[d] > totals[best]:
                best = d
        src = {r.source_policy for r in ws.filter(F.col("policy_id") == p.policy_id).collect()}
        expected = best if best is not None and totals[best] > 0 else None
        assert src == {expected}


def test_candidate_moves_shape(spark, inputs):
    cands = Q.candidate_moves(spark, data_dir("sf0.001"))
    bounds = R.price_bounds(inputs.pricing_policies, inputs.menu_items)
    n_products = inputs.menu_items.filter("item_id_old is not null").select("item_id_old").distinct().count()
    per_policy = cands.groupBy("policy_id").agg(F.countDistinct("candidate_id").alias("n"),
                                                F.count(F.lit(1)).alias("rows")).collect()
    held = {r.policy_id: r.c for r in bounds.filter("held").groupBy("policy_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    for r in per_policy:
        assert r.n == 1 + 2 * (n_products - held.get(r.policy_id, 0))
        assert r.rows == r.n * n_products
    assert cands.filter(F.col("price").isNull()).count() == 0


def prices_of(result):
    return sorted((r.policy_id, r.product_id, round(r.price, 6)) for r in result.incumbent.collect())


def as_table(spark, lab, lists):
    rows = [(str(k), int(p), float(x)) for k, prices in enumerate(lists) for p, x in zip(lab.panel.products, prices, strict=True)]
    return spark.createDataFrame(rows, "scenario_id string, product_id long, price double")

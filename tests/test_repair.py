"""Repaired lists and attainable ranges against a search over a fine grid of prices of three products."""

from itertools import product

import numpy as np
import pytest

from menulogit.operators import repair as RE
from oracle import table


@pytest.fixture(scope="module")
def tables(spark):
    """Products 1 to 3 at 5, 4 and 6, tested from 3 to 8; product 4 has no base price."""
    levels = {"p_1": 3.0, "p_2": 8.0, **{f"p_{k}": 999.0 for k in range(3, 8)}}
    menu = table(spark, "menu_items", [{"item_id": p, "item_id_old": p, "price_base": b, **levels} for p, b in ((1, 5.0), (2, 4.0), (3, 6.0), (4, None))])
    policies = table(spark, "pricing_policies", [
        {"policy_id": 1, "min_price": 0.4, "max_price": 0.5, "items_to_hold": [], "dependency": []},
        {"policy_id": 2, "min_price": 0.2, "max_price": 0.2, "items_to_hold": [2], "dependency": []},
        {"policy_id": 3, "min_price": 0.0, "max_price": 0.0, "items_to_hold": [0, 1, 2], "dependency": []}])
    rules = table(spark, "ladder_rules", [{"rule_id": k, "rule": r} for k, r in enumerate(["0 < 1", "2 <= 0*2", "3 < 0", "2 < 1", "oops"])])
    prices = spark.createDataFrame([("a", 1, 7.0), ("a", 2, 3.5), ("a", 3, 9.0), ("b", 1, 3.5), ("b", 2, 4.5), ("b", 3, None), ("c", 1, 4.0), ("c", 2, 6.0), ("c", 3, 5.9)],
                                   "scenario_id string, product_id long, price double")
    return menu, policies, rules, prices


def grid(book, policy):
    """All lists on a grid of 0.05 that keep the policy's bounds and its keepable rules."""
    axes = [np.arange(round(a / 0.05), round(b / 0.05) + 1) * 0.05 for a, b in zip(book.lower[policy], book.upper[policy], strict=True)]
    lists = np.array(list(product(*axes)))
    keep = book.keepable_rules(policy)
    return lists[(lists @ book.factors[keep].T >= book.gap[keep] - 1e-9).all(axis=1)]


def test_nearest_allowed_list(spark, tables):
    menu, policies, rules, prices = tables
    book = RE.rulebook(policies, menu, rules)
    assert book.rules == [0, 1, 3]  # one names a product without base price, one is no rule
    found = {}
    for r in RE.price_list_repair(prices, book).collect():
        found.setdefault((r.scenario_id, r.policy_id), {})[r.product_id] = (r.listed, r.price)
    assert len(found) == 9 and found["b", 1][3][0] == 6.0
    for (scenario, policy), rows in found.items():
        listed, near = np.array([rows[p] for p in (1, 2, 3)], float).T
        allowed = grid(book, book.policies.index(policy))
        best = ((allowed - listed) ** 2).sum(axis=1).min() if len(allowed) else None
        if best is None:
            assert np.isnan(near).all()
            continue
        keep = book.keepable_rules(book.policies.index(policy))
        assert (book.factors[keep] @ near >= book.gap[keep] - 0.001).all()
        assert ((near - listed) ** 2).sum() <= best + 1e-3
    assert found["c", 1][1] == (4.0, pytest.approx(4.0)) and found["c", 1][2] == (6.0, pytest.approx(6.0))


def test_groups_have_one_price(spark, tables):
    menu, policies, rules, prices = tables
    groups = table(spark, "price_groups", [{"group_id": 1, "group_kind": "line", "members": "0 = 2 = 77"}, {"group_id": 2, "group_kind": "upcharge", "positions": [1, 50]}])
    book = RE.rulebook(policies.filter("policy_id = 1"), menu, rules.filter("rule_id = 4"), groups)
    rows = {r.product_id: r.price for r in RE.price_list_repair(prices.filter("scenario_id = 'a'"), book).collect()}
    assert rows == {1: pytest.approx(7.5), 2: pytest.approx(3.5), 3: pytest.approx(7.5)}  # both in the middle, within their bounds
    held = RE.rulebook(policies.filter("policy_id = 3"), menu, rules, groups)
    report = {tuple(r) for r in RE.repair_report(spark, held).collect()}
    assert report == {(3, "rule", 0), (3, "rule", 3), (3, "group", 1)}


def test_attainable_ranges_hold_every_allowed_list(spark, tables):
    menu, policies, rules, _ = tables
    book = RE.rulebook(policies, menu, rules)
    for policy, room in enumerate(RE.attainable_price_ranges(book)):
        lists = grid(book, policy)
        if room:
            assert (lists >= room[0] - 1e-6).all() and (lists <= room[1] + 1e-6).all()
        else:
            assert not len(lists)
    rows = {(r.policy_id, r.product_id): r for r in RE.attainable_ranges(policies, menu, rules).collect()}
    assert len(rows) == 12
    first = rows[1, 1]
    assert (first.lower, first.upper, first.lowest) == (3.0, 7.5, 3.0) and first.highest < 7.5

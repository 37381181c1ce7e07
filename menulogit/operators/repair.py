"""Prices that satisfy all of a policy's rules at once: the nearest such list, and the room that each price has.

Bounds, ladder rules and price groups are read once, as arrays with a column per product. Price lists stay on the
cluster; each task moves its own lists onto what every policy allows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.functions.columns import bounded_table
from menulogit.operators import rules as R
from menulogit.operators.features import product_prices, scenario_ids
from menulogit.settings import LADDER_MIN_UNIT

# Tasks get the functions of this module with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSED = 0.001  # by how much a rule or bound may be missed
SWEEPS = 20_000


@dataclass(frozen=True)
class Rulebook:
    """What each policy asks of a price list. Products without a base price are left out, and so
    are rules that name them."""

    products: np.ndarray
    base: np.ndarray
    policies: list[int]
    lower: np.ndarray  # policies x products
    upper: np.ndarray
    rules: list[int]
    factors: np.ndarray  # rules x products; a rule holds where factors @ prices >= gap
    gap: np.ndarray
    groups: dict[int, np.ndarray]  # places of the products that have one price

    def keepable_rules(self, policy: int) -> np.ndarray:
        """Whether some list within the bounds keeps the rule."""
        best = np.where(self.factors > 0, self.factors * self.upper[policy], self.factors * self.lower[policy])
        return best.sum(axis=1) >= self.gap - 1e-9

    def keepable_groups(self, policy: int) -> dict[int, np.ndarray]:
        return {g: m for g, m in self.groups.items() if self.lower[policy, m].max() <= self.upper[policy, m].min() + 1e-9}


def rulebook(policies: DataFrame, menu_items: DataFrame, rules: DataFrame, groups: DataFrame | None = None) -> Rulebook:
    menu = bounded_table(menu_items, "menu_items")
    priced = {r.product_id: r.base for r in R._products(menu).where("base is not null").collect()}
    products = np.array(sorted(priced), np.int64)
    place = {int(p): k for k, p in enumerate(products)}
    bounds = R.price_bounds(bounded_table(policies, "pricing_policies"), menu).collect()
    ids = sorted({r.policy_id for r in bounds})
    lower, upper = np.zeros((2, len(ids), len(products)))
    for r in bounds:
        if r.product_id in place:
            lower[ids.index(r.policy_id), place[r.product_id]], upper[ids.index(r.policy_id), place[r.product_id]] = (
                -np.inf if r.lower is None else r.lower, np.inf if r.upper is None else r.upper)
    terms = R.ladder_terms(rules, menu).where("valid").collect()
    left_out = {t.rule_id for t in terms if t.position + 1 not in place}
    named = sorted({t.rule_id for t in terms} - left_out)
    factors, gap = np.zeros((len(named), len(products))), np.zeros(len(named))
    for t in terms:
        if t.rule_id not in left_out:
            factors[named.index(t.rule_id), place[t.position + 1]] += t.sign * t.weight
            gap[named.index(t.rule_id)] = LADDER_MIN_UNIT if t.strict else 0
    members: dict[int, np.ndarray] = {}
    if groups is not None:
        text = F.transform(F.split(F.regexp_replace("members", r"\s+", ""), "="), lambda m: m.try_cast("int"))
        for r in bounded_table(groups, "price_groups").select("group_id", F.when(F.col("group_kind") == "line", text).otherwise(F.col("positions")).alias("m")).collect():
            at = sorted({place[p + 1] for p in r.m or [] if p is not None and p + 1 in place})
            if len(at) > 1:
                members[r.group_id] = np.array(at)
    return Rulebook(products, np.array([priced[int(p)] for p in products]), ids, lower, upper, named, factors, gap, members)


def attainable_price_ranges(book: Rulebook) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """By policy, the lowest and highest price of each product for which every rule, looked at singly, can still
    be kept by prices within these ranges. None if a policy has no such ranges.

    Each rule bounds a product by the best that its other products can do; this goes on until no range changes.
    """
    out = []
    for p in range(len(book.policies)):
        low, high, keep = book.lower[p].copy(), book.upper[p].copy(), book.keepable_rules(p)
        factors, gap = book.factors[keep], book.gap[keep]
        for _ in range(SWEEPS):
            before = low.copy(), high.copy()
            for a, g in zip(factors, gap, strict=True):
                at = np.flatnonzero(a)
                best = np.where(a[at] > 0, a[at] * high[at], a[at] * low[at])
                limit = (g - (best.sum() - best)) / a[at]  # what the others leave to this product
                low[at] = np.where(a[at] > 0, np.maximum(low[at], limit), low[at])
                high[at] = np.where(a[at] < 0, np.minimum(high[at], limit), high[at])
            if (low > high + MISSED).any() or max(np.abs(low - before[0]).max(initial=0), np.abs(high - before[1]).max(initial=0)) < 1e-8:
                break
        out.append(None if (low > high + 1e-6).any() else (low, high))
    return out


def attainable_ranges(policies: DataFrame, menu_items: DataFrame, rules: DataFrame) -> DataFrame:
    """(policy_id, product_id, lower, upper, lowest, highest): a policy's bounds, and the room that ladder rules leave within them."""
    book = rulebook(policies, menu_items, rules)
    found = dict(zip(book.policies, attainable_price_ranges(book), strict=True))
    rows = [(p, int(q), *(float(x[k]) for x in found[p])) for p in book.policies if found[p] for k, q in enumerate(book.products)]
    room = menu_items.sparkSession.createDataFrame(rows, "policy_id int, product_id long, lowest double, highest double")
    has_room = F.col("policy_id").isin([p for p in book.policies if found[p]])  # a product without base price keeps its bounds
    return R.price_bounds(policies, menu_items).join(F.broadcast(room), ["policy_id", "product_id"], "left").select(
        "policy_id", "product_id", "lower", "upper", F.when(has_room, F.coalesce("lowest", "lower")).alias("lowest"),
        F.when(has_room, F.coalesce("highest", "upper")).alias("highest"))


@dataclass(frozen=True)
class Allowed:
    """The lists that a policy allows. Products with one price are one column."""

    column: np.ndarray  # of each product
    size: np.ndarray    # products in each column
    low: np.ndarray
    high: np.ndarray
    factors: np.ndarray
    gap: np.ndarray

    def nearest(self, lists: np.ndarray) -> np.ndarray:
        """The allowed lists with the least sum of squared price changes (Dykstra's alternating projections)."""
        x = np.zeros((len(lists), len(self.size)))
        np.add.at(x.T, self.column, lists.T)
        x /= self.size
        outside, pulls = np.zeros_like(x), np.zeros((len(self.gap), len(x)))
        moves = self.factors / self.size
        for _ in range(SWEEPS):
            before = x.copy()
            y = x + outside
            x = np.clip(y, self.low, self.high)
            outside = y - x
            for k, (a, move) in enumerate(zip(self.factors, moves, strict=True)):
                short = self.gap[k] - x @ a + pulls[k] * (a @ move)
                new = np.maximum(short / (a @ move), 0)
                x = x + (new - pulls[k])[:, None] * move
                pulls[k] = new
            if np.abs(x - before).max(initial=0) < 1e-9:
                break
        return x[:, self.column]


def allowed_lists(book: Rulebook, policy: int) -> Allowed | None:
    """What the policy allows, without rules and groups that can't be kept even alone; None if nothing is left."""
    column = np.arange(len(book.products))
    for members in book.keepable_groups(policy).values():
        column[np.isin(column, column[members])] = column[members].min()
    names, column = np.unique(column, return_inverse=True)
    n, keep = len(names), book.keepable_rules(policy)
    low, high, factors = np.full(n, -np.inf), np.full(n, np.inf), np.zeros((keep.sum(), n))
    np.maximum.at(low, column, book.lower[policy])
    np.minimum.at(high, column, book.upper[policy])
    np.add.at(factors.T, column, book.factors[keep].T)
    gap, used = book.gap[keep], factors.any(axis=1)
    found = Allowed(column, np.bincount(column, minlength=n), low, high, factors[used], gap[used])
    if (gap[~used] > MISSED).any() or (low > high + 1e-9).any():
        return None
    x = found.nearest(book.base[None])[0]
    missed = max((book.lower[policy] - x).max(initial=0), (x - book.upper[policy]).max(initial=0), (gap - book.factors[keep] @ x).max(initial=0))
    return found if missed <= MISSED else None


def price_list_repair(prices: DataFrame, book: Rulebook) -> DataFrame:
    """(scenario_id, policy_id, product_id, listed, price): for each price list and policy the nearest list that the policy allows.

    listed is the given price, or the base price where that is missing. price is null where a policy can't be satisfied.
    A list that keeps everything stays as it is.
    """
    spark = prices.sparkSession
    menu = spark.createDataFrame(pa.table({"product_id": book.products, "base": book.base}))
    full = scenario_ids(prices).join(F.broadcast(menu.agg(F.collect_list(F.struct("product_id", "base")).alias("menu")))).select("scenario_id", F.inline("menu"))
    lists = full.join(product_prices(prices), ["scenario_id", "product_id"], "left").groupBy("scenario_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("product_id", F.coalesce("price", "base").alias("p")))), lambda s: s["p"]).alias("listed"))
    allowed = {p: allowed_lists(book, k) for k, p in enumerate(book.policies)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            listed = b["listed"].flatten().to_numpy().reshape(b.num_rows, -1)
            for policy, space in allowed.items():
                near = None if space is None else space.nearest(listed)
                nested = pa.nulls(b.num_rows, pa.list_(pa.float64())) if near is None else pa.array(list(near), pa.list_(pa.float64()))
                yield pa.record_batch([b["scenario_id"], pa.array([policy] * b.num_rows, pa.int32()), b["listed"], nested], ["scenario_id", "policy_id", "listed", "near"])

    products = F.array(*[F.lit(int(p)).cast("long") for p in book.products])
    found = lists.mapInArrow(run, "scenario_id string, policy_id int, listed array<double>, near array<double>")
    each = F.posexplode(F.arrays_zip(products.alias("product_id"), F.col("listed")))
    return found.select("scenario_id", "policy_id", "near", each.alias("k", "x")).select(
        "scenario_id", "policy_id", "x.product_id", "x.listed", F.get("near", F.col("k")).alias("price"))


def repair_report(spark, book: Rulebook) -> DataFrame:
    """(policy_id, kind, id): rules and groups that are waived for a policy, and policies that no list can satisfy."""
    rows = []
    for k, p in enumerate(book.policies):
        rows += [(p, "rule", r) for r, ok in zip(book.rules, book.keepable_rules(k), strict=True) if not ok]
        rows += [(p, "group", int(g)) for g in book.groups.keys() - book.keepable_groups(k).keys()]
        rows += [(p, "unsatisfiable", None)] if allowed_lists(book, k) is None else []
    return spark.createDataFrame(rows, "policy_id int, kind string, id int")

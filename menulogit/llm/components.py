"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.session import cut_lineage


MOST_NODES = 1 << 20  # that a task holds at once


def star_forests(links: DataFrame) -> DataFrame:
    """(node, root) for the links (a, b) of each task: the groups they form there, as stars around the least node.
    They join the same nodes as the links do, with fewer rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def top(node: int) -> int:
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            return node

        def stars() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(parent), pa.int64()), pa.array([top(n) for n in parent], pa.int64())], ["node", "root"])

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
                parent.setdefault(a, a)
                parent.setdefault(b, b)
                a, b = top(a), top(b)
                parent[max(a, b)] = min(a, b)
            if len(parent) > MOST_NODES:
                yield stars()
                parent.clear()
        yield stars()

    return links.select("a", "b").mapInArrow(run, "node long, root long")


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """pairs (u, v) with the least v of each u, counting u itself."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def connected_components(links: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """(node, root) for every node of links (a, b), both longs; root is the component's least node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    its least neighbour, then its smaller ones. What is left is a star around each root.
    Minima are combined before the shuffle and hubs are split by the join, so a node with
    very many links is no single task's work. Links to oneself stand for single nodes. Each
    round is written to the checkpoint folder, so a lost executor costs no earlier round.
    With rows_per_task, each task first joins its own links, which leaves fewer for the rounds
    and none if one task holds them all. Rounds over few links then use few tasks.
    """
    if rows_per_task:
        tasks = 1 + links.count() // rows_per_task
        forest = cut_lineage(star_forests(links.coalesce(tasks)))
        if tasks == 1:
            return forest
        links = forest.select(F.col("node").alias("a"), F.col("root").alias("b"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    now = state(edges)
    packed = lambda df: df.coalesce(1 + now[0] // rows_per_task) if rows_per_task else df
    while now[0]:
        edges = packed(edges)
        both = edges.union(edges.select("v", "u"))
        larger = packed(_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smaller = _least_neighbour(larger)
        handed = smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        edges = cut_lineage(packed(handed))
        before, now = now, state(edges)
        if now == before:
            break
    roots = edges.groupBy("u").agg(F.min("v").alias("root"))
    return nodes.join(roots, nodes["node"] == roots["u"], "left").select("node", F.coalesce("root", "node").alias("root"))

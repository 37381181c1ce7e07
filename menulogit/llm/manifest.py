"""Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it is part of it.

Rows are the leaves of one tree per group (say, per language), ordered by a key. Every FAN_OUT nodes in a
row, the last ones maybe fewer, are hashed into their parent, up to a single node. The groups' top nodes
are the leaves of a last tree, whose top is the root of the dataset.

Each node is labelled with the interval of leaf ranks that it covers. Nodes are joined to their parents by
level, by the part of the ranks that a parent covers, and by containment of the intervals. Within a parent, the
children whose intervals lie before or after a node's own are its siblings: the proof. Proofs are handed down
from the root, so rows of every level meet one parent each, and no group or task holds a whole tree.

Rows with the same key are ordered by their digest. A null key or group comes first. Repeated rows are leaves of their own.
An empty table gives an empty result. Columns of the table that are not named take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulogit.session import cut_lineage

FAN_OUT = 8


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values; each is written with its length, so that no two different rows look alike."""
    def part(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """leaves (tree, ...) with rank, from 0 within each tree by the given columns, and size, the tree's leaves.

    Rows are sorted over all tasks; only how many rows of each tree a task holds is added up.
    """
    place = F.monotonically_increasing_id()
    ordered = cut_lineage(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                          .select("*", F.spark_partition_id().alias("task"), place.alias("place")))
    runs = ordered.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")  # one row per task
    before = runs.select("tree", "task", "first", (F.sum("n").over(tree.orderBy("task")) - F.col("n")).alias("before"),
                         F.sum("n").over(tree).alias("size"))
    return ordered.join(before, ["tree", "task"]).withColumn("rank", F.col("place") - F.col("first") + F.col("before")) \
        .drop("task", "place", "first", "before")


def _levels(leaves: DataFrame, carry: tuple[str, ...]) -> list[DataFrame]:
    """Nodes of every level above the leaves (tree, size, rank, digest, *carry), lowest first.

    A node has low and high, the leaf ranks it covers, its digest and its children. The only
    leaf of a tree is its own top.
    """
    child = [F.col("rank").alias("low"), F.col("rank").alias("high"), "digest"]
    below, out, width = leaves.select("tree", "size", F.struct(*child, *carry).alias("child")), [], FAN_OUT
    while True:
        nodes = below.groupBy("tree", "size", F.floor(F.col("child.low") / width).alias("run")).agg(
            F.array_sort(F.collect_list("child")).alias("children"))
        joined = F.sha2(F.array_join(F.col("children.digest"), ""), 256)
        alone = (F.col("size") == 1) if width == FAN_OUT else F.lit(False)
        nodes = cut_lineage(nodes.select(
            "tree", "size", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
            F.when(alone, F.col("children")[0]["digest"]).otherwise(joined).alias("digest"), "children"))
        out.append(nodes)
        if nodes.where(F.col("size") > width).isEmpty():
            return out
        below = nodes.where(F.col("size") > width).select("tree", "size", F.struct("low", "high", "digest").alias("child"))
        width *= FAN_OUT


def _siblings(children: Column, low: Column, high: Column) -> Column:
    """What stands before and after the node of that interval among a parent's children."""
    side = lambda keep: F.array_join(F.transform(F.filter(children, keep), lambda c: c["digest"]), "")
    return F.struct(side(lambda c: c["high"] < low).alias("left"), side(lambda c: c["low"] > high).alias("right"))


def _handed_down(levels: list[DataFrame], tops: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Every leaf (*carry, digest, steps, plus the columns of tops but for tree and path). tops has one row per
    tree, with path, the steps from its top to the root."""
    shared = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for k in range(len(levels), 0, -1):
        width, nodes = FAN_OUT ** k, levels[k - 1]
        top = nodes.where(F.col("size") <= width).join(tops, "tree").select(*nodes.columns, "path", *shared)
        if above is not None:
            part = (F.col("n.tree") == F.col("p.tree")) & (F.floor(F.col("n.low") / (width * FAN_OUT)) == F.floor(F.col("p.low") / (width * FAN_OUT)))
            inside = (F.col("p.low") <= F.col("n.low")) & (F.col("n.high") <= F.col("p.high"))
            own = _siblings(F.col("p.children"), F.col("n.low"), F.col("n.high"))
            under = nodes.where(F.col("size") > width).alias("n").join(above.alias("p"), part & inside).select(
                "n.*", F.concat(F.array(own), F.col("p.path")).alias("path"), *[F.col(f"p.{c}") for c in shared])
            top = top.unionByName(under)
        above = top
    leaf = above.select("size", "children", "path", *shared, F.explode("children").alias("leaf"))
    own = F.array(_siblings(F.col("children"), F.col("leaf.low"), F.col("leaf.high")))
    return leaf.select(*[F.col(f"leaf.{c}") for c in ("digest", *carry)], *shared,
                       F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(own, "path")).alias("steps"))


def manifest(rows: DataFrame, group: str, key: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Proof of every row. rows has a group, a key, a digest (see row_digest) and columns to carry along.

    Returns key, carry, digest, subroot (of the group's tree), root and steps: from the leaf up, the digests
    that stand left and right of its branch.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null sorts first
    leaves = ranked(rows.select(named.alias("tree"), F.col(key).alias("_key"), "digest", *carry), "_key", "digest")
    levels = _levels(leaves, ("_key", *carry))
    subroots = None
    for k, nodes in enumerate(levels, 1):
        top = nodes.where(F.col("size") <= FAN_OUT ** k).select("tree", "digest")
        subroots = top if subroots is None else subroots.union(top)
    trees = ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    upper = _levels(trees, ("name",))
    root = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = cut_lineage(_handed_down(upper, root, ("name",)).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("path")))
    return _handed_down(levels, tops, ("_key", *carry)).select(F.col("_key").alias(key), *carry, "digest", "subroot", "root", "steps")


def folded_root(digest: Column, steps: Column) -> Column:
    """The root that a row's digest leads to by its proof; another than the manifest's if the row has changed."""
    return F.aggregate(steps, digest, lambda at, s: F.sha2(F.concat(s["left"], at, s["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)

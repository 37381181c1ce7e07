"""Near-duplicate documents by MinHash and sequential Bayesian verification.

A document's set holds its distinct word shingles. Its signature has the least value of each of
SIGNATURE hash functions over the set; two signatures agree in each place with the sets' similarity as
chance. Documents whose signatures agree in all places of a band share a bucket.

A pair from a bucket is compared in batches of places. After each batch the agreement so far gives
the posterior chance that the similarity reaches the limit (from an even prior); below MISS the
pair is dropped. What survives is compared on the full sets.

Equal sets are merged first. Then each document is compared with one neighbour in its buckets, which
joins most groups, however large. Only buckets that still hold several groups go on: there every
document outside the largest group is compared with all others of other groups, in blocks of bounded size.
Its most similar partner is verified first, again and again until this joins no more groups. Then all
partners that are left are verified inside their blocks, to which the full sets go, so that only links leave
a block and never the pairs that were looked at. So no link between different groups is left out, and a large group costs no pair of its members.

A similar pair shares no bucket with a chance of 4 in 10 million at a similarity of 0.85.

Null texts and texts without words have an empty set and are linked with nothing. Fewer words than
a shingle has are one shingle. Rows with equal sets belong together, repeated rows too; a null
doc_id is ignored as a component's name, unless all are null. An empty table gives an empty
result. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.llm.components import connected_components
from menulogit.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.85
BANDS, ROWS = 26, 5
SIGNATURE = BANDS * ROWS
BATCHES = (32, 64, 96, SIGNATURE)
MISS = 1e-4
QUERIES, OTHERS = 1024, 2048  # documents of a block that are compared with each other
SET_UNIT = 512  # hashes of a full set that take as much of a block as one more document
CHUNK = 2048
MOST_BROADCAST = 32 << 20  # bytes of a table that goes to all tasks; larger ones are joined by a shuffle
LINKS_PER_TASK = 1 << 16
NODE_BYTES = 2 * SIGNATURE + 16

_random = np.random.default_rng(20_24)
_FACTORS = _random.integers(0, 1 << 63, SIGNATURE, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, SIGNATURE, np.uint64)[:, None]


def shingle_hashes(text: bytes, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of UTF-8 text, letters A-Z in lower case."""
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(r)) for r in runs), np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the least value under each hash function."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), CHUNK):
        np.minimum(least, (hashes[at:at + CHUNK] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return (least * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype("<u2")


def needed_agreement(similarity: float = SIMILARITY, miss: float = MISS) -> list[int]:
    """For each of BATCHES, the least number of equal places with which the limit is still likely enough."""
    def chance(equal: int, n: int) -> float:
        return sum(comb(n + 1, k) * similarity ** k * (1 - similarity) ** (n + 1 - k) for k in range(equal + 1))
    return [next(m for m in range(n + 1) if chance(m, n) >= miss) for n in BATCHES]


def few(df: DataFrame, width: int = 16) -> DataFrame:
    """df, to be broadcast if it is small. df is stored, so counting is cheap; width is a row's size in bytes."""
    return F.broadcast(df) if df.count() * width <= MOST_BROADCAST else df


def packed(df: DataFrame) -> DataFrame:
    """df, stored, in as few tasks as its rows need, so that shuffles of small tables leave few files."""
    df = cut_lineage(df)
    return df.coalesce(1 + df.count() // LINKS_PER_TASK)


def similar(x: bytes, y: bytes, percent: int) -> bool:
    """Whether the sets with these sorted hashes share that percentage of their union."""
    both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
    return 100 * both >= percent * ((len(x) + len(y)) // 8 - both)


def likely_pairs(a: np.ndarray, b: np.ndarray, needed: list[int]) -> np.ndarray:
    """Positions of the pairs (row k of a, row k of b) of signatures that no batch rules out."""
    left, equal, start = np.arange(len(a)), np.zeros(len(a), int), 0
    for end, least in zip(BATCHES, needed, strict=True):
        equal = equal + (a[left, start:end] == b[left, start:end]).sum(axis=1)
        left, equal, start = left[equal >= least], equal[equal >= least], end
    return left


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, SIGNATURE)


def marked_documents(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, d1, d2, signature) per row; d1 and d2 are a digest of the set, which is null for an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, digests, signatures = [], [], []
            for t in b.column("text"):
                h = shingle_hashes(t.as_py() or b"", shingle)
                sizes.append(len(h))
                digests.append(np.frombuffer(xxhash.xxh3_128_digest(h.tobytes()), "<i8") if len(h) else (None, None))
                signatures.append(signature(h).tobytes() if len(h) else None)
            yield pa.record_batch([b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([d[0] for d in digests], pa.int64()),
                                   pa.array([d[1] for d in digests], pa.int64()), pa.array(signatures, pa.binary())],
                                  ["doc_id", "n_shingles", "d1", "d2", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, n_shingles long, d1 long, d2 long, signature binary")


def postings_of(nodes: DataFrame) -> DataFrame:
    """(band, bucket, node, weight) for every bucket that several nodes (node, signature) share. A weight is the part of a
    block that a node takes."""
    band = [F.xxhash64(F.lit(k), F.substring("signature", 1 + 2 * ROWS * k, 2 * ROWS)) for k in range(BANDS)]
    every = nodes.select("node", F.posexplode(F.array(*band)).alias("band", "bucket"))
    shared = packed(every.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"))
    return every.join(few(shared, 8), "bucket").select("band", "bucket", "node", F.lit(1.0).alias("weight"))


def neighbours(postings: DataFrame) -> DataFrame:
    """(a, b) with a < b: for each node b the least a that stands right before it in a bucket. Large
    buckets are spread over tasks, whose borders may part two neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, node = batch["bucket"].to_numpy(), batch["node"].to_numpy()
            same = bucket[1:] == bucket[:-1]
            yield pa.record_batch([pa.array(node[:-1][same]), pa.array(node[1:][same])], ["a", "b"])

    ordered = postings.select("bucket", "node").repartitionByRange("bucket", "node").sortWithinPartitions("bucket", "node")
    return ordered.mapInArrow(run, "a long, b long").where("a < b").groupBy("b").agg(F.min("a").alias("a")).select("a", "b")


def full_sets(docs: DataFrame, wanted: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """(node, hashes) of the nodes in the stored table wanted (node), read from the texts again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_hashes(t.as_py() or b"", shingle).tobytes() for t in b.column("text")]
            digests = [np.frombuffer(xxhash.xxh3_128_digest(s), "<i8") for s in sets]
            yield pa.record_batch([pa.array([d[0] for d in digests], pa.int64()), pa.array([d[1] for d in digests], pa.int64()),
                                   pa.array(sets, pa.binary())], ["d1", "d2", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    nodes = packed(nodes.select("node", "first_id", "d1", "d2").join(few(wanted, 8), "node", "left_semi"))
    ids, nodes = few(nodes.select("first_id")), few(nodes, 32)
    read = texts.join(ids, texts["doc_id"].eqNullSafe(F.col("first_id")), "left_semi").select("text")
    found = cut_lineage(read.mapInArrow(run, "d1 long, d2 long, hashes binary").join(nodes, ["d1", "d2"]).select("node", "hashes"))
    # only repeated rows give a set twice; without them the sets need no shuffle
    return found if found.count() == nodes.count() else cut_lineage(found.dropDuplicates(["node"]))


def verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Those of the stored pairs (a, b) whose full sets are similar enough."""
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(x, y, percent) for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = packed(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = full_sets(docs, ends, nodes, shingle)
    if (sets.agg(F.sum(F.length("hashes"))).first()[0] or 0) <= MOST_BROADCAST:
        sets = F.broadcast(sets)  # then no pair carries its sets through a shuffle
    x, y = (sets.select(F.col("node").alias(end), F.col("hashes").alias(name)) for end, name in (("a", "x"), ("b", "y")))
    return packed(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long"))


def likely(pairs: DataFrame, nodes: DataFrame, needed: list[int]) -> DataFrame:
    """Those of the stored pairs (a, b) that their signatures don't rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["a", "b"]).take(pa.array(likely_pairs(_signatures(batch["x"]), _signatures(batch["y"]), needed)))

    signed = few(nodes.select("node", "signature"), NODE_BYTES)
    x, y = (signed.select(F.col("node").alias(end), F.col("signature").alias(name)) for end, name in (("a", "x"), ("b", "y")))
    return packed(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long"))


def pairs_across_groups(postings: DataFrame, groups: DataFrame, nodes: DataFrame, similarity: float, needed: list[int],
                        report: str) -> DataFrame:
    """Compares nodes that share a bucket but no group (node, root) yet, each outside its bucket's largest group with all others.

    report says what of the likely pairs to return as (a, b): "best" for each such node the one whose signature agrees most,
    "nodes" every node a with a partner in band b, "links" the pairs whose full sets, in the column hashes of nodes, are similar.
    """
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for band, main, asks, others in zip(*(batch[c].to_pylist() for c in ("band", "main", "asks", "others")), strict=True):
                q, o = ({k: np.array([r[k] for r in side], np.int64) for k in ("node", "root", "n")} for side in (asks, others))
                qs, os = (np.frombuffer(b"".join(r["signature"] for r in side), "<u2").reshape(-1, SIGNATURE) for side in (asks, others))
                seen = np.zeros(len(others), bool)
                for k in range(len(asks)):  # one document against all others of the block
                    apart = o["root"] != q["root"][k]
                    apart &= np.minimum(o["n"], q["n"][k]) >= similarity * np.maximum(o["n"], q["n"][k]) - 1e-6  # else too few can be shared
                    if report != "best":
                        apart &= (o["root"] == main) | (o["node"] > q["node"][k])  # the smaller of two that ask has the pair
                    apart = np.flatnonzero(apart)
                    hit = apart[likely_pairs(np.broadcast_to(qs[k], (len(apart), SIGNATURE)), os[apart], needed)]
                    shared = (os[hit] == qs[k]).reshape(-1, BANDS, ROWS).all(axis=2)
                    hit = hit[shared.argmax(axis=1) == band]  # a pair counts in the first bucket that it shares
                    if report == "nodes":
                        seen[hit] = True
                        a.append(q["node"][k:k + 1][:len(hit)])
                        continue
                    if report == "links":
                        hit = hit[np.array([similar(asks[k]["hashes"], others[i]["hashes"], percent) for i in hit], bool)]
                    elif len(hit):
                        hit = hit[[(os[hit] == qs[k]).sum(axis=1).argmax()]]
                    a.append(np.minimum(o["node"][hit], q["node"][k]))
                    b.append(np.maximum(o["node"][hit], q["node"][k]))
                if report == "nodes":
                    a.append(o["node"][seen])
                    b.append(np.full(sum(map(len, a)) - sum(map(len, b)), band))
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    placed = postings.join(few(groups), "node", "left").select("band", "bucket", "node", "weight", F.coalesce("root", "node").alias("root"))
    parts = lambda weight, size: F.greatest(F.lit(1), F.ceil(weight / F.lit(size))).cast("int")
    mixed = placed.groupBy("bucket", "root").agg(F.sum("weight").alias("w")).groupBy("bucket").agg(
        F.count("*").alias("roots"), F.sum("w").alias("total"), F.max(F.struct("w", "root")).alias("top")).where("roots > 1")
    mixed = packed(mixed.select("bucket", F.col("top.root").alias("main"), parts(F.col("total") - F.col("top.w"), QUERIES).alias("q"),
                                parts(F.col("total"), OTHERS).alias("o")))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    spot = lambda q, o, asks: F.struct(q.alias("qk"), o.alias("ok"), F.lit(asks).alias("asks"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    spots = F.concat(F.when(F.col("root") != F.col("main"), F.transform(every("o"), lambda k: spot(part("q"), k, True))).otherwise(F.array()),
                     F.transform(every("q"), lambda k: spot(k, part("o"), False)))
    compared = [c for c in ("node", "n", "signature", "hashes") if c in nodes.columns]
    known = few(nodes.select(*compared), NODE_BYTES) if report != "links" else nodes.select(*compared)
    rows = placed.join(few(mixed, 24), "bucket").join(known, "node")
    one = F.struct("root", *compared)
    blocks = rows.select("band", "bucket", "main", one.alias("one"), F.explode(spots).alias("at")) \
        .groupBy("band", "bucket", "main", "at.qk", "at.ok") \
        .agg(F.collect_list(F.when(F.col("at.asks"), F.col("one"))).alias("asks"), F.collect_list(F.when(~F.col("at.asks"), F.col("one"))).alias("others"))
    return packed(blocks.select("band", "main", "asks", "others").mapInArrow(run, "a long, b long"))


def links_left(postings: DataFrame, groups: DataFrame, docs: DataFrame, nodes: DataFrame, similarity: float, needed: list[int],
               shingle: int) -> DataFrame:
    """All links (a, b) between nodes that share a bucket but no group yet."""
    places = packed(pairs_across_groups(postings, groups, nodes, similarity, needed, "nodes").distinct())
    sets = full_sets(docs, packed(places.select(F.col("a").alias("node")).distinct()), nodes, shingle)
    nodes = nodes.join(sets, "node")
    weights = places.join(few(nodes.select(F.col("node").alias("a"), "n")), "a").select(
        F.col("a").alias("node"), F.col("b").cast("int").alias("band"), (1 + F.col("n") / SET_UNIT).alias("weight"))
    left = packed(postings.drop("weight").join(few(packed(weights), 20), ["node", "band"]))
    return pairs_across_groups(left, groups, nodes, similarity, needed, "links")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row; component_id is the least doc_id that links reach.

    similarity is a limit in whole percent, from 0.8 on, for which bands and rows are chosen.
    """
    if not 0.8 <= similarity <= 1:
        raise ValueError("the bands find pairs with a similarity of 0.8 or more")
    needed = needed_agreement(similarity)
    marked = cut_lineage(marked_documents(docs, shingle))
    nodes = packed(
        marked.where("d1 is not null").groupBy("d1", "d2").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"),
                                                               F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()))
    postings = packed(postings_of(nodes))

    links = verified(likely(packed(neighbours(postings)), nodes, needed), docs, nodes, similarity, shingle)
    groups = connected_components(links, LINKS_PER_TASK)
    joined = lambda new: connected_components(  # links within groups are done with
        groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(new), LINKS_PER_TASK)
    while True:
        best = pairs_across_groups(postings, groups, nodes, similarity, needed, "best")
        new = verified(best, docs, nodes, similarity, shingle)
        if new.isEmpty():
            break
        groups = cut_lineage(joined(new))
    groups = cut_lineage(joined(links_left(postings, groups, docs, nodes, similarity, needed, shingle)))

    named = nodes.join(few(groups), "node", "left").select("d1", "d2", "first_id", F.coalesce("root", "node").alias("root"))
    names = packed(named.groupBy("root").agg(F.min("first_id").alias("component_id")))
    of_set = packed(named.join(few(names), "root").select("d1", "d2", "component_id"))
    return marked.join(few(of_set, 24), ["d1", "d2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("d1").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))

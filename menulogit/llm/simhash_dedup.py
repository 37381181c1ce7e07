"""Near-duplicate documents by SimHash fingerprints and an index of byte positions.

A fingerprint has eight bytes. Two fingerprints that differ in at most three bits agree
in at least five byte positions. The index has a list for each set of four positions
and their bytes. The fourteen sets are those whose position numbers cancel under exclusive
or; any five positions hold one of them, so no pair is missed. (Lists of single bytes
would hold a 256th of all fingerprints each.) Within a list the bytes that a pair shares are
counted, pairs with too few are dropped, and the rest are compared bit by bit.

Equal fingerprints are merged first, so copies cost nothing. A list longer than LONG_LIST
is split by five of its eight remaining half bytes, which leaves twelve free bits and so at
most 4,096 fingerprints. Lists give a link from each fingerprint to its group's least,
never all pairs.

Empty and null texts have fingerprint zero and are linked like others. A null doc_id is
ignored as a component's name. Repeated rows each get their own result row. An empty table
gives an empty result. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.llm.components import connected_components
from menulogit.session import cut_lineage

SHINGLE = 3
MAX_BITS = 3
SEED = 42
LONG_LIST = 4096
CHUNK = 1 << 16

_BYTE_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def _mask(places: tuple[int, ...], width: int) -> int:
    """Bits of the given places of that width, as a signed long."""
    m = sum(((1 << width) - 1) << (width * p) for p in places)
    return m - (1 << 64) if m >> 63 else m


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of UTF-8 text: a bit is set if more than half of the shingles' hashes set it."""
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    votes, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, n, CHUNK):
        part = words[at:at + CHUNK + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) for every row of docs; fp holds the 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t.as_py() or b"", shingle) for t in b.column("text")]
            yield pa.record_batch([b.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, fp long")


def groups_in_lists(lists: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For each entry, the position of the first entry its list links it to, step by step.

    lists is sorted; entries with equal values share a list. fps is unsigned.
    """
    n = len(fps)
    group = np.arange(n)
    end = np.searchsorted(lists, lists, side="right")
    left = np.arange(n)
    for step in range(1, n):
        left = left[left + step < end[left]]
        if not len(left):
            break
        apart = fps[left] ^ fps[left + step]
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        a = left[shared >= 8 - max_bits]
        a = a[np.bitwise_count(fps[a] ^ fps[a + step]) <= max_bits]
        b = a + step
        while len(a):
            ga, gb = group[a], group[b]
            open_ = ga != gb
            a, b, ga, gb = a[open_], b[open_], ga[open_], gb[open_]
            np.minimum.at(group, np.maximum(ga, gb), np.minimum(ga, gb))
            while not np.array_equal(up := group[group], group):
                group = up
    return group


def _links_in_lists(postings: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) found in the lists of postings (list..., fp); every list must be short."""
    keys = [c for c in postings.columns if c != "fp"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in chain(batches, [None]):
            now = b and pa.Table.from_batches([b])
            table = now if rest is None else rest if now is None else pa.concat_tables([rest, now])
            if table is None or not len(table):
                continue
            cols = [table[k].to_numpy() for k in keys]
            new = np.concatenate([[False], np.any([c[1:] != c[:-1] for c in cols], axis=0)])
            lists = np.cumsum(new)
            whole = len(table) if b is None else int(np.searchsorted(lists, lists[-1]))  # the last list may go on
            fps = table["fp"].to_numpy()[:whole]
            group = groups_in_lists(lists[:whole], fps.view(np.uint64), max_bits)
            moved = group != np.arange(whole)
            yield pa.record_batch([pa.array(fps[moved]), pa.array(fps[group[moved]])], ["a", "b"])
            rest = None if b is None else table.slice(whole)

    return postings.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join up all of the distinct fingerprints fp within max_bits (at most 3)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds pairs up to 3 bits apart")
    masks = [_mask(s, 8) for s in _BYTE_SETS]
    postings = distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("bytes", "key"))
    sizes = postings.groupBy("bytes", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(postings.join(sizes, ["bytes", "key"]))
    short = shared.where(F.col("n") <= LONG_LIST).select("bytes", "key", "fp")
    finer = F.array(*[F.array(*[F.lit(_mask(h, 4)) for h in combinations([2 * p + k for p in range(8) if p not in s for k in (0, 1)], 5)])
                      for s in _BYTE_SETS])
    split = (shared.where(F.col("n") > LONG_LIST)
             .select("bytes", "key", "fp", F.posexplode(F.get(finer, "bytes")).alias("halves", "mask"))
             .select("bytes", "key", "halves", F.col("fp").bitwiseAND(F.col("mask")).alias("half_key"), "fp"))
    return _links_in_lists(short, max_bits).union(_links_in_lists(split, max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) per row; component_id is the least doc_id that links reach."""
    marked = cut_lineage(fingerprints(docs, shingle))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    linked = cut_lineage(found.join(distinct, found["node"] == distinct["fp"]).select("fp", "root", "first_id"))
    names = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.join(names, "root").select("fp", "group_id")
    of_fp = distinct.join(named, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(of_fp, "fp").select("doc_id", "fp", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of docs whose doc_id names their component, one for each doc_id.

    Rows without a doc_id cannot be told apart and all stay.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named, shingle, max_bits).where("doc_id = component_id").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]) \
        .union(docs.where("doc_id is null"))

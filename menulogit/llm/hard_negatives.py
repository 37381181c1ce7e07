"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Candidates are sorted along a Hilbert curve through the dimensions that vary most, so that near vectors stand
together, and stored as Parquet, one row per block of BLOCK vectors. A block's zone map is its least and
greatest value in every dimension. With interval arithmetic it bounds the score of any
vector in the block with an anchor. An anchor reads a block only if these bounds meet one of its windows:
for positives, scores from its fifth best so far on; for negatives, the scores allowed below each positive.

Anchors are handled ANCHORS at a time: these go to all tasks, each of which keeps the best few of its
blocks for every window. No list grows with the number of candidates, and none is capped: bounds
only leave out what can't be among the best.

Vectors hold integers. Rows without label, vec_id or a full vector, or with another length than most, take no part.
A repeated vec_id is a row of its own, but never its own anchor's positive. Equal scores go by vec_id. An
anchor without another row of its label has no result. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.session import ensure_checkpoint_dir

BLOCK = 1024
ANCHORS = 16_384
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
POSITIVES = NEGATIVES = 5
LOWEST, HIGHEST = 80, 100  # a negative's score in percent of the positive's


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers (points x dimensions, below 2 ** bits)."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of the curve, widest cells first
        low = (1 << level) - 1
        for d in range(len(x)):
            upper = (x[d] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[d] ^= swap
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | (row >> level) & 1
    return place


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)


def _spreads(vectors: DataFrame) -> tuple[int, list[tuple[int, float, float]]]:
    """Usual length of a vector, and number, mean and deviation of the dimensions that vary most."""
    width = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return 0, []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = _matrix(b["vector"]).astype(float)
            yield pa.record_batch([pa.array(range(v.shape[1]), pa.int32()), pa.array([float(len(v))] * v.shape[1]), pa.array(v.sum(axis=0)),
                                   pa.array((v ** 2).sum(axis=0))], ["d", "n", "s", "q"])

    sums = vectors.where(F.size("vector") == width.n).select("vector").mapInArrow(run, "d int, n double, s double, q double")
    mean = F.sum("s") / F.sum("n")
    rows = sums.groupBy("d").agg(mean.alias("mean"), F.sqrt(F.greatest(F.sum("q") / F.sum("n") - mean * mean, F.lit(0.0))).alias("spread"))
    best = sorted(rows.collect(), key=lambda r: (-r.spread, r.d))[:CURVE_DIMENSIONS]
    return width.n, [(r.d, r["mean"], r.spread) for r in best]


def store_blocks(vectors: DataFrame, folder: str) -> DataFrame:
    """Writes vectors (vec_id, label, vector) as blocks with zone maps and reads them back."""
    width, axes = _spreads(vectors)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = _matrix(b["vector"])
            cells = np.column_stack([(v[:, d] - mean) / (spread or 1) for d, mean, spread in axes]) if len(v) else np.empty((0, 1))
            cells = np.clip((cells + 3) / 6 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(int)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(hilbert_place(cells, CURVE_BITS), pa.int64())], [*b.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, BLOCK):
                part = b.slice(at, BLOCK)
                part = part.take(pa.array(np.argsort(part["vec_id"].to_numpy(), kind="stable")))
                v = _matrix(part["vector"])
                one = lambda x: pa.array([x.tolist()], pa.list_(pa.int64()))
                yield pa.record_batch([one(v.min(axis=0)), one(v.max(axis=0)), one(part["vec_id"].to_numpy()), one(part["label"].to_numpy()),
                                       pa.array([v.astype("<i4").tobytes()])], ["low", "high", "vec_ids", "labels", "vectors"])

    placed = vectors.where(F.size("vector") == width).mapInArrow(place, "vec_id long, label int, vector array<int>, place long")
    placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "label", "vector") \
        .mapInArrow(pack, "low array<long>, high array<long>, vec_ids array<long>, labels array<long>, vectors binary").write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


class Windows:
    """The best candidates so far of every window. A window belongs to an anchor and asks for the highest
    scores from floor to ceiling among rows of its label, or of all others."""

    def __init__(self, anchor: np.ndarray, floor: np.ndarray, ceiling: np.ndarray, same_label: bool, keep: int):
        self.anchor, self.ceiling, self.same_label, self.keep = anchor, ceiling, same_label, keep
        self.floor = floor.copy()  # rises to the last kept score
        self.found = np.empty((3, 0), np.int64)  # window, score, vec_id

    def offer(self, window: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        rows = np.concatenate([self.found, [window, score, vec_id]], axis=1)
        rows = rows[:, np.lexsort([rows[2], -rows[1], rows[0]])]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - first
        self.found = rows[:, rank < self.keep]
        full = rows[:, rank == self.keep - 1]
        self.floor[full[0]] = np.maximum(self.floor[full[0]], full[1])


def _positive_part(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0)


def best_in_windows(blocks: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchor: np.ndarray, floor: np.ndarray,
                    ceiling: np.ndarray, same_label: bool, keep: int) -> DataFrame:
    """(window, score, vec_id, rank) of the best `keep` rows of every window over all blocks. anchor names each window's row of ids,
    labels and vectors; windows of one anchor stand together."""
    starts = np.searchsorted(anchor, np.arange(len(ids) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, a = Windows(anchor, floor, ceiling, same_label, keep), vectors.astype(float)
        above, below = _positive_part(a), -_positive_part(-a)
        has = np.flatnonzero(np.diff(starts))
        top = np.maximum.reduceat(ceiling, starts[has]) if len(has) else ceiling[:0]
        for batch in batches:
            for b in batch.to_pylist():
                low, high = np.array(b["low"], float), np.array(b["high"], float)
                most, least = above @ high + below @ low, above @ low + below @ high
                meets = (most[anchor] >= w.floor) & (least[anchor] <= ceiling)
                reads = np.flatnonzero(np.logical_or.reduceat(meets, starts[has])) if len(has) else has
                if not len(reads):
                    continue
                rows = has[reads]
                score = a[rows] @ np.frombuffer(b["vectors"], "<i4").reshape(len(b["vec_ids"]), -1).T  # whole numbers, exact in doubles
                bottom = np.minimum.reduceat(w.floor, starts[has])[reads]
                vec_id, label = np.array(b["vec_ids"]), np.array(b["labels"])
                near = (score >= bottom[:, None]) & (score <= top[reads][:, None])
                near &= (label == labels[rows, None]) == same_label
                if same_label:
                    near &= vec_id != ids[rows, None]
                r, c = np.nonzero(near)
                s, width = score[r, c], np.diff(starts)[rows[r]]
                window = np.repeat(starts[rows[r]], width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                s, c = np.repeat(s, width), np.repeat(c, width)
                fits = (s >= w.floor[window]) & (s <= ceiling[window])
                w.offer(window[fits], s[fits].astype(np.int64), vec_id[c[fits]])
        yield pa.record_batch([pa.array(x) for x in w.found], ["window", "score", "vec_id"])

    found = blocks.mapInArrow(run, "window long, score long, vec_id long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, keep)
    return found.groupBy("window").agg(best.alias("best")).select("window", F.posexplode("best").alias("k", "b")).select(
        "window", (-F.col("b.minus")).alias("score"), "b.vec_id", (F.col("k") + 1).alias("rank"))


def hard_negatives(vectors: DataFrame, is_anchor: F.Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among vectors
    (vec_id, label, vector array<int>). Each batch of anchors is written before the next one starts."""
    spark = vectors.sparkSession
    known = vectors.where("vec_id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)").select("vec_id", "label", "vector")
    folder = f"{ensure_checkpoint_dir(spark)}/hard-negatives-{uuid.uuid4().hex}"
    blocks = store_blocks(known, f"{folder}/blocks")
    first = blocks.select(F.length("vectors").alias("n"), F.size("vec_ids").alias("k")).first()
    width = first.n // 4 // first.k if first else 0
    anchors = known.where(is_anchor & (F.size("vector") == width))
    count = anchors.count()
    parts = max(1, -(-count // (ANCHORS // 2)))  # by hash, so parts differ a little
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for part in range(parts if count else 0):
        batch = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks().sort_by("vec_id")
        if not len(batch):
            continue
        ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        rows = batch["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        each, limit = np.arange(len(ids)), np.full(len(ids), np.inf)
        found = best_in_windows(blocks, ids, labels, rows, each, -limit, limit, True, POSITIVES).toArrow().sort_by([("window", "ascending"), ("rank", "ascending")])
        anchor, score, positive = (found[c].to_numpy() for c in ("window", "score", "vec_id"))
        if not len(anchor):
            continue
        negatives = best_in_windows(blocks, ids, labels, rows, anchor, np.ceil(LOWEST * score / 100), np.floor(HIGHEST * score / 100), False, NEGATIVES)
        windows = spark.createDataFrame(pa.table({"window": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        negatives.join(windows, "window").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(f"{folder}/found")
    return spark.read.schema(schema).parquet(f"{folder}/found")

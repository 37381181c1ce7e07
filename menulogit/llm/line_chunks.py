"""Remove passages that already occur elsewhere in the corpus.

The shortest passages are two lines with words, one after the other, and single lines that are
long. A passage is compared by its own lines alone, so it is found whatever stands around it. A
longer run of lines that two documents share consists of such pairs, and so goes as a whole. A
whole run with fewer than LONG_WORDS words stays: such lines ("Yes." after "No.", two imports)
repeat by nature.
The first copy stays, by doc_id and line; the others go. Of lines that repeat back to back one
copy stays. Lines without words go only where they stand between the lines of a passage.

Passages are compared by 128 bits of BLAKE2b, for which no two different texts are known to
agree. Equal ones are combined before the shuffle, so a passage in very many documents is no
single task's work.

A null text stays null. Rows with equal doc_id and text count as one document and are
treated alike. An empty table gives an empty result. The other columns pass through; one
named like a result column is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A line is long from so many words on, or so many bytes, as some scripts do not part words.
LONG_WORDS = 10
LONG_BYTES = 100

_IN_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]")


def n_words(line: bytes) -> int:
    """Words of a line; where these are very long, as in scripts that do not part words, more by its bytes."""
    return max(len(line.split()), len(line) * LONG_WORDS // LONG_BYTES)


def shortest_passages(lines: list[bytes]) -> list[tuple[int, int]]:
    """(first line, number of lines) of each two lines with words in a row and each long line."""
    worded = [k for k, x in enumerate(lines) if _IN_WORD.search(x)]
    long = [(k, 1) for k in worded if n_words(lines[k]) >= LONG_WORDS]
    return long + [(a, z - a + 1) for a, z in zip(worded, worded[1:], strict=False)]


def line_passages(docs: DataFrame) -> DataFrame:
    """(place (doc_id, body, first_line), n_lines, head, tail, high, low) of each shortest passage. head and tail are
    the words of its first line and of its last one, if another; high and low are its digest."""
    kind = pa.struct([("doc_id", pa.int64()), ("body", pa.int64()), ("first_line", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, digests = [], bytearray()
            for k, text in enumerate(b.column("text").to_pylist()):
                lines = text.split(b"\n")
                for a, n in shortest_passages(lines):
                    found.append((k, a, n, n_words(lines[a]), n_words(lines[a + n - 1]) if n > 1 else 0))
                    digests += blake2b(b"\n".join(lines[a:a + n]), digest_size=16).digest()
            row, first, n_lines, head, tail = np.array(found, np.int32).reshape(-1, 5).T
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            place = pa.StructArray.from_arrays([b.column("doc_id").take(pa.array(row)), b.column("body").take(pa.array(row)), pa.array(first)], fields=list(kind))
            yield pa.record_batch([place, *map(pa.array, (n_lines, head, tail, high, low))], ["place", "n_lines", "head", "tail", "high", "low"])

    rows = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("body"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "place struct<doc_id:long,body:long,first_line:int>, n_lines int, head int, tail int, high long, low long")


def long_runs(spans: list[dict]) -> list[tuple[int, int]]:
    """(first line, number of lines) of the whole runs that passages with lines in common make up, without the short ones."""
    runs, last = [], -1
    for s in sorted(spans, key=lambda s: (s["first_line"], s["n_lines"])):
        end = s["first_line"] + s["n_lines"] - 1
        if s["first_line"] > last:
            runs.append([s["first_line"], end, s["head"] + s["tail"]])
        elif end > last:  # it shares its first line with the run
            runs[-1][1:] = end, runs[-1][2] + s["tail"]
        last = max(last, end)
    return [(a, z - a + 1) for a, z, words in runs if words >= LONG_WORDS]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, body, spans): the runs of lines (first_line, n_lines) that repeat earlier passages."""
    passages = line_passages(docs)
    repeated = passages.groupBy("high", "low").agg(F.min("place").alias("first"), F.max("place").alias("last")) \
        .where("first <> last").select("high", "low", "first")
    later = passages.join(repeated, ["high", "low"]).where("place <> first")
    found = later.groupBy("place.doc_id", "place.body").agg(F.collect_set(F.struct("place.first_line", "n_lines", "head", "tail")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs = [[{"first_line": a, "n_lines": n} for a, n in long_runs(spans)] for spans in b["spans"].to_pylist()]
            kind = pa.list_(pa.struct([("first_line", pa.int32()), ("n_lines", pa.int32())]))
            yield pa.record_batch([b["doc_id"], b["body"], pa.array(runs, kind)], ["doc_id", "body", "spans"])

    return found.mapInArrow(run, "doc_id long, body long, spans array<struct<first_line:int,n_lines:int>>").where("size(spans) > 0")


def without_repeats(docs: DataFrame) -> DataFrame:
    """docs with repeated passages cut from text, and the columns n_lines and n_removed."""
    spans = repeated_passages(docs).select(F.struct("doc_id", "body").alias("key"), "spans")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*kept).alias("doc"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("body")).alias("key"))
    cut = rows.join(spans, "key", "left").select("doc", "spans", F.split("doc.text", "\n", -1).alias("lines"))
    gone = F.flatten(F.transform("spans", lambda s: F.sequence(s["first_line"], s["first_line"] + s["n_lines"] - 1)))
    left = cut.select("doc", "lines", F.when(F.col("spans").isNotNull(), F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)).alias("left"))
    text = F.when(F.col("left").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n"))
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return left.select(*[text.alias(c) if c == "text" else F.col(f"doc.{c}") for c in kept], n_lines.alias("n_lines"),
                       F.when(F.col("left").isNull(), 0).otherwise(n_lines - F.size("left")).alias("n_removed"))

"""Token counts of every prefix of a text, found in one pass.

Some tokenizers drop white space and so encode each word by itself. Then the count of a
prefix is that of the prefix one word shorter plus the last word's own count. The table of
these counts answers how many tokens a text has, where to cut it for a budget, and how
many tokens any run of words takes, without encoding anything again. Each distinct word is encoded once by
the tokenizer itself, so counts equal the library's, special strings in the text included.

Prefixes end after a word (a run of characters other than ASCII white space) and are
measured in bytes of UTF-8. A null or empty text has the one prefix of no tokens. Repeated
rows each get a result; extra columns are not read; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20
MEMO = 500_000

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_ends(body: np.ndarray) -> np.ndarray:
    """Position after each word in UTF-8 bytes."""
    blank = _BLANK[body]
    return np.flatnonzero(~blank & np.append(blank[1:], True)) + 1


class WordCounter:
    """Tokens of single words, by the library's own tokenizer; definition is its JSON file's text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.memo = Tokenizer.from_str(definition), {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        if ids(" one\n two") != ids("one") + ids("two"):
            raise ValueError("this tokenizer does not encode each word by itself")

    def counts(self, words: list[bytes]) -> np.ndarray:
        memo = self.memo
        if len(memo) > MEMO:
            memo.clear()
        if new := list(set(words).difference(memo)):
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
            memo.update((w, len(e)) for w, e in zip(new, found, strict=True))
        return np.fromiter(map(memo.__getitem__, words), np.int64, len(words))


def prefix_table(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_bytes, ends, counts): tokens in the text up to each end, from the empty prefix on."""

    def tables(counter: WordCounter, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        body = b"\n".join(texts)
        ends = word_ends(np.frombuffer(body, np.uint8))
        tokens = np.concatenate([[0], np.cumsum(counter.counts(body.split()))])
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        first = np.searchsorted(ends, begins, side="right")
        sizes = np.diff(first)
        # each text's row starts with the empty prefix
        rows = np.concatenate([[0], np.cumsum(sizes + 1)])
        at, count = np.zeros(rows[-1], np.int64), np.zeros(rows[-1], np.int64)
        own = np.ones(rows[-1], bool)
        own[rows[:-1]] = False
        at[own] = ends - np.repeat(begins[:-1], sizes)
        count[own] = tokens[1:] - np.repeat(tokens[first[:-1]], sizes)
        return rows, at, count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(definition)
        for b in batches:
            texts, ids, at = [t or b"" for t in b.column("text").to_pylist()], b.column("doc_id"), 0
            while at < len(texts):
                end, held = at, 0
                while end < len(texts) and held < CHUNK:
                    held, end = held + len(texts[end]), end + 1
                rows, ends, counts = tables(counter, texts[at:end])
                lists = [pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(x, pa.int32())) for x in (ends, counts)]
                yield pa.record_batch([ids.slice(at, end - at), pa.array([len(t) for t in texts[at:end]], pa.int64()), *lists],
                                      ["doc_id", "n_bytes", "ends", "counts"])
                at = end

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, n_bytes long, ends array<int>, counts array<int>")


def token_count() -> Column:
    """Tokens of the whole text, from its prefix table."""
    return F.element_at("counts", -1).cast("long")


def longest_prefix(budget: int) -> Column:
    """Bytes of the longest prefix of whole words with at most `budget` tokens."""
    within = F.when(token_count() <= budget, F.size("counts")).otherwise(F.size(F.filter("counts", lambda c: c <= budget)))
    return F.element_at("ends", within)

"""Find benchmark items inside documents, exact or slightly changed.

Each document is read in windows as long as an item. A window's SimHash fingerprint is
looked up in an index of the items' fingerprints: a fingerprint within MAX_BITS of the
item's differs from it by at most one bit in some byte, and the index lists every item
under each of its bytes and all bytes one bit away. Items found there are verified by the
weighted similarity of their word shingles: the smaller counts over the larger counts.
A text shorter than an item is compared with it as a whole.

A window can only reach the wanted similarity if enough of its shingles occur in some
item. A bit table of the items' shingles, of bounded size, rules out the other windows first.

The index is sent to the tasks in blocks of at most BLOCK_WORDS words of items; a larger
benchmark is searched for block by block. Words are runs of ASCII letters, digits and
underscores and of other characters except signs, in lower case. Items shorter than a shingle are compared as a single shingle.
Null and empty texts match nothing, and null or wordless items are never found. Repeated
items each match. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
MAX_BITS = 15
BLOCK_WORDS = 2_000_000

CHUNK = 1 << 20
PIECE = 1 << 16

_SIGNS = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]+")
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])
_POWERS = np.cumprod(np.full(4096, _SPREAD))


class Words:
    """The words of a plain text: where each starts and ends, and its hash."""

    @staticmethod
    def plain(text: str | None) -> bytes:
        text = (text or "").lower()
        return (text if text.isascii() else _SIGNS.sub(" ", text)).encode("utf-8", "replace")

    def __init__(self, body: bytes):
        self.body = body
        every, at, parts = np.frombuffer(self.body, np.uint8), 0, []
        while at < len(every):  # in pieces that end between words
            end = at + CHUNK
            while end < len(every) and _IN_WORD[every[end]]:
                end += 1
            parts.append((at, self.split(every[at:end])))
            at = end
        join = lambda k, kind: np.concatenate([p[k] for _, p in parts]).astype(kind) if parts else np.zeros(0, kind)
        offsets = np.repeat([at for at, _ in parts], [len(p[0]) for _, p in parts]).astype(np.int64)
        self.starts, self.ends, self.hashes = join(0, np.int64) + offsets, join(1, np.int64) + offsets, join(2, np.uint64)

    @staticmethod
    def split(body: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = np.concatenate([[False], _IN_WORD[body], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return starts, ends, np.zeros(0, np.uint64)
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)
        letters = body[inside[1:-1]].astype(np.uint64) + np.uint64(1)
        return starts, ends, np.add.reduceat(letters * _POWERS[place & 4095], first)

    def __len__(self) -> int:
        return len(self.starts)

    def grams(self, start: int, size: int, shingle: int) -> Counter:
        """Counts of the word shingles in `size` words from start."""
        words = [self.body[a:b] for a, b in zip(self.starts[start:start + size], self.ends[start:start + size], strict=True)]
        return Counter(zip(*(words[k:] for k in range(shingle)), strict=False))


def shingle_hashes(words: np.ndarray, shingle: int) -> np.ndarray:
    """A hash for each run of `shingle` words, from the words' hashes."""
    n = len(words) - shingle + 1
    out = np.zeros(max(0, n), np.uint64)
    for k in range(shingle if n > 0 else 0):
        out = (out ^ words[k:k + n]) * _SPREAD
        out ^= out >> np.uint64(29)
    return out


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How often each bit is set in the hashes before each position."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums


def window_fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the `size` shingles from each start."""
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1, bitorder="little").view("<u8").ravel()


def weighted_similarity(a: Counter, b: Counter) -> float:
    shared = sum(min(n, b[k]) for k, n in a.items())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


class ItemIndex:
    """Fingerprints of one block of items, listed by length, byte position and byte."""

    def __init__(self, items: list[tuple[int, str]], shingle: int = SHINGLE, similarity: float = SIMILARITY):
        self.similarity = similarity
        self.items = [(i, w) for i, t in items if len(w := Words(Words.plain(t)))]
        self.sizes = sorted({len(w) for _, w in self.items})
        self.of_size = {n: min(n, shingle) for n in self.sizes}
        shared = 2 * similarity / (1 + similarity)  # of the shingles of two texts of one length
        self.needed = {n: int(np.ceil(shared * (n - s + 1) - 1e-9)) for n, s in self.of_size.items()}
        # of a whole text that is shorter than the item
        self.needed_short = {n: int(np.ceil(similarity * (n - s + 1) - 1e-9)) for n, s in self.of_size.items()}
        count = sum(len(w) for _, w in self.items)
        self.shift = np.uint64(64 - min(28, max(16, (64 * count).bit_length())))
        self.known = {s: np.zeros(1 << (64 - int(self.shift)), bool) for s in set(self.of_size.values())}
        fps = np.zeros(len(self.items), np.uint64)
        for k, (_, w) in enumerate(self.items):
            s = self.of_size[len(w)]
            h = shingle_hashes(w.hashes, s)
            self.known[s][h >> self.shift] = self.known[s][h * _SPREAD >> self.shift] = True
            fps[k] = window_fingerprints(bit_sums(h), np.zeros(1, np.int64), len(h))[0]
        near = np.array([0] + [1 << b for b in range(8)], np.uint64)
        at = np.arange(8, dtype=np.uint64)
        bytes_ = (fps[:, None] >> (at * np.uint64(8))) & np.uint64(255)
        lengths = np.array([len(w) for _, w in self.items], np.uint64)
        keys = self.key(lengths[:, None, None], at[None, :, None], bytes_[:, :, None] ^ near)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.listed, self.fps = keys.ravel()[order], order // (8 * len(near)), fps

    @staticmethod
    def key(length, at, byte):
        return (np.uint64(2048) * length) | (at << np.uint64(8)) | byte

    def is_known(self, hashes: np.ndarray, shingle: int) -> np.ndarray:
        """False only for shingles that no item has; true for few others."""
        table = self.known[shingle]
        maybe = table[hashes >> self.shift]
        maybe[maybe] = table[hashes[maybe] * _SPREAD >> self.shift]
        return maybe

    def may_hold(self, texts: list[str | None]) -> np.ndarray:
        """False for texts with too few known shingles for any item; reads texts joined together."""
        out, at = np.zeros(len(texts), bool), 0
        while at < len(texts):
            end, held = at, 0
            while end < len(texts) and held < CHUNK:
                held, end = held + len(texts[end] or ""), end + 1
            bodies = [Words.plain(t) for t in texts[at:end]]
            words = Words(b"\n".join(bodies))
            bounds = np.searchsorted(words.starts, np.cumsum([0] + [len(b) + 1 for b in bodies]))
            for s in self.known:
                seen = np.zeros(len(words) + 1, np.int64)
                hits = np.cumsum(self.is_known(shingle_hashes(words.hashes, s), s))
                seen[1:len(hits) + 1] = hits
                seen[len(hits) + 1:] = hits[-1] if len(hits) else 0
                sizes = [n for n in self.sizes if self.of_size[n] == s]
                least, least_short = (min(needed[n] for n in sizes) for needed in (self.needed, self.needed_short))
                out[at:end] |= np.diff(seen[bounds]) >= np.where(np.diff(bounds) < sizes[-1], least_short, least)
            at = end
        return out

    def candidates(self, fps: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, item) for all items of the size given for the window and within MAX_BITS of it."""
        at = np.arange(8, dtype=np.uint64)
        bytes_ = (fps[:, None] >> (at * np.uint64(8))) & np.uint64(255)
        keys = self.key(sizes.astype(np.uint64)[:, None], at, bytes_).ravel()
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        n = high - low
        window = np.repeat(np.arange(len(keys)) // 8, n)
        item = self.listed[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        near = np.bitwise_count(fps[window] ^ self.fps[item]) <= MAX_BITS
        pairs = np.unique(window[near] * len(self.items) + item[near])
        return zip((pairs // len(self.items)).tolist(), (pairs % len(self.items)).tolist(), strict=True)

    def windows(self, hashes: np.ndarray, shingle: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first word, fingerprint, item size) of all windows with enough known shingles: item-sized ones, and the whole text for longer items."""
        sizes = [n for n in self.sizes if self.of_size[n] == shingle]
        for piece in range(0, len(hashes), PIECE):
            part = hashes[piece:piece + PIECE + sizes[-1]]
            seen = np.concatenate([[0], np.cumsum(self.is_known(part, shingle))])
            found, sums = [], None
            for size in sizes:
                n = size - shingle + 1
                if len(hashes) < n:
                    if piece == 0 and seen[-1] >= self.needed_short[size]:
                        sums = bit_sums(part) if sums is None else sums
                        found.append((np.zeros(1, np.int64), window_fingerprints(sums, np.zeros(1, np.int64), len(part)), np.full(1, size)))
                elif seen[-1] >= self.needed[size] and len(part) >= n:
                    starts = np.flatnonzero(seen[n:] - seen[:-n] >= self.needed[size])
                    if len(starts):
                        sums = bit_sums(part) if sums is None else sums
                        found.append((piece + starts, window_fingerprints(sums, starts, n), np.full(len(starts), size)))
            if found:
                yield tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def found_in(self, text: str | None) -> list[tuple[int, float, int]]:
        """(item_id, similarity, first word) of each item in the text, at its best window."""
        words = Words(Words.plain(text))
        best: dict[int, tuple[float, int]] = {}
        for shingle in self.known:
            for starts, fps, sizes in self.windows(shingle_hashes(words.hashes, shingle), shingle):
                for w, k in self.candidates(fps, sizes):
                    if best.get(k, (0,))[0] == 1:
                        continue
                    own = words.grams(int(starts[w]), int(sizes[w]), shingle)
                    alike = weighted_similarity(own, self.items[k][1].grams(0, int(sizes[w]), shingle))
                    if alike >= self.similarity and alike > best.get(k, (0,))[0]:
                        best[k] = (alike, int(starts[w]))
        return [(self.items[k][0], alike, at) for k, (alike, at) in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks that hold BLOCK_WORDS words at most, or one item."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        size = len(Words(Words.plain(row[1])))
        if block and held + size > BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append((row[0], row[1]))
        held += size
    if block:
        yield block


def _search(block: list[tuple[int, str]]):
    """A column function that finds a block's items in texts; each task builds the index once."""
    made: list[ItemIndex] = []
    names = ("item_id", "similarity", "first_word")

    @F.pandas_udf("array<struct<item_id:bigint,similarity:double,first_word:int>>")
    def search(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(ItemIndex(block))
        maybe = made[0].may_hold(list(texts))
        found = [made[0].found_in(t) if m else [] for t, m in zip(texts, maybe, strict=True)]
        return pd.Series([[dict(zip(names, x, strict=True)) for x in items] for items in found])

    return search


def items_in(text: Column, benchmark: DataFrame) -> Column:
    """An array of the items (item_id, similarity, first_word) that each text holds."""
    found = [_search(block)(text) for block in _blocks(benchmark)]
    return F.concat(*found) if found else F.array().cast("array<struct<item_id:bigint,similarity:double,first_word:int>>")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every item found in a document."""
    return docs.select("doc_id", items_in(F.col("text"), benchmark).alias("items")).select("doc_id", F.inline("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that hold no benchmark item."""
    marked = docs.select(F.struct("*").alias("doc"), items_in(F.col("text"), benchmark).alias("items"))
    return marked.where(F.size("items") == 0).select("doc.*")

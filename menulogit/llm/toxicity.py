"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelt word
is close to the word it stems from. A text is read in bags of BAG neighbouring words; a bag's
vector is the average of its words', weighted by rarity, and a softmax over two classes scores it. The text gets the
score of its highest bag, so a few words weigh as much in a long text as in a short one.

Embeddings and softmax are trained together on the driver, from at most MAX_EACH texts of each
class that are LONGEST characters at most, chosen by a hash of doc_id; every text is scored whole,
by tasks. Two-class softmax needs only the difference of the classes, so after training an n-gram is one number.

Null and empty texts score as a bag without words. Null labels are not learnt from. If the
labelled rows lack a class, every text gets that model's constant score. Repeated rows are
scored alike; extra columns are not read; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
BAG = 16
SIZE = 8
MAX_EACH = 2000
LONGEST = 20_000
MEMO = 500_000

_WORD = re.compile(r"\w+")
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) for each character n-gram of each word, the word's ends included."""
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, buckets = [], []
    for n in GRAMS:
        inside = np.flatnonzero(word[n - 1:] == word[:len(word) - n + 1])
        mixed = np.full(len(inside), n, np.uint64)
        for k in range(n):
            mixed = (mixed ^ letters[inside + k]) * _SPREAD
            mixed ^= mixed >> np.uint64(31)
        owners.append(word[inside])
        buckets.append((mixed % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


class Model(NamedTuple):
    """After training: a number per bucket, rarity of known words and of others, log odds of no words."""

    grams: np.ndarray
    rarity: dict[str, float]
    unknown: float
    offset: float

    def word_values(self, words: list[str]) -> np.ndarray:
        word, bucket = word_grams(words)
        mean = np.bincount(word, self.grams[bucket], len(words)) / np.bincount(word, minlength=len(words))
        return mean * np.array([self.rarity.get(w, self.unknown) for w in words])

    def scores(self, texts: list[str | None], memo: dict[str, float]) -> list[float]:
        """Probability of label 1 of each text's highest bag; memo keeps the words' values."""
        tops = []
        for at in range(0, len(texts), 64):
            read = [words_of(t) for t in texts[at:at + 64]]
            if len(memo) > MEMO:
                memo.clear()
            if new := list(set().union(*read).difference(memo)):
                memo.update(zip(new, self.word_values(new).tolist(), strict=True))
            for words in read:
                run = np.zeros(len(words) + 1)
                np.cumsum(np.fromiter(map(memo.__getitem__, words), float, len(words)), out=run[1:])
                tops.append((run[BAG:] - run[:-BAG]).max() if len(words) >= BAG else run[-1])
        return (1 / (1 + np.exp(-np.clip(np.array(tops) / BAG + self.offset, -30, 30)))).tolist()


def train(texts: list[str], labels: list[int], least: int = 3, rounds: int = 150, early: int = 20, rate: float = 0.2,
          seed: int = 5) -> Model:
    """Fit embeddings and softmax to texts labelled 0 or 1.

    Words in fewer than `least` texts are left out. Each round learns from the highest
    bag of each text; the first `early` rounds also from random bags of the texts labelled 1,
    as the highest ones mean little yet.
    """
    y = np.array(labels, float)
    if not 0 < y.sum() < len(y):
        return Model(np.zeros(BUCKETS), {}, 1.0, 5.0 if len(y) and y[0] else -5.0)
    common = Counter(w for t in texts for w in set(words_of(t)))
    known = [w for w, n in common.items() if n >= least]
    place = {w: k for k, w in enumerate(known, 1)}
    rarity = np.array([0.0, *(np.log(len(y) / common[w]) + 0.1 for w in known)])
    rows = [np.array([place.get(w, 0) for w in words_of(t)] + [0] * BAG, np.int32) for t in texts]
    ends = np.cumsum([len(r) for r in rows])
    begins, words = ends - [len(r) for r in rows], np.concatenate(rows)
    word, bucket = word_grams(known) if known else (np.zeros(0, int), np.zeros(0, int))
    share = (1 / np.maximum(np.bincount(word + 1, minlength=len(rarity)), 1)) * rarity
    weight = np.where(y == 1, 1 / (2 * y.sum()), 1 / (2 * (len(y) - y.sum())))
    toxic = np.repeat(np.flatnonzero(y == 1), 8)

    rng = np.random.default_rng(seed)
    params = [np.zeros((BUCKETS, SIZE)), rng.normal(0, 1, SIZE), np.zeros(1)]
    mean, spread = [np.zeros_like(p) for p in params], [0.0] * 3
    for step in range(1, rounds + 1):
        vectors, softmax, offset = params
        value = np.bincount(word + 1, (vectors @ softmax)[bucket], len(rarity)) * share
        run = np.concatenate([[0], np.cumsum(value[words])])
        bag = run[BAG:] - run[:-BAG]
        text = np.arange(len(y))
        at = np.array([a + np.argmax(bag[a:b - BAG + 1]) for a, b in zip(begins, ends, strict=True)])
        if step <= early:
            text = np.concatenate([text, toxic])
            at = np.concatenate([at, begins[toxic] + (rng.random(len(toxic)) * (ends - begins - BAG + 1)[toxic]).astype(int)])
        times = np.bincount(text, minlength=len(y))
        error = (1 / (1 + np.exp(-np.clip(bag[at] / BAG + offset[0], -30, 30))) - y[text]) * (weight / times)[text]
        of_word = np.bincount(words[at[:, None] + np.arange(BAG)].ravel(), np.repeat(error / BAG, BAG), len(rarity)) * share
        of_gram = np.bincount(bucket, of_word[word + 1], BUCKETS)
        slopes = [np.outer(of_gram, softmax), vectors.T @ of_gram, np.array([error.sum()])]
        for k, g in enumerate(slopes):  # one step size per parameter array, so common n-grams move most
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (np.max(g * g) - spread[k])
            params[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-9)
    return Model(params[0] @ params[1], dict(zip(known, rarity[1:].tolist(), strict=True)),
                 float(np.log(len(y) / least) + 0.1), float(params[2][0]))


def training_rows(docs: DataFrame, labels: DataFrame, max_each: int = MAX_EACH) -> tuple[list[str], list[int]]:
    """Texts and labels of at most max_each rows of each class, the first by a hash of doc_id."""
    short = F.length("text") <= LONGEST
    known = docs.where(short).select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id").distinct()
    first = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_each) for y in (0, 1)]
    # only now are texts read, those of 2 * max_each ids at most
    rows = docs.where(short).select("doc_id", "text").join(F.broadcast(first[0].union(first[1])), "doc_id").distinct().collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["toxic"]))
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of docs."""
    memo: dict[str, float] = {}

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts), memo), dtype=float)

    return docs.select("doc_id", run("text").alias("score"))

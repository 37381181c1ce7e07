"""Mix sources to target weights by systematic sampling of whole documents.

Each source gets a target number of words. A document's expected number of copies is
its source's target over its source's size. Copies are summed along an order of the
source's documents, one random offset is added, and a document is taken once for each
integer that its part of the sum crosses. No document strays from its expected copies by one or more.

The order runs from long to short documents, so the words taken stay close to the
target: an error made on one document is made good by one of nearly the same length.
The running count is split by length class and hash bucket, so a source that holds most
rows is counted by many tasks.

Nulls: a null text has size zero; null sources form one source, last in order. Rows
that repeat are separate documents. A source without words has target zero and is not
taken. An empty table gives an empty result. Input columns that share a name with a
result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source; sizes has one row per source with source_size.

    Weights repeat along the sources in code point order, null last. Without limits a
    source would get level * weight. Where that exceeds `most` times its size the rest is
    shared by the others, which raises the level. Going through sources by limit per weight,
    the level that results if all before are held at their limit peaks at the final level.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = by_limit.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    free = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / free)
    return levels.select("source", "source_size",
                         F.least(limit, F.max("level").over(every) * F.col("weight")).alias("target"))


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
               seed: int = 11, carry: tuple[str, ...] = ("*",)) -> DataFrame:
    """One row per document: doc (a struct of the columns in carry), size, source_size, target and copies.

    docs needs the columns doc_id, text and source.
    """
    size = word_count(F.col("text"))
    sized = docs.select(F.struct(*carry).alias("doc"), "doc_id", "source", size.alias("size"),
                        F.xxhash64("text").alias("tie"))
    # two leading bits below the highest: four classes to each doubling of the length
    digits = F.length(F.bin("size"))
    sized = sized.withColumns({
        "class": (digits * 8 + F.expr("shiftright(size, greatest(length(bin(size)) - 3, 0))")).cast("int"),
        "bucket": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "tie"), F.lit(BUCKETS)).cast("int"),
        "named": F.col("source").isNotNull(), "name": F.coalesce("source", F.lit(""))})
    keys = ["named", "name", "class", "bucket"]
    parts = sized.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("size").alias("part_size"))
    along = W.partitionBy("named", "name").orderBy(F.desc("class"), "bucket").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
    targets = source_targets(
        parts.groupBy("named", "name").agg(F.sum("part_size").alias("source_size"))
        .select(F.when(F.col("named"), F.col("name")).alias("source"), "source_size"), weights, share, most)
    targets = targets.select(F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("name"),
                             "source_size", "target")
    starts = parts.select(*keys, "before").join(targets, ["named", "name"])
    placed = sized.join(starts, keys)
    place = F.col("before") + F.row_number().over(W.partitionBy(*keys).orderBy(F.desc("size"), "doc_id", "tie"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "named", "name"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    each = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))
    return (placed.withColumns({"place": place, "each": each, "offset": offset})
            .withColumn("copies", F.floor(F.col("place") * F.col("each") + F.col("offset"))
                        - F.floor((F.col("place") - 1) * F.col("each") + F.col("offset")))
            .select("doc", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of docs, each as often as the mix takes it."""
    taken = mix_copies(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")

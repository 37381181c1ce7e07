"""Rule-based quality filter: measures of each text, then one projection of thresholds.

Everything is built-in column functions. Words are runs of characters other than
ASCII white space. A null text has no words and fails; an empty table gives an empty
result. Columns of the input other than the text are passed through, and a column
whose name is also a measure's is replaced.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with on as are was be by this at from or not have an "
    "le la les de des du et un une en que qui est dans pour par sur au aux ce il ne pas "
    "der die das und ist von zu den mit dem ein eine nicht auf für im sich auch als des "
    "el los las del y en es por una con para no se lo al su más como"
).split()


class Rule(NamedTuple):
    """A measure divided by another (or by one) must lie between two bounds."""

    name: str
    measure: str
    per: str | None
    least: float | None
    most: float | None


RULES = (
    Rule("length", "n_words", None, 20, None),
    Rule("word_length", "word_chars", "n_words", 2, 15),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.06, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")


def _repeat_words(grams: Column) -> Column:
    """Words covered by windows whose hash occurs more than once.

    Sorting (hash, position) puts equal windows side by side. The covered words are
    then the union of the repeated windows' ranges.
    """
    ordered = F.array_sort(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(rows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
        kept = F.filter(rows, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.array_sort(F.transform(kept, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    # each array is bound once, as the only element of an outer array
    bind = lambda value, f: F.transform(F.array(value), f)[0]
    return bind(ordered, lambda rows: bind(starts(rows), covered))


def text_measures(docs: DataFrame) -> DataFrame:
    """The columns of docs, then the measures of each whole text, as longs.

    Repeated windows are told apart by a 64-bit hash of their words.
    """
    kept = [c for c in docs.columns if c not in MEASURES]
    split = docs.select(F.struct(*kept).alias("doc"), F.coalesce("text", F.lit("")).alias("body")).withColumn(
        "words", F.regexp_extract_all("body", F.lit(WORD), F.lit(0)))
    hashed = split.select(
        "doc", "body", F.size("words").alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.size(F.filter("words", lambda w: w.isin(sorted(set(STOP_WORDS))))).alias("stops"),
        F.filter(F.split("body", "\n", -1), lambda x: x.rlike(WORD)).alias("lines"))
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    grams = F.when(F.col("n") >= WINDOW, F.transform(F.sequence(F.lit(0), F.col("n") - WINDOW), window))
    g = F.col("grams")
    return hashed.withColumn("grams", grams).select(
        "doc.*",
        F.col("n").cast("long").alias("n_words"),
        F.length(F.translate("body", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(g)) < F.size(g), _repeat_words(g)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.col("stops").cast("long").alias("n_stop_words"))


def compiled(rules: tuple[Rule, ...] = RULES) -> dict[str, Column]:
    """One boolean column per rule: true if the text passes it."""
    out = {}
    for r in rules:
        value = F.col(r.measure).cast("double")
        if r.per:
            value = F.try_divide(value, F.col(r.per).cast("double"))
        tests = [F.lit(True)]
        if r.least is not None:
            tests.append(value >= r.least)
        if r.most is not None:
            tests.append(value <= r.most)
        passed = tests[0]
        for t in tests[1:]:
            passed = passed & t
        out[r.name] = F.coalesce(passed, F.lit(False))
    return out


def apply_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds base_failed, kept and failed_rules in one projection over the measures."""
    verdicts = compiled(rules)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    every = ~base
    for v in verdicts.values():
        every = every & v
    failed = F.array_compact(F.array(*[F.when(~v, F.lit(k)) for k, v in verdicts.items()]))
    before = [c for c in measured.columns if c not in ("base_failed", "kept", "failed_rules")]
    return measured.select(*before, base.alias("base_failed"), every.alias("kept"), failed.alias("failed_rules"))


def good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of docs whose text passes every rule, with their own columns."""
    packed = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    # A filter is not moved below a column that depends on the partition. Below the measures it
    # would spell them out again for each use, and inside the window's function for each word.
    measured = text_measures(packed).withColumn("part", F.spark_partition_id())
    return apply_rules(measured, rules).where("kept and part >= 0").select("doc.*")

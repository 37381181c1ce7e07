"""Each respondent's model terms as one row of arrays.

Coefficients are the only input that grows with respondents x terms. They move between machines
once, already packed: every task numbers the terms of its rows, counts repeats and sends one row of lists
for each respondent. Where these meet, a respondent's repeats collapse and the terms of equal keys add up.

A term's key is (model_category, item_id, kind, source_item_id, level). Each alternative has a constant, of
kind KIND_BASE, with all that no price changes: the sum of its constants, the fixed cross effects of the
traffic model, and counts and sums over its terms.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.functions.columns import bounded_table
from menulogit.operators.features import KIND_BASE, KIND_CROSS, KIND_PARTWORTH
from menulogit.operators.prepare import SPELLING, counts_in_model, spelled_terms
from menulogit.settings import NONE_ITEM_ID

# Tasks get the functions of this module with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Respondent columns beside the terms. All are numeric (the segment as a code into `ChoiceModel.segments`).
RESPONDENT_ATTRIBUTES = ["basket_size", "segment_code", "cluster", "weight_resp", "gc_resp", "gc_coeff"]
TERM_KEY = ["model_category", "item_id", "kind", "source_item_id", "level"]
KEY_TYPES = "struct<model_category:long,item_id:long,kind:int,source_item_id:long,level:int>"
SOURCE = ["item_id", "model_category", "term_kind", "level", "cross_effect_item_id", "pw_item_id"]  # what coefficients say of a term
VALUES = ["estimate_value", "wt", "model_calib_factor"]
PACKED = "resp_id long, code array<int>, estimate_value array<double>, wt array<double>, model_calib_factor array<double>, copies array<long>"
ARRAYS = "term array<int>, beta array<double>, beta_trf array<double>, constant array<int>, n_terms array<long>, sum_mcf array<double>, sum_wt array<double>"
PIECES = 1000  # packed rows that a task merges at once
LEAST_PARTS = 32  # of the respondents, for sums


@dataclass(frozen=True)
class ChoiceSet:
    """The alternatives of one choice set. Position 0 is the none option."""

    category: int
    items: np.ndarray
    terms: list[np.ndarray]     # term numbers of each alternative, its constant first
    features: list[np.ndarray]  # the feature that each of them is multiplied by

    @property
    def constants(self) -> list[int]:
        return [int(terms[0]) for terms in self.terms]

    @property
    def reads(self) -> np.ndarray:
        return np.unique(np.concatenate(self.features))


@dataclass(frozen=True)
class TermBook:
    """The terms of a model, numbered, and each respondent's terms as arrays."""

    keys: list[dict]                # what each term number stands for
    features: dict[tuple, int]      # number of each (kind, source_item_id, level)
    sets: list[ChoiceSet]
    respondents: DataFrame          # resp_id, attributes, term, beta, beta_trf, and sums of each alternative

    @property
    def n_terms(self) -> int:
        return len(self.keys)

    def rows(self) -> DataFrame:
        """(resp_id, TERM_KEY, beta, beta_trf): one row per respondent and term."""
        keys = F.from_json(F.lit(json.dumps(self.keys)), f"array<{KEY_TYPES}>")
        return self.respondents.select("resp_id", F.explode(F.arrays_zip("term", "beta", "beta_trf")).alias("t")) \
            .select("resp_id", keys[F.col("t.term")].alias("key"), "t.beta", "t.beta_trf").select("resp_id", "key.*", "beta", "beta_trf")


def for_sums(respondents: DataFrame) -> DataFrame:
    """The respondents in only as many parts as keep all cores busy.

    Sums of price lists are as large as lists x menu in every part, so what is shuffled would otherwise grow with
    lists x respondents.
    """
    return respondents.coalesce(max(LEAST_PARTS, 2 * respondents.sparkSession.sparkContext.defaultParallelism))


def term_book(keys: list[dict], respondents: DataFrame) -> TermBook:
    features: dict[tuple, int] = {(KIND_BASE, 0, 0): 0}
    members: dict[int, dict[int, list[int]]] = {}
    for t, k in enumerate(keys):
        features.setdefault((k["kind"], k["source_item_id"], k["level"]), len(features))
        members.setdefault(k["model_category"], {}).setdefault(k["item_id"], []).append(t)
    read = np.array([features[k["kind"], k["source_item_id"], k["level"]] for k in keys], int)
    sets = [ChoiceSet(c, np.array(list(alternatives)), [np.array(ts) for ts in alternatives.values()],
                      [read[ts] for ts in alternatives.values()]) for c, alternatives in members.items()]
    return TermBook(keys, features, sets, respondents)


@dataclass(frozen=True)
class Codes:
    """What the coefficients of each code add to; term number n_terms stands for none."""

    n_terms: int
    constant: np.ndarray   # the alternative's constant
    own: np.ndarray        # the part-worth or cross effect
    is_asc: np.ndarray
    is_cross: np.ndarray
    repeats: np.ndarray    # whether each repeat counts, as with the none option
    fixed: np.ndarray      # what the traffic model's constant multiplies the coefficient by
    constants: np.ndarray  # whether a term is a constant
    always: list[int]      # constants of the none option, which every respondent has


def numbered(sources: list[dict], categories: list[int]) -> tuple[list[dict], Codes]:
    """Keys of all terms, and what each source (with its ref_x) adds to."""
    def keys_of(s: dict) -> tuple[tuple | None, tuple | None]:
        place = s["model_category"], s["item_id"]
        kind, source, level = {"partworth": (KIND_PARTWORTH, s["pw_item_id"], s["level"]),
                               "log-linear": (KIND_CROSS, s["cross_effect_item_id"], 0)}.get(s["term_kind"], (None, None, None))
        return (None if None in place else (*place, KIND_BASE, 0, 0)), (None if None in (*place, source) else (*place, kind, source, level))

    none = [(c, NONE_ITEM_ID, KIND_BASE, 0, 0) for c in categories]
    found = [keys_of(s) for s in sources]
    keys = sorted({*none, *(k for pair in found for k in pair if k)}, key=lambda k: (k[0], k[1] != NONE_ITEM_ID, *k[1:]))
    place = {k: t for t, k in enumerate(keys)} | {None: len(keys)}
    is_asc, is_cross = (np.array([s["term_kind"] == kind for s in sources], bool) for kind in ("asc", "log-linear"))
    return [dict(zip(TERM_KEY, k, strict=True)) for k in keys], Codes(
        len(keys), np.array([place[k] for k, _ in found], int), np.array([place[k] for _, k in found], int), is_asc, is_cross,
        np.array([s["item_id"] == NONE_ITEM_ID for s in sources], bool),
        np.where(is_asc, 1.0, np.where(is_cross, np.array([s["ref_x"] or 0.0 for s in sources], float), 0.0)),
        np.array([k[2] == KIND_BASE for k in keys], bool), [place[k] for k in none])


# ---------------------------------------------------------------- inside a task

def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of lists for each respondent of a batch; repeats are counted."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(batch.schema.names, use_threads=False).aggregate([([], "count_all")]) \
            .rename_columns([*batch.schema.names, "copies"])
        names = rows.column_names[1:]
        lists = rows.group_by("resp_id", use_threads=False).aggregate([(c, "list") for c in names])
        yield from lists.select(["resp_id", *[f"{c}_list" for c in names]]).rename_columns(["resp_id", *names]).to_batches()


def merged(codes: Codes, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that turns packed rows and rows of attributes, both in order of resp_id, into one row for each
    respondent that has coefficients."""
    width = codes.n_terms + 1

    def respondents(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        ids, person = np.unique(table["resp_id"].to_numpy(), return_inverse=True)
        lists = {c: pa.concat_arrays(table[c].chunks) for c in ("code", *VALUES, "copies")}
        sizes = lists["code"].value_lengths()
        asked = np.bincount(person, sizes.is_valid().to_numpy(zero_copy_only=False), len(ids)) > 0
        terms = pa.table({"person": np.repeat(person, sizes.fill_null(0).to_numpy()), **{c: a.flatten() for c, a in lists.items()}})
        terms = terms.filter(terms["code"].is_valid()).group_by(["person", "code", *VALUES], use_threads=False).aggregate([("copies", "sum")])
        who, code = terms["person"].to_numpy(), terms["code"].to_numpy()
        n = np.where(codes.repeats[code], terms["copies_sum"].to_numpy(), 1)
        value, wt, factor = (terms[c].fill_null(0).to_numpy() * n for c in VALUES)
        constant, own = codes.constant[code], codes.own[code]

        def total(term: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.bincount(who * width + term, weights, width * len(ids)).reshape(-1, width)[:, :-1]

        beta = total(constant, np.where(codes.is_asc[code], value, 0)) + total(own, value)
        fixed = np.where(codes.is_asc[code] | codes.is_cross[code], value * codes.fixed[code], 0)
        beta_trf = total(constant, fixed) + total(own, np.where(codes.is_cross[code], 0, value))
        count, sum_mcf, sum_wt = total(constant, n), total(constant, factor), total(constant, wt)
        sum_mcf[(count > 0) & (total(constant, terms["model_calib_factor"].is_valid().to_numpy()) == 0)] = np.nan
        for sums in (count, sum_mcf, sum_wt):
            sums[:, codes.always] = np.nan_to_num(sums[:, codes.always]) + 1
        known = ((count > 0) | (total(own, np.ones(len(own))) > 0)) & asked[:, None]

        def arrays(which: np.ndarray, *values: np.ndarray) -> Iterator[pa.Array]:
            ends = pa.array(np.append(0, which[asked].sum(axis=1).cumsum()), pa.int32())
            for v in (np.broadcast_to(np.arange(codes.n_terms, dtype=np.int32), which.shape), *values):
                yield pa.ListArray.from_arrays(ends, pa.array(v[which]))

        about = table.group_by("resp_id", use_threads=False).aggregate([(a, "max") for a in RESPONDENT_ATTRIBUTES]) \
            .sort_by("resp_id").filter(pa.array(asked))
        columns = [about["resp_id"], *[about[f"{a}_max"] for a in RESPONDENT_ATTRIBUTES], *arrays(known, beta, beta_trf),
                   *arrays(known & codes.constants, count.astype(int), sum_mcf, sum_wt)]
        return pa.table([pa.chunked_array([c]) if isinstance(c, pa.Array) else c for c in columns], names=schema.names).cast(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last respondent may go on in the next rows
        for batch in batches:
            for at in range(0, batch.num_rows, PIECES):
                rows = pa.Table.from_batches([batch.slice(at, PIECES)])
                rows = pa.concat_tables([rest, rows]) if rest else rows
                ids = rows["resp_id"].to_numpy()
                cut = int(np.searchsorted(ids, ids[-1]))
                if cut:
                    yield from respondents(rows.slice(0, cut)).to_batches()
                rest = rows.slice(cut)
        if rest:
            yield from respondents(rest).to_batches()

    return run


# ---------------------------------------------------------------- jobs

def arranged(coefficients: DataFrame, respondents: DataFrame, references: Callable[[DataFrame], DataFrame], categories: list[int]) -> TermBook:
    """The book of coefficients and respondents. references adds ref_x, the price feature that cross effects of the
    traffic model see, to a menu-sized table of terms."""
    spelled = bounded_table(spelled_terms(coefficients).select("spelling", *SOURCE), "terms")
    sources = references(spelled.select(*SOURCE).distinct()).toArrow().to_pylist()
    keys, codes = numbered(sources, categories)
    spark = coefficients.sparkSession
    number = {tuple(s[c] for c in SOURCE): k for k, s in enumerate(sources)}
    code = spark.createDataFrame([(*r["spelling"].values(), number[tuple(r[c] for c in SOURCE)]) for r in spelled.toArrow().to_pylist()],
                                 ", ".join([*[f"_{c} {coefficients.schema[c].dataType.simpleString()}" for c in SPELLING], "code int"]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SPELLING]
    known = F.when(counts_in_model(), F.col("code"))
    values = {"estimate_value": F.col("estimate_value"), "wt": F.coalesce("wt", F.lit(1.0)), "model_calib_factor": F.col("model_calib_factor")}
    rows = coefficients.filter("resp_id is not null").join(F.broadcast(code), same, "left") \
        .select("resp_id", known.alias("code"), *[F.when(known.isNotNull(), v).alias(c) for c, v in values.items()]).mapInArrow(packed, PACKED)
    about = respondents.filter("resp_id is not null").select("resp_id", *RESPONDENT_ATTRIBUTES)
    form = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in about.schema) + ", " + ARRAYS
    schema = spark.createDataFrame([], form).toArrow().schema
    together = rows.unionByName(about, allowMissingColumns=True).repartition("resp_id").sortWithinPartitions("resp_id")
    return term_book(keys, together.mapInArrow(merged(codes, schema), form).persist(StorageLevel.MEMORY_AND_DISK))

"""Operators on documents against brute force, on small rows that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from menulogit.llm import (decontamination, license_texts, line_chunks, quality_rules, shard_table, simhash_dedup,
                           source_mixing)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


# made up: nulls, empty and blank texts, odd white space, repeats and a long text
ODD = [None, "", " \t\n", "one", "a b\x0bc \U0001f600", "x y\nx y\n\nx y", "a " * 40, prose(1, 60) + "\n" + prose(1, 60),
       prose(2, 30_000), "#$ & <b> | *", "Été ÀB straße", prose(3, 200), prose(3, 200)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", f"s{k % 3}" if k % 4 else None, len(t or "")) for k, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None, None)], SCHEMA)


def measures(text):
    text = text or ""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    at = defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i:i + 8])].append(i)
    covered = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)


def test_text_measures(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in quality_rules.text_measures(docs).collect():
        assert tuple(r[n] for n in names) == measures(r["text"]), r["doc_id"]


def test_quality_rules_keep_clashing_columns(spark, docs):
    good = "the cat and the dog sat in the sun of a long day and " * 1 + prose(9, 30)
    more = spark.createDataFrame([(50, good, "en", "s", 1)], SCHEMA)
    clash = docs.union(more).withColumn("n_words", F.lit("mine")).withColumn("kept", F.lit(7)).withColumn("part", F.lit(1))
    out = quality_rules.good_documents(clash).collect()
    assert [(r["doc_id"], r["n_words"], r["kept"], r["part"]) for r in out] == [(50, "mine", 7, 1)]


def test_rules_are_compiled_from_the_table(spark):
    rule = (quality_rules.Rule("short", "n_words", None, None, 3),)
    row = spark.createDataFrame([(2, 0), (4, 0)], "n_words long, n_repeat_words long")
    assert [r["failed_rules"] for r in quality_rules.apply_rules(row, rule).orderBy("n_words").collect()] == [[], ["short"]]


def reshared(sizes, weights, share, most):
    """Targets found by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total, over = sum(weight[s] for s in free), 0.0
        for s in list(free):
            target[s] += left * weight[s] / total
        for s in list(free):
            if target[s] >= most * sizes[s]:
                over += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
        left = over
    return target


def test_mix_meets_targets(spark):
    r = random.Random(4)
    rows = [(k, "w " * r.randrange(0, 60), None, r.choice(["a", "b", "b", "b", "c", "é", None]), 0) for k in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("clash"))
    out = source_mixing.mix_copies(docs).select("doc.doc_id", "doc.source", "size", "target", "copies").collect()
    sizes = Counter()
    for x in out:
        sizes[x["source"]] += x["size"]
    want = reshared(sizes, (3, 1, 2), 1.5, 2)
    taken = Counter()
    for x in out:
        assert x["target"] == pytest.approx(want[x["source"]])
        assert 0 <= x["copies"] <= 2
        taken[x["source"]] += x["copies"] * x["size"]
    assert len(out) == 900
    assert all(abs(taken[s] - want[s]) <= 60 for s in want)
    again = source_mixing.mix_copies(docs.repartition(7)).select("doc.doc_id", "copies").collect()
    assert sorted((x["doc_id"], x["copies"]) for x in out) == sorted(map(tuple, again))
    assert source_mixing.mixed_documents(docs).count() == sum(x["copies"] for x in out)


def test_mix_without_words(spark, docs):
    empty = docs.withColumn("text", F.lit(None).cast("string"))
    assert source_mixing.mix_copies(empty).agg(F.sum("copies")).first()[0] == 0
    assert source_mixing.mix_copies(docs.limit(0)).count() == 0


def test_slots_are_even_and_stable():
    names = [f"n{k}" for k in range(10)]
    full, fewer = shard_table.claim_slots(names, 1009), shard_table.claim_slots(names[:-1], 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    moved = sum(a != b for a, b in zip(full, fewer, strict=True) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        shard_table.claim_slots(names, 1000)


def test_rows_are_placed_by_key(docs):
    out = shard_table.place_on_shards(docs.withColumn("shard", F.lit("old")), ["a", "b", "c"]).collect()
    assert len(out) == docs.count()
    by_key = defaultdict(set)
    for r in out:
        by_key[r["doc_id"]].add(r["shard"])
    assert all(len(v) == 1 and v <= {0, 1, 2} for v in by_key.values())


def linked(pairs, nodes):
    root = {n: n for n in nodes}
    for a, b in pairs:
        x, y = root[a], root[b]
        root = {n: min(x, y) if r in (x, y) else r for n, r in root.items()}
    return root


def test_fingerprint_links_equal_brute_force(spark, monkeypatch):
    r = random.Random(7)
    fps = {r.getrandbits(64) for _ in range(60)} | {0}
    for f in list(fps):  # chains and dense clusters around some
        for _ in range(r.choice([0, 1, 12])):
            f ^= sum(1 << b for b in r.sample(range(64), r.choice([1, 2, 3, 4])))
            fps.add(f)
    signed = sorted(f - (1 << 64) if f >> 63 else f for f in fps)
    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3]
    df = spark.createDataFrame([(f,) for f in signed], "fp long")
    for longest in (4096, 3):  # the second splits most lists
        monkeypatch.setattr(simhash_dedup, "LONG_LIST", longest)
        got = [tuple(x) for x in simhash_dedup.fingerprint_links(df).collect()]
        assert linked(got, signed) == linked(near, signed)


def test_near_duplicates(spark, docs):
    out = simhash_dedup.near_duplicates(docs).collect()
    groups = defaultdict(set)
    for r in out:
        groups[r["component_id"]].add(r["doc_id"])
    assert len(out) == docs.count()
    assert groups[0] == {0, 1, 2} and groups[11] == {11, 12}
    kept = simhash_dedup.first_of_each_group(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(i for i in ids if i is not None) == [k for k in range(13) if k not in (1, 2, 12)] and ids.count(None) == 1
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_items_are_found(spark):
    items = [(1, prose(21, 40)), (2, prose(22, 15)), (3, None), (4, "..."), (5, "Only three words"), (1, prose(21, 40))]
    near = prose(21, 40).split()
    near[0] = "other"
    texts = [prose(30, 500) + " " + prose(21, 40).upper() + ", " + prose(31, 500), " ".join(near), prose(21, 20), prose(22, 15),
             "so ONLY three, words here", None, "", prose(30, 900)]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.contaminated(docs, bench).collect()}
    assert set(got) == {(0, 1), (1, 1), (3, 2), (4, 5)}
    assert got[0, 1]["first_word"] == 500 and got[0, 1]["similarity"] == 1
    assert got[1, 1]["similarity"] == pytest.approx(35 / 37)
    assert sorted(r["doc_id"] for r in decontamination.clean_documents(docs, bench).collect()) == [2, 5, 6, 7]
    assert decontamination.clean_documents(docs, bench.limit(0)).count() == len(texts)


def test_items_are_found_in_shorter_texts(spark):
    item = prose(23, 40).split()
    texts = [item[2:], item[:-7], item[:-8], item[3:-3], item[:20] + item[21:]]
    docs = spark.createDataFrame([(k, " ".join(t), None, None, None) for k, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, prose(24, 90))], "item_id long, text string")
    got = {r["doc_id"]: r["similarity"] for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {0: pytest.approx(34 / 36), 1: pytest.approx(29 / 36), 3: pytest.approx(30 / 36)}
    assert sorted(r["doc_id"] for r in decontamination.clean_documents(docs, bench).collect()) == [2, 4]


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    bench = spark.createDataFrame([(k, prose(k, 30)) for k in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(k, prose(k, 30), None, None, None) for k in range(8)], SCHEMA)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 70)
    assert sorted((r[0], r[1]) for r in decontamination.contaminated(docs, bench).collect()) == [(k, k) for k in range(6)]


def test_known_licenses(spark, docs):
    mit = license_texts.LICENSES["MIT"]
    texts = ["MIT License\n\nCopyright (c) 2020 A. Person\n\n" + mit, mit.upper().replace("SUBLICENSE", "sub-licence").replace(",", " ;"),
             mit + " And one more condition.", mit.replace("free of charge", "for a fee")]
    # made-up conditions around the terms: such a text is another licence
    texts += [mit + "\n\n" + line for line in (
        "Commercial use needs a paid license", "Not valid without a separate license.", "Copyright owners may revoke this grant after 2025",
        "Copyright (c) 2020 A. Person, not for commercial use", "MIT License")]
    texts += ["Non-commercial license\n\n" + mit, "The MIT License (MIT)\n" + mit, "Copyright 2021 B. Person\n\n(The MIT License)\n\n" + mit]
    more = spark.createDataFrame([(100 + k, t, None, None, None) for k, t in enumerate(texts)], SCHEMA)
    known = license_texts.known_licenses(spark)
    got = {r["doc_id"]: r["license_id"] for r in license_texts.license_of(docs.union(more), known).collect()}
    assert {k: v for k, v in got.items() if v} == {100: "MIT", 101: "MIT", 110: "MIT", 111: "MIT"}


def test_long_licenses_and_their_variants(spark):
    every = license_texts.LICENSES
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(every)
    bsd = every["BSD-3-Clause"].replace("the University", "Example Ltd.").replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT OWNER OR")
    rows = [*every.items(),
            ("BSD-2-Clause", "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n" + every["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* ")),
            ("BSD-3-Clause", bsd), ("Apache-2.0", every["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person")),
            ("Apache-2.0", every["Apache-2.0"].partition("APPENDIX")[0]),
            ("GPL-2.0", every["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
            (None, every["GPL-2.0"] + "\nAnd one more condition."), (None, every["BSD-3-Clause"].replace("without specific", "with"))]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["license_id"] for r in license_texts.license_of(docs, license_texts.known_licenses(spark)).collect()}
    assert [got[k] for k in range(len(rows))] == [name for name, _ in rows]


def test_repeated_passages_are_cut(spark):
    lines = lambda seed, n: [prose(1000 * seed + k, 9) for k in range(n)]
    shared = lines(1, 40)
    texts = [lines(2, 5) + shared + lines(3, 3), lines(4, 8) + shared, shared, lines(5, 12), lines(5, 1) + ["", ""], None]
    rows = [(k, None if t is None else "\n".join(t), None, None, None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA).withColumn("n_lines", F.lit("old"))
    out = {r["doc_id"]: r for r in line_chunks.without_repeats(docs).collect()}
    assert out[0]["text"] == rows[0][1] and out[3]["text"] == rows[3][1] and out[5]["text"] is None
    for k, own in ((1, 8), (2, 0)):
        left = out[k]["text"].split("\n")
        assert out[k]["n_removed"] >= 30 and left[:own] == texts[k][:own]
        assert [x for x in texts[k] if x in set(left)] == [x for x in left if x]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_short_passages_are_cut_in_any_surroundings(spark, n):
    lines = lambda seed, n: [prose(1000 * seed + k, 12) for k in range(n)]
    shared = lines(70, n)
    around = [(lines(80 + k, k % 4), lines(100 + k, k % 3)) for k in range(12)]
    docs = spark.createDataFrame([(k, "\n".join([*a, *shared, *z])) for k, (a, z) in enumerate(around)], "doc_id long, text string")
    out = {r["doc_id"]: r for r in line_chunks.without_repeats(docs).collect()}
    assert out[0]["text"] == "\n".join(shared) and out[0]["n_removed"] == 0
    for k, (a, z) in enumerate(around[1:], 1):
        assert (out[k]["text"], out[k]["n_removed"], out[k]["n_lines"]) == ("\n".join([*a, *z]), n, len(a) + n + len(z))


def test_short_runs_of_lines_stay(spark):
    """Made-up files and answers: few words repeat by nature; with ten or more in a row they are a passage."""
    texts = ["import os\nimport sys\nx = 1", "import os\nimport sys\ny = 2", "Yes.\nNo.\nA", "B\nYes.\nNo.",
             "one two three\n\nfour five six\n}\nseven eight nine ten\nC", "D\none two three\n\nfour five six\n}\nseven eight nine ten\nE"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in line_chunks.without_repeats(docs).orderBy("doc_id").collect()] == [*texts[:5], "D\nE"]

"""Similar documents, hard negatives and manifests, compared with plain Python on small tables with odd rows."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from menulogit.llm import hard_negatives, manifest, minhash_dedup
from menulogit.llm import queries as Q

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, node long, rank int"  # with names that clash


def stored(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def made_texts():
    """Invented texts: sentences of random words, with exact copies, near copies in chains, and odd ones."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 30, 120, 400]))) for _ in range(60)]
    for k in range(0, 30, 3):
        chain = texts[k].split()
        for _ in range(6):
            chain = list(chain)
            chain[rng.randrange(len(chain))] = rng.choice(words)
            texts.append(" ".join(chain))
    texts += [texts[0], texts[0].upper(), texts[4].replace(" ", "\n\t"), None, "", " \n ", "one two", "One  two", "Ünï cödé", "x " * 20_000]
    return texts


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(spark, tmp_path):
    texts = made_texts()
    rows = [(900 - k, t, None, None, None, 1, 1) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in Q.near_duplicate_sets(spark, stored(spark, tmp_path, "documents", rows, DOCUMENTS)).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 20


def test_groups_that_share_buckets_are_compared_in_blocks(spark, tmp_path, monkeypatch):
    """With blocks of a few documents, results stay the same."""
    monkeypatch.setattr(minhash_dedup, "QUERIES", 2)
    monkeypatch.setattr(minhash_dedup, "OTHERS", 3)
    test_similar_documents(spark, tmp_path)


def test_links_left_are_all_links_of_different_texts(spark, monkeypatch):
    """Without any groups yet, the last step alone finds every link, also over several blocks."""
    monkeypatch.setattr(minhash_dedup, "QUERIES", 4)
    monkeypatch.setattr(minhash_dedup, "OTHERS", 6)
    words = [f"w{k}" for k in range(120)]
    texts = [" ".join([*words[:k], f"x{k}", *words[k + 1:j], f"y{j}", *words[j + 1:]]) for k in range(0, 40, 8) for j in range(50, 120, 23)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = minhash_dedup.cut_lineage(minhash_dedup.marked_documents(docs))
    nodes = marked.withColumnsRenamed({"doc_id": "node", "n_shingles": "n"}).withColumn("first_id", F.col("node"))
    postings = minhash_dedup.cut_lineage(minhash_dedup.postings_of(nodes))
    groups = spark.createDataFrame([], "node long, root long")
    found = minhash_dedup.links_left(postings, groups, docs, nodes, 0.85, minhash_dedup.needed_agreement(), 5).collect()
    sets = [shingles(t) for t in texts]
    assert sorted((r.a, r.b) for r in found) == [
        (a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert 0 < len(found) < len(texts) * (len(texts) - 1) // 2


def test_documents_without_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None), (8, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in minhash_dedup.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None), (8, 1, 8)], key=str)
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_rule_out_only_unlikely_pairs():
    needed = minhash_dedup.needed_agreement(0.85, 1e-6)
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 16, (20_000, minhash_dedup.SIGNATURE), np.uint16)
    b = np.where(rng.random(a.shape) < 0.85, a, a + 1)
    assert len(minhash_dedup.likely_pairs(a, b, needed)) >= len(a) - 2
    assert len(minhash_dedup.likely_pairs(a, np.where(rng.random(a.shape) < 0.4, a, a + 1), needed)) < 20


def test_hard_negatives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 6)).round(1) / 4  # coarse, so that scores tie
    rows = [(k, [float(x) for x in v], int(rng.integers(0, 4))) for k, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [float("nan")] * 6, 1), (1002, [None] * 6, 1), (1003, [0.1] * 6, None), (1100, [float("inf")] * 6, 2), (1200, [0.0] * 6, 9)]
    got = [tuple(r) for r in Q.mined_negatives(spark, stored(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<float>, label int")).collect()]

    known = [(k, np.floor(256 * np.array(v, np.float32).astype(float)), (lab + 1) % 10 if k % 7 == 0 else lab)
             for k, v, lab in rows if v is not None and lab is not None and None not in v and np.isfinite(v).all()]
    want = []
    for anchor, a, label in known:
        if anchor % 100:
            continue
        scored = sorted(((-int(a @ v), k, lab) for k, v, lab in known))
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            window = [x for x in scored if x[2] != label and -80 * s <= -100 * x[0] <= -100 * s][:5]
            want += [(anchor, positive, n, k, -s, -t) for n, (t, k, _) in enumerate(window, 1)]
    assert sorted(got) == sorted(want) and len(want) > 100
    empty = stored(spark, tmp_path, "embeddings", [], "vec_id long, embedding array<float>, label int")
    assert Q.mined_negatives(spark, empty).count() == 0


def test_curve_visits_every_cell_and_only_steps_to_neighbours():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    place = hard_negatives.hilbert_place(cells, 3)
    assert sorted(place) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1)) == {1}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Top digest and, for each leaf, what stands left and right of its branch from the leaf up."""
    steps, cover = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for k in range(len(run)):
                for leaf in cover[at + k]:
                    steps[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        cover = [sum(cover[at:at + 8], []) for at in range(0, len(nodes), 8)]
        nodes = [digest("".join(nodes[at:at + 8])) for at in range(0, len(nodes), 8)]
    return nodes[0], steps


@pytest.mark.parametrize("sizes", [{"en": 75, None: 9, "": 8, "é": 1, "fr": 65}, {"en": 1}, {"en": 8, "de": 1}])
def test_manifest(spark, tmp_path, sizes):
    rng = random.Random(1)
    ids = rng.sample(range(-500, 5000), sum(sizes.values()))
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, rng.choice([None, "", "Ab ü", "lower"]), lang, rng.choice([None, "web"]), rng.choice([None, 3]), 0, 0) for i, lang in zip(ids, langs, strict=True)]
    got = {r.doc_id: tuple(r) for r in Q.manifest_audit(spark, stored(spark, tmp_path, "documents", rows, DOCUMENTS)).collect()}

    def leaf(r, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], text)))

    names = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {n: tree([leaf(r, r[1]) for r in sorted((r for r in rows if r[2] == n), key=lambda r: r[0])]) for n in names}
    root, upper = tree([trees[n][0] for n in names])
    for n, above in zip(names, upper, strict=True):
        for r, steps in zip(sorted((r for r in rows if r[2] == n), key=lambda r: r[0]), trees[n][1], strict=True):
            steps = steps + above
            changed = r[1] and not zlib.crc32(str(r[0]).encode()) % 3
            at = leaf(r, r[1].lower() if changed else r[1])
            for left, right in steps:
                at = digest(left + at + right)
            proof = digest("".join(a + b for a, b in steps))
            assert got[r[0]] == (r[0], leaf(r, r[1]), trees[n][0], root, proof, at, at == root)


def test_manifest_of_repeated_keys_and_of_nothing(spark):
    rows = spark.createDataFrame([(None, "x"), (None, "x"), (3, "x"), (3, "y")], "id long, lang string") \
        .withColumn("digest", manifest.row_digest(F.col("id"), F.col("lang")))
    found = manifest.manifest(rows, "lang", "id").withColumn("ok", manifest.folded_root(F.col("digest"), F.col("steps")) == F.col("root")).collect()
    assert len(found) == 4 and all(r.ok for r in found)
    assert manifest.manifest(rows.limit(0), "lang", "id").count() == 0

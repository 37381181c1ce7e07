"""Conversations, token counts and toxicity scores, on small rows that the tests make up."""

import os
import random

import pytest
from pyspark.sql import functions as F

from menulogit.llm import chat_trees, token_counts, toxicity

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_branches_are_ranked_and_formatted(spark):
    # made-up replies: 1 has the replies 2 and 3, and 3 has 4 and 5; 9 answers a missing message; 20 and 21 form a cycle
    rows = [(1, 1, None, "user", "q", None), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", 0.5), (1, 5, 3, "user", None, 0.5), (1, 9, 77, "system", "alone", None),
            (2, 20, 21, "user", "x", None), (2, 21, 20, "user", "y", None), (2, 22, 21, "user", "z", None),
            (None, 1, None, "user", "no tree", None), (1, 2, 1, "assistant", "bad", 0.1)]
    out = chat_trees.conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted(((r["tree_id"] or 0, r["rank"], r["leaf"], r["formatted"]) for r in out)) == [
        (0, 1, 1, "[INST]no tree[/INST]"),
        (1, 1, 4, "[INST]q[/INST]<s>good</s>[INST]thanks[/INST]"),
        (1, 2, 5, "[INST]q[/INST]<s>good</s>[INST][/INST]"),
        (1, 3, 2, "[INST]q[/INST]<s>bad</s>"),
        (1, 4, 9, "[ROLE]system[TEXT]alone[/ROLE]")]
    best = chat_trees.conversations(spark.createDataFrame(rows, MESSAGES), most=1)
    assert sorted(r["leaf"] for r in best.collect()) == [1, 4]


def test_marks_in_texts_are_read_back(spark):
    r = random.Random(3)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]", "\\", "<", "[", "\n", "ok", "é", "$1"]
    text = lambda: "".join(r.choice(parts) for _ in range(r.randrange(9)))
    turns = [(c, t, r.choice(["user", "assistant", "tool", "</s>"]), text()) for c in range(30) for t in range(r.randrange(1, 14))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    told = chat_trees.conversations(chat_trees.thread_messages(df)).select("tree_id", chat_trees.read_turns(F.col("formatted")).alias("turns"))
    got = {x["tree_id"]: [tuple(t) for t in x["turns"]] for x in told.collect()}
    assert got == {c: [(role, said) for k, _, role, said in turns if k == c] for c in range(30)}


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_prefix_counts_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [None, "", "  \n", "Hello there, it's <|endoftext|> 2024!", "É é é\x0b日本語 'll", "word " * 3000, "x" * 5000]
    df = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, texts[3]])], "doc_id long, text string")
    with open(tokenizer_file, encoding="utf-8") as f:
        table = token_counts.prefix_table(df, f.read())
    library = Tokenizer.from_file(tokenizer_file)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    rows = table.select("*", token_counts.token_count().alias("n"), token_counts.longest_prefix(5).alias("cut")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        body = ([*texts, texts[3]][r["doc_id"]] or "").encode()
        assert r["n_bytes"] == len(body) and r["n"] == size(body.decode())
        for end, count in list(zip(r["ends"], r["counts"], strict=True))[:40]:
            assert count == size(body[:end].decode())
        assert r["cut"] == max(e for e, c in zip(r["ends"], r["counts"], strict=True) if c <= 5)


def test_tokenizers_that_join_words_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        token_counts.WordCounter(f.read())


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(8)
    bad = ["scoundrel", "nitwit", "blockhead"]  # made-up labelled texts with mild insults
    words = ["".join(r.choice("abdeilmnorstu") for _ in range(r.randrange(2, 9))) for _ in range(400)]

    def text(toxic):
        out = [r.choice(words) for _ in range(r.randrange(30, 300))]
        for _ in range(4 * toxic):
            out.insert(r.randrange(len(out)), r.choice(bad))
        return " ".join(out)

    train, test = [(k, k % 2) for k in range(300)], [k % 2 for k in range(100)]
    docs = spark.createDataFrame([(k, text(y)) for k, y in train], "doc_id long, text string")
    labels = spark.createDataFrame([*train, (5000, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(*toxicity.training_rows(docs, labels))
    new = spark.createDataFrame([(k, text(y)) for k, y in enumerate(test)] + [(200, None), (201, ""), (202, "such a blockhaed scoundrell")],
                                "doc_id long, text string")
    got = {x["doc_id"]: x["score"] for x in toxicity.toxicity_scores(new, model).collect()}
    right = sum((got[k] >= 0.7) == bool(y) for k, y in enumerate(test))
    assert right >= 90
    assert got[200] == got[201] < 0.5 < got[202]


def test_labels_of_one_class(spark):
    model = toxicity.train(["some text"], [0])
    assert model.scores(["any", None], {}) == model.scores(["", "other"], {})

"""Turn trees of replies into conversations for training.

A message may have several replies, so a tree holds one conversation per leaf. Paths from
leaf to root are found by joining the table of ancestors with itself: each round doubles how
far it reaches, so a thread of a thousand turns takes ten rounds. Branches are ranked by
the mean score of their messages, and each chosen branch becomes one formatted text.

A turn is written as <s>text</s> for the assistant, [INST]text[/INST] for the user, and
[ROLE]name[TEXT]text[/ROLE] for any other role. Where a message itself contains such a mark, a
backslash is put after the mark's first character, so marks in the output are the
template's own and the text can be read back unchanged.

Nulls: a null text or role is empty, a null tree is a tree of its own, and null scores rank
last. A message whose parent is null or missing starts a tree; messages on or below a
cycle have no start and are left out. Of messages with the same id the least by role and text is kept. Ties rank
by leaf id. An empty table gives an empty result; extra columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from menulogit.session import cut_lineage

_MARK = r"(/?s>|/?(?:INST|ROLE|TEXT)\])"
_TURN = r"(?s)<s>.*?</s>|\[INST\].*?\[/INST\]|\[ROLE\].*?\[/ROLE\]"


def thread_messages(turns: DataFrame) -> DataFrame:
    """Messages of plain threads (conv_id, turn, role, text): each row replies to the one before.

    Rows follow the turn, nulls first; rows of one turn follow role and text.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
                        "role", "text", F.lit(None).cast("double").alias("score")) \
        .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, message_id, above_leaf, score): the messages of every path from a leaf to a start.

    tree is a struct of tree_id, as null structs' fields compare as equal.
    """
    nodes = cut_lineage(messages.select(F.struct("tree_id").alias("tree"), "message_id", "parent_id", "score")
                        .groupBy("tree", "message_id").agg(F.min("parent_id").alias("parent_id"), F.max("score").alias("score")))
    ids = nodes.select("tree", F.col("message_id").alias("parent_id"))
    up = cut_lineage(nodes.select("tree", "message_id", "parent_id").join(ids, ["tree", "parent_id"])
                     .select("tree", "message_id", F.col("parent_id").alias("up")))
    leaves = nodes.join(up.select("tree", F.col("up").alias("message_id")), ["tree", "message_id"], "left_anti")
    paths = leaves.select("tree", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("above_leaf"))
    starts = nodes.join(up, ["tree", "message_id"], "left_anti").select("tree", "message_id", F.lit(True).alias("start"))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < largest and not up.isEmpty():
        further = paths.join(up, ["tree", "message_id"]).select("tree", "leaf", F.col("up").alias("message_id"), F.col("above_leaf") + reach)
        paths = cut_lineage(paths.union(further))
        up = cut_lineage(up.join(up.select("tree", F.col("message_id").alias("up"), F.col("up").alias("next")), ["tree", "up"])
                         .select("tree", "message_id", F.col("next").alias("up")))
        reach *= 2
    whole = paths.join(starts, ["tree", "message_id"]).select("tree", "leaf")
    return paths.join(whole, ["tree", "leaf"], "left_semi").join(nodes.select("tree", "message_id", "score"), ["tree", "message_id"])


def best_branches(paths: DataFrame, most: int | None = None) -> DataFrame:
    """(tree, leaf, rank) by mean score within each tree; `most` keeps the first ones only."""
    scored = paths.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
    ranked = scored.withColumn("rank", F.row_number().over(W.partitionBy("tree").orderBy(F.desc_nulls_last("mean"), "leaf")))
    return (ranked if most is None else ranked.where(F.col("rank") <= most)).select("tree", "leaf", "rank")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, r"$1$2$3")


def formatted_turn(role: Column, text: Column) -> Column:
    text = escaped(text)
    return (F.when(role == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>")))
            .when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
            .otherwise(F.concat(F.lit("[ROLE]"), escaped(role), F.lit("[TEXT]"), text, F.lit("[/ROLE]"))))


def conversations(messages: DataFrame, most: int | None = None) -> DataFrame:
    """(tree_id, leaf, rank, formatted): one text for each chosen branch, from the start to the leaf."""
    paths = branches(messages)
    chosen = paths.join(best_branches(paths, most), ["tree", "leaf"])
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    texts = messages.groupBy(F.struct("tree_id").alias("tree"), "message_id").agg(
        F.min(F.struct(empty("role").alias("role"), empty("text").alias("text"))).alias("said"))
    turns = chosen.join(texts, ["tree", "message_id"]).select(
        "tree", "leaf", "rank", (-F.col("above_leaf")).alias("place"), formatted_turn(F.col("said.role"), F.col("said.text")).alias("turn"))
    return turns.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns")) \
        .select("tree.tree_id", "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    def read(turn: Column) -> Column:
        part = lambda pattern: unescaped(F.regexp_extract(turn, pattern, 1))
        return (F.when(turn.startswith("<s>"), F.struct(F.lit("assistant").alias("role"), part(r"(?s)^<s>(.*)</s>$").alias("text")))
                .when(turn.startswith("[INST]"), F.struct(F.lit("user").alias("role"), part(r"(?s)^\[INST\](.*)\[/INST\]$").alias("text")))
                .otherwise(F.struct(part(r"(?s)^\[ROLE\](.*?)\[TEXT\]").alias("role"), part(r"(?s)\[TEXT\](.*)\[/ROLE\]$").alias("text"))))
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), read)


def loss_text(turns: Column) -> Column:
    """All that the model learns to say: the assistant's texts in order."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")

"""Each operator applied to a folder's whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulogit.llm import (chat_trees, decontamination, hard_negatives, license_texts, line_chunks, manifest, minhash_dedup, quality_rules, shard_table,
                           simhash_dedup, source_mixing, token_counts, toxicity)

SHARDS = [f"shard-{k:03d}" for k in range(64)]
TOKEN_LIMIT = 2048


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats every thread of turns and reports what can be read back from the formatted text."""
    told = chat_trees.conversations(chat_trees.thread_messages(turns))
    read = told.select("tree_id", "formatted", chat_trees.read_turns(F.col("formatted")).alias("turns"))
    said = read.withColumn("loss", chat_trees.loss_text(F.col("turns")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def repeated_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_chunks.without_repeats(docs)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    measured = quality_rules.text_measures(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return quality_rules.apply_rules(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def known_license_texts(docs: DataFrame) -> DataFrame:
    """The known licence, if any, whose text each document is."""
    return license_texts.license_of(docs, license_texts.known_licenses(docs.sparkSession))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return source_mixing.mix_copies(docs, carry=("doc_id",)).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash_dedup.near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return decontamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def token_totals(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and the bytes of its longest prefix within the token limit.

    tokenizer is the path of a tokenizer's JSON file, read on the driver.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        prefixes = token_counts.prefix_table(table(spark, sf_dir, "documents"), f.read())
    n = token_counts.token_count()
    return prefixes.select("doc_id", "n_bytes", n.alias("n_tokens"), (n > TOKEN_LIMIT).alias("over_limit"),
                           token_counts.longest_prefix(TOKEN_LIMIT).alias("bytes_within_limit"))


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    return shard_table.place_on_shards(table(spark, sf_dir, "documents").select("doc_id"), SHARDS)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from training."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(*toxicity.training_rows(docs, labels.where(~held_out)))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document's set of shingles and the group of similar documents it belongs to."""
    found = minhash_dedup.near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def manifest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proof of every document, and whether a copy with some texts in lower case still leads to the root."""
    docs = table(spark, sf_dir, "documents")
    fields = lambda text: manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select("doc_id", "lang", fields(F.col("text")).alias("digest"), F.when(changed, fields(lower)).alias("changed_digest"))
    proofs = manifest.manifest(rows, "lang", "doc_id", ("changed_digest",))
    folded = manifest.folded_root(F.coalesce("changed_digest", "digest"), F.col("steps"))
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector counts as mislabelled, one label on."""
    v = table(spark, sf_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).try_cast("int"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = v.select("vec_id", label.cast("int").alias("label"), F.when(finite, whole).alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)

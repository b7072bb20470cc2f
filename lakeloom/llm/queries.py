"""Queries that run each operator on its full input table, given a Spark session and the input directory.

Texts, IDs and spans returned by an operator are reported as digests, so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.chat import ChatTemplate, expand_conversations, extract_trained_text
from lakeloom.llm.decontamination import find_contamination
from lakeloom.llm.language.identification import (
    identify_language,
    train_language_models,
)
from lakeloom.llm.near_duplicates.classes import cluster_near_duplicates
from lakeloom.llm.packing.best_fit import chunk_documents, assign_chunks_to_sequences
from lakeloom.llm.pii.detection import detect_pii, train_detector
from lakeloom.llm.pii.examples import generate_synthetic_examples
from lakeloom.llm.quality.weak_supervision import score_quality
from lakeloom.llm.repeats.removal import remove_repeats
from lakeloom.llm.runtime import ensure_parallelism
from lakeloom.llm.sharding.resharding import ROW_SIZE_EXPR, ShardLayout, reshard
from lakeloom.llm.toxicity.scoring import score_toxicity, train_toxicity
from lakeloom.session import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token training sequences."""
    docs = table(spark, sf_dir, "documents")
    chunks_df = chunk_documents(ensure_parallelism(docs), default_tokenizer_path())
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count()
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic text statistics, its probability of good quality, and whether it is kept."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(_documents(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the smallest document ID in it."""
    return cluster_near_duplicates(_documents(spark, sf_dir)).select(
        "doc_id", "class_id", "kept"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language. A fifth of the documents is held out of training."""
    docs = _documents(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    predictions_df = identify_language(
        docs.select("doc_id", "text"), train_language_models(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot after resharding the table into 40 shards of nearly equal byte size."""
    source_layout = ShardLayout.of_files(spark, f"{sf_dir}/documents.parquet")
    target_layout = reshard(
        source_layout,
        source_layout.even_capacities(NUM_SHARDS),
        scratch_folder(spark, "shards"),
    )
    return target_layout.read().select(
        "doc_id",
        F.expr(ROW_SIZE_EXPR).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A quarter of the labels is held out of training."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    model = train_toxicity(docs, table(spark, sf_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Return counts and digests of each conversation's turns and trained text, parsed from its formatted examples."""
    replies = F.sort_array(
        F.collect_list(F.struct("example", extract_trained_text().alias("reply")))
    )["reply"]
    conversations_df = (
        expand_conversations(turns)
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("longest"),
            F.array_join(replies, "").alias("trained"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return conversations_df.withColumn(
        "turns", ChatTemplate().read_turns(F.col("longest"))
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the rule-validated base spans."""
    detector = train_detector(generate_synthetic_examples(spark))
    pii_df = detect_pii(_documents(spark, sf_dir).select("doc_id", "text"), detector)
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    count_cols = map(count_base_spans, ("email", "ip", "card", "phone"))
    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *count_cols, digest, serialize_spans(F.col("spans")).alias("spans")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and a digest of the rest."""
    return remove_repeats(_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words of each document overlap benchmark passages, and a digest of the matching item IDs."""
    contamination_df = find_contamination(
        _documents(spark, sf_dir), table(spark, sf_dir, "benchmark")
    )
    serialized_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(serialized_item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

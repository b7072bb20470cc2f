"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns. Stage outputs
are materialized as Parquet in the shared directory, so no stage is recomputed after executor loss. The first stage
drops null and empty texts; see each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.decontamination import drop_contaminated
from lakeloom.llm.language.identification import drop_rejected, train_language_models
from lakeloom.llm.near_duplicates.classes import drop_near_duplicates
from lakeloom.llm.packing.best_fit import pack_documents
from lakeloom.llm.pii.detection import redact, train_detector
from lakeloom.llm.pii.examples import generate_synthetic_examples
from lakeloom.llm.queries import default_tokenizer_path, table
from lakeloom.llm.runtime import ensure_parallelism, written


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID models on the ``lang`` labels and drop documents that match no known language."""
    docs = ensure_parallelism(docs)
    return drop_rejected(docs, train_language_models(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(ensure_parallelism(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        ensure_parallelism(docs), table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted = redact(
        ensure_parallelism(docs), train_detector(generate_synthetic_examples(spark))
    )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's token ids, checksum and position."""
    return pack_documents(
        ensure_parallelism(docs), default_tokenizer_path()
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

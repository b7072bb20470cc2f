"""Predict the language whose model has the lowest cross-entropy, and reject texts that fit no model.

A model scores its own training texts well, even outliers. To avoid this leakage, texts are assigned to folds by
checksum and scored by models trained on the other folds. Exact duplicates always share a fold.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.frames import Materializer, collect_bounded
from lakeloom.llm.language.grams import extract_char_ngrams
from lakeloom.llm.language.kneser_ney import (
    NGRAM_SLICE_BYTES,
    NGramModel,
    count_ngrams,
    estimate_models,
    compute_surprisals,
)
from lakeloom.llm.runtime import (
    Columns,
    map_text_slices,
    valid_utf8_text,
    working_tables,
)
from lakeloom.llm.texts import counts_to_offsets, to_list_array

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Bounds the data that is collected and broadcast: this many n-grams and their contexts take at most 64 MB.
MAX_MODEL_ENTRIES = 2_000_000
NUM_FOLDS = 3
MIN_CALIBRATION_TEXTS = 10
# Cross-entropy varies more in short texts. At this many symbols its variance is assumed to be twice that of long texts.
SHORT_TEXT_SYMBOLS = 200


@dataclass(frozen=True)
class LanguageModels:
    """Trained ``models``, indexed by fold and then language, with their rejection threshold.

    ``usual_bits`` is each language's median cross-entropy, and ``limit`` is the maximum accepted excess over it.
    """

    languages: list[str]
    models: list[list[NGramModel]]
    usual_bits: np.ndarray
    limit: float = np.inf

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol by text and language, and each text's symbol count (0 if it has no letters)."""
        checksums = map(
            zlib.crc32, texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        folds = np.fromiter(checksums, np.int64, len(texts)) % NUM_FOLDS
        entropies = np.zeros((len(texts), len(self.languages)))
        symbol_counts = np.zeros(len(texts), np.int64)
        for fold in np.unique(folds):
            in_fold = folds == fold
            entropies[in_fold], symbol_counts[in_fold] = _cross_entropies(
                self.models[fold], texts.filter(in_fold)
            )
        return entropies, symbol_counts

    def decide(self, texts: pa.Array) -> Columns:
        entropies, symbol_counts = self.cross_entropies(texts)
        best_language = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        has_letter = symbol_counts > 0
        excess = (min_entropy - self.usual_bits[best_language]) / np.sqrt(
            1 + SHORT_TEXT_SYMBOLS / np.maximum(symbol_counts, 1)
        )
        # Symbols in a text are strongly correlated, so scale the log-likelihood by the square root of their count.
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * np.sqrt(symbol_counts)[:, None]
        ).sum(axis=1)
        fit_score = 1 / (1 + (np.maximum(excess, 0) / self.limit) ** 4)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(has_letter, best_language, len(self.languages))
            ),
            "score": posterior * fit_score * has_letter,
            "cross_entropy": pa.array(min_entropy, mask=~has_letter),
            "rejected": ~has_letter | (excess > self.limit),
        }


def train_language_models(
    docs: DataFrame,
    false_rejection_rate: float = 0.001,
    max_entries: int = MAX_MODEL_ENTRIES,
) -> LanguageModels:
    """Train on the full ``text`` of every row that has a ``lang`` and a letter. Rows are not deduplicated.

    The rejection threshold is calibrated on all these texts to reject at most ``false_rejection_rate`` of them. It
    is also at least half the median excess cross-entropy they would have if their own language were unknown. With
    fewer than ten training texts, calibration is skipped and only texts without letters are rejected.
    """
    labelled = docs.where(
        F.col("lang").isNotNull() & F.col("text").cast("string").rlike(r"\p{L}")
    )
    labelled = labelled.select(F.col("lang").cast("string"), "text")
    language_rows = collect_bounded(
        labelled.select("lang").distinct(), "languages", MAX_LANGUAGES
    )
    languages = sorted(row.lang for row in language_rows)
    n_languages = len(languages)
    if not n_languages:
        return LanguageModels([], [], np.zeros(0))
    indexed = labelled.withColumn(
        "language", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    )
    with working_tables() as materialize:
        part_id = F.col("language") + n_languages * (
            F.crc32(valid_utf8_text()) % NUM_FOLDS
        ).cast("int")
        counts = count_ngrams(indexed.withColumn("part", part_id))
        other_fold_model_ids = F.array(
            *(
                (F.col("part") + offset * n_languages) % (NUM_FOLDS * n_languages)
                for offset in range(1, NUM_FOLDS)
            )
        )
        replicated = counts.withColumn("model", F.explode(other_fold_model_ids))
        model_counts = replicated.groupBy("model", "gram").agg(F.sum("n").alias("n"))
        models = estimate_models(
            model_counts, NUM_FOLDS * n_languages, max_entries, materialize
        )
        models_by_fold = [
            list(fold_models)
            for fold_models in zip(
                *(
                    _fill_empty_models(models[language::n_languages])
                    for language in range(n_languages)
                )
            )
        ]
        return _calibrate(
            LanguageModels(languages, models_by_fold, np.zeros(n_languages)),
            indexed,
            false_rejection_rate,
            materialize,
        )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add (or replace) ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (bits per symbol) and ``rejected``.

    Predictions use the full text and no other column. A rejected text is still assigned its closest language, with
    ties broken by language name. A text that is null, empty or has no letters is labelled ``und``, scored 0 and
    rejected. If no language was trained, every text is ``und``, but texts containing a letter are not rejected.
    """
    output_columns = ("lang_pred", "score", "cross_entropy", "rejected")
    predictions = docs.drop(*output_columns).withColumn(
        output_columns[0], _prediction_column(models)
    )
    return predictions.withColumns(
        {name: F.col(output_columns[0])[name] for name in output_columns}
    )


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects, preserving all columns."""
    return docs.where(~_prediction_column(models)["rejected"])


def _fill_empty_models(models: list[NGramModel]) -> list[NGramModel]:
    """Replace a language's empty models with its largest one.

    If all texts of a language fall in one fold, they are therefore scored by a model that was trained on them.
    """
    largest_model = max(models, key=lambda model: len(model[0].shares.hashes))
    return [model if len(model[0].shares.hashes) else largest_model for model in models]


def _cross_entropies(
    models: list[NGramModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts, has_letter = extract_char_ngrams(texts)
    ngram_indices, unique_ngrams = pd.factorize(ngrams)
    non_empty = counts > 0
    entropies = np.zeros((len(counts), len(models)))
    for language, surprisals in enumerate(compute_surprisals(models, unique_ngrams)):
        entropies[non_empty, language] = (
            np.add.reduceat(
                surprisals.take(ngram_indices),
                counts_to_offsets(counts)[:-1][non_empty],
            )
            / counts[non_empty]
        )
    return entropies, counts * has_letter


def _prediction_column(models: LanguageModels) -> Column:
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    if not models.languages:
        no_letter = ~F.coalesce(F.col("text").cast("string"), F.lit("")).rlike(r"\p{L}")
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None), no_letter).cast(
            f"struct<{schema}>"
        )
    broadcast_models = SparkSession.active().sparkContext.broadcast(models)
    return map_text_slices(
        lambda texts: broadcast_models.value.decide(texts), schema, NGRAM_SLICE_BYTES
    )


def _calibrate(
    models: LanguageModels,
    held_out_docs: DataFrame,
    false_rejection_rate: float,
    materialize: Materializer,
) -> LanguageModels:
    """Calibrate the rejection threshold. Percentiles are exact, over values rounded to bound their cardinality."""
    broadcast_models = held_out_docs.sparkSession.sparkContext.broadcast(models)

    def score_texts(texts: pa.Array) -> Columns:
        entropies, symbol_counts = broadcast_models.value.cross_entropies(texts)
        return {
            "bits": to_list_array(
                np.arange(len(entropies) + 1) * entropies.shape[1],
                entropies.round(2).ravel(),
            ),
            "symbols": symbol_counts,
        }

    score_expr = map_text_slices(
        score_texts, "bits array<double>, symbols long", NGRAM_SLICE_BYTES
    ).alias("measured")
    scored = materialize(
        held_out_docs.select("language", score_expr).select("language", "measured.*")
    ).where("symbols > 0")
    language_stats = (
        scored.groupBy("language")
        .agg(F.median(F.expr("bits[language]")), F.count("*"))
        .collect()
    )
    if sum(count for _, _, count in language_stats) < MIN_CALIBRATION_TEXTS:
        return models
    median_entropies = np.full(
        len(models.languages), max(median for _, median, _ in language_stats)
    )
    median_entropies[[language for language, _, _ in language_stats]] = [
        median for _, median, _ in language_stats
    ]

    def compute_excess(language: Column) -> Column:
        deviation = F.col("bits")[language] - F.lit(median_entropies.tolist())[language]
        return F.round(deviation / F.sqrt(1 + SHORT_TEXT_SYMBOLS / F.col("symbols")), 2)

    best_other_language = F.expr(
        "array_min(filter(transform(bits, (b, i) -> struct(b, i)), other -> other.i != language)).i"
    )
    percentile_expr = F.percentile(
        compute_excess(F.expr("int(array_position(bits, array_min(bits))) - 1")),
        1 - false_rejection_rate,
    )
    percentile_threshold, unknown_language_excess = scored.agg(
        percentile_expr, F.median(compute_excess(best_other_language))
    ).first()
    # With a single language there is no other model to compare, so assume an unknown language doubles cross-entropy.
    return replace(
        models,
        usual_bits=median_entropies,
        limit=max(
            percentile_threshold,
            (
                median_entropies.max()
                if unknown_language_excess is None
                else unknown_language_excess
            )
            / 2,
            0.01,
        ),
    )

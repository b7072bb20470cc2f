"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), counted in Spark, stored as sorted hash arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import Materializer, union_all
from lakeloom.llm.language.grams import NGRAM_ORDER, SYMBOL_BITS, extract_char_ngrams
from lakeloom.llm.runtime import Columns, map_batches, valid_utf8_text
from lakeloom.llm.texts import mix64, slices

# N-grams are deduplicated within a slice, so larger slices avoid more repeated work.
NGRAM_SLICE_BYTES = 2 * 1024 * 1024
# A task flushes its partial counts once it has buffered more than this many n-grams.
NGRAMS_PER_TASK = 1_000_000


class HashArray(NamedTuple):
    """A lookup table sorted by key hash. The hash is bijective, so keys never collide."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NGramLevel(NamedTuple):
    """One model order: discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``)."""

    shares: HashArray
    leftovers: HashArray


NGramModel = list[NGramLevel]


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``gram`` per corpus ``part``, given rows of (``part``, ``text``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts_by_part: dict[int, pd.Series] = {}
        for batch in batches:
            for part in batch["part"].unique().to_pylist():
                text_slices = slices(
                    batch["text"].filter(pc.equal(batch["part"], part)),
                    NGRAM_SLICE_BYTES,
                )
                slice_counts = [
                    pd.Series(
                        extract_char_ngrams(text_slice).grams.view(np.int64)
                    ).value_counts()
                    for text_slice in text_slices
                ]
                counts_by_part[part] = (
                    pd.concat([counts_by_part.get(part), *slice_counts])
                    .groupby(level=0, sort=False)
                    .sum()
                )
            if sum(map(len, counts_by_part.values())) > NGRAMS_PER_TASK:
                yield from flush_counts(counts_by_part)
        yield from flush_counts(counts_by_part)

    def flush_counts(counts_by_part: dict[int, pd.Series]) -> Iterator[Columns]:
        while counts_by_part:
            part, counts = counts_by_part.popitem()
            yield {
                "part": np.full(len(counts), part),
                "gram": counts.index.to_numpy(),
                "n": counts.to_numpy(),
            }

    partial_counts = map_batches(
        texts.select("part", valid_utf8_text().alias("text")),
        count_partition,
        "part int, gram long, n long",
    )
    return partial_counts.groupBy("part", "gram").agg(F.sum("n").alias("n"))


def estimate_models(
    counts: DataFrame, n_models: int, max_entries: int, materialize: Materializer
) -> list[NGramModel]:
    """Estimate models 0 to ``n_models - 1`` from rows of (``model``, ``gram``, ``n``).

    At most ``max_entries`` n-grams are stored in total. When an order of a model exceeds its share of that budget,
    its rarest n-grams are pruned and their probability mass backs off to the next lower order. Discounts and context
    totals are computed before pruning.
    """
    counts_by_order = [materialize(counts.withColumn("order", F.lit(NGRAM_ORDER)))]
    for order in range(NGRAM_ORDER - 1, 0, -1):
        by_suffix = counts_by_order[-1].groupBy(
            "model", F.shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
        )
        counts_by_order.append(
            by_suffix.agg(F.count("*").alias("n"), F.lit(order).alias("order"))
        )
    ngrams = (
        materialize(union_all(counts_by_order[1:]))
        .union(counts_by_order[0])
        .withColumn("size_class", F.floor(4 * F.log2("n")))
    )

    context = F.expr(f"gram & (shiftleft(1L, {SYMBOL_BITS} * (order - 1)) - 1)")
    # Window partitions are bounded: at most one row per symbol in a context, and a few hundred buckets per model order.
    with_totals = ngrams.withColumn(
        "total", F.sum("n").over(Window.partitionBy("model", "order", context))
    )
    buckets = _select_count_buckets(
        ngrams, max_entries // max(1, n_models * NGRAM_ORDER)
    )
    retained = with_totals.join(F.broadcast(buckets), ["model", "order", "size_class"])
    table = (
        retained.selectExpr("model", "order", "gram", "(n - discount) / total AS share")
        .toArrow()
        .sort_by("gram")
    )
    model, order, ngram, discounted_prob = (
        column.to_numpy() for column in table.columns
    )
    indices_by_model = [
        np.flatnonzero(model == model_id) for model_id in range(n_models)
    ]
    return [
        _build_model(
            order[indices], ngram[indices].view(np.uint64), discounted_prob[indices]
        )
        for indices in indices_by_model
    ]


def compute_surprisals(
    models: list[NGramModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of each n-gram's last symbol given its context."""
    lookup_keys = []
    for order in range(1, NGRAM_ORDER + 1):
        suffixes = ngrams >> np.uint64(SYMBOL_BITS * (NGRAM_ORDER - order))
        lookup_keys.append(
            [
                np.unique(mix64(keys), return_inverse=True)
                for keys in (suffixes, _extract_contexts(suffixes, order))
            ]
        )
    for model in models:
        probs = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for level, (
            (ngram_hashes, ngram_indices),
            (context_hashes, context_indices),
        ) in zip(model, lookup_keys):
            probs *= level.leftovers.get(context_hashes, 1.0)[context_indices]
            probs += level.shares.get(ngram_hashes, 0.0)[ngram_indices]
        yield -np.log2(probs)


def _select_count_buckets(ngrams: DataFrame, max_ngrams: int) -> DataFrame:
    """Select the highest count buckets that fit in ``max_ngrams`` per model and order, with that order's discount."""
    buckets = ngrams.groupBy("model", "order", "size_class").agg(
        F.count("*").alias("grams"),
        F.expr("count_if(n = 1) AS once"),
        F.expr("count_if(n = 2) AS twice"),
    )
    level_window = Window.partitionBy("model", "order")
    n_singletons = F.sum("once").over(level_window) + 1
    n_doubletons = F.sum("twice").over(level_window) + 1
    within_budget = (
        F.sum("grams").over(level_window.orderBy(F.desc("size_class"))) <= max_ngrams
    )
    selected = buckets.withColumns(
        {
            "discount": n_singletons / (n_singletons + 2 * n_doubletons),
            "fits": within_budget,
        }
    ).where("fits")
    return selected.select("model", "order", "size_class", "discount")


def _build_model(
    orders: np.ndarray, ngrams: np.ndarray, discounted_probs: np.ndarray
) -> NGramModel:
    levels = []
    for order in range(1, NGRAM_ORDER + 1):
        order_mask = orders == order
        contexts, context_indices = np.unique(
            _extract_contexts(ngrams[order_mask], order), return_inverse=True
        )
        backoff_weights = np.maximum(
            1 - np.bincount(context_indices, discounted_probs[order_mask]),
            np.finfo(float).eps,
        )
        levels.append(
            NGramLevel(
                HashArray.of(ngrams[order_mask], discounted_probs[order_mask]),
                HashArray.of(contexts, backoff_weights),
            )
        )
    return levels


def _extract_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)

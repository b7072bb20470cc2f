"""Combine labeling rule votes into a posterior probability of good quality, which decides the documents to keep."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import collect_bounded
from lakeloom.llm.quality.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
)
from lakeloom.llm.quality.statistics import text_statistics
from lakeloom.llm.runtime import written

# Documents that are too short or too repetitive are rejected regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Number of possible vote patterns for twelve rules.
MAX_VOTE_PATTERNS = 3**12


class LabelingRule(NamedTuple):
    """A labeling function defined by two SQL predicates over the text statistics. It abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


LABELING_RULES = (
    LabelingRule("length", "n_words < 20", "n_words >= 50"),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    LabelingRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.92 * word_chars"
    ),
    LabelingRule(
        "capitals", "n_capitals > 0.3 * n_letters", "n_capitals < 0.1 * n_letters"
    ),
    LabelingRule(
        "bare_words", "n_bare_words < 0.6 * n_words", "n_bare_words > 0.7 * n_words"
    ),
    LabelingRule(
        "sentences",
        "n_sentence_ends NOT BETWEEN 0.01 * n_words AND 0.4 * n_words",
        "n_sentence_ends > 0.03 * n_words AND n_sentence_ends < 0.25 * n_words",
    ),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule(
        "repeated_windows",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    LabelingRule("doubled_words", "n_doubled_words > 0.1 * n_words"),
    LabelingRule("vocabulary", "n_distinct_words < pow(n_words, 0.65)"),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per document: ``doc_id``, text statistics, ``base_failed``, ``votes``, ``quality`` and ``kept``.

    ``votes`` holds -1, 0 or 1 for each rule. ``quality`` is the posterior probability that the document is good, from
    a label model fitted on all documents that pass the base check. A document is kept if it passes the base check
    and its quality is at least ``threshold``, so a single unreliable rule cannot reject it.

    Each text is read once, in full. Null or empty text has no words and fails the base check. Duplicate rows and
    rows with a null ID are scored normally. Other columns are ignored. Empty input produces empty output.
    """
    stats_df = written(
        docs.select("doc_id", text_statistics().alias("measured")).select(
            "doc_id", "measured.*"
        )
    )
    votes_df = stats_df.withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
            "votes": F.array(*map(LabelingRule.vote, rules)),
        }
    )
    model = fit_label_model_from_votes(votes_df.filter("NOT base_failed"), len(rules))
    scored_df = votes_df.withColumn("quality", _posterior(model, F.col("votes")))
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def fit_label_model_from_votes(votes_df: DataFrame, num_rules: int) -> LabelModel:
    """Fit a label model on the ``votes`` column. Only the pattern counts, a sufficient statistic, are collected."""
    pattern_counts = sorted(
        collect_bounded(
            votes_df.groupBy("votes").count(), "patterns of votes", MAX_VOTE_PATTERNS
        )
    )
    patterns = np.array([votes for votes, _ in pattern_counts], np.int64).reshape(
        len(pattern_counts), num_rules
    )
    return fit_label_model(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def _posterior(model: LabelModel, votes: Column) -> Column:
    log_odds_terms = [
        F.lit(weights)[votes[rule_index] + 1]
        for rule_index, weights in enumerate(model.weights.tolist())
    ]
    return 1 / (1 + F.exp(-sum(log_odds_terms, F.lit(model.prior_log_odds))))

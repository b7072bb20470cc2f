"""Noisy-OR toxicity model: a document is toxic if any of its clauses is. Term weights are fitted to document labels."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.runtime import valid_utf8_text, working_tables
from lakeloom.llm.toxicity.clauses import match_clauses
from lakeloom.llm.toxicity.grammar import Term
from lakeloom.llm.toxicity.lexicon import SEED_LEXICON, Lexicon, learn_lexicon

MAX_LABELLED_DOCS = 20_000
TOXICITY_THRESHOLD = 0.3

# Prior log-odds: the baseline for a text with no matches, the intercept for a matched clause, and each term's addition to it.
PRIOR_WEIGHTS = {
    "TEXT": -4.0,
    "CLAUSE": -2.0,
    Term.INSULT.name: 0.5,
    Term.DOUBTFUL_INSULT.name: -0.5,
    Term.INSULTS_AGAIN.name: 1.5,
    Term.HARM.name: -1.0,
    Term.THREAT.name: 0.5,
    Term.TARGETED.name: 2.5,
    Term.NEGATED.name: -3.5,
    Term.REPORTED.name: -3.0,
}
PRIOR_STDDEV = 2.0

# One row per term bitmask, selecting the weights that sum to its log-odds. Bitmask 0 represents the text baseline.
_TERM_DESIGN_MATRIX = np.array(
    [
        [not terms, terms > 0, *(terms & term > 0 for term in Term)]
        for terms in range(2 ** len(Term))
    ],
    float,
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and term weights. The defaults are the seed lexicon and prior weights, which require no labels."""

    lexicon: Lexicon = field(default_factory=SEED_LEXICON.copy)
    values: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)

    @property
    def costs(self) -> np.ndarray:
        """The negative log-probability that a clause is non-toxic, indexed by term bitmask."""
        return np.logaddexp(
            0, _TERM_DESIGN_MATRIX @ [self.values[name] for name in PRIOR_WEIGHTS]
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, most_labelled: int = MAX_LABELLED_DOCS
) -> ToxicityModel:
    """Learn the insult lexicon and term weights from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples at most ``most_labelled`` labelled documents by ID hash, then deduplicates them by text. Null labels and
    labels without a text are ignored, and conflicting labels resolve to toxic. Returns the default model if there
    are no labels.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels_df = labels_by_doc.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    matched_labels_df = doc_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sample_df = F.broadcast(
        matched_labels_df.orderBy(F.xxhash64("doc_id")).limit(most_labelled)
    )
    texts_df = (
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(sample_df, "doc_id")
        .filter("text IS NOT NULL")
    )
    texts_by_hash = texts_df.groupBy(F.xxhash64("text").alias("key"))
    deduplicated_df = texts_by_hash.agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic")
    )
    with working_tables() as materialize:
        labelled_df = materialize(deduplicated_df)
        lexicon = learn_lexicon(labelled_df, SEED_LEXICON, materialize)
        matches_df = labelled_df.select(
            "key", "toxic", match_clauses(lexicon)["terms"].alias("terms")
        )
        with_baseline_df = matches_df.withColumn(
            "terms", F.explode(F.array_append("terms", 0))
        )
        term_counts_df = with_baseline_df.groupBy("key", "toxic", "terms").count()
        feature_vector = F.sort_array(F.collect_list(F.struct("terms", "count")))
        features_df = term_counts_df.groupBy("key", "toxic").agg(
            feature_vector.alias("own")
        )
        examples = sorted(features_df.groupBy("own", "toxic").count().collect())
    clause_counts = np.zeros((len(examples), len(_TERM_DESIGN_MATRIX)))
    for row, (features, _, _) in enumerate(examples):
        for terms, count in features:
            clause_counts[row, terms] = count
    weights = fit_weights(
        clause_counts,
        np.array([row[1] for row in examples]),
        np.array([row[2] for row in examples]),
    )
    return ToxicityModel(lexicon, dict(zip(PRIOR_WEIGHTS, weights.tolist())))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add or replace the columns ``clauses`` (matched clauses), ``score`` (0 to 1) and ``predicted`` (0 or 1).

    The score depends only on the text, which is never truncated. Null or empty text has no clauses and gets the low
    baseline score. Rows are scored independently, including duplicates, and empty input produces empty output.
    """
    costs = F.from_json(F.lit(json.dumps(model.costs.tolist())), "array<double>")
    matches_df = docs.withColumn("clauses", match_clauses(model.lexicon))
    total_cost = F.aggregate(
        "clauses.terms", costs[0], lambda acc, terms: acc + costs[terms]
    )
    scored_df = matches_df.withColumn("score", -F.expm1(-total_cost))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_weights(
    clause_counts: np.ndarray,
    labels: np.ndarray,
    text_counts: np.ndarray,
    iterations: int = 200,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights from the labelled texts' clause counts per term bitmask.

    Uses damped Fisher scoring with a Gaussian prior whose mean is ``PRIOR_WEIGHTS``.
    """
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    for _ in range(iterations):
        log_odds = _TERM_DESIGN_MATRIX @ weights
        cost = clause_counts @ np.logaddexp(0, log_odds)
        jacobian = clause_counts @ (
            _TERM_DESIGN_MATRIX / (1 + np.exp(-log_odds))[:, None]
        )
        non_toxic_odds = np.exp(-cost) / -np.expm1(-cost)
        gradient = (
            jacobian.T @ (text_counts * np.where(labels, non_toxic_odds, -1))
            - (weights - prior) / PRIOR_STDDEV**2
        )
        information_matrix = (
            jacobian.T * text_counts * non_toxic_odds
        ) @ jacobian + np.eye(len(prior)) / PRIOR_STDDEV**2
        step = np.linalg.solve(information_matrix, gradient)
        weights += step / (2 * max(1, np.abs(step).max()))
    return weights

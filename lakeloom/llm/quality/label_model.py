"""Estimate the reliability of each rule without labels, using expectation-maximisation (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1

# Pseudocounts for each rule's votes (bad, abstain, good) on bad and on good documents. They encode the prior that a
# rule is better than random, which prevents label switching and avoids extreme weights on a small corpus.
PRIOR_VOTE_COUNTS = np.array([[2.0, 2.0, 1.0], [0.25, 2.0, 2.75]])


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``vote_chances[rule, is_good, vote + 1]`` is a vote's probability given the true class."""

    good_share: float
    vote_chances: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def weights(self) -> np.ndarray:
        """Contribution of each rule and vote to the log-odds of a good document, clipped so votes are never inverted."""
        log_likelihood_ratios = np.log(
            self.vote_chances[:, 1] / self.vote_chances[:, 0]
        )
        return np.clip(
            log_likelihood_ratios, [-np.inf, -np.inf, 0], [0, np.inf, np.inf]
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint_probs = self.vote_chances * np.array(
            [[1 - self.good_share], [self.good_share]]
        )
        correct = joint_probs[:, 0, 0] + joint_probs[:, 1, 2]
        incorrect = joint_probs[:, 0, 2] + joint_probs[:, 1, 0]
        return correct / (correct + incorrect)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        log_odds = self.prior_log_odds + self.weights[
            np.arange(patterns.shape[1]), patterns + 1
        ].sum(axis=1)
        return 1 / (1 + np.exp(-log_odds))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the label model on distinct vote patterns and their document counts.

    Documents with no ``BAD`` votes are assumed to be good. Otherwise a clean corpus would be split into two classes
    on some irrelevant difference, with one of them labeled bad.
    """
    one_hot_votes = np.eye(3)[patterns + 1]
    num_bad_votes = (patterns == BAD).sum(axis=1)
    num_good_votes = (patterns == GOOD).sum(axis=1)
    good_probs = (num_good_votes + 1) / (num_good_votes + 3 * num_bad_votes + 1)
    for _ in range(max_iterations):
        class_counts = np.stack([1 - good_probs, good_probs]) * counts
        vote_counts = (
            np.einsum("cp,prv->rcv", class_counts, one_hot_votes) + PRIOR_VOTE_COUNTS
        )
        model = LabelModel(
            (class_counts[1].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_good_probs = good_probs
        good_probs = np.where(num_bad_votes > 0, model.posterior(patterns), 1.0)
        if np.abs(good_probs - prev_good_probs).max(initial=0) < 1e-8:
            break
    return model

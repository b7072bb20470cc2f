"""Tests for document quality scoring. The low-quality examples are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeloom.llm.quality.label_model import fit_label_model
from lakeloom.llm.quality.weak_supervision import (
    LABELING_RULES,
    LabelingRule,
    score_quality,
)
from lakeloom.llm.queries import document_quality, table
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import generate_text

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return *counts, len(words) < 20 or 100 * num_repeated_words > 30 * len(words)


def test_metrics_match_reference_implementation(documents):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n ",
        "a\r\na\na\r\n \n \na",
        "é\u00a0語 😀#<>",
        "x " * 9,
        generate_text(rng, 200_000),
    ]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "\n", "|"], [9, 2, 2, 1], k=rng.randrange(120))
        )
        for _ in range(150)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    scored_df = score_quality(documents(rows))
    assert collect_sorted_rows(scored_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        expected
    )
    assert scored_df.filter(
        "base_failed AND kept OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((40_000, 6)) < accuracies, 1, -1)
        * (rng.random((40_000, 6)) < 0.8)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    is_positive = true_labels[:, 0] > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_positive)
        > np.mean((votes.sum(axis=1) >= 0) == is_positive)
        > 0.9
    )


def test_rejects_only_low_quality_documents_despite_noisy_rule(documents):
    rng = random.Random(1)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", "$$$ "),
    ]
    rows = [
        (
            n,
            (
                generate_text(rng, 100)
                if n < 200
                else corruptions[n % 2](generate_text(rng, 100))
            ),
        )
        for n in range(240)
    ]
    scored_df = score_quality(
        documents(rows), [*LABELING_RULES, LabelingRule("whim", "word_chars % 4 = 0")]
    )
    assert collect_sorted_rows(scored_df.filter("kept"), "doc_id") == list(
        zip(range(200))
    )
    assert scored_df.filter("kept AND array_contains(votes, -1)").count() > 25


@pytest.mark.parametrize("count", [0, 1, 80])
def test_keeps_all_documents_in_clean_corpus(documents, count):
    rng = random.Random(2)
    docs_df = documents(
        (n, generate_text(rng, 20 + 10 * (n % 9))) for n in range(count)
    )
    assert score_quality(docs_df).filter("kept").count() == count


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = (
        document_quality(spark, data_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    pairs = (
        predictions_df.join(table(spark, data_dir, "labels"), "doc_id")
        .select("kept", "quality")
        .collect()
    )
    assert np.mean([predicted == bool(label) for predicted, label in pairs]) > 0.97

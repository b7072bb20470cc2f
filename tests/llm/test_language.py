import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeloom.frames import materialize
from lakeloom.llm.language.grams import extract_char_ngrams
from lakeloom.llm.language.identification import (
    drop_rejected,
    identify_language,
    train_language_models,
)
from lakeloom.llm.language.kneser_ney import (
    count_ngrams,
    estimate_models,
    compute_surprisals,
)
from lakeloom.llm.queries import document_languages, table
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import generate_text

KNOWN_LANGUAGES = ("east", "north", "south")


@pytest.fixture(scope="module")
def models(frame):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, language), language)
        for language in KNOWN_LANGUAGES
        for _ in range(120)
    ]
    return train_language_models(
        frame(
            "text string, lang string",
            *rows,
            (None, "void"),
            ("123", "void"),
            ("x", None),
        )
    )


def reference_ngrams(text):
    padded_text = "   " + re.sub(r"[\W\d_]+", " ", text.lower() + " ").lstrip()
    return [padded_text[start : start + 4] for start in range(len(padded_text) - 3)]


def reference_kneser_ney(texts, query_ngram):
    counts = {4: Counter(ngram for text in texts for ngram in reference_ngrams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    prob = 1 / 65536
    for order in (1, 2, 3, 4):
        n1, n2 = (1 + list(counts[order].values()).count(n) for n in (1, 2))
        discount, suffix = n1 / (n1 + 2 * n2), query_ngram[-order:]
        if context_counts := [
            n for ngram, n in counts[order].items() if ngram[:-1] == suffix[:-1]
        ]:
            prob = (
                max(counts[order][suffix] - discount, 0)
                + discount * len(context_counts) * prob
            ) / sum(context_counts)
    return -math.log2(prob)


def fit_models(frame, texts, most_entries):
    counts_df = count_ngrams(
        frame("part int, text string", *((0, text) for text in texts))
    )
    return estimate_models(
        counts_df.withColumnRenamed("part", "model"), 1, most_entries, materialize
    )


def test_surprisals_match_reference_kneser_ney(frame):
    train_texts = [generate_text(random.Random(n), 40) for n in range(5)] + [
        "a",
        "Éa, 7 b",
    ]
    test_texts = ["Torvik, zebra 42!", "É"]
    (actual,) = compute_surprisals(
        fit_models(frame, train_texts, 10**6),
        extract_char_ngrams(pa.array(test_texts)).grams,
    )
    assert actual == pytest.approx(
        [
            reference_kneser_ney(train_texts, ngram)
            for text in test_texts
            for ngram in reference_ngrams(text)
        ]
    )


def test_pruned_model_probabilities_sum_to_one(frame):
    (model,) = fit_models(
        frame, [generate_text(random.Random(0), 2000)], most_entries=200
    )
    assert 50 < sum(len(level.shares.hashes) for level in model) <= 200
    for context in extract_char_ngrams(pa.array(["torvik qq"])).grams & np.uint64(
        2**48 - 1
    ):
        (surprisals,) = compute_surprisals(
            [model], context | np.arange(65536, dtype=np.uint64) << np.uint64(48)
        )
        assert np.exp2(-surprisals).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown_language(documents, models):
    rng = random.Random(1)
    languages = [*KNOWN_LANGUAGES, "west"] * 25
    docs_df = documents(
        (n, generate_text(rng, 10 + n, language))
        for n, language in enumerate(languages)
    )
    predictions = collect_sorted_rows(
        identify_language(docs_df, models), "doc_id", "lang_pred", "score", "rejected"
    )
    for doc_id, language, score, rejected in predictions:
        assert language in KNOWN_LANGUAGES and rejected == (
            languages[doc_id] != language
        ) == (score < 0.5)
        assert rejected == (languages[doc_id] == "west")
    accepted_df = drop_rejected(docs_df, models)
    assert (accepted_df.columns, accepted_df.count()) == (docs_df.columns, 75)


def test_handles_edge_case_texts(documents, models):
    rng = random.Random(2)
    mostly_south = (
        generate_text(rng, 5000, "north") + " " + generate_text(rng, 200_000, "south")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "КАРО!!"),
        (4, "КАРО!!"),
        (None, "torvik"),
        (5, mostly_south),
    ]
    predictions_df = identify_language(documents(rows), models)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        *[(None, "north"), (1, "und"), (2, "und"), (3, "und")],
        *[(4, "east"), (4, "east"), (5, "south")],
    ]
    assert (
        collect_sorted_rows(
            predictions_df.filter("lang_pred = 'und'"), "score", "rejected"
        )
        == [(0, True)] * 3
    )
    assert identify_language(documents([]), models).collect() == []


def test_untrained_models_reject_only_texts_without_letters(frame, documents):
    untrained_models = train_language_models(frame("text string, lang string"))
    predictions_df = identify_language(
        documents([(1, "word"), (2, None)]), untrained_models
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]


def test_trains_on_single_example_per_language(frame, documents):
    trained_models = train_language_models(
        frame("text string, lang string", ("torvik", "north"), ("lami", "south"))
    )
    assert collect_sorted_rows(
        identify_language(documents([(1, "mila")]), trained_models),
        "lang_pred",
        "rejected",
    ) == [("south", False)]


def test_held_out_accuracy(spark, small_tables):
    labeled_df = table(spark, small_tables, "documents")
    held_out_df = (
        document_languages(spark, small_tables)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    pairs = collect_sorted_rows(held_out_df, "lang_pred", "lang")
    assert (
        len(pairs) > 20
        and np.mean([predicted == label for predicted, label in pairs]) > 0.95
    )

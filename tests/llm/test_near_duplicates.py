import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm.near_duplicates.alignment import are_similar, banded_edit_distance
from lakeloom.llm.near_duplicates.classes import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lakeloom.llm.near_duplicates.order_minhash import OrderMinHash, hash_words
from lakeloom.llm.queries import near_duplicates, table
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import apply_random_edits, words

METHOD = OrderMinHash()


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_token != right_token),
                )
            )
    return row[-1]


def compute_sketches(*texts, method=METHOD):
    return np.array(
        method.sketch(pa.array([" ".join(text) for text in texts]))[
            "sketch"
        ].to_pylist()
    )


def jaccard(left, right):
    left_shingles, right_shingles = (
        {tuple(text[i : i + 5]) for i in range(len(text) - 4)} for text in (left, right)
    )
    return len(left_shingles & right_shingles) / max(
        1, len(left_shingles | right_shingles)
    )


@given(
    st.lists(st.integers(0, 2), max_size=14),
    st.lists(st.integers(0, 2), max_size=14),
    st.integers(0, 15),
)
@settings(deadline=None, max_examples=400)
def test_banded_edit_distance_matches_reference_within_band(left, right, band):
    distance = edit_distance(left, right)
    actual = banded_edit_distance(
        np.array(left, np.uint64), np.array(right, np.uint64), band
    )
    assert actual == (distance if distance <= band else None)


@pytest.mark.parametrize("edits", [3, 40, 90])
def test_banded_edit_distance_on_long_texts(edits):
    rng = random.Random(edits)
    left = words(rng, 400)
    right = apply_random_edits(rng, left, edits)
    distance = edit_distance(left, right)
    hashes = [hash_words(pa.array([" ".join(t)]))[0] for t in (left, right)]
    assert (
        banded_edit_distance(*hashes, distance),
        banded_edit_distance(*hashes, distance - 1),
    ) == (distance, None)


def test_sketch_is_sensitive_to_order_and_repetition():
    rng = random.Random(0)
    blocks = [words(rng, 100) for _ in range(8)]
    text = sum(blocks, [])
    reordered_text = sum(reversed(blocks), [])
    base_sketch, *variant_sketches = compute_sketches(
        text,
        apply_random_edits(rng, text, 4),
        reordered_text,
        text * 4,
        method=OrderMinHash(samples=400),
    )
    edited_similarity, reordered_similarity, repeated_similarity = (
        np.mean(base_sketch == sketch) for sketch in variant_sketches
    )
    assert min(jaccard(text, reordered_text), jaccard(text, text * 4)) > 0.9
    assert (
        edited_similarity > 0.8
        and reordered_similarity < 0.2
        and repeated_similarity < 0.2
    )


def test_pairs_at_similarity_threshold_become_candidates():
    rng = random.Random(1)
    pairs = [
        (text, apply_random_edits(rng, text, 7))
        for text in (words(rng, 300) for _ in range(400))
    ]
    assert np.mean([jaccard(*pair) for pair in pairs]) == pytest.approx(0.8, abs=0.02)
    assert all(
        np.sum(np.equal(*compute_sketches(*pair))) >= METHOD.agreeing for pair in pairs
    )


def test_clusters_match_all_pairs_comparison(documents):
    """Near-duplicate chains share a long prefix, so a bucket's representative is often from another cluster."""
    rng = random.Random(2)
    shared_prefix, texts = words(rng, 130), []
    for _ in range(40):
        variants = [shared_prefix + words(rng, 24)]
        for _ in range(rng.randrange(5)):
            variants.append(
                shared_prefix + apply_random_edits(rng, variants[-1][130:], 3)
            )
        texts += variants
    texts += list(
        itertools.accumulate(
            range(40),
            lambda text, _: apply_random_edits(rng, text, 3),
            initial=words(rng, 150),
        )
    )
    texts += [(base_text := words(rng, 400)), base_text[100:] + base_text[:100]]
    rng.shuffle(texts)
    hashes, expected = [
        hash_words(pa.array([" ".join(text)]))[0] for text in texts
    ], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if jaccard(texts[a], texts[b]) >= 0.8 and are_similar(
            hashes[a], hashes[b], 0.8
        ):
            min_label, max_label = sorted((expected[a], expected[b]))
            expected = [
                min_label if label == max_label else label for label in expected
            ]
    clusters_df = cluster_near_duplicates(
        documents(enumerate(map(" ".join, texts))), tile=16
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )
    assert len(set(expected)) == 43


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(documents):
    rng = random.Random(3)
    long_text = words(rng, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two  WORDS"),
        (None, "two words"),
    ]
    rows += [
        (7, "again"),
        (7, "again"),
        (8, " ".join(long_text)),
        (9, " ".join(apply_random_edits(rng, long_text, 50))),
        (None, "alone"),
    ]
    docs_df = documents(rows)
    assert collect_sorted_rows(
        cluster_near_duplicates(docs_df), "doc_id", "class_id", "class_size"
    ) == [
        *[(None, None, 1), (None, 5, 3), (1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 3, 2)],
        *[(5, 5, 3), (6, 5, 3), (7, 7, 2), (7, 7, 2), (8, 8, 2), (9, 8, 2)],
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        docs_df.columns,
        list(zip([None, 1, 2, 3, 5, 7, 8])),
    )


def test_empty_input_returns_no_clusters(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


def test_clusters_group_similar_texts_and_exclude_unrelated_texts(spark, small_tables):
    texts = {
        row.doc_id: row.text.lower().split()
        for row in table(spark, small_tables, "documents").collect()
    }
    cluster_ids = dict(
        near_duplicates(spark, small_tables).select("doc_id", "class_id").collect()
    )
    pairs = itertools.combinations(texts, 2)
    candidate_pairs = [
        (a, b)
        for a, b in pairs
        if abs(len(texts[a]) - len(texts[b])) < len(texts[a]) / 4
    ]
    similar_pairs = [
        (a, b) for a, b in candidate_pairs if jaccard(texts[a], texts[b]) >= 0.8
    ]
    assert similar_pairs and all(
        cluster_ids[a] == cluster_ids[b] for a, b in similar_pairs
    )
    assert all(
        texts[a] == texts[b] or jaccard(texts[a], texts[b]) > 0.5
        for a, b in cluster_ids.items()
    )

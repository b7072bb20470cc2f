import itertools
import os
import random
import tempfile
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm.expected import REPEATED_BYTES_SQL
from lakeloom.llm.queries import repeated_bytes
from lakeloom.llm.repeats.induced_sort import LCP_BITS, MAX_LCP, sort_suffixes
from lakeloom.llm.repeats.removal import remove_repeats
from lakeloom.llm.repeats.workspace import SpillingQueue, Workspace
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import apply_random_edits, generate_text, words

small_alphabet_bytes = st.lists(st.sampled_from(b"\0ab\xff"))
repetitive_bytes = st.builds(
    lambda pattern, repeats: bytes(pattern) * repeats,
    small_alphabet_bytes,
    st.integers(1, 9),
)
workspaces = st.builds(
    Workspace, page=st.sampled_from([2, 7, 1000]), memory=st.sampled_from([32, 10**6])
)


def reference_remove_repeats(rows, length=50):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_doc_id_by_window.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in encoded_rows:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            removed_mask[start : start + length] |= (
                min_doc_id_by_window[text[start : start + length]] < doc_id
            )
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                bytes(itertools.compress(text, ~removed_mask)),
                list(map(tuple, spans)),
            )
        )
    return sort_rows(results)


def collect_result_rows(result_df):
    return sort_rows(
        (*row[:2], bytes(row.kept), list(map(tuple, row.removed)))
        for row in result_df.collect()
    )


@given(
    st.binary(max_size=80) | repetitive_bytes, st.sampled_from([1, 4, 50]), workspaces
)
@settings(deadline=None, max_examples=150)
def test_suffix_array_and_lcp_match_naive_sort(text, max_lcp, workspace):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [b"", *(text[start : start + max_lcp] for start in suffix_array)]
    expected = list(
        zip(
            suffix_array,
            (len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)),
        )
    )
    entries = [
        entry
        for chunk in sort_suffixes(np.frombuffer(text, np.uint8), max_lcp, workspace)
        for entry in chunk.tolist()
    ]
    assert [(entry >> LCP_BITS, entry & MAX_LCP) for entry in entries] == expected


def test_sort_peak_memory_is_below_half_of_suffix_array_size():
    text = generate_text(random.Random(0), 120_000).encode()
    tracemalloc.start()
    chunks = sort_suffixes(
        np.frombuffer(text, np.uint8), 50, Workspace(page=4096, memory=32_768)
    )
    first_offsets, chunk_sizes = zip(
        *((int(chunk[0]) >> LCP_BITS, len(chunk)) for chunk in chunks)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(chunk_sizes) == len(text) and all(
        text[a:] < text[b:] for a, b in itertools.pairwise(first_offsets)
    )
    assert peak_bytes < 8 * len(text) / 2


def test_queue_preserves_order_when_spilling_to_disk():
    with tempfile.TemporaryFile() as spill_file:
        queue = SpillingQueue(spill_file, memory=16)
        queue.push(np.array([5, 5, -1]), np.array([1, 2, 3]))
        queue.push(np.array([5, 2, 2]), np.array([4, 5, 6]))
        assert [queue.pop(queue.least()).tolist() for _ in range(3)] == [
            [3],
            [5, 6],
            [1, 2, 4],
        ]
        assert queue.least() is None and queue.spilled_bytes == 32


def test_handles_edge_case_documents(documents):
    rng = random.Random(1)
    shared_text = generate_text(rng, 60, "east")
    long_text = generate_text(rng, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (None, shared_text),
        (9, shared_text),
        (9, shared_text),
        (9, f"é{shared_text}"),
    ]
    rows += [(-4, shared_text[:40]), (10, shared_text * 2)]
    rows += [
        (11, "a" * 49),
        (12, "a" * 50),
        (13, "a" * 49 + "b" + "a" * 9000),
        (14, long_text),
        (15, long_text[3000:99_000]),
    ]
    rows += [
        (16, "x" * 25),
        (17, "y" * 25),
        (18, "x" * 25 + "y" * 25),
        (19, "ab" * 100),
        (20, "ba" * 25),
    ]
    assert collect_result_rows(
        remove_repeats(documents(rows))
    ) == reference_remove_repeats(rows)


@pytest.mark.parametrize(("length", "most_tasks"), [(13, 100), (50, 3)])
def test_matches_reference_with_many_shards_and_frequent_passage(
    documents, monkeypatch, length, most_tasks
):
    monkeypatch.setattr("lakeloom.llm.runtime.MOST_TASKS", most_tasks)
    rng = random.Random(2)
    shared_passage = " ".join(words(rng, 30))
    base_words = words(rng, 80)
    texts = [
        f"{generate_text(rng, 10)} {shared_passage} {generate_text(rng, 10)}"
        for _ in range(150)
    ]
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randrange(4)))
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = remove_repeats(
        documents(rows),
        length,
        shard_bytes=12_000,
        space=Workspace(page=512, memory=1024),
    )
    assert collect_result_rows(result_df) == reference_remove_repeats(rows, length)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, "short"),
            (2, "only this text is long enough for a window of fifty bytes"),
        ],
    ],
)
def test_preserves_documents_without_repeats(documents, rows):
    assert collect_result_rows(
        remove_repeats(documents(rows))
    ) == reference_remove_repeats(rows)


def test_report_matches_reference_sql(spark, small_tables):
    expected = connect_duckdb(small_tables).sql(REPEATED_BYTES_SQL).fetchall()
    assert_same_rows(collect_sorted_rows(repeated_bytes(spark, small_tables)), expected)

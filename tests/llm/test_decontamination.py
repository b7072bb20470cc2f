import random
import re

import pytest

from lakeloom.llm.decontamination import drop_contaminated, find_contamination
from lakeloom.llm.expected import BENCHMARK_CONTAMINATION_SQL
from lakeloom.llm.queries import benchmark_contamination
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import generate_text

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items, ngram_size=10):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10000000"])
def test_finds_all_shared_ngrams_and_ignores_partial_matches(
    documents, frame, configure, broadcast_bytes
):
    """A two-word vocabulary produces many partial matches and repeated hashes within a window."""
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(0)
    items = [
        (n, " ".join(rng.choices("ab", k=size)))
        for n, size in enumerate([7, 8, 9, 10, 11, 14, 25])
    ]
    items.append((9, "a " * 30))
    rows = [
        (n, " ".join(rng.choices("ab", [1 + n % 3, 1], k=rng.randrange(70))))
        for n in range(400)
    ]
    expected = reference_contamination(rows, items)
    assert (
        collect_sorted_rows(
            find_contamination(documents(rows), frame(ITEMS_SCHEMA, *items))
        )
        == expected
    )
    assert (
        100
        < sum(bool(matched_positions) for _, _, matched_positions, _ in expected)
        < 350
    )


def test_handles_edge_case_documents_and_benchmark_items(documents, frame):
    rng = random.Random(1)
    question = generate_text(rng, 30, "south")
    items = [
        (1, question),
        (1, question),
        (2, "Zebra"),
        (3, None),
        (4, "?!"),
        (None, "no id"),
        (5, "École 42"),
    ]
    rows = [
        (1, None),
        (2, ""),
        *[(3, "ZEBRA_zebras")] * 2,
        (3, "same id"),
        (None, "NO, id!"),
        (4, "école 42"),
    ]
    rows += [
        (5, f"{generate_text(rng, 150_000)} {question.upper()}"),
        (6, " ".join(question.split()[:9])),
        (7, "École-42"),
    ]
    docs_df = documents(rows)
    benchmark_df = frame(ITEMS_SCHEMA, *items)
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df)
    ) == reference_contamination(rows, items)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        list(zip([1, 2, 3, 4, 6])),
    )


def test_empty_tables(documents, frame):
    assert collect_sorted_rows(
        find_contamination(documents([(1, "a b")]), frame(ITEMS_SCHEMA))
    ) == [(1, 2, [], [])]
    assert (
        find_contamination(documents([]), frame(ITEMS_SCHEMA, (1, "a"))).collect() == []
    )


def test_report_matches_reference_sql(spark, small_tables):
    expected = connect_duckdb(small_tables).sql(BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_sorted_rows(benchmark_contamination(spark, small_tables)), expected
    )

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeloom.llm.packing.best_fit import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from lakeloom.llm.packing.tokens import Encoder
from lakeloom.llm.queries import default_tokenizer_path, packed_segments, table
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u2003'aéж語7",
    "  ",
    "'s",
    "The",
    "!?",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer_path()).read_text())


@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@example(
    [
        "a" * 5000 + " " * 5000 + "b",
        "".join(f"a {chr(code)}{chr(code)}b 1{chr(code)}" for code in range(0x600)),
    ]
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tokenizers_library(encoder, ids_of, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(ids_of, texts))


def test_encoder_supports_other_tokenizer_types():
    path = Path(default_tokenizer_path()).with_name("word_bpe_49k.json")
    text = "Two  Words"
    token_ids, _ = Encoder(path.read_text()).encode(pa.array([text, None]))
    assert (
        token_ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
@settings(deadline=None)
def test_best_fit_tree_search_matches_linear_scan(case):
    capacity, lengths = case
    bins = OpenBins(capacity)
    bin_loads = defaultdict(int)
    for length in lengths:
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = bins.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


def test_packs_each_token_of_edge_case_documents_exactly_once(documents, ids_of):
    rng = random.Random(0)
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, generate_text(rng, 30_000)),
        (5, " a" * 63),
    ]
    packed_df = pack_documents(
        documents(rows), default_tokenizer_path(), capacity=64
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            chunk.doc_id,
            chunk.start,
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length].tolist(),
        )
        for chunk in packed_df.collect()
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [*ids_of(text), 0]
        expected += [
            (doc_id, max(end - 64, 0), token_ids[max(end - 64, 0) : end])
            for end in range(len(token_ids), 0, -64)
        ]
    assert sort_rows(actual) == sort_rows(expected)
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(
        len(token_ids) for _, _, token_ids in expected
    )


def test_empty_input_returns_no_chunks(documents):
    assert pack_documents(documents([]), default_tokenizer_path()).collect() == []


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id", "1 + pmod(xxhash64(id), 700) AS length", "'old' AS offset"
    )
    assignments = [
        collect_sorted_rows(
            assign_chunks_to_sequences(
                chunks_df.repartition(n), 6000, pool_documents=2000
            )
        )
        for n in (2, 5)
    ]
    assert assignments[0] == assignments[1]
    assert (
        len({sequence_id for _, _, sequence_id, _ in assignments[0]})
        <= sum(row[1] for row in assignments[0]) / 2048 + 6
    )


def test_packed_segments_are_contiguous_with_near_minimal_sequence_count(
    spark, small_tables, ids_of
):
    texts = dict(
        table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    seq_lengths = defaultdict(int)
    for chunk in (
        packed_segments(spark, small_tables).orderBy(F.col("offset")).collect()
    ):
        token_ids = [*ids_of(texts[chunk.doc_id]), 0][chunk.start :][: chunk.length]
        assert (chunk.ids_crc32, chunk.offset) == (
            zlib.crc32(np.array(token_ids, "<u4")),
            seq_lengths[chunk.sequence_id],
        )
        seq_lengths[chunk.sequence_id] += chunk.length
    assert sum(seq_lengths.values()) == sum(
        len(ids_of(text)) + 1 for text in texts.values()
    )
    assert (
        max(seq_lengths.values()) == 2048
        and len(seq_lengths) <= sum(seq_lengths.values()) / 2048 + 2
    )

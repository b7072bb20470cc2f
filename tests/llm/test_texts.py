import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.frames import materialize
from lakeloom.llm.groups import (
    find_connected_components,
    salted_join,
    with_group_aggregates,
)
from lakeloom.llm.texts import TextBuffer, slices, sliding_minimum
from tests.helpers import collect_sorted_rows

text_lists = st.lists(
    st.none() | st.text("ab \n\té\0", max_size=90), min_size=1, max_size=6
)


@given(text_lists)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(values):
    text_buffer = TextBuffer(pa.array(values, pa.string()))
    words = text_buffer.words()
    expected = [
        [word.decode() for word in (value or "").encode().split()] for value in values
    ]
    actual = text_buffer.strings(words).to_pylist()
    assert (actual, words.counts.tolist()) == (
        sum(expected, []),
        [len(text_words) for text_words in expected],
    )
    hashes = text_buffer.hashes(words).tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_long_words_differing_by_one_byte_have_distinct_hashes():
    words = [
        "a" * offset + "b" + "a" * (length - offset)
        for length in range(45)
        for offset in range(length + 1)
    ]
    text_buffer = TextBuffer(pa.array([" ".join(words)]))
    assert len(set(text_buffer.hashes(text_buffer.words()).tolist())) == len(words)


@given(text_lists, st.integers(1, 100))
@settings(deadline=None)
def test_concatenated_slices_equal_input(values, size):
    assert [
        value
        for chunk in slices(pa.array(values, pa.string()), size)
        for value in chunk.to_pylist()
    ] == values


@given(st.lists(st.integers(0, 9)), st.integers(1, 9))
@settings(deadline=None)
def test_sliding_minimum(values, width):
    expected = [min(values[start : start + width]) for start in range(len(values))]
    assert sliding_minimum(np.array(values), width).tolist() == expected


def test_skewed_key_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS group", "id")
    aggregated_df = with_group_aggregates(df, "group", "id", size=(F.sum, F.lit(1)))
    assert collect_sorted_rows(aggregated_df.groupBy("size").count()) == [
        (1, 20_000),
        (10_000, 10_000),
    ]
    for joined_df in (
        aggregated_df,
        salted_join(df, spark.range(30_000).toDF("group"), "group", "id"),
    ):
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 30_000 / 4
        )


def test_connected_components_of_path_and_star_graphs(frame):
    nodes = random.Random(0).sample(range(1000), 60)
    path, star = nodes[:20], nodes[20:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star if node != max(star)),
    ]
    components_df = find_connected_components(
        frame("high long, low long", *(sorted(edge, reverse=True) for edge in edges)),
        materialize,
        5,
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    )

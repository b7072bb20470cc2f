"""Deduplicate substrings by removing from each document those that also occur in a document with a smaller id."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakeloom.frames import Materializer, estimate_task_count
from lakeloom.llm.repeats.induced_sort import LCP_BITS, MAX_LCP, sort_suffixes
from lakeloom.llm.repeats.routing import route_segments
from lakeloom.llm.repeats.workspace import Workspace
from lakeloom.llm.runtime import (
    Columns,
    repartition_by_group,
    map_groups,
    row_key,
    working_tables,
    written,
)
from lakeloom.llm.texts import (
    counts_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    slice_ranges,
)
from lakeloom.operators.lookup import lookup_join

MIN_REPEAT_BYTES = 50
SHARD_BYTES = 8 * 1024 * 1024

# Prevents runs of a single byte value from extending across segment boundaries, which would slow the sort.
_SEPARATOR = b"\xfe\xff"
_NO_WINDOW = np.iinfo(np.int32).max
_REMOVAL_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    space: Workspace = Workspace(),
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, the ``kept`` bytes and the ``removed`` spans (start, end).

    Text is processed as UTF-8 bytes, so a span boundary may split a character. A byte is removed if it is part of a
    ``length``-byte substring that also occurs in a document with a smaller id. Substrings are matched against the
    original input and never cross document boundaries. The result is exact over the whole corpus and independent of
    ``shard_bytes`` and ``space``.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and duplicate rows
    get identical results. Rows with a null id are left intact and do not affect other rows. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 8 <= length < MAX_LCP:
        raise ValueError(f"repeats must be 8 to {MAX_LCP - 1} bytes long")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed_df = docs.select(
        row_key().alias("key"), F.col("doc_id").cast("long"), text.alias("text")
    )
    eligible_df = keyed_df.where(
        F.col("doc_id").isNotNull() & (F.length("text") >= length)
    )
    with working_tables() as materializer:
        segments_df = materializer(
            route_segments(
                eligible_df,
                length,
                _choose_partition_count(eligible_df, "text", shard_bytes),
            )
        )
        find_repeats = functools.partial(
            _find_shard_repeats, length=length, space=space
        )
        schema_ddl = "key string, doc_id long, start long, end long, undecided binary"
        candidates_df = materializer(
            map_groups(
                _assign_shards(segments_df, shard_bytes, materializer),
                "shard",
                find_repeats,
                schema_ddl,
            )
        )
        min_doc_id = F.min("doc_id").over(Window.partitionBy("undecided"))
        undecided_df = candidates_df.where("undecided IS NOT NULL").withColumn(
            "first", min_doc_id
        )
        cross_shard_repeats_df = undecided_df.where("doc_id > first").drop("first")
        repeats_df = candidates_df.where("undecided IS NULL").union(
            cross_shard_repeats_df
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        spans_df = written(repeats_df.groupBy("key").agg(sorted_spans.alias("spans")))
    deduplicated_df = keyed_df.join(spans_df, "key", "left").withColumn(
        "cut", _remove_spans(F.expr("IF(spans IS NULL, NULL, text)"), "spans")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "coalesce(cut.kept, text) AS kept",
        "coalesce(cut.removed, array()) AS removed",
    )


def _choose_partition_count(df: DataFrame, column: str, partition_bytes: int) -> int:
    """Choose a partition count targeting at most ``partition_bytes`` each, while keeping small inputs parallel."""
    total_bytes = df.agg(F.sum(F.length(column))).first()[0] or 0
    return max(
        math.ceil(total_bytes / partition_bytes),
        estimate_task_count(df.sparkSession, total_bytes),
    )


def _assign_shards(
    segments_df: DataFrame, shard_bytes: int, materializer: Materializer
) -> DataFrame:
    """Assign segments to shards by ``home``. Skewed keys (very common passages) are salted and flagged ``split``."""
    num_shards = _choose_partition_count(segments_df, "bytes", shard_bytes)
    salt_counts_df = segments_df.groupBy("home").agg(
        F.ceil(4 * F.sum(F.length("bytes")) / shard_bytes).alias("parts")
    )
    joined_df = lookup_join(
        segments_df, materializer(salt_counts_df.where("parts > 1")), ["home"]
    )
    num_salts = F.coalesce("parts", F.lit(1))
    shard = F.pmod(
        F.hash("home") + F.pmod(F.xxhash64("key"), num_salts), F.lit(num_shards)
    ).cast("int")
    sharded_df = joined_df.select(
        "key",
        "doc_id",
        "start",
        "bytes",
        (num_salts > 1).alias("split"),
        shard.alias("shard"),
    )
    return repartition_by_group(sharded_df, "shard", num_shards)


def _find_shard_repeats(shard: pa.Table, length: int, space: Workspace) -> Columns:
    """Find the spans of windows that also occur in a document with a smaller id in this shard.

    When a routing key is split across shards, another shard may hold a document with an even smaller id. Windows
    that are first occurrences in this shard are therefore emitted with their bytes in ``undecided``, once per shard
    regardless of how many documents contain them.
    """
    encoded = shard["bytes"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    segment_min_ranks = np.full(len(sizes), _NO_WINDOW, np.int32)
    np.minimum.at(segment_min_ranks, segment_ids, doc_ranks)

    offsets = counts_to_offsets(sizes + len(_SEPARATOR))
    text = space.array(offsets[-1], np.uint8)
    min_ranks = space.array(offsets[-1], np.int32)
    for rows in slice_ranges(encoded.dictionary):
        byte_range = slice(offsets[rows.start], offsets[rows.stop])
        text[byte_range] = np.frombuffer(
            _SEPARATOR.join([*encoded.dictionary[rows].to_pylist(), b""]), np.uint8
        )
        min_ranks[byte_range] = _NO_WINDOW
        min_ranks[concat_ranges(offsets[rows], sizes[rows] - length + 1)] = np.repeat(
            segment_min_ranks[rows], sizes[rows] - length + 1
        )
    propagate_group_minimum(
        min_ranks,
        space.gather(sort_suffixes(text, length, space), len(text), np.int64),
        length,
        space,
    )

    candidates, undecided = [], []
    is_split = shard["split"].to_numpy()
    for rows in slice_ranges(shard["bytes"].combine_chunks()):
        counts = sizes[segment_ids[rows]] - length + 1
        row_indices, positions = rows.start + owners(counts), concat_ranges(
            offsets[segment_ids[rows]], counts
        )
        is_repeat = min_ranks[positions] < doc_ranks[row_indices]
        starts = run_starts(row_indices, is_repeat)
        runs = np.stack(
            [
                row_indices[starts],
                positions[starts],
                np.diff(starts, append=len(positions)),
            ]
        )[:, is_repeat[starts]]
        undecided_indices = np.flatnonzero(is_split[row_indices] & ~is_repeat)
        candidates += [
            runs,
            np.stack(
                [
                    row_indices[undecided_indices],
                    positions[undecided_indices],
                    np.ones_like(undecided_indices),
                ]
            ),
        ]
        undecided += [None] * runs.shape[1] + [
            text[pos : pos + length].tobytes()
            for pos in positions[undecided_indices].tolist()
        ]
    row_indices, positions, window_counts = np.concatenate(candidates, axis=1)
    start = (
        shard["start"].to_numpy()[row_indices]
        + positions
        - offsets[segment_ids[row_indices]]
    )
    id_columns = {
        name: shard[name].combine_chunks().take(row_indices)
        for name in ("key", "doc_id")
    }
    return id_columns | {
        "start": start,
        "end": start + window_counts + length - 1,
        "undecided": pa.array(undecided, pa.binary()),
    }


def propagate_group_minimum(
    values: np.ndarray, suffixes: np.ndarray, length: int, space: Workspace
) -> None:
    """Set each value, in place, to the minimum over all positions that start with the same ``length`` bytes.

    These positions are adjacent in the suffix array. A group can span pages, so pages overlap by one suffix and the
    forward pass is followed by a backward pass over pages whose last group continues into the next page.
    """
    pages = space.pages(len(suffixes))
    continued_pages = [
        page for page in pages[:-1] if suffixes[page.stop] & MAX_LCP >= length
    ]
    for page in [*pages, *reversed(continued_pages)]:
        entries = suffixes[page.start : page.stop + 1]
        positions = entries >> LCP_BITS
        group_starts = np.append(0, 1 + np.flatnonzero(entries[1:] & MAX_LCP < length))
        group_minimums = np.minimum.reduceat(values[positions], group_starts)
        values[positions] = np.repeat(
            group_minimums, np.diff(group_starts, append=len(entries))
        )


def _remove_spans(text: Column, spans_column: str) -> Column:
    """Merge sorted spans and remove them from the text. Returns null for null text."""
    struct_type = StructType.fromDDL(_REMOVAL_SCHEMA)
    arrow_type = to_arrow_type(struct_type)

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        return pa.array(
            [
                (
                    _remove_spans_from_text(doc.as_py(), spans.values)
                    if doc.is_valid
                    else None
                )
                for doc, spans in pairs
            ],
            arrow_type,
        )

    return F.arrow_udf(remove_batch_spans, struct_type).asNondeterministic()(
        text, spans_column
    )


def _remove_spans_from_text(
    text: bytes, spans: pa.StructArray
) -> tuple[bytes, list[tuple[int, int]]]:
    merged: list[tuple[int, int]] = []
    for start, end in zip(
        spans.field("start").to_pylist(), spans.field("end").to_pylist()
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    boundaries = [0, *(offset for span in merged for offset in span), len(text)]
    return (
        b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        merged,
    )

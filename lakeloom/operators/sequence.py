"""Previous-value and gaps-and-islands operations over an integer sequence, without a single-partition sort.

Positions are bucketed into blocks. A window over each block resolves most rows, and the rest take their value from a
summary with one row per block, which is processed recursively. Positions are unique, so no window partition exceeds
2**16 table rows or 2**24 summary rows, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import materialize
from lakeloom.functions.columns import column, quoted

BLOCK_BITS = (16, 24)


def with_previous_value(
    df: DataFrame,
    position_column: str,
    output_column: str,
    value: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with the last non-null ``value`` at a lower position in the row's ``within`` group.

    ``position_column`` must be a non-null integer column that is unique within each group.
    """
    sequence_df = df.withColumns(
        {"_position": column(position_column).cast("bigint"), "_value": value}
    )
    return (
        _carry_forward(sequence_df, within, BLOCK_BITS)
        .drop("_position")
        .withColumnRenamed("_value", output_column)
    )


def _carry_forward(
    df: DataFrame, within: Sequence[str], block_bits: Sequence[int]
) -> DataFrame:
    """Replace ``_value`` with the last non-null value at a lower ``_position``."""
    group_columns = [quoted(name) for name in within]
    if not block_bits:
        return df.withColumn("_value", _last_preceding_value(group_columns))

    df = df.withColumn(
        "_block",
        F.struct(
            *group_columns, F.shiftright("_position", block_bits[0]).alias("_position")
        ),
    )
    last_value = F.expr(
        "max_by(_value, CASE WHEN _value IS NOT NULL THEN _position END) AS _value"
    )
    summary_df = df.groupBy("_block").agg(last_value).select("_block.*", "_value")
    if block_bits[1:]:
        # The recursive call reads its input twice, so materialize it to avoid two more table scans.
        summary_df = materialize(summary_df)
    carry_in_df = _carry_forward(summary_df, within, block_bits[1:]).select(
        F.struct(*group_columns, "_position").alias("_block"),
        F.col("_value").alias("_before_block"),
    )
    return (
        df.withColumn("_value", _last_preceding_value(["_block"]))
        .join(carry_in_df, "_block")
        .withColumn("_value", F.coalesce("_value", "_before_block"))
        .drop("_block", "_before_block")
    )


def _last_preceding_value(group_columns: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*group_columns)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last("_value", ignorenulls=True).over(window)


def gaps(df: DataFrame, position_column: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the gaps in each group's sequence, with ``first_missing``, ``last_missing`` and the ``missing`` count."""
    current = F.col("_at")
    previous = F.col("_previous")
    return (
        with_previous_value(
            _find_run_boundaries(df, position_column, within),
            "_at",
            "_previous",
            current,
            within,
        )
        .filter(F.col("_opens_run") & (previous + 1 < current))
        .select(
            *map(quoted, within),
            (previous + 1).alias("first_missing"),
            (current - 1).alias("last_missing"),
            F.try_subtract(current - 1, previous).alias("missing"),
        )
    )


def _find_run_boundaries(
    df: DataFrame, position_column: str, within: Sequence[str]
) -> DataFrame:
    """Return the positions (``_at``) that start or end a consecutive run. Runs are split at multiples of 64.

    Each task packs 64 adjacent positions into one bitmap, so dense sequences shuffle very little data.
    """
    group_columns = [quoted(name) for name in within]
    position_sql = f"bigint({quoted(position_column)})"
    bitmaps_df = df.groupBy(
        *group_columns, F.expr(f"{position_sql} & -64 AS _first")
    ).agg(F.expr(f"bit_or(shiftleft(1L, int({position_sql} & 63))) AS _bits"))
    start_mask = "_bits & ~shiftleft(_bits, 1)"
    end_mask = "_bits & ~shiftrightunsigned(_bits, 1)"
    return (
        bitmaps_df.withColumn("_bit", F.expr("explode(sequence(0, 63))"))
        .filter(f"getbit(({start_mask}) | ({end_mask}), _bit) = 1")
        .selectExpr(
            *group_columns,
            "_first + _bit AS _at",
            f"getbit({start_mask}, _bit) = 1 AS _opens_run",
        )
    )


def find_islands(df: DataFrame, position_column: str, max_step: int) -> DataFrame:
    """Group positions into islands, starting a new one after each step larger than ``max_step``. Positions may repeat.

    Each island has its ``first`` and ``last`` position, counts of distinct ``positions`` and of ``rows``, and
    ``pause``, its distance from the previous island.
    """
    positions_df = df.groupBy(column(position_column).cast("bigint").alias("at")).agg(
        F.count("*").alias("rows")
    )
    positions_df = positions_df.filter("at IS NOT NULL").withColumn(
        "block", F.shiftright("at", BLOCK_BITS[0])
    )
    block_window = Window.partitionBy("block").orderBy("at")
    is_gap = F.col("at") - F.lag("at").over(block_window) > max_step
    segments_df = (
        positions_df.withColumn("piece", F.count_if(is_gap).over(block_window))
        .groupBy("block", "piece")
        .agg(
            *map(
                F.expr,
                (
                    "min(at) AS first",
                    "max(at) AS last",
                    "count(*) AS positions",
                    "sum(rows) AS rows",
                ),
            )
        )
    )

    # Segments end at block boundaries, so those within max_step of each other must still be merged across blocks.
    segments_df = materialize(
        with_previous_value(
            materialize(segments_df), "first", "previous", F.col("last")
        )
    )
    gap_size = F.try_subtract("first", "previous")
    island_start = F.when(
        F.coalesce(gap_size > max_step, F.lit(True)),
        F.struct("first", gap_size.alias("pause")),
    )
    return (
        with_previous_value(segments_df, "first", "opened", island_start)
        .groupBy(F.coalesce(island_start, "opened").alias("opening"))
        .agg(
            *map(
                F.expr,
                (
                    "max(last) AS last",
                    "sum(positions) AS positions",
                    "sum(rows) AS rows",
                ),
            )
        )
        .select("opening.first", "last", "positions", "rows", "opening.pause")
    )

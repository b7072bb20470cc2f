import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.operators.sequence import gaps, find_islands, with_previous_value
from tests.helpers import sort_rows, collect_sorted_rows


@pytest.fixture
def positions():
    """Return sorted positions in widely spaced clusters that span block boundaries at every level."""
    rng = random.Random(5)
    centres = [-(2**62), -(2**40), 0, 2**16, 5 * 2**16, 2**40, 2**62]
    return sorted(
        {centre + rng.randrange(-20, 20) for centre in centres for _ in range(12)}
    )


def test_previous_value_is_last_preceding_non_null_in_group(frame, positions):
    rows = [
        (position % 2 or None, position, position if position % 3 == 0 else None)
        for position in positions
    ]
    expected = [
        (
            group,
            position,
            value,
            max(
                (
                    v
                    for g, p, v in rows
                    if g == group and p < position and v is not None
                ),
                default=None,
            ),
        )
        for group, position, value in rows
    ]
    df = frame("group int, at bigint, value bigint", *rows)
    assert collect_sorted_rows(
        with_previous_value(df, "at", "before", F.col("value"), ["group"])
    ) == sort_rows(expected)


def test_finds_gaps_between_consecutive_positions(frame, positions):
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in itertools.pairwise(positions)
        if high - low > 1
    ]
    assert (
        collect_sorted_rows(gaps(frame("at bigint", *zip(positions)), "at")) == expected
    )


@pytest.mark.parametrize("max_step", [3, 2**18])
def test_islands_span_block_boundaries(frame, positions, max_step):
    islands = []
    for position in positions:
        if not islands or position - islands[-1][-1] > max_step:
            islands.append([])
        islands[-1].append(position)
    gap_sizes = [
        None,
        *(
            current[0] - previous[-1]
            for previous, current in itertools.pairwise(islands)
        ),
    ]
    expected = [
        (island[0], island[-1], len(island), 2 * len(island), gap_size)
        for island, gap_size in zip(islands, gap_sizes)
    ]
    assert (
        collect_sorted_rows(
            find_islands(
                frame("at bigint", *zip([None, *positions, *positions])), "at", max_step
            )
        )
        == expected
    )

"""Array expression helpers that keep per-text processing near linear time, regardless of the number of matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation in array lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
        return F.aggregate(
            F.transform(passes, lambda power: F.pow(2, power).cast("int")),
            values,
            scan_step,
        )

    return let(values, scan)


def named(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))

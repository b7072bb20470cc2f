"""Drafting a data contract from the rows of a table, as a starting point for a person to review."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeloom.frames import repartition_for_parallelism
from lakeloom.functions.columns import Field, leaf_fields
from lakeloom.functions.conversion import (
    CONTRACT_TYPES,
    convert,
    is_blank,
    parse_strict,
)
from lakeloom.plans.contract import ColumnMapping, Contract, LoadOptions

# Text gets the first of these types to which at least FITTING_SHARE of its non-blank values convert.
CANDIDATE_TEXT_TYPES = ("bigint", "double", "boolean", "date", "timestamp")
MIN_CASTABLE_RATIO = 0.95
# Bronze holds copies and corrections, so a key need not be unique there: it must tell this share of the rows apart.
KEY_DISTINCT_RATIO = 0.5
KEY_TYPES = ("bigint", "int", "short", "byte", "string", "binary", "date")


@dataclass(frozen=True)
class ColumnProfile:
    """What the rows say about one column. Shares are of all rows, but ``unconvertible_share`` is of the non-null."""

    field: Field
    type: str
    null_share: float
    unconvertible_share: float
    distinct_share: float
    padded: bool
    mean_time: float | None


@dataclass(frozen=True)
class ContractDraft:
    contract: Contract
    evidence: Sequence[ColumnProfile]


def draft_contract(
    rows: DataFrame, contract_id: str, ignore: Collection[str] = ()
) -> ContractDraft:
    """Propose types, key, watermark, required columns and text procedures, from aggregates over all rows.

    The watermark is the time column that is latest on average, since a row arrives after what it reports. Key and
    watermark are required, like every column that is never null. A table without a convincing key gets none.
    """
    fields = [
        f
        for f in leaf_fields(rows.schema)
        if _type_name(f.type) and f.path not in ignore
    ]
    total, *statistics = (
        repartition_for_parallelism(rows)
        .agg(F.count("*"), *map(_column_statistics, fields))
        .first()
    )
    evidence = [
        _build_column_profile(field, row, max(total, 1))
        for field, row in zip(fields, statistics)
    ]
    names = _destination_names(fields)

    keys = _infer_key(rows, evidence, total)
    timed = [
        column
        for column in evidence
        if column.type == "timestamp" and column.mean_time is not None
    ]
    watermark = max(timed, key=lambda column: column.mean_time, default=None)
    texts = [column for column in evidence if column.type == "string"]
    procedures = {
        **_infer_case_procedures(rows, texts),
        "strip_str_columns": [column for column in texts if column.padded],
    }
    untidy = any(column.unconvertible_share for column in evidence)

    def mapping(column: ColumnProfile) -> ColumnMapping:
        nullable = column.null_share > 0 and column not in (*keys, watermark)
        return ColumnMapping(
            column.field.path, names[column.field], column.type, nullable
        )

    def named(columns: Sequence[ColumnProfile]) -> tuple[str, ...]:
        return tuple(names[column.field] for column in columns)

    contract = Contract(
        contract_id=contract_id,
        columns=tuple(map(mapping, evidence)),
        keys=named(keys),
        ordering_column=watermark and names[watermark.field],
        watermark_column=watermark and names[watermark.field],
        procedures=tuple(
            (name, named(columns)) for name, columns in procedures.items() if columns
        ),
        options=LoadOptions(
            on_cast_error="quarantine" if untidy else "fail", plain_text=True
        ),
    )
    return ContractDraft(contract, evidence)


def _type_name(data_type: DataType) -> str | None:
    if isinstance(data_type, (TimestampType, DecimalType)):
        return "timestamp" if isinstance(data_type, TimestampType) else "double"
    return next(
        (name for name, known in CONTRACT_TYPES.items() if known == data_type), None
    )


def _column_statistics(field: Field) -> Column:
    value = field.column
    parts = {
        "filled": F.count(value),
        "distinct": _approx_distinct(F.when(value.isNotNull(), F.xxhash64(value))),
    }
    if _type_name(field.type) in ("string", "timestamp"):
        time = convert(value, field.type, TimestampNTZType(), plain_text=True)
        parts["mean_time"] = F.avg(convert(time, TimestampNTZType(), DoubleType()))
    if field.type == StringType():
        parts |= {
            name: F.count(parse_strict(value, CONTRACT_TYPES[name]))
            for name in CANDIDATE_TEXT_TYPES
        }
        parts |= {
            "written": F.count_if(~is_blank(value)),
            "padded": F.count_if(value != F.trim(value)),
        }
    return F.struct(*(part.alias(name) for name, part in parts.items()))


def _approx_distinct(hashes: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashes))


def _build_column_profile(field: Field, statistics: Row, total: int) -> ColumnProfile:
    found = statistics.asDict()
    fitting = [
        name
        for name in CANDIDATE_TEXT_TYPES
        if found.get(name) and found[name] >= MIN_CASTABLE_RATIO * found["written"]
    ]
    # Of the types that fit, the one that loses fewest values: a few fractions make a column of integers double.
    type_name = max(fitting, key=found.get, default=_type_name(field.type))
    return ColumnProfile(
        field=field,
        type=type_name,
        null_share=1 - found["filled"] / total,
        unconvertible_share=1 - found[type_name] / found["filled"] if fitting else 0.0,
        distinct_share=min(found["distinct"] / total, 1.0),
        padded=bool(found.get("padded")),
        mean_time=found.get("mean_time"),
    )


def _destination_names(fields: Sequence[Field]) -> dict[Field, str]:
    """A nested field keeps its own name, unless another field has it too."""
    uses = Counter(field.names[-1].lower() for field in fields)
    return {
        f: f.names[-1] if uses[f.names[-1].lower()] == 1 else "_".join(f.names)
        for f in fields
    }


def _infer_key(
    rows: DataFrame, evidence: Sequence[ColumnProfile], total: int
) -> tuple[ColumnProfile, ...]:
    """The column, or else the two columns, that tell the most rows apart. Measurements and times are no keys."""
    candidates = [column for column in evidence if column.type in KEY_TYPES]
    shares = {(column,): column.distinct_share for column in candidates}
    if (
        max(shares.values(), default=1) < KEY_DISTINCT_RATIO
        and len(candidates) > 1
        and total
    ):
        couples = list(itertools.combinations(candidates, 2))
        counts = rows.agg(
            *(
                _approx_distinct(F.xxhash64(a.field.column, b.field.column))
                for a, b in couples
            )
        ).first()
        shares = {couple: count / total for couple, count in zip(couples, counts)}
    return max(
        (key for key, share in shares.items() if share >= KEY_DISTINCT_RATIO),
        key=shares.get,
        default=(),
    )


def _infer_case_procedures(
    rows: DataFrame, texts: Sequence[ColumnProfile]
) -> dict[str, list[ColumnProfile]]:
    """Fold the case of the columns in which one value is spelt in several cases, towards their more common case."""
    procedures = {"lower_case_columns": [], "upper_case_columns": []}
    if not texts:
        return procedures
    trimmed = F.array(*(F.trim(column.field.column) for column in texts))
    values = rows.select(F.posexplode(trimmed).alias("index", "text"))
    words = values.groupBy("index", F.xxhash64(F.lower("text"))).agg(
        F.expr("min(xxhash64(text)) != max(xxhash64(text)) AS varies"),
        F.expr(
            "count_if(text = upper(text)) - count_if(text = lower(text)) AS upper_lead"
        ),
    )
    per_column = words.groupBy("index").agg(F.bool_or("varies"), F.sum("upper_lead"))
    for index, varies, upper_lead in sorted(per_column.collect()):
        if varies:
            procedures[
                "upper_case_columns" if upper_lead > 0 else "lower_case_columns"
            ].append(texts[index])
    return procedures

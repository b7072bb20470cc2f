"""Strict JSON record parsing and the JSON file feed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from lakeloom.frames import Materializer, repartition_for_parallelism
from lakeloom.functions.columns import column, quoted
from lakeloom.functions.conversion import is_blank
from lakeloom.functions.evolution import deduplicate_field_names
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.file_feed import FileFeed
from lakeloom.sources.json_schema import (
    infer_json_schema,
    keep_nesting,
    wrap_in_json_array,
    starts_with_object,
)
from lakeloom.sources.landing import Landing
from lakeloom.storage.table import Table

_CORRUPT_RECORD_COLUMN = "_record_that_does_not_fit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json(records_df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse raw JSON records, adding ``payload`` and ``problem`` columns.

    Anything but one complete JSON object is ``malformed`` and has no payload. A type mismatch is flagged ``wrong_type``
    and nulls only the affected field. Fields match by exact name, and a null record is a ``tombstone``.
    """
    parse_schema = StructType(
        [*schema.toNullable(), StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    record = F.when(
        starts_with_object(F.col("text")),
        F.from_json("text", parse_schema, _STRICT_JSON_OPTIONS),
    )
    parsed_df = records_df.withColumn("text", text).withColumn(
        "parsed", record.cast(deduplicate_field_names(parse_schema))
    )
    matches_schema = F.col("parsed")[_CORRUPT_RECORD_COLUMN].isNull()
    problem = (
        F.when(F.col("raw").isNull(), "tombstone")
        .when(F.col("parsed").isNull(), "malformed")
        .when(
            matches_schema & _ends_with_parsed_object(deduplicate_field_names(schema)),
            None,
        )
        .when(~_is_single_json_value(F.col("text")), "malformed")
        .when(matches_schema, None)
        .when(
            F.from_json(
                "text", f"{_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
            )[_CORRUPT_RECORD_COLUMN].isNotNull(),
            "malformed",
        )
        .otherwise("wrong_type")
    )
    fields = F.struct(
        *(
            column("parsed", name).alias(name)
            for name in deduplicate_field_names(schema).names
        )
    )
    payload = F.when(F.expr("problem IS NULL OR problem = 'wrong_type'"), fields)
    return parsed_df.withColumn("problem", problem).select(
        "origin", "raw", payload.alias("payload"), "problem"
    )


def _ends_with_parsed_object(schema: StructType) -> Column:
    """Check that nothing follows the n-th closing brace, given n parsed objects. Avoids reparsing most records."""
    object_count_sql = " + ".join(
        f"int({quoted(*path)} IS NOT NULL)"
        for path in _object_paths(schema, ("parsed",))
    )
    return F.expr(
        rf"get(split(text, '\\}}', {object_count_sql} + 1), {object_count_sql}) IN ('', '\n', '\r\n')"
    )


def _object_paths(
    data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[str, ...]]:
    if isinstance(data_type, (StructType, MapType)):
        yield path
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _object_paths(field.dataType, (*path, field.name))


def _is_single_json_value(text: Column) -> Column:
    """Check for exactly one JSON value. Text that closes the wrapping array could pass either check, but not both."""
    singleton_array = F.concat(F.lit("["), text, F.lit("]"))
    return F.json_array_length(wrap_in_json_array(text)).eqNullSafe(
        2
    ) & F.json_array_length(singleton_array).eqNullSafe(1)


class JsonFileFeed(FileFeed):
    """Reads JSON files with one record per line or, with ``multi_line``, one per file.

    A mixed-type field that contains objects or arrays keeps its nested type, unless ``mixed_kinds`` is ``text``.
    """

    def __init__(self, spec: IngestSpec, table: Table, landing: Landing):
        super().__init__(spec, table, landing)
        self.mixed_as_text = spec.choice("mixed_kinds", "nested", "text") == "text"
        self.whole_files = spec.flag("multi_line", landing.one_record_per_file)

    def stream(self) -> DataFrame:
        return (self.landing.files if self.whole_files else self.landing.text)(
            self.spark, self.spec
        )

    def learn_schema(self, batch_df: DataFrame) -> StructType:
        return self._learn(self._records(batch_df))

    def parse(self, batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        records_df = self._records(self.landing.gathered(batch_df, materializer))
        decoded_df = parse_json(records_df, F.col("raw"), self._learn(records_df))
        is_empty = F.col("problem").isNotNull() & is_blank(F.col("raw"))
        return decoded_df.withColumn(
            "problem", F.when(is_empty, "empty").otherwise(F.col("problem"))
        )

    def _records(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per record. In whole-file mode, blank files are kept only if they will be quarantined."""
        if not self.whole_files:
            return self.landing.lines(batch_df)
        files_df = repartition_for_parallelism(batch_df)
        return (
            files_df
            if self.spec.on_malformed == "quarantine"
            else files_df.filter(~is_blank(F.col("raw")))
        )

    def _learn(self, records_df: DataFrame) -> StructType:
        type_merger = None if self.mixed_as_text else keep_nesting
        return self.schema.learn(
            lambda known_schema: infer_json_schema(
                records_df, known_schema, self.mixed_as_text
            ),
            type_merger,
        )

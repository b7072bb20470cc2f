"""Feed for delimited text files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from lakeloom.frames import Materializer, collect_bounded, create_small_df
from lakeloom.functions.evolution import (
    apply_hints,
    deduplicate_field_names,
    suffix_duplicate_names,
    widen,
)
from lakeloom.operators.lookup import lookup_join
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.file_feed import FileFeed
from lakeloom.sources.landing import Landing
from lakeloom.sources.saved_schema import infer_schema_incrementally
from lakeloom.sources.text_types import (
    SAFE_CAST_PATTERNS,
    to_string_schema,
    infer_narrowest_types,
    with_typed_payload,
)
from lakeloom.storage.table import Table

DEFAULT_SEPARATOR = "\t"
MAX_COLUMNS = 2000

# Column names for the lines in a batch, keyed by header. The None key applies to every line.
Layouts = dict[str | None, list[str]]


class DelimitedFileFeed(FileFeed):
    """Reads one record per non-blank line. Double-quoted fields may contain separators, but not line breaks.

    Without a ``header``, columns are named ``_c0``, ``_c1`` and so on, and their count comes from ``column_count`` or
    else the widest line. A line that would push the count over ``max_columns`` is rejected as ``too_wide``. With a
    header, each file uses its own column names, unless ``match_columns`` is ``position``, in which case the first
    file's header applies. Missing fields are null, and extra fields are preserved only in the rescued data column.
    """

    def __init__(self, spec: IngestSpec, table: Table, landing: Landing):
        super().__init__(spec, table, landing)
        self.separator = spec.setting("separator", DEFAULT_SEPARATOR).replace(
            "\\t", "\t"
        )
        self.column_count = int(spec.setting("column_count", 0))
        self.max_columns = int(spec.setting("max_columns", MAX_COLUMNS))
        self.has_header = spec.flag("header")
        self.by_position = (
            spec.choice("match_columns", "name", "position") == "position"
        )
        self.has_open_width = not self.has_header and not self.column_count

    def stream(self) -> DataFrame:
        return self.landing.text(self.spark, self.spec)

    def learn_schema(self, batch_df: DataFrame) -> StructType:
        return self._learn(*self._records(batch_df))

    def parse(self, batch_df: DataFrame, materialize: Materializer) -> DataFrame:
        records_df, layouts = self._records(
            self.landing.gathered(batch_df, materialize)
        )
        schema = self._learn(records_df, layouts)
        if self.has_open_width:
            layouts = {
                None: (
                    self.schema.inferred()
                    if self.schema.evolves
                    else self.schema.first()
                ).names
            }
        fields = F.col("fields")
        split_df = self._split(records_df, layouts, schema.names)
        too_wide = F.lit(self.has_open_width) & (F.size(fields) > self.max_columns)
        string_cols = [
            F.get("named", i).alias(name)
            for i, name in enumerate(deduplicate_field_names(schema).names)
        ]
        flagged_df = split_df.withColumns(
            {
                "texts": F.when(~too_wide, F.struct(*string_cols)),
                "problem": F.when(too_wide, "too_wide").when(
                    F.size(fields) != F.col("width"), "wrong_width"
                ),
                "is_sure": self._surely_fits(layouts, schema),
            }
        )
        return with_typed_payload(
            flagged_df, deduplicate_field_names(schema), F.col("is_sure")
        )

    def _learn(self, records_df: DataFrame, layouts: Layouts) -> StructType:
        names = list(
            dict.fromkeys(name for layout in layouts.values() for name in layout)
        )

        def widen_schema(df: DataFrame, current_schema: StructType) -> StructType:
            """Widen the schema to fit ``df``. One aggregation by position gives both the types and column count."""
            split_df = self._split(df, layouts, names)
            valid_df = (
                split_df.filter(F.size("fields") <= self.max_columns)
                if self.has_open_width
                else split_df
            )
            types = infer_narrowest_types(
                valid_df.select(
                    F.posexplode(F.slice("named", 1, len(names))).alias("leaf", "text")
                )
            )
            observed_names = names[: len(types)] if self.has_open_width else names
            inferred = StructType(
                [
                    StructField(name, types.get(i, NullType()))
                    for i, name in enumerate(observed_names)
                ]
            )
            return widen(
                current_schema,
                (
                    inferred
                    if self.spec.flag("infer_types", True)
                    else to_string_schema(inferred)
                ),
            )

        def matches_schema(current_schema: StructType) -> Column:
            known_layouts = (
                {None: current_schema.names} if self.has_open_width else layouts
            )
            return self._surely_fits(
                known_layouts,
                apply_hints(current_schema, to_string_schema(self.schema.hints)),
            )

        return self.schema.learn(
            lambda schema: infer_schema_incrementally(
                records_df, schema, widen_schema, matches_schema
            )
        )

    def _records(self, batch_df: DataFrame) -> tuple[DataFrame, Layouts]:
        if self.has_header:
            known_names, (headers_df, lines_df) = (
                self.schema.inferred().names,
                self.landing.headed_lines(batch_df),
            )
            return lines_df, (
                {None: known_names}
                if self.by_position and known_names
                else self._layouts(headers_df)
            )
        return self.landing.lines(batch_df), {
            None: [f"_c{n}" for n in range(self.column_count or self.max_columns)]
        }

    def _layouts(self, files_df: DataFrame) -> Layouts:
        if self.by_position:
            headers = [
                header
                for header in files_df.agg(F.min_by("header", "file_path")).first()
                if header
            ]
        else:
            first_files_df = (
                files_df.groupBy("header")
                .agg(F.min("file_path").alias("file"))
                .select("file", "header")
            )
            headers = [
                header
                for _, header in sorted(
                    collect_bounded(first_files_df, "distinct headers")
                )
            ]
        return {
            header if len(headers) > 1 else None: self._names_in(header)
            for header in headers
        } or {None: []}

    def _names_in(self, header: str) -> list[str]:
        unquoted_separator = re.escape(self.separator) + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
        names = [
            name.removeprefix('"').removesuffix('"')
            for name in re.split(unquoted_separator, header)
        ]
        if self.column_count:
            names = (names + [""] * self.column_count)[: self.column_count]
        return suffix_duplicate_names(
            [name or f"_c{position}" for position, name in enumerate(names)]
        )

    def _fields(self) -> Column:
        """Split a line into an array of all its fields. In a quoted field, two quotes represent a literal quote."""
        raw = F.col("raw")
        separator = re.escape(self.separator)
        field_pattern = rf'(?s)\G("(?:[^"]++|"")*+"(?={separator})|(?:(?!{separator}).)*+){separator}'
        raw_fields = F.regexp_extract_all(
            F.concat(raw, F.lit(self.separator)), F.lit(field_pattern)
        )

        def unquote(text: Column) -> Column:
            unescaped = F.replace(
                text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
            )
            return F.when(text.like('"%"'), unescaped).otherwise(text)

        return F.when(raw.contains('"'), F.transform(raw_fields, unquote)).otherwise(
            F.split(raw, separator)
        )

    def _split(
        self, records_df: DataFrame, layouts: Layouts, names: list[str]
    ) -> DataFrame:
        """Add ``fields`` (the split line), ``width`` (expected field count) and ``named`` (in ``names`` order)."""
        split_df = records_df.withColumn("fields", self._fields())
        if layouts.get(None) == names:
            return split_df.withColumns(
                {"width": F.lit(len(names)), "named": F.col("fields")}
            )
        if None in layouts:
            positions = F.lit(_field_positions(names, layouts[None])).cast("array<int>")
            split_df = split_df.withColumns(
                {"width": F.lit(len(layouts[None])), "positions": positions}
            )
        else:
            header_rows = [
                (header, len(layout), _field_positions(names, layout))
                for header, layout in layouts.items()
            ]
            headers_df = create_small_df(
                self.spark,
                header_rows,
                "header string, width int, positions array<int>",
            )
            split_df = lookup_join(split_df, headers_df, ["header"])
        # Reference `fields` twice so that Spark does not inline it and recompute it for each position.
        reorder_sql = (
            "IF(size(fields) > 0, transform(positions, at -> get(fields, at)), NULL)"
        )
        return split_df.withColumn("named", F.expr(reorder_sql))

    def _surely_fits(self, layouts: Layouts, schema: StructType) -> Column:
        """Check with a single regex that a line has the expected field count and every value is safe to cast."""
        if None not in layouts or re.search(r'[\w ".:+-]', self.separator):
            return F.lit(False)
        separator = re.escape(self.separator)
        types = {field.name: field.dataType for field in schema}
        patterns_by_type = SAFE_CAST_PATTERNS | {
            StringType(): rf'[^"{separator}]++|"[^"]*+"'
        }
        field_patterns = (
            patterns_by_type.get(types.get(name), "") for name in layouts[None]
        )
        return F.col("raw").rlike(
            r"\A"
            + separator.join(f"(?:{pattern})?+" for pattern in field_patterns)
            + r"\z"
        )


def _field_positions(names: list[str], layout: list[str]) -> list[int]:
    """Return the index of each name in the layout, or -1 if it is missing."""
    positions_by_name = {name: position for position, name in enumerate(layout)}
    return [positions_by_name.get(name, -1) for name in names]

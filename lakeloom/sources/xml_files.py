"""Feed for ingesting XML files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StringType, StructType

from lakeloom.frames import Materializer, repartition_for_parallelism
from lakeloom.functions.evolution import (
    TEXT_FIELD,
    apply_hints,
    deduplicate_field_names,
    map_leaves,
    widen,
)
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.file_feed import FileFeed
from lakeloom.sources.landing import Landing
from lakeloom.sources.text_types import (
    to_string_schema,
    infer_leaf_types,
    with_typed_payload,
)
from lakeloom.storage.table import Table

_CORRUPT_RECORD_COLUMN = "_element_that_does_not_parse"

_NAME = r"[\p{L}_:][\p{L}\p{N}_:.-]*+"
_REFERENCE = r"&(?:amp|lt|gt|quot|apos|#\d++|#x\p{XDigit}++);"
_ATTRIBUTES = rf"""(?:\s++{_NAME}\s*+=\s*+(?:"(?:[^"<&]++|{_REFERENCE})*+"|'(?:[^'<&]++|{_REFERENCE})*+'))*+\s*+"""
# Content allowed between records that neither opens nor closes an element.
_NON_ELEMENT_PATTERNS = (
    r"[^<&\x00-\x08\x0B\x0C\x0E-\x1F]++",
    _REFERENCE,
    r"<!--.*?-->",
    r"<!\[CDATA\[.*?\]\]>",
    r"<\?.*?\?>",
    r"<!DOCTYPE(?:[^>\[]++|\[.*?\])*+>",
)


class XmlFiles(FileFeed):
    """Reads one record per ``row_tag`` element. Attributes become fields with a leading underscore.

    Each file is read in full by a single task. A corrupt file yields the complete records before the first malformed
    fragment, whether it is inside a record or between records. That fragment is dropped unless the spec is set to
    quarantine or fail on it. Everything after it is ignored.
    """

    def __init__(self, spec: IngestSpec, table: Table, landing: Landing):
        super().__init__(spec, table, landing)
        self.row_tag = spec.required("row_tag")

    def stream(self) -> DataFrame:
        return self.landing.files(self.spark, self.spec)

    def parse(self, batch: DataFrame, persist: Materializer) -> DataFrame:
        df = persist(
            split_elements(
                repartition_for_parallelism(self.landing.gathered(batch, persist)),
                self.row_tag,
            )
        )
        valid_df = df.filter("problem IS NULL")
        schema = self.schema.learn(
            lambda known_schema: self._infer(valid_df, known_schema), _merge_types
        )
        output_df = valid_df if self.spec.on_malformed == "null" else df
        return with_typed_payload(
            _with_parsed_fields(output_df, schema), deduplicate_field_names(schema)
        )

    def _infer(self, records: DataFrame, known_schema: StructType) -> StructType:
        """Infer the nested structure with Spark's XML reader, then infer leaf types as for delimited files."""
        # Use the JVM reader: the Python API only accepts an RDD, which would send every record through Python workers.
        dataset = getattr(records.select("raw")._jdf, "as")(
            self.spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        reader = self.spark.read.options(
            rowTag=self.row_tag, inferSchema="false", mode="DROPMALFORMED"
        )
        xml_schema = map_leaves(
            DataFrame(reader._jreader.xml(dataset), self.spark).schema,
            lambda leaf: NullType(),
        )
        schema = apply_hints(
            widen(known_schema, xml_schema, _merge_types), self.schema.hints
        )
        if not self.spec.flag("infer_types", True):
            return to_string_schema(schema)
        return infer_leaf_types(_with_parsed_fields(records, schema), schema)


def split_elements(files_df: DataFrame, row_tag: str) -> DataFrame:
    """Return one row per ``row_tag`` element in each file, up to and including the first ``malformed`` token.

    Each file is tokenized into records, their enclosing tags, and any remaining content that is not well formed.
    """
    name = rf"\Q{row_tag}\E"
    record_start = rf"<{name}(?:[\s/>]|\z)"
    cdata_or_comment = r"<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)"
    content = rf"(?:[^<]++|{cdata_or_comment}|<(?!/?{name}(?:[\s/>]|\z)))*+"
    record_open = rf"""(?={record_start})<{name}(?:"[^"<]*+"|'[^'<]*+'|[^<>/])*+"""
    record = rf"{record_open}(?:/>|>{content}(?:</{name}\s*>)?)?"
    ignorable = "|".join(
        [*_NON_ELEMENT_PATTERNS, f"(?!{record_start})<{_NAME}{_ATTRIBUTES}/>"]
    )
    token_pattern = rf"(?s)\G(?:{ignorable})*+({record}|<{_NAME}{_ATTRIBUTES}>|</{_NAME}\s*+>|.[^<]*+)"

    def consume_token(state: Column, token: Column) -> Column:
        """Advance the parser. ``open`` is the tag stack, innermost first; null after an error or the root's end tag."""
        is_record = token.rlike(rf"\A{record_start}")
        tag_stack = state.open
        start_tag = F.regexp_extract(token, rf"\A<({_NAME}){_ATTRIBUTES}>\z", 1)
        end_tag = F.regexp_extract(token, rf"\A</({_NAME})\s*>\z", 1)
        closes_tag = ~is_record & (end_tag == F.get(tag_stack, 0))
        is_valid = tag_stack.isNotNull() & F.when(
            is_record, ~_is_malformed(token)
        ).otherwise((start_tag != "") | closes_tag)
        popped_stack = F.when(
            F.size(tag_stack) > 1, F.slice(tag_stack, 2, F.size(tag_stack))
        )
        stack_after_tag = F.when(
            start_tag != "", F.array_prepend(tag_stack, start_tag)
        ).otherwise(popped_stack)
        next_stack = F.when(is_record, tag_stack).otherwise(stack_after_tag)
        next_state = F.struct(
            next_stack.alias("open"), (state.sound + 1).alias("sound")
        )
        return F.when(is_valid, next_state).otherwise(
            state.withField("open", F.lit(None).cast("array<string>"))
        )

    initial_state = F.expr(
        "CAST((array(), 0) AS struct<open: array<string>, sound: int>)"
    )
    is_first_malformed = F.col("index") == F.col("sound")
    return (
        files_df.select(
            "origin", F.regexp_extract_all("raw", F.lit(token_pattern)).alias("pieces")
        )
        .withColumn(
            "sound", F.aggregate("pieces", initial_state, consume_token)["sound"]
        )
        .select("origin", "sound", F.posexplode_outer("pieces").alias("index", "raw"))
        .filter(
            is_first_malformed
            | (
                (F.col("index") < F.col("sound"))
                & F.col("raw").rlike(rf"\A{record_start}")
            )
        )
        .select(
            "origin", "raw", F.when(is_first_malformed, "malformed").alias("problem")
        )
    )


def _parse(xml: Column, schema: StructType) -> Column:
    read_schema = to_string_schema(schema).add(_CORRUPT_RECORD_COLUMN, StringType())
    return F.from_xml(
        xml, read_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    ).cast(deduplicate_field_names(read_schema))


def _is_malformed(xml: Column) -> Column:
    return _parse(xml, StructType())[_CORRUPT_RECORD_COLUMN].isNotNull()


def _with_parsed_fields(records: DataFrame, schema: StructType) -> DataFrame:
    fields = [
        F.col("parsed")[name].alias(name)
        for name in deduplicate_field_names(schema).names
    ]
    return records.withColumn("parsed", _parse(F.col("raw"), schema)).withColumn(
        "texts", F.struct(*fields)
    )


def _merge_types(old: DataType, new: DataType) -> DataType:
    """Merge conflicting types: repeated elements become arrays; those gaining attributes or children become structs."""
    if isinstance(old, ArrayType) or isinstance(new, ArrayType):
        promoted_types = [
            t if isinstance(t, ArrayType) else ArrayType(t) for t in (old, new)
        ]
    elif isinstance(old, StructType) or isinstance(new, StructType):
        promoted_types = [
            t if isinstance(t, StructType) else StructType().add(TEXT_FIELD, t)
            for t in (old, new)
        ]
    else:
        return StringType()
    return widen(*promoted_types, _merge_types)

"""Tests for bronze ingestion of files from a landing directory. All malformed data is synthetic."""

import gzip
import itertools
import json
import os
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeloom import BronzeIngest, SilverJob, Sources, run_ingests
from lakeloom.errors import CheckpointNotFound, MalformedRecords
from lakeloom.layers.bronze import registered
from lakeloom.sources.landing import BUNDLE_SCHEMA, BundleLanding
from lakeloom.storage.layout import compact
from tests.declarations import contract, spec
from tests.helpers import SimulatedCrash, collect_sorted_rows, stop


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def land(landing):
    def write_file(name, content):
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, dict):
            pq.write_table(pa.table(content), path)
        else:
            path.write_bytes(content.encode() if isinstance(content, str) else content)

    return write_file


@pytest.fixture
def ingest(lake, landing):
    """Return a factory that creates a new BronzeIngest per call, so only persisted state carries over."""
    return lambda kind, **settings: BronzeIngest(
        lake, spec(kind, source_path=str(landing), **settings)
    )


def test_each_run_ingests_only_new_files(ingest, land):
    land("a.json", '{"n": 1, "place": {"north": "2"}}\n\n{"n": 1}')
    table = ingest("json", description="Numbers").run()
    assert (
        table.read().schema.simpleString()
        == "struct<n:bigint,place:struct<north:string>,_rescued:string>"
    )
    assert table.snapshot().properties["description"] == "Numbers"

    version = ingest("json").run().snapshot().version
    land("later/b.json.gz", gzip.compress(b'{"n": 3}'))
    assert collect_sorted_rows(ingest("json").run().read(), "n") == [(1,), (1,), (3,)]
    assert (version, table.snapshot().version) == (1, 2)


def test_ingests_new_file_with_old_modification_time(ingest, land, landing):
    land("new.json", '{"n": 1}')
    ingest("json").run()
    land("moved.json", '{"n": 2}')
    os.utime(landing / "moved.json", (0, datetime(2001, 1, 1).timestamp()))
    assert collect_sorted_rows(ingest("json").run().read(), "n") == [(1,), (2,)]


def test_full_refresh_reprocesses_files_with_corrected_spec(
    lake, ingest, land, landing
):
    land("a.csv", "n;s\n1;x\n2\n")
    assert ingest("csv", on_malformed="quarantine").run().read().columns == [
        "_c0",
        "_rescued",
    ]
    corrected_spec = spec(
        "csv",
        source_path=str(landing),
        separator=";",
        header=True,
        on_malformed="quarantine",
    )
    row_counts = [
        run_ingests(lake, [corrected_spec], full_refresh=refresh)[0].row_count
        for refresh in (False, True, True, False)
    ]
    assert row_counts == [0, 1, 1, 0]
    assert [row.asDict() for row in lake.read(corrected_spec.target).collect()] == [
        {"n": 1, "s": "x", "_rescued": None}
    ]
    assert collect_sorted_rows(lake.read(corrected_spec.quarantine), "raw") == [("2",)]


def test_missing_checkpoint_raises_instead_of_reingesting_files(ingest, land):
    land("a.json", '{"n": 1}')
    table = ingest("json").run()
    table.checkpoint.move_to(table.location / "lost")
    with pytest.raises(CheckpointNotFound):
        ingest("json").run()
    assert collect_sorted_rows(ingest("json").refresh().read(), "n") == [(1,)]


def test_crash_between_write_and_checkpoint_creates_no_duplicates(ingest, land):
    land("a.json", '{"n": 1}')
    land("b.json", "junk")
    with pytest.raises(SimulatedCrash):
        ingest("json", on_malformed="quarantine").run(after_batch=stop)
    restarted_job = ingest("json", on_malformed="quarantine")
    assert collect_sorted_rows(restarted_job.run().read(), "n") == [(1,)]
    assert collect_sorted_rows(restarted_job.quarantine.read(), "reason", "raw") == [
        ("malformed", "junk")
    ]


def test_new_fields_and_widened_types_apply_to_existing_rows(ingest, land):
    land("a.json", '{"n": 1, "code": 7, "later": null}')
    ingest("json").run()
    land("b.json", '{"n": 2.5, "code": "x", "later": {"deep": [1]}, "added": true}')
    df = ingest("json").run().read()
    assert collect_sorted_rows(df, "n", "code", "later.deep", "added") == [
        (1.0, "7", None, None),
        (2.5, "x", [1], True),
    ]


def test_fixed_schema_rescues_mismatched_and_malformed_records(ingest, land):
    land("a.json", '{"n": 1}')
    ingest("json", schema_evolution="none").run()
    land("b.json", '{"n": "two"}\n{"n": 3} trailing')
    df = ingest("json", schema_evolution="none").run().read()
    assert collect_sorted_rows(df) == [
        (None, '{"n": "two"}'),
        (None, '{"n": 3} trailing'),
        (1, None),
    ]


@pytest.mark.parametrize(
    ("kind", "first", "later"),
    [
        ("json", '{"a": 1}', '{"a": 2, "new": 3}'),
        ("csv", "1", "2\t3"),
        ("xml", "<r><a>1</a></r>", "<r><a>2</a><new>3</new></r>"),
        ("parquet", {"a": [1]}, {"a": [2], "new": [3]}),
    ],
)
def test_fixed_schema_rescues_record_with_new_field(ingest, land, kind, first, later):
    for name, content in (("a", first), ("b", later), ("c", first)):
        land(name, content)
        table = ingest(kind, row_tag="r", schema_evolution="none").run()
    assert collect_sorted_rows(table.read()) == [
        (1, None),
        (1, None),
        (2, '{"a":2,"new":3}' if kind == "parquet" else later),
    ]


def test_conflicting_scalar_preserves_structs_in_other_records(lake, ingest, land):
    mismatched_lines = [
        '{"n": 2, "place": "n/a"}',
        '{"n": 3, "list": [7, {"deep": "x"}]}',
    ]
    land(
        "a.json",
        "\n".join(
            [
                '{"n": 1, "place": {"north": 5}, "list": [{"deep": {"er": 1}}]}',
                *mismatched_lines,
            ]
        ),
    )
    bronze_table = ingest("json").run()
    assert collect_sorted_rows(bronze_table.read().filter("n = 1"), "list.deep.er") == [
        ([1],)
    ]
    assert collect_sorted_rows(bronze_table.read(), "_rescued") == list(
        zip([None, *mismatched_lines])
    )
    job = SilverJob(
        lake, contract("n bigint", "place.north north int", keys="n"), bronze_table.name
    )
    job.run()
    assert collect_sorted_rows(job.table.read(), "n", "north") == [
        (1, 5),
        (2, None),
        (3, None),
    ]


def test_existing_values_are_preserved_when_column_evolves_to_struct_or_array(
    ingest, land
):
    land("a.json", '{"place": "n/a", "tags": "none", "pair": [1, 2]}')
    ingest("json").run()
    land("b.json", '{"place": {"north": 5}, "tags": [7], "pair": {"x": 3}}')
    rows = collect_sorted_rows(
        ingest("json").run().read(),
        "place.north",
        "place._VALUE",
        "tags",
        "pair.x",
        "pair._VALUE",
    )
    assert rows == [(None, "n/a", ["none"], None, [1, 2]), (5, None, ["7"], 3, None)]


def test_schema_inference_includes_last_record_of_large_file(ingest, land):
    common_record = {"n": 1, "o": {"tags": [], "none": None}}
    last_record = {"n": 10**19, "o": {"tags": [True], "none": 1.5, "new": "x"}}
    land("a.json", "\n".join(map(json.dumps, [common_record] * 3000 + [last_record])))
    schema = ingest("json").run().read().drop("_rescued").schema
    assert (
        schema.simpleString()
        == "struct<n:double,o:struct<new:string,none:double,tags:array<boolean>>>"
    )


def test_duplicate_key_with_type_mismatch_is_accepted_despite_session_config(
    spark, ingest, land
):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    land("a.json", '{"n": 0, "n": 1, "other": "x"}')
    job = ingest(
        "json",
        schema_hints="other int",
        on_malformed="quarantine",
        tolerate="wrong_type",
    )
    assert collect_sorted_rows(job.run().read(), "n", "other") == [(1, None)]


def test_json_line_must_contain_exactly_one_object(ingest, land):
    valid_lines = [
        '{"n": 1, "s": "}"} ',
        '{"n": 1, "o": {"n": 2}}',
        '{"n": 0, "n": 1, "beside_repeat": [{}]}',
    ]
    malformed_lines = [
        '{"n": 1},0]',
        '{"n": 1}]',
        '{"n": 1}}',
        '{"n": 1} {}',
        '{"n": 1, "o": {"n": 2}},{"n": 1}',
    ]
    land("a.json", "\n".join(valid_lines + malformed_lines))
    df = ingest("json").run().read()
    assert collect_sorted_rows(df, "n", "_rescued") == [
        (None, line) for line in sorted(malformed_lines)
    ] + [(1, None)] * len(valid_lines)
    assert "beside_repeat" in df.columns


def test_reads_multiline_json_as_single_record(ingest, land):
    land("a b+%.json", json.dumps({"n": 1}, indent=2))
    land("blank.json", " \n")
    df = ingest("json", multi_line=True, keep_origin=True).run().read()
    ((path, size, n),) = collect_sorted_rows(
        df, "_origin.file_path", "_origin.file_bytes", "n"
    )
    assert (path.rsplit("/", 1)[1], size, n) == ("a b+%.json", 12, 1)


def test_strips_byte_order_mark(ingest, land):
    land("a.json", '\N{BYTE ORDER MARK}{"n": 1}')
    assert collect_sorted_rows(ingest("json").run().read(), "n") == [(1,)]
    assert collect_sorted_rows(
        ingest("json", name="whole", multi_line=True).run().read(), "n"
    ) == [(1,)]


def test_failed_batch_writes_nothing_and_can_be_retried(ingest, land):
    land("a.json", '{"n": 1}\n[2]')
    strict_job = ingest("json", on_malformed="fail")
    with pytest.raises(MalformedRecords, match="a.json"):
        strict_job.run()
    assert not strict_job.table.exists()
    assert collect_sorted_rows(ingest("json").run().read()) == [
        (None, "[2]"),
        (1, None),
    ]


def test_reject_when_quarantines_matching_records(ingest, land):
    land("a.json", '{"n": 1}\n{"n": -1}\n{"other": 1}')
    job = ingest(
        "json",
        on_malformed="quarantine",
        reject_when={"negative": "n < 0", "absent": "n IS NULL"},
    )
    assert collect_sorted_rows(job.run().read(), "n") == [(1,)]
    assert collect_sorted_rows(job.quarantine.read(), "reason") == [
        ("absent",),
        ("negative",),
    ]


def test_csv_defaults_to_tab_separator_without_header(ingest, land):
    land("a.csv", 'id\tday\r\n1\t"x\ty"\n\n2')
    df = ingest("csv").run().read()
    assert collect_sorted_rows(df, "_c0", "_c1") == [
        ("1", "x\ty"),
        ("2", None),
        ("id", "day"),
    ]


def test_csv_line_with_too_many_fields_does_not_fail_ingestion(ingest, land):
    wide_line = '1\t"a\tb"' + "\tx" * 30_000
    land("a.csv", f"{wide_line}\n2\tc")
    assert collect_sorted_rows(ingest("csv", column_count=2).run().read()) == [
        (1, "a\tb", wide_line),
        (2, "c", None),
    ]
    inferred_width_job = ingest("csv", name="undeclared", on_malformed="quarantine")
    assert collect_sorted_rows(inferred_width_job.run().read()) == [(2, "c", None)]
    assert collect_sorted_rows(
        inferred_width_job.quarantine.read(), "reason", "raw"
    ) == [("too_wide", wide_line)]


def test_infers_csv_columns_from_widest_line_even_when_last(ingest, land):
    land("a.csv", "1\ta\n" * 3000 + '2.5\t"b""c"\tx\t7')
    df = ingest("csv").run().read().drop("_rescued").distinct()
    assert collect_sorted_rows(df) == [(1.0, "a", None, None), (2.5, 'b"c', "x", 7)]


def test_rescues_csv_line_when_cast_is_lossy(ingest, land):
    lossy_lines = ["007\t0.5", "8\t9007199254740993"]
    land("a.csv", "\n".join([*lossy_lines, "9\t0.30000000000000004", "10\t1.50"]))
    df = ingest("csv", on_malformed="fail").run().read()
    assert collect_sorted_rows(df, "_c0", "_rescued") == [
        (7, lossy_lines[0]),
        (8, lossy_lines[1]),
        (9, None),
        (10, None),
    ]


def test_csv_headers_are_resolved_per_file(ingest, land):
    land("a.csv", "id;day;ok\n1;2025-01-02;true\n")
    land("b.csv", "\nday;id;at\n;3000000000;2025-03-09 02:30:00\n")
    df = ingest("csv", separator=";", header=True).run().read().drop("_rescued")
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,day:date,ok:boolean,at:timestamp_ntz>"
    )
    assert collect_sorted_rows(df) == [
        (1, date(2025, 1, 2), True, None),
        (3000000000, None, None, datetime(2025, 3, 9, 2, 30)),
    ]


@pytest.mark.parametrize(
    ("match_columns", "row"),
    [("name", {"first": None, "n": 1}), ("position", {"first": 1})],
)
def test_header_only_file_contributes_column_names(ingest, land, match_columns, row):
    land("a.csv", "first\n")
    land("b.csv", "n\n1\n")
    (actual_row,) = (
        ingest("csv", header=True, match_columns=match_columns)
        .run()
        .read()
        .drop("_rescued")
        .collect()
    )
    assert actual_row.asDict() == row


def test_ingests_thousands_of_files_with_different_column_orders(lake, frame, landing):
    column_orders = list(itertools.permutations("abcdefg"))
    contents = [
        ",".join(order) + "\n" + ",".join(order).upper() for order in column_orders
    ] + ["b,a\nB"]
    files = [
        (f"raw/x/{i}", "x", 1, None, content) for i, content in enumerate(contents)
    ]
    frame(BUNDLE_SCHEMA, *files).write.parquet(str(landing), mode="append")
    ingest_spec = spec("csv", source_path="raw/x/", separator=",", header=True)
    df = (
        BronzeIngest(lake, ingest_spec, Sources(BundleLanding(str(landing))))
        .run()
        .read()
    )
    partial_row = (None, "B", *[None] * 5, "B", 1)
    complete_row = (*"ABCDEFG", None, len(column_orders))
    assert collect_sorted_rows(df.groupBy(*df.columns).count()) == [
        partial_row,
        complete_row,
    ]


def test_skips_only_header_when_file_is_split_across_tasks(ingest, land, configure):
    land("a.csv", "n\n" + "n\n1\n" * 2000)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    df = ingest("csv", header=True).run().read()
    assert collect_sorted_rows(df.groupBy("n").count()) == [("1", 2000), ("n", 2000)]


def test_skips_only_header_when_compressed_file_is_repartitioned(ingest, land):
    numbers = random.Random(4).sample(range(10**18), 150_000)
    land("a.csv.gz", gzip.compress("\n".join(map(str, ["n", *numbers])).encode()))
    table = ingest("csv", header=True).run()
    assert collect_sorted_rows(table.read(), "n") == sorted(zip(numbers))
    assert len(table.read().inputFiles()) >= min(
        2, table.spark.sparkContext.defaultParallelism
    )


def test_parquet_preserves_types_and_allows_new_columns(ingest, land):
    land("a.parquet", {"n": [1], "tags": [["x", None]]})
    ingest("parquet").run()
    land("b.parquet", {"added": [0.5], "n": [2]})
    assert collect_sorted_rows(
        ingest("parquet").run().read(), "n", "tags", "added"
    ) == [(1, ["x", None], None), (2, None, 0.5)]


@pytest.mark.parametrize("kind", ["json", "parquet"])
def test_reads_partition_columns_from_directory_names(ingest, frame, landing, kind):
    rows = [(1, "2025-01-02"), (2, "a/b+c: 5%"), (3, None)]
    frame("n int, day string", *rows).write.save(
        str(landing), kind, "append", partitionBy="day"
    )
    assert (
        collect_sorted_rows(ingest(kind, folder_columns="day").run().read(), "n", "day")
        == rows
    )
    assert (
        collect_sorted_rows(ingest(kind, name="undeclared").run().read(), "n", "day")
        == rows
    )


def test_ingests_backlog_in_batches_with_typed_partition_columns(lake, land, landing):
    for n, partition_dir in enumerate(
        [
            "load=1/day=2025-01-02",
            "load=1/day=__HIVE_DEFAULT_PARTITION__",
            "late/load=2",
            ".",
        ]
    ):
        land(f"zone=outside/{partition_dir}/a.parquet", {"n": [n]})
    ingest_spec = spec(
        "parquet", source_path=str(landing / "zone=outside"), max_bytes_per_trigger=1
    )
    table = BronzeIngest(lake, ingest_spec).run()
    assert dict(table.read().dtypes) == {
        "n": "bigint",
        "load": "int",
        "day": "date",
        "_rescued": "string",
    }
    expected = [(0, 1, date(2025, 1, 2)), (1, 1, None), (2, 2, None), (3, None, None)]
    assert collect_sorted_rows(table.read(), "n", "load", "day") == expected
    assert len(table.snapshot().parts) == 4


def test_parquet_type_widening_requires_schema_hint(ingest, land):
    land("a.parquet", {"n": pa.array([1], pa.int32())})
    table = ingest("parquet").run()
    land("b.parquet", {"n": [2**40]})
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        ingest("parquet").run()
    assert collect_sorted_rows(table.read(), "n") == [(1,)]
    assert collect_sorted_rows(
        ingest("parquet", schema_hints="n bigint").run().read(), "n"
    ) == [(1,), (2**40,)]


def test_keeps_xml_records_preceding_malformed_record(ingest, land):
    land(
        "a.xml",
        '<all><item id="1"><t> a &amp; b </t></item><item id="2"><t>x</item><item id="3"/></all>',
    )
    job = ingest("xml", row_tag="item", on_malformed="quarantine")
    assert collect_sorted_rows(job.run().read(), "_id", "t") == [(1, "a & b")]
    assert collect_sorted_rows(job.quarantine.read(), "reason") == [("malformed",)]


def test_malformed_xml_between_records_stops_parsing_file(ingest, land):
    valid_fragments = [
        "",
        "text &amp; <!-- < --><?pi <?>",
        '<other a="1"/><group><x></x></group>',
    ]
    malformed_fragments = [
        "<< & </oops>",
        "<ite",
        "</oops>",
        "&",
        "</all>",
        "<group a=1>",
    ]
    for n, fragment in enumerate(valid_fragments + malformed_fragments):
        land(
            f"{n}.xml",
            f'<?xml version="1.0"?>\n<all><item id="{n}"/>{fragment}<item id="{n}"/></all>\n',
        )
    job = ingest("xml", row_tag="item", on_malformed="quarantine")
    record_counts = collect_sorted_rows(job.run().read().groupBy("_id").count())
    assert record_counts == list(
        enumerate([2] * len(valid_fragments) + [1] * len(malformed_fragments))
    )
    assert job.quarantine.read().count() == len(malformed_fragments)


def test_xml_attribute_or_repeated_element_preserves_text_in_other_records(
    ingest, land
):
    land(
        "a.xml", '<r><at>a</at><n>1</n></r><r><at zone="utc">b</at><n>2</n><n>3</n></r>'
    )
    assert collect_sorted_rows(
        ingest("xml", row_tag="r").run().read_as("at string, n int")
    ) == [("a", 1), ("b", 2)]


def test_repeated_xml_element_evolves_to_array(ingest, land):
    land("a.xml", "<item><n>1</n></item>")
    ingest("xml", row_tag="item").run()
    land("b.xml", "<item><n>2</n><n>3</n></item>")
    assert collect_sorted_rows(ingest("xml", row_tag="item").run().read(), "n") == [
        ([1],),
        ([2, 3],),
    ]


@pytest.mark.parametrize("kind", ["json", "csv", "parquet", "xml"])
def test_ingestion_can_start_with_empty_landing_directory(ingest, land, kind):
    assert ingest(kind, row_tag="r").run().read().count() == 0
    land(
        "a",
        {
            "json": '{"n": 1}',
            "csv": "1",
            "parquet": {"n": [1]},
            "xml": "<r><n>1</n></r>",
        }[kind],
    )
    assert collect_sorted_rows(
        ingest(kind, row_tag="r").run().read().drop("_rescued")
    ) == [(1,)]


def test_coalesces_small_files_on_write(spark, ingest, land):
    for i in range(600):
        land(f"{i}.csv", f"n\n{i}")
    df = ingest("csv", header=True).run().read()
    assert collect_sorted_rows(df, "n") == list(zip(range(600)))
    assert len(df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_max_files_per_trigger_limits_batch_size(ingest, land):
    for i in range(3):
        land(f"{i}.json", json.dumps({"n": i}))
    snapshot = ingest("json", max_files_per_trigger=2).run().snapshot()
    assert [part.rows for part in snapshot.parts] == [2, 1]


def test_ingestion_resumes_after_compaction(ingest, land):
    for i in range(4):
        land(f"{i}.json", json.dumps({"n": i, f"only_in_{i}": True}))
    assert [
        part.rows
        for part in compact(ingest("json", max_files_per_trigger=1).run()).parts
    ] == [4]
    assert collect_sorted_rows(ingest("json").run().read(), "n", "only_in_1") == [
        (0, None),
        (1, True),
        (2, None),
        (3, None),
    ]


def test_continuous_ingestion_picks_up_new_files_and_columns(ingest, land):
    stream = ingest("parquet", continuous=True, trigger_interval="0 seconds").start()
    try:
        for file_count, columns in enumerate(
            ({"n": [1]}, {"n": [2], "added": ["x"]}), start=1
        ):
            land(f"{file_count}.parquet", columns)
            stream.drain()
            assert stream.table.read().count() == file_count
    finally:
        stream.stop()
    assert collect_sorted_rows(ingest("parquet").run().read(), "n", "added") == [
        (1, None),
        (2, "x"),
    ]


def test_run_ingests_isolates_failures_per_spec(lake, landing, land):
    land("a.json", '{"n": 1}\njunk')
    specs = [
        spec("json", "good", source_path=str(landing)),
        spec("json", "incomplete"),
        spec("json", "strict", source_path=str(landing), on_malformed="fail"),
        spec("json", "intruder", source_path=str(landing), target_table="good"),
    ]
    outcomes = [
        (outcome.status, outcome.row_count) for outcome in run_ingests(lake, specs)
    ]
    assert outcomes == [
        ("loaded", 2),
        ("invalid", None),
        ("failed", None),
        ("invalid", None),
    ]
    assert run_ingests(lake, specs[:1])[0].row_count == 0
    assert sorted(
        (record["name"], record["version"]) for record in registered(lake)
    ) == [("good", 1), ("strict", 1)]

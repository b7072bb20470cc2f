"""Tests for bronze ingestion of Kafka topics from an archive. All messages and credentials are synthetic."""

import base64
import io
import json
import urllib.request
from datetime import datetime

import pytest

from lakeloom import BronzeIngest, Sources
from lakeloom.errors import ColumnNameConflict, DeclarationError, MalformedRecords
from lakeloom.sources.registry import (
    StaticSchemaRegistry,
    RegisteredSchema,
    RestSchemaRegistry,
)
from lakeloom.sources.topics import ARCHIVE_SCHEMA, KafkaBrokers, TopicArchive
from tests import avro_codec
from tests.declarations import spec
from tests.helpers import SimulatedCrash, collect_sorted_rows, stop

SENT_AT = datetime(2025, 3, 9, 2, 30)
FIELDS = {
    1: [{"name": "n", "type": "int"}, {"name": "old", "type": "string"}],
    2: [
        {"name": "n", "type": "long"},
        {"name": "new", "type": "string", "aliases": ["old"]},
        {"name": "grade", "type": "string", "default": "unrated"},
    ],
}
SCHEMAS = {
    version: {"type": "record", "name": "Fix", "fields": fields}
    for version, fields in FIELDS.items()
}
REGISTRY = StaticSchemaRegistry(
    RegisteredSchema("t-value", version, 100 + version, json.dumps(schema))
    for version, schema in SCHEMAS.items()
)


def encode_avro_message(version, **record):
    return avro_codec.frame(100 + version, avro_codec.encode(SCHEMAS[version], record))


@pytest.fixture
def archive(tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    return str(archive_dir)


@pytest.fixture
def produce(frame, archive):
    def append_messages(start_offset, *values, topic="t", partition=0):
        rows = [
            (None, value, topic, partition, offset, SENT_AT)
            for offset, value in enumerate(values, start_offset)
        ]
        frame(ARCHIVE_SCHEMA, *rows).coalesce(1).write.mode("append").parquet(archive)

    return append_messages


@pytest.fixture
def ingest(lake, archive):
    def make_ingest(kind="kafka_json", **settings):
        defaults = {
            "kafka_topic": "t",
            "kafka_starting_offsets": "earliest",
            "json_schema": "n bigint, s string",
        }
        sources = Sources(topics=TopicArchive(archive), registry=REGISTRY)
        return BronzeIngest(lake, spec(kind, **defaults | settings), sources)

    return make_ingest


def test_each_message_becomes_row_with_metadata_and_payload(ingest, produce):
    produce(
        0,
        b'{"n": 1, "s": 2, "other": 3}',
        b'{"n": "x", "s": "kept"}',
        b"junk",
        b'{"s": "\xff"}',
        None,
    )
    produce(0, b'{"n": 9}', topic="T")
    payloads = [(1, "2"), (None, "kept"), (None, None), (None, None), (None, None)]
    df = ingest().run().read().drop("_rescued")
    assert df.columns == ["kafka_timestamp", "topic", "partition", "offset", "n", "s"]
    assert collect_sorted_rows(df) == [
        (SENT_AT, "t", 0, offset, *payload) for offset, payload in enumerate(payloads)
    ]


def test_starting_offsets_default_to_latest_and_persist_across_runs(ingest, produce):
    produce(0, b"{}", b"{}")
    assert ingest(kafka_starting_offsets=None).run().read().count() == 0
    produce(2, b"{}")
    produce(0, b"{}", partition=1)
    assert collect_sorted_rows(
        ingest(kafka_starting_offsets=None).run().read(), "partition", "offset"
    ) == [(0, 2), (1, 0)]


def test_starting_offsets_can_be_set_per_partition(ingest, produce):
    for partition in range(3):
        produce(0, b"{}", b"{}", partition=partition)
    df = ingest(kafka_starting_offsets='{"t": {"0": 1, "1": -1, "2": -2}}').run().read()
    assert collect_sorted_rows(df, "partition", "offset") == [(0, 1), (2, 0), (2, 1)]


def test_resumes_from_table_offsets_when_checkpoint_is_missing(ingest, produce):
    produce(0, b"{}", b"{}")
    table = ingest().run()
    table.checkpoint.move_to(table.location / "lost")
    produce(2, b"{}")
    assert collect_sorted_rows(ingest().run().read(), "offset") == [(0,), (1,), (2,)]


def test_column_name_conflict_fails_fast_unless_metadata_is_prefixed(ingest, produce):
    produce(5, b'{"Offset": 7}')
    with pytest.raises(ColumnNameConflict, match="Offset"):
        ingest(json_schema="struct<Offset:int>")
    df = ingest(json_schema="struct<Offset:int>", metadata_prefix="m_").run().read()
    assert collect_sorted_rows(df, "m_offset", "Offset") == [(5, 7)]


def test_reads_older_avro_versions_with_latest_schema(ingest, produce):
    produce(
        0,
        encode_avro_message(1, n=1, old="renamed"),
        encode_avro_message(2, n=2**40, new="x", grade="a"),
        None,
    )
    df = ingest("kafka_avro").run().read()
    assert collect_sorted_rows(df, "n", "new", "grade") == [
        (None, None, None),
        (1, "renamed", "unrated"),
        (2**40, "x", "a"),
    ]


def test_malformed_avro_message_fails_batch_by_default(ingest, produce):
    valid_message = encode_avro_message(1, n=1, old="x")
    produce(0, valid_message, valid_message[:-1], b"\x01" + valid_message[1:])
    strict_job = ingest("kafka_avro")
    with pytest.raises(MalformedRecords) as exc_info:
        strict_job.run()
    assert (
        exc_info.value.count,
        exc_info.value.first["offset"],
        strict_job.table.exists(),
    ) == (2, 1, False)
    lenient_job = ingest("kafka_avro", on_malformed="quarantine")
    assert lenient_job.run().read().count() == 1
    assert collect_sorted_rows(lenient_job.quarantine.read(), "offset", "reason") == [
        (1, "malformed"),
        (2, "bad_magic"),
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("restart", [(1, "a", "unrated"), (2, "b", "top")]),
        ("none", [(1, "a"), (2, None)]),
    ],
)
def test_newer_avro_version_evolves_table_schema_unless_disabled(
    ingest, produce, mode, expected
):
    settings = {"schema_registry_start_version": 1, "avro_schema_evolution_mode": mode}
    produce(0, encode_avro_message(1, n=1, old="a"))
    assert "grade" not in ingest("kafka_avro", **settings).run().read().columns
    produce(1, encode_avro_message(2, n=2, new="b", grade="top"))
    df = ingest("kafka_avro", **settings).run().read()
    assert (
        collect_sorted_rows(
            df, *(["n", "new", "grade"] if mode == "restart" else ["n", "old"])
        )
        == expected
    )


def test_unknown_subject_error_includes_subject_name(ingest):
    with pytest.raises(DeclarationError, match="elsewhere"):
        ingest("kafka_avro", schema_registry_value_subject="elsewhere").run()


def test_builds_kafka_options_from_spec():
    settings = {
        "kafka_topic": "t",
        "kafka_bootstrap_servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    options = KafkaBrokers.options(
        spec("kafka_json", **settings), {0: 7}, partitions=[0, 1]
    )
    assert (
        options.items() >= {"subscribe": "t", "kafka.security.protocol": "SSL"}.items()
    )
    assert options["startingOffsets"] == '{"t": {"0": 7, "1": -2}}'


def test_full_refresh_with_latest_offsets_preserves_rows_and_is_atomic(ingest, produce):
    produce(0, b'{"n": 0}')
    ingest(kafka_starting_offsets="latest", json_schema="n bigint").run()
    produce(1, b'{"n": 1, "s": "missed"}')
    table = ingest(kafka_starting_offsets="latest", json_schema="n bigint").run()
    with pytest.raises(SimulatedCrash):
        ingest(kafka_starting_offsets="latest").refresh(after_batch=stop)
    assert collect_sorted_rows(table.read_as("n bigint, s string")) == [(1, None)]
    for _ in range(2):
        assert collect_sorted_rows(
            ingest(kafka_starting_offsets="latest").refresh().read(), "n", "s"
        ) == [(1, "missed")]
    produce(2, b'{"n": 2}')
    assert collect_sorted_rows(
        ingest(kafka_starting_offsets="latest").run().read(), "n"
    ) == [(1,), (2,)]


def test_resolves_setting_from_environment_variable(monkeypatch):
    secret_settings = {"kafka.ssl.key.password": {"env": "MADE_UP_PASSWORD"}}
    ingest_spec = spec(
        "kafka_json",
        kafka_topic="t",
        kafka_bootstrap_servers="broker.invalid:9092",
        **secret_settings,
    )
    with pytest.raises(DeclarationError, match="MADE_UP_PASSWORD"):
        KafkaBrokers.options(ingest_spec, {}, [])
    monkeypatch.setenv("MADE_UP_PASSWORD", "word")
    assert KafkaBrokers.options(ingest_spec, {}, [])["kafka.ssl.key.password"] == "word"


@pytest.mark.parametrize(
    ("credentials", "user_info"),
    [
        (
            {
                "basic_auth_user_info": "user:word",
                "api_key": "key",
                "api_secret": "secret",
            },
            b"user:word",
        ),
        ({"api_key": "key", "api_secret": "secret"}, b"key:secret"),
        ({"api_key": "key"}, None),
    ],
)
def test_schema_registry_requests_use_expected_credentials(
    monkeypatch, credentials, user_info
):
    responses = {
        "/subjects/a%2Fb/versions": [1],
        "/subjects/a%2Fb/versions/1": {"id": 9, "schema": "{}"},
    }

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == (
            user_info and f"Basic {base64.b64encode(user_info).decode()}"
        )
        return io.StringIO(json.dumps(responses[request.selector]))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    settings = {f"schema_registry_{name}": value for name, value in credentials.items()}
    ingest_spec = spec(
        "kafka_avro", schema_registry_url="https://registry.invalid/", **settings
    )
    assert RestSchemaRegistry.from_spec(ingest_spec).versions("a/b") == [
        RegisteredSchema("a/b", 1, 9, "{}")
    ]

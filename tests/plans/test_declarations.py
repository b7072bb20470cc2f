import json
from datetime import timedelta

import pytest

from lakeloom import Contract, IngestSpec, Metadata, Report
from lakeloom.errors import ContractNotFound, DeclarationError, MissingSetting
from lakeloom.plans.access import Grant
from lakeloom.plans.job import JobSpec
from tests.declarations import contract, spec


def metadata(**documents):
    """Build Metadata with one JSON file per keyword. Double underscores in a name become path separators."""
    return Metadata(
        {
            f"{name.replace('__', '/')}.json": json.dumps(document)
            for name, document in documents.items()
        }
    )


def test_specs_load_recursively_and_last_duplicate_takes_precedence(spark, tmp_path):
    files = {
        "bronze/a.json": '[{"name": "one", "format": "csv"}, {"name": "two", "format": "csv"}]',
        "bronze/deep/er/b.json": '{"name": "one", "format": "xml"}',
        "bronze/deep/b.json.bak": '{"name": "backup"}',
        "bronze/torn.json": '{"name": ',
    }
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    loaded_metadata = Metadata.from_folder(spark, str(tmp_path))
    assert [(entry.name, entry.format) for entry in loaded_metadata.specs()] == [
        ("one", "xml"),
        ("two", "csv"),
    ]
    assert loaded_metadata.unreadable == ["bronze/torn.json"]
    with pytest.raises(DeclarationError, match="does not exist"):
        Metadata.from_folder(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize(
    ("name", "configuration", "implied"),
    [
        ("files_to_csv-bronze.dbo.log_json", {}, "csv"),
        ("feed", {"kafka_topic": "t", "json_schema": "a int"}, "kafka_json"),
        ("feed", {"kafka_topic": "t"}, "kafka_avro"),
        ("feed", {}, None),
    ],
)
def test_spec_format_is_inferred_when_omitted(name, configuration, implied):
    assert (
        IngestSpec.from_json({"name": name, "configuration": configuration}).format
        == implied
    )


@pytest.mark.parametrize(
    ("kind", "settings", "missing"),
    [
        ("json", {}, "source_path"),
        ("xml", {"source_path": "p"}, "row_tag"),
        ("kafka_json", {"kafka_topic": "t"}, "json_schema"),
    ],
)
def test_error_names_missing_setting(kind, settings, missing):
    with pytest.raises(MissingSetting, match=missing):
        spec(kind, **settings).check()


def test_secrets_are_redacted_from_json_and_repr():
    # These are dummy test credentials.
    secrets = dict.fromkeys(
        [
            "schema_registry_api_key",
            "schema_registry_api_secret",
            "kafka.sasl.jaas.config",
        ],
        "s3cr",
    )
    ingest_spec = spec(
        "kafka_avro",
        kafka_topic="orbits",
        schema_registry_basic_auth_user_info="s3cr",
        **secrets,
    )
    assert "s3cr" not in json.dumps(ingest_spec.without_secrets()) + repr(ingest_spec)
    assert ingest_spec.without_secrets()["configuration"]["kafka_topic"] == "orbits"


def test_contract_lookup_returns_first_exact_id_match():
    contracts = [
        contract("a int", contract_id="1", keys=keys).to_json()
        for keys in (" a , b", "c")
    ]
    loaded_metadata = metadata(silver__contracts={"contract_list": contracts})
    assert loaded_metadata.contract("1").keys == ("a", "b")
    with pytest.raises(ContractNotFound):
        loaded_metadata.contract("01")


def test_contract_round_trips_through_json():
    original = contract(
        *("a.b b int!", "t timestamp", "s string"),
        keys="b",
        ordering="t",
        watermark="t",
        procedures={"strip_str_columns": "s"},
        lookback="2 days",
        tie_breakers="s",
    )
    assert original.options.lookback == timedelta(days=2)
    assert Contract.from_json(json.loads(json.dumps(original.to_json()))) == original


@pytest.mark.parametrize(
    "options",
    [
        {"nul_rule": "any"},
        {"null_rule": "some"},
        {"lookback": "soon"},
        {"lenient": "perhaps"},
    ],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(DeclarationError, match=next(iter(options))):
        contract(**options)


def test_jobs_use_job_level_or_task_level_parameters():
    parameters = {"base_parameters": {"source_table": "a.b.c", "data_contract_id": 1}}
    tasks = [{"task_key": key, "notebook_task": parameters} for key in ("x", "y")]
    loaded_metadata = metadata(
        silver__jobs=[{"name": "plain", **parameters}],
        silver__job_two={"name": "two", "tasks": tasks},
    )
    assert loaded_metadata.jobs() == [
        JobSpec(name, "1", "a.b.c") for name in ("two/x", "two/y", "plain")
    ]


def test_grant_requires_consumer_listed_in_contract():
    shared_contract = {
        **contract("a int").to_json(),
        "data_consumers": [{"consumer": "Named"}],
    }
    loaded_metadata = metadata(
        silver__contracts={"contract_list": [shared_contract]},
        gold__reports={
            "name": "r",
            "source": "silver.test.destination",
            "measures": {"n": {"function": "count"}},
        },
        gold__grants=[
            {"consumer": name, "table": "gold.reports.r", "columns": "n"}
            for name in ("Named", "Stranger")
        ],
    )
    assert [grant.consumer for grant in loaded_metadata.authorized_grants()] == [
        "Named"
    ]


def test_invalid_reports_and_grants_are_rejected():
    with pytest.raises(DeclarationError, match="median"):
        Report.from_json(
            {"name": "r", "measures": {"m": {"function": "median", "of": "v"}}}
        )
    with pytest.raises(DeclarationError, match="hidden"):
        Grant.from_json(
            {"consumer": "c", "table": "t", "columns": "a", "masks": {"hidden": "NULL"}}
        )

import json
from dataclasses import replace

import pytest

from lakeloom import Metadata, run_ingests
from lakeloom.errors import DeclarationError
from lakeloom.plans.onboarding import NewFeed, add_feed
from tests.declarations import contract

FEED = NewFeed(
    "events",
    "kafka_json",
    "Events",
    contract("n int", keys="n"),
    {"json_schema": "n int"},
)
# The broker address is a test placeholder.
TEMPLATE_CONFIG = {
    "kafka_topic": "old",
    "kafka_bootstrap_servers": "broker.invalid:9092",
    "on_malformed": "fail",
}
FILES = {
    "bronze/files.json": json.dumps(
        {"name": "files", "format": "json", "configuration": {"source_path": "raw/"}}
    ),
    "bronze/topic.json": json.dumps(
        {
            "name": "topic",
            "format": "kafka_avro",
            "owner": "desk",
            "configuration": TEMPLATE_CONFIG,
        }
    ),
    "silver/contracts.json": json.dumps(
        {"contract_list": [contract("a int", contract_id="1").to_json()]}
    ),
    "silver/jobs.json": json.dumps(
        [{"name": "old", "retries": 2, "base_parameters": {"data_contract_id": "2"}}]
    ),
}


def test_add_feed_uses_closest_templates_and_is_idempotent():
    files = add_feed(FILES, FEED, marked_ids={"3"})
    before, after = Metadata(FILES), Metadata(files)
    assert (after.contracts()[:1], after.jobs()[:1]) == (
        before.contracts(),
        before.jobs(),
    )
    assert after.contracts()[1:] == [replace(FEED.contract, contract_id="4")]
    assert (
        after.entries("silver/job")[1].items()
        >= {"name": FEED.job_name, "retries": 2}.items()
    )
    new_spec = after.spec(FEED.spec_name)
    assert (
        new_spec.target,
        new_spec.setting("kafka_topic"),
        new_spec.on_malformed,
    ) == ("bronze.test.source", "events", "null")
    assert (
        new_spec.setting("kafka_bootstrap_servers")
        == TEMPLATE_CONFIG["kafka_bootstrap_servers"]
    )
    assert add_feed(files, FEED, marked_ids={"3", "4"}) == files
    with pytest.raises(DeclarationError, match="already"):
        add_feed(files, replace(FEED, source="other"))


def test_add_feed_leaves_malformed_files_unchanged():
    malformed_files = {
        "silver/contracts.json": '{"contract_list": [{"contract_id": "1"',
        "silver/jobs.json": "7",
    }
    files = add_feed(malformed_files, FEED)
    (job,) = Metadata(files).jobs()
    assert (
        files.items() > malformed_files.items()
        and Metadata(files).contract(job.contract_id).contract_id == "2"
    )


def test_invalid_declaration_does_not_prevent_loading_others(lake):
    specs = [
        {"name": "odd", "continuous": "yes"},
        {"name": "odder", "configuration": "none"},
        {"name": "plain"},
    ]
    contracts = [{"contract_id": "odd"}, contract("a int").to_json()]
    documents = {
        "bronze/a.json": specs,
        "silver/contracts.json": {"contract_list": contracts},
    }
    metadata = Metadata(
        {path: json.dumps(document) for path, document in documents.items()}
    )
    assert [
        bool(declaration.fault)
        for declaration in (*metadata.specs(), *metadata.contracts())
    ] == [True, True, False, True, False]
    (outcome,) = run_ingests(lake, metadata.specs()[:1])
    assert outcome.status == "invalid" and "continuous" in str(outcome.error)

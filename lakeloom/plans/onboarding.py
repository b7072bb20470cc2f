"""Onboard a new feed without code changes by generating its spec, contract and job from existing declarations."""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from lakeloom.errors import DeclarationError
from lakeloom.plans.contract import Contract
from lakeloom.plans.metadata import CONTRACTS_FILE, MORE_CONTRACTS, Metadata
from lakeloom.plans.spec import FILE_FORMATS, IngestSpec
from lakeloom.storage.lakehouse import split_table_name

JOBS_FILE = "silver/jobs.json"

# A new feed inherits broker and registry connection settings from its template, but not feed-specific read options.
_CONNECTION_SETTING = re.compile(
    r"kafka\.|kafka_bootstrap_servers|schema_registry_(?:url|api_|basic_)"
)


@dataclass(frozen=True)
class NewFeed:
    """``source`` is a directory or topic. The contract names the bronze and silver tables; its ID is assigned later."""

    source: str
    format: str
    description: str
    contract: Contract
    settings: Mapping[str, Any] = field(default_factory=dict)

    @property
    def spec_name(self) -> str:
        return f"{self.format}-{self.contract.source_table}"

    @property
    def job_name(self) -> str:
        return f"{self.contract.source_table}-to-{self.contract.destination_table}"


def add_feed(
    files: Mapping[str, str], feed: NewFeed, marked_ids: Collection[str] = ()
) -> dict[str, str]:
    """Return the metadata files, keyed by path, with a spec file, contract and job added for the feed.

    Existing declarations are preserved, and adding an identical feed again is a no-op. The contract ID is the
    lowest positive integer that is neither referenced as an ID in any file nor listed in ``marked_ids``.
    """
    metadata = Metadata(files)
    updated_files = dict(files)
    spec = _build_spec_document(metadata, feed)
    IngestSpec.from_json(spec).check()
    if IngestSpec.from_json(spec) not in metadata.specs():
        if feed.spec_name in {existing.name for existing in metadata.specs()}:
            raise DeclarationError(
                f"another ingest is already named '{feed.spec_name}'"
            )
        updated_files[_unique_path(files, f"bronze/{feed.format}/{feed.spec_name}")] = (
            _text(spec)
        )

    jobs = [job for job in metadata.jobs() if job.name == feed.job_name]
    if jobs:
        if metadata.contract(jobs[0].contract_id) != replace(
            feed.contract, contract_id=jobs[0].contract_id
        ):
            raise DeclarationError(
                f"job '{feed.job_name}' is already declared with another contract"
            )
        return updated_files
    used_ids = {
        match
        for text in files.values()
        for match in re.findall(r'contract_id"\s*:\s*"?(\d+)', text)
    }
    contract_id = next(
        str(n)
        for n in itertools.count(1)
        if str(n) not in used_ids and str(n) not in marked_ids
    )
    _append(
        updated_files,
        CONTRACTS_FILE,
        f"{MORE_CONTRACTS}{contract_id}",
        _build_contract_document(metadata, feed, contract_id),
    )
    _append(
        updated_files,
        JOBS_FILE,
        f"silver/jobs/{feed.job_name}",
        _build_job_document(metadata, feed, contract_id),
    )
    return updated_files


def _build_spec_document(metadata: Metadata, feed: NewFeed) -> dict[str, Any]:
    """Build the spec from an existing one, preferring the same format and then the same source type."""
    is_file_source = feed.format in FILE_FORMATS

    def similarity(entry: Mapping[str, Any]) -> tuple[bool, bool]:
        return (
            entry.get("format") == feed.format,
            ("source_path" in entry["configuration"]) == is_file_source,
        )

    templates = [
        entry
        for entry in metadata.entries("bronze/")
        if isinstance(entry.get("configuration"), Mapping)
    ]
    template = max(templates, key=similarity, default={"configuration": {}})
    inherited = {
        key: value
        for key, value in template["configuration"].items()
        if _CONNECTION_SETTING.match(key)
    }
    source = (
        {"source_path": feed.source}
        if is_file_source
        else {**inherited, "kafka_topic": feed.source}
    )
    catalog, schema, table = split_table_name(feed.contract.source_table)
    target = {
        "target_schema": schema,
        "target_table": table,
        "description": feed.description,
    }
    overrides = {
        "name": feed.spec_name,
        "format": feed.format,
        "catalog": catalog,
        "schema": schema,
        "continuous": False,
    }
    return {
        **template,
        **overrides,
        "configuration": {**source, **feed.settings, **target},
    }


def _build_contract_document(
    metadata: Metadata, feed: NewFeed, contract_id: str
) -> dict[str, Any]:
    document = replace(feed.contract, contract_id=contract_id).to_json()
    parameters = document["parameters"]
    for side in ("source", "destination"):
        parameters[side] = dict(
            zip(("catalog", "schema", "table"), split_table_name(parameters[side]))
        )
    templates = (
        entry
        for entry in metadata.contract_entries()
        if isinstance(entry.get("parameters"), Mapping)
    )
    template = next(templates, document)
    return {
        **template,
        **document,
        "parameters": {**template["parameters"], **parameters},
    }


def _build_job_document(
    metadata: Metadata, feed: NewFeed, contract_id: str
) -> dict[str, Any]:
    template = next(
        (entry for entry in metadata.entries("silver/job") if "tasks" not in entry), {}
    )
    tables = {
        "source_table": feed.contract.source_table,
        "destination_table": feed.contract.destination_table,
    }
    return {
        **template,
        "name": feed.job_name,
        "base_parameters": {**tables, "data_contract_id": contract_id},
    }


def _append(
    files: dict[str, str], path: str, fallback_stem: str, entry: Mapping[str, Any]
) -> None:
    """Append an entry to a file's JSON list. If the file has no valid list, write the entry to a new file instead."""
    empty_json = '{"contract_list": []}' if path == CONTRACTS_FILE else "[]"
    for target in (path, _unique_path(files, fallback_stem)):
        try:
            document = json.loads(files.get(target, empty_json))
            (document["contract_list"] if path == CONTRACTS_FILE else document).append(
                entry
            )
        except (ValueError, LookupError, TypeError, AttributeError):
            continue
        files[target] = _text(document)
        return


def _unique_path(files: Mapping[str, str], stem: str) -> str:
    return next(
        path
        for n in itertools.count()
        if (path := f"{stem}{'_' * n}.json") not in files
    )


def _text(document: Any) -> str:
    return json.dumps(document, indent=2, ensure_ascii=False) + "\n"

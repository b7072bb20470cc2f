"""Load the folder of JSON metadata files that configures a lakehouse's jobs.

::

    bronze/**/*.json        ingest specs, one object or an array per file
    silver/contracts.json   {"contract_list": [...]}; more files in this format go in silver/contracts/
    silver/jobs.json        silver jobs
    silver/rules.json       {"rule set": [rules]}
    gold/reports.json       reports
    gold/grants.json        consumer access grants
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from importlib.resources.abc import Traversable
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import ContractNotFound, DeclarationError
from lakeloom.frames import collect_bounded
from lakeloom.plans.access import Grant
from lakeloom.plans.contract import Contract
from lakeloom.plans.job import JobSpec
from lakeloom.plans.report import Report
from lakeloom.plans.rules import Rule, rule_from_json
from lakeloom.plans.spec import IngestSpec
from lakeloom.storage.location import Location

log = logging.getLogger(__name__)

CONTRACTS_FILE = "silver/contracts.json"
MORE_CONTRACTS = "silver/contracts/"

Declared = TypeVar("Declared")


class Metadata:
    """Metadata documents keyed by relative file path. Files with invalid JSON are logged and skipped.

    A spec or contract that fails to parse is listed with its error in ``fault`` and does not block the others.
    """

    def __init__(self, files: Mapping[str, str]):
        self._documents: dict[str, Any] = {}
        self.unreadable: list[str] = []
        for path in sorted(path for path in files if path.endswith(".json")):
            try:
                self._documents[path] = json.loads(files[path])
            except ValueError as error:
                log.warning("skipping %s: %s", path, error)
                self.unreadable.append(path)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Metadata:
        root = Location(spark, folder)
        if not root.exists():
            raise DeclarationError(f"the metadata folder {folder} does not exist")
        files = [file for file in root.files() if file.name.endswith(".json")]
        return cls(
            {str(file).removeprefix(f"{root}/"): file.read_text() for file in files}
        )

    @classmethod
    def from_table(cls, files: DataFrame) -> Metadata:
        """Load metadata from a table with one row per file and the columns ``file_path`` and ``content``."""
        return cls(
            dict(
                collect_bounded(files.select("file_path", "content"), "metadata files")
            )
        )

    @classmethod
    def from_package(cls, folder: Traversable) -> Metadata:
        """Load metadata from a folder bundled in a Python package."""
        files, pending = {}, [("", folder)]
        while pending:
            prefix, parent = pending.pop()
            for entry in parent.iterdir():
                if entry.is_dir():
                    pending.append((f"{prefix}{entry.name}/", entry))
                else:
                    files[prefix + entry.name] = entry.read_text(encoding="utf-8")
        return cls(files)

    def specs(self) -> list[IngestSpec]:
        """Return the ingest specs, deduplicated by name. The last by file path, then position in the file, is kept."""
        by_name = {
            str(entry["name"]): entry
            for entry in self.entries("bronze/")
            if entry.get("name")
        }
        return [
            _read(IngestSpec.from_json, entry, IngestSpec(name, None, "", None))
            for name, entry in by_name.items()
        ]

    def spec(self, name: str) -> IngestSpec:
        return _get_declared(
            {spec.name: spec for spec in self.specs()}, name, "ingest spec"
        )

    def contracts(self) -> list[Contract]:
        entries = self.contract_entries()
        return [
            _read(
                Contract.from_json, entry, Contract(str(entry.get("contract_id")), ())
            )
            for entry in entries
        ]

    def contract(self, contract_id: str) -> Contract:
        """Return the first contract whose ID matches exactly."""
        for entry in self.contract_entries():
            if str(entry.get("contract_id")) == contract_id:
                return Contract.from_json(entry)
        raise ContractNotFound(contract_id)

    def consumers_of(self, table: str) -> set[str]:
        """Return the consumers listed by contracts that read or write ``table``. A report resolves to its source table.

        If several contracts share an ID, only the first is used.
        """
        table = {report.table: report.source for report in self.reports()}.get(
            table
        ) or table
        effective = {
            contract.contract_id: contract for contract in reversed(self.contracts())
        }.values()
        matching = [
            contract
            for contract in effective
            if table in (contract.source_table, contract.destination_table)
        ]
        return {entry.consumer for contract in matching for entry in contract.consumers}

    def jobs(self) -> list[JobSpec]:
        """Return the jobs from every file in ``silver/`` whose name starts with ``job``."""
        named_entries = [
            entry for entry in self.entries("silver/job") if entry.get("name")
        ]
        return [job for entry in named_entries for job in JobSpec.all_from_json(entry)]

    def rules(self, rule_set: str) -> list[Rule]:
        entries = _get_declared(
            self._documents.get("silver/rules.json", {}), rule_set, "rule set"
        )
        return [rule_from_json(entry) for entry in entries]

    def reports(self) -> list[Report]:
        return [Report.from_json(entry) for entry in self.entries("gold/report")]

    def report(self, name: str) -> Report:
        return _get_declared(
            {report.name: report for report in self.reports()}, name, "report"
        )

    def grants(self) -> list[Grant]:
        return [Grant.from_json(entry) for entry in self.entries("gold/grant")]

    def authorized_grants(self) -> list[Grant]:
        """Return the grants whose consumer is listed in a contract for that table. A grant alone gives no access."""
        return [
            grant
            for grant in self.grants()
            if grant.consumer in self.consumers_of(grant.table)
        ]

    def entries(self, prefix: str) -> list[Mapping[str, Any]]:
        """Return the raw JSON objects from all files whose path starts with ``prefix``."""
        documents = [
            document
            for path, document in self._documents.items()
            if path.startswith(prefix)
        ]
        return [entry for document in documents for entry in _json_objects(document)]

    def contract_entries(self) -> list[Mapping[str, Any]]:
        documents = [
            *_json_objects(self._documents.get(CONTRACTS_FILE)),
            *self.entries(MORE_CONTRACTS),
        ]
        return [
            entry
            for document in documents
            for entry in _json_objects(document.get("contract_list"))
        ]


def _read(
    parse: Callable[[Mapping[str, Any]], Declared],
    entry: Mapping[str, Any],
    fallback: Declared,
) -> Declared:
    try:
        return parse(entry)
    except (DeclarationError, AttributeError, TypeError) as error:
        return replace(fallback, fault=str(error))


def _json_objects(document: Any) -> list[Mapping[str, Any]]:
    return [
        entry
        for entry in (document if isinstance(document, list) else [document])
        if isinstance(entry, Mapping)
    ]


def _get_declared(declarations: Mapping[str, Any], name: str, kind: str) -> Any:
    if name not in declarations:
        raise DeclarationError(f"no {kind} is named '{name}'")
    return declarations[name]

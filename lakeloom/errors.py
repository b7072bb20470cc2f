"""Custom exceptions raised by lakeloom."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any


class LakeloomError(Exception):
    """Base class for all lakeloom exceptions."""


class DeclarationError(LakeloomError, ValueError):
    """A spec, contract, job, rule or report definition is invalid."""


class MissingSetting(DeclarationError):
    def __init__(self, owner: str, setting: str):
        super().__init__(f"{owner} lacks the required setting '{setting}'")
        self.setting = setting


class ContractNotFound(DeclarationError):
    def __init__(self, contract_id: str):
        super().__init__(f"no contract has the id '{contract_id}'")
        self.contract_id = contract_id


class InvalidContract(DeclarationError):
    def __init__(self, contract_id: str, findings: Sequence[tuple[str, str]]):
        details = ", ".join(f"{problem} '{subject}'" for problem, subject in findings)
        super().__init__(f"contract '{contract_id}' is invalid: {details}")
        self.findings = list(findings)


class ColumnNameConflict(DeclarationError):
    def __init__(self, columns: Sequence[str]):
        super().__init__(
            f"payload fields are named like message metadata: {', '.join(columns)}; set 'metadata_prefix' to keep both"
        )
        self.columns = list(columns)


class TableNotFound(LakeloomError):
    def __init__(self, name: str):
        super().__init__(f"table {name} does not exist")
        self.name = name


class SchemaConflict(LakeloomError):
    """A write would change the type of an existing column."""


class ConcurrentWrite(LakeloomError):
    """Another writer committed first. Nothing was changed, so the run is safe to retry."""


class CheckpointNotFound(LakeloomError):
    def __init__(self, ingest: str, checkpoint: object):
        super().__init__(
            f"ingest '{ingest}' has lost its checkpoint {checkpoint} and would store its files twice; "
            "restore it, or run a full refresh"
        )


class TooManyRows(LakeloomError):
    """A result expected to be metadata-sized exceeded the row limit for collecting to the driver."""


class RejectedBatch(LakeloomError):
    """A batch contains data its job cannot accept. No rows, watermark or progress were committed."""


class UnconvertibleValues(RejectedBatch):
    def __init__(
        self,
        contract_id: str,
        rows_read: int,
        bad_rows: int,
        columns: Mapping[str, int],
    ):
        details = ", ".join(f"{name} ({count})" for name, count in columns.items())
        super().__init__(
            f"contract '{contract_id}': {bad_rows} of {rows_read} rows hold values that do not convert, in {details}"
        )
        self.rows_read = rows_read
        self.bad_rows = bad_rows
        self.columns = dict(columns)


class MalformedRecords(RejectedBatch):
    def __init__(self, ingest: str, count: int, first: Mapping[str, Any]):
        details = ", ".join(f"{name}={value}" for name, value in first.items())
        super().__init__(
            f"ingest '{ingest}': {count} records cannot be decoded; the first has {details}"
        )
        self.count = count
        self.first = dict(first)


class DuplicateKeys(RejectedBatch):
    def __init__(self, contract_id: str, example_key: Mapping[str, Any]):
        super().__init__(
            f"contract '{contract_id}': quality procedures made distinct keys equal, for example {dict(example_key)}; "
            "set the option 'clean_first' to clean before deduplicating"
        )

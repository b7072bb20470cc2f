"""Validate contracts against their source table schemas before reading any data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql.types import StructType

from lakeloom.errors import InvalidContract
from lakeloom.functions.columns import find_field
from lakeloom.plans.contract import Contract

NO_PROBLEM = "none"


class Finding(NamedTuple):
    problem: str
    subject: str


class ListedFinding(NamedTuple):
    """A finding for the contract at the 1-based ``position`` in a list of contracts."""

    position: int
    contract_id: str
    problem: str
    subject: str


def check_contract(
    contract: Contract, source_schema: StructType, procedures: Collection[str]
) -> list[Finding]:
    """Return a contract's distinct validation errors, given its source schema and the known procedure names."""
    return list(
        dict.fromkeys(
            [
                *_check_mappings(contract, source_schema),
                *_check_procedures(contract, procedures),
            ]
        )
    )


def require_valid(
    contract: Contract, source_schema: StructType, procedures: Collection[str]
) -> None:
    """Raise if the contract is invalid. Lenient contracts skip validation of their data quality procedures."""
    if contract.options.lenient:
        findings = list(_check_mappings(contract, source_schema))
    else:
        findings = check_contract(contract, source_schema, procedures)
    if findings:
        raise InvalidContract(contract.contract_id, findings)


def check_contracts(
    contracts: Sequence[Contract],
    get_schema: Callable[[Contract], StructType],
    procedures: Collection[str],
) -> Iterator[ListedFinding]:
    """Yield the validation errors for a list of contracts. A valid contract yields one ``NO_PROBLEM`` finding."""
    seen_ids = set()
    for position, contract in enumerate(contracts, start=1):
        findings = check_contract(contract, get_schema(contract), procedures)
        if contract.contract_id in seen_ids:
            findings.insert(0, Finding("repeated_id", contract.contract_id))
        seen_ids.add(contract.contract_id)
        for finding in findings or [Finding(NO_PROBLEM, "")]:
            yield ListedFinding(position, contract.contract_id, *finding)


def _check_mappings(contract: Contract, source_schema: StructType) -> Iterator[Finding]:
    if contract.fault:
        yield Finding("unreadable", contract.fault)
    for mapping in contract.columns:
        if contract.declared_type(mapping) is None:
            yield Finding("unknown_type", mapping.type)
        if find_field(source_schema, mapping.source) is None:
            yield Finding("unknown_source_column", mapping.source)
    destinations = Counter(contract.column_names)
    yield from (
        Finding("repeated_destination", name)
        for name, count in destinations.items()
        if count > 1
    )
    for name in (*contract.keys, *contract.ranking):
        if name not in destinations:
            yield Finding("unmapped_column", name)


def _check_procedures(
    contract: Contract, procedures: Collection[str]
) -> Iterator[Finding]:
    non_string_columns = {
        mapping.destination for mapping in contract.columns if mapping.type != "string"
    }
    for procedure, names in contract.procedures:
        if procedure not in procedures:
            yield Finding("unknown_procedure", procedure)
            continue
        for name in names:
            if name not in contract.column_names:
                yield Finding("unmapped_column", name)
            elif name in non_string_columns:
                yield Finding("not_string", name)

"""Test helpers for building contracts, ingest specs and reports."""

from lakeloom import Contract, IngestSpec, Report


def contract(
    *columns,
    keys=None,
    ordering=None,
    watermark=None,
    procedures=None,
    contract_id="c",
    **options
):
    """Build a contract from ``"name type"`` or ``"source name type"`` columns. A trailing ``!`` means non-nullable."""
    mapping = []
    for column in columns:
        *names, type_name = column.removesuffix("!").split()
        nullable = not column.endswith("!")
        mapping.append(
            dict(
                source_column=names[0],
                destination_column=names[-1],
                type=type_name,
                nullable=nullable,
            )
        )
    parameters = {
        "source": {"catalog": "bronze", "schema": "test", "table": "source"},
        "destination": {"catalog": "silver", "schema": "test", "table": "destination"},
        "pk_columns": keys,
        "ordering_column": ordering,
        "watermark_column": watermark,
        "column_mapping": mapping,
        "quality_procedures": procedures,
        "options": options,
    }
    return Contract.from_json({"contract_id": contract_id, "parameters": parameters})


def spec(kind, name="feed", continuous=False, **configuration):
    document = {
        "name": name,
        "format": kind,
        "catalog": "bronze",
        "schema": "test",
        "continuous": continuous,
    }
    return IngestSpec.from_json(
        {**document, "configuration": {"target_table": name, **configuration}}
    )


def report(groups, subtotals="none", source=None, **measures):
    """Build a report grouped by source columns. Each measure is ``"function"`` or ``"function expression"``."""
    measure_specs = {
        name: dict(zip(("function", "of"), text.split(" ", 1)))
        for name, text in measures.items()
    }
    document = {
        "name": "report",
        "groups": {name: name for name in groups},
        "measures": measure_specs,
    }
    return Report.from_json({**document, "subtotals": subtotals, "source": source})

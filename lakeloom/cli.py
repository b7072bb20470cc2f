"""Run the pipelines defined in a metadata directory against a lakehouse directory.

Exits with status 1 if any requested operation fails, so a scheduler can retry or alert.
"""

from __future__ import annotations

import argparse
import functools
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from typing import TypeVar

from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from lakeloom.errors import DeclarationError, LakeloomError, TableNotFound
from lakeloom.frames import collect_bounded
from lakeloom.layers.bronze import run_ingests
from lakeloom.layers.gold import publish_grants, refresh_report
from lakeloom.layers.silver import LoadResult, SilverJob
from lakeloom.layers.silver_jobs import run_jobs
from lakeloom.operators.drafting import draft_contract
from lakeloom.operators.profile import profile
from lakeloom.operators.quality import known_procedures
from lakeloom.operators.rules import count_failures
from lakeloom.plans.contract import Contract
from lakeloom.plans.metadata import Metadata
from lakeloom.plans.settings import parse_name_list, parse_interval
from lakeloom.plans.validation import NO_PROBLEM, check_contracts
from lakeloom.session import build_session
from lakeloom.sources.environment import Sources
from lakeloom.sources.landing import FolderLanding
from lakeloom.sources.registry import StaticSchemaRegistry
from lakeloom.sources.topics import KafkaBrokers, TopicArchive
from lakeloom.storage.lakehouse import Lakehouse
from lakeloom.storage.layout import compact, rewrite_layout
from lakeloom.storage.upsert import UpsertResult

Declared = TypeVar("Declared")

MAX_DISPLAY_ROWS = 100


class Commands:
    """CLI handlers, one method per subcommand. A handler returns False to signal failure."""

    def __init__(self, args: argparse.Namespace):
        self.arguments = args
        self.spark = build_session()
        self.lake = Lakehouse(self.spark, args.lake, args.catalog_names).set_up()
        self._changes: list[UpsertResult | None] = []

    @functools.cached_property
    def metadata(self) -> Metadata:
        if not self.arguments.metadata:
            raise DeclarationError(f"'{self.arguments.command}' needs --metadata")
        return Metadata.from_folder(self.spark, self.arguments.metadata)

    def run(self) -> bool:
        """Update the bronze, silver and gold layers, then exit. A failed job does not block the others."""
        return all([self.bronze(once=True), self.silver(), self.gold()])

    def bronze(self, once: bool = False) -> bool:
        """Run bronze ingests. Continuous ingests run until stopped."""
        if self.arguments.full_refresh and not self.arguments.names:
            raise DeclarationError(
                "--full-refresh rebuilds tables, so it needs the names of their ingests"
            )
        specs = [
            spec.triggered() if once else spec
            for spec in self._chosen(self.metadata.specs())
        ]
        outcomes = run_ingests(
            self.lake, specs, self._sources(), self.arguments.full_refresh
        )
        for outcome in outcomes:
            print(
                f"{outcome.name}: {outcome.status}, {outcome.error or f'{outcome.row_count} new rows'}"
            )
        return not any(outcome.error for outcome in outcomes)

    def silver(self) -> bool:
        """Run silver jobs incrementally from their stored watermarks."""
        outcomes = run_jobs(
            self.lake, self.metadata, self._chosen(self.metadata.jobs())
        )
        self._changes = [outcome.change for outcome in outcomes]
        for outcome in outcomes:
            detail = (
                outcome.error
                or f"{outcome.row_count} rows written, mark {outcome.mark}"
            )
            print(f"{outcome.name}: {outcome.status}, {detail}")
        return not any(outcome.error for outcome in outcomes)

    def gold(self) -> bool:
        """Refresh each report and publish the data granted to each consumer."""
        failed_reports = set()
        for report in self._chosen(
            [report for report in self.metadata.reports() if report.source]
        ):
            try:
                print(
                    f"{report.name}: {refresh_report(self.lake, report, self._changes).snapshot().rows} rows"
                )
            except (LakeloomError, PySparkException) as error:
                print(f"{report.name}: failed, {error}")
                failed_reports.add(report.name)
        for grant, table in publish_grants(
            self.lake, self.metadata.authorized_grants()
        ):
            print(f"{table.name}: published for {grant.consumer}")
        return not failed_reports

    def load(self) -> None:
        """Load one contract: incrementally, from the start, as a backfill, or as a catch-up in time slices."""
        args = self.arguments
        job = self._job()
        if args.from_start:
            self.lake.control.reset(args.contract)
        if args.period:
            _print_load_result(job.backfill(*args.period))
        elif args.slices:
            for _, result in job.catch_up(parse_interval(args.slices, "--slices")):
                _print_load_result(result)
        else:
            _print_load_result(job.run())

    def preview(self) -> None:
        """Dry-run a contract: count inserts, updates and skips without changing the table or watermark."""
        action_counts = (
            self._job().preview().groupBy("action", "changed_columns").count()
        )
        action_counts.orderBy("count", ascending=False).show(
            MAX_DISPLAY_ROWS, truncate=False
        )

    def validate(self) -> bool:
        """Count the rows of a table that violate each rule in a rule set. Fails on any violation."""
        rules = self.metadata.rules(self.arguments.rules)
        failure_counts = count_failures(
            self.lake.read(self.arguments.table), rules, read_table=self.lake.read
        )
        results = collect_bounded(failure_counts, "rules")
        for result in results:
            print(
                f"{result.rule}: broken by {result.failed_rows} of {result.checked_rows} rows"
            )
        return not any(result.failed_rows for result in results)

    def profile(self) -> None:
        """Count nulls, distinct values and untrimmed strings in the given columns of a table."""
        df = self.lake.read(self.arguments.table)
        profile(df, parse_name_list(self.arguments.columns)).show(
            MAX_DISPLAY_ROWS, truncate=False
        )

    def check(self) -> bool:
        """Validate every contract against its source schema without reading any data."""
        findings = check_contracts(
            self.metadata.contracts(), self._source_schema, known_procedures()
        )
        issues = [finding for finding in findings if finding.problem != NO_PROBLEM]
        for issue in issues:
            print(f"contract '{issue.contract_id}': {issue.problem} '{issue.subject}'")
        for path in self.metadata.unreadable:
            print(f"{path}: not valid JSON")
        return not issues and not self.metadata.unreadable

    def draft(self) -> None:
        """Print a draft contract inferred from the data in a bronze table."""
        table = self.arguments.table
        contract = draft_contract(
            self.lake.read(table), self.arguments.contract
        ).contract
        tables = {
            "source_table": table,
            "destination_table": f"silver.{table.partition('.')[2]}",
        }
        print(json.dumps(replace(contract, **tables).to_json(), indent=2))

    def tables(self) -> None:
        """List the tables with their sizes and descriptions."""
        for name in self.lake.table_names():
            snapshot = self.lake.table(name).snapshot()
            description = snapshot.properties.get("description") or ""
            print(f"{name}\t{snapshot.rows} rows\t{snapshot.size} bytes\t{description}")

    def marks(self) -> None:
        """Show the watermark control table."""
        self.lake.control.read().show(MAX_DISPLAY_ROWS, truncate=False)

    def sql(self) -> None:
        """Run a SQL query and show the first rows. Table a.b.c is exposed as the view a_b_c."""
        self.lake.create_views()
        self.spark.sql(self.arguments.statement).show(MAX_DISPLAY_ROWS, truncate=False)

    def compact(self) -> None:
        """Compact a table's small files, or rewrite the whole table sorted by the given columns."""
        table = self.lake.existing_table(self.arguments.table)
        if sort_columns := parse_name_list(self.arguments.sort_by):
            rewrite_layout(table, {}, sort_columns)
        else:
            compact(table)

    def _job(self) -> SilverJob:
        args = self.arguments
        return SilverJob(
            self.lake,
            self.metadata.contract(args.contract),
            args.source,
            args.destination,
        )

    def _chosen(self, declarations: Sequence[Declared]) -> list[Declared]:
        names = self.arguments.names
        if unknown_names := sorted(set(names) - {entry.name for entry in declarations}):
            raise DeclarationError(
                f"nothing is declared under the names {', '.join(unknown_names)}"
            )
        return [entry for entry in declarations if entry.name in names or not names]

    def _source_schema(self, contract: Contract) -> StructType:
        """A source that does not exist has no columns, so each mapped one is reported."""
        try:
            return self.lake.read(contract.source_table or "").schema
        except TableNotFound:
            return StructType()

    def _sources(self) -> Sources:
        archive_path = self.arguments.topic_archive
        schemas_path = self.arguments.avro_schemas
        return Sources(
            FolderLanding(self.arguments.landing),
            TopicArchive(archive_path) if archive_path else KafkaBrokers(),
            (
                StaticSchemaRegistry.from_table(self.spark.read.parquet(schemas_path))
                if schemas_path
                else None
            ),
        )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        succeeded = getattr(Commands(args), args.command)() is not False
    except LakeloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0 if succeeded else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeloom", description=__doc__)
    parser.add_argument("--lake", required=True, help="the folder of the lakehouse")
    parser.add_argument(
        "--catalog-names",
        help="keep tables in the catalog too, as in '{catalog}_{schema}.{table}'",
    )
    parser.add_argument(
        "--metadata", help="the folder of specs, contracts, jobs and reports"
    )
    parser.add_argument(
        "--landing", help="the folder that relative source paths start from"
    )
    parser.add_argument(
        "--topic-archive",
        help="read topics from these Parquet files instead of brokers",
    )
    parser.add_argument(
        "--avro-schemas",
        help="read Avro schemas from this Parquet table instead of a registry",
    )
    parser.set_defaults(names=(), full_refresh=False)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, *positional_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=getattr(Commands, name).__doc__)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    add_command("run")
    layer_parsers = {
        layer: add_command(layer) for layer in ("bronze", "silver", "gold")
    }
    for layer in layer_parsers.values():
        layer.add_argument(
            "names", nargs="*", help="only these, instead of all that are declared"
        )
    layer_parsers["bronze"].add_argument(
        "--full-refresh", action="store_true", help="rebuild the named tables"
    )
    load_parser = add_command("load", "contract")
    preview_parser = add_command("preview", "contract")
    for contract_parser in (load_parser, preview_parser):
        contract_parser.add_argument(
            "--source", help="read this table instead of the contract's"
        )
        contract_parser.add_argument(
            "--destination", help="use this table instead of the contract's"
        )
    load_parser.add_argument(
        "--from-start", action="store_true", help="forget the mark first"
    )
    load_mode = load_parser.add_mutually_exclusive_group()
    load_mode.add_argument(
        "--period",
        nargs=2,
        metavar=("START", "END"),
        help="load this period and keep the mark",
    )
    load_mode.add_argument(
        "--slices",
        metavar="SPAN",
        help="commit after each span of the watermark, such as '7 days'",
    )
    add_command("validate", "table", "rules")
    add_command("profile", "table", "columns")
    add_command("check")
    add_command("draft", "table", "contract")
    add_command("tables")
    add_command("marks")
    add_command("sql", "statement")
    add_command("compact", "table").add_argument(
        "--sort-by", help="lay the rows out in ranges of these columns"
    )
    return parser


def _print_load_result(result: LoadResult) -> None:
    counts = (
        f"{result.rows_read} read, {result.inserted} inserted, {result.updated} updated"
    )
    print(
        f"{result.status}: {counts}, {result.rows_rejected} rejected, mark {result.mark_after}"
    )

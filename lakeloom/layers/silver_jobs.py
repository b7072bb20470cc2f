"""Run the declared silver jobs, and advance watermarks without loading data."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import ContractNotFound, DeclarationError, TableNotFound
from lakeloom.functions.columns import column
from lakeloom.layers.silver import SilverJob
from lakeloom.operators.watermark import after_watermark, serialize_watermark
from lakeloom.plans.job import JobSpec
from lakeloom.plans.metadata import Metadata
from lakeloom.session import run_concurrently
from lakeloom.storage.control import ControlTable, Watermark
from lakeloom.storage.lakehouse import Lakehouse
from lakeloom.storage.upsert import UpsertResult

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutcome:
    """Result of a job. ``status`` is loaded, no_new_data, no_contract, invalid (contract/source mismatch) or failed."""

    name: str
    destination_table: str | None
    status: str
    row_count: int
    mark: str | None
    error: Exception | None = None
    change: UpsertResult | None = field(default=None, compare=False, repr=False)


def run_jobs(
    lake: Lakehouse,
    metadata: Metadata,
    specs: Sequence[JobSpec] | None = None,
    run_time: datetime | None = None,
    options: Mapping[str, Any] | None = None,
) -> list[JobOutcome]:
    """Run jobs (all declared jobs by default) with ``options`` as contract overrides. Failures are isolated per job.

    Jobs run concurrently if none share a contract or a written table. Otherwise all run in declaration order.
    """

    def build_job(spec: JobSpec) -> SilverJob | DeclarationError:
        try:
            contract = metadata.contract(spec.contract_id).with_options(
                **(options or {})
            )
            return SilverJob(lake, contract, spec.source_table, spec.destination_table)
        except DeclarationError as error:
            return error

    def run_job(
        prepared_job: tuple[JobSpec, SilverJob | DeclarationError],
    ) -> JobOutcome:
        spec, job = prepared_job
        if isinstance(job, DeclarationError):
            return _failure(lake, spec, job)
        try:
            result = job.run(run_time=run_time)
        except Exception as error:
            return _failure(lake, spec, error)
        summary = result.status, result.rows_written, result.mark_after
        return JobOutcome(spec.name, job.table.name, *summary, change=result.change)

    prepared_jobs = [
        (spec, build_job(spec))
        for spec in (metadata.jobs() if specs is None else specs)
    ]
    if _are_independent(
        [job for _, job in prepared_jobs if isinstance(job, SilverJob)]
    ):
        return run_concurrently(run_job, prepared_jobs)
    return [run_job(job) for job in prepared_jobs]


def advance_watermark(
    control: ControlTable,
    contract_id: str,
    destination_table: str,
    values_df: DataFrame,
) -> bool:
    """Advance a watermark to the maximum of the single-column ``values_df``, for rows loaded by another process.

    Only values after the stored watermark are read, so it never moves backward. Return whether it advanced.
    """
    (field,) = values_df.schema
    watermark = control.get(contract_id)
    if watermark and watermark.watermark_value is not None:
        values_df = values_df.filter(
            after_watermark(column(field.name), watermark.as_type(field.dataType))
        )
    (max_value,) = values_df.agg(
        serialize_watermark(F.max(column(field.name)), field.dataType)
    ).first()
    if max_value is None:
        return False
    return control.put(
        Watermark(
            contract_id,
            destination_table,
            field.name,
            max_value,
            field.dataType.simpleString(),
        )
    )


def _are_independent(jobs: Sequence[SilverJob]) -> bool:
    targets = {job.table.name for job in jobs}
    contract_ids = {job.contract.contract_id for job in jobs}
    return len(targets) == len(contract_ids) == len(jobs) and targets.isdisjoint(
        job.source_table for job in jobs
    )


def _failure(lake: Lakehouse, spec: JobSpec, error: Exception) -> JobOutcome:
    log.warning("job '%s' did not load: %s", spec.name, error)
    if isinstance(error, ContractNotFound):
        status = "no_contract"
    else:
        status = (
            "invalid"
            if isinstance(error, (DeclarationError, TableNotFound))
            else "failed"
        )
    watermark = lake.control.get(spec.contract_id)
    return JobOutcome(
        spec.name,
        spec.destination_table,
        status,
        0,
        watermark and watermark.watermark_value,
        error,
    )

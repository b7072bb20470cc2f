"""Individual contract steps: validation, column mapping, casting, null handling and text cleaning procedures."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.frames import create_small_df
from lakeloom.ground_segment.loads.runs import SOURCE_TABLES
from lakeloom.ground_segment.site import METADATA, POSITIONS_CONTRACT_ID, Site
from lakeloom.operators.drafting import draft_contract
from lakeloom.operators.projection import FAILED_COLUMNS, project, find_cast_failures
from lakeloom.operators.quality import (
    BUILT_IN_PROCEDURES,
    apply_procedures,
    drop_missing_required,
    register_procedure,
    text_procedure,
)
from lakeloom.plans.contract import ColumnMapping, Contract
from lakeloom.plans.metadata import Metadata
from lakeloom.plans.validation import check_contracts, require_valid
from lakeloom.session import run_concurrently
from lakeloom.storage.journal import Journal


def contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every contract in the metadata files against its source table's schema and list all errors."""
    site = Site(spark, data_dir)

    def get_source_schema(contract: Contract) -> StructType:
        name = (contract.source_table or "").rsplit(".", 1)[-1]
        return site.read(name).schema if name in SOURCE_TABLES else StructType()

    contracts = Metadata.from_table(site.read("metadata_files")).contracts()
    findings = check_contracts(contracts, get_source_schema, BUILT_IN_PROCEDURES)
    return create_small_df(
        spark,
        findings,
        "position int, contract_id string, problem string, subject string",
    )


def contract_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a contract's column mappings to the readings: nested fields, renames, casts and cast opt-outs."""
    return project(
        Site(spark, data_dir).read("sensor_readings"),
        METADATA.contract("reading_export"),
    )


def contract_type_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the station logs' string columns to each of the eleven contract types. Failed casts produce null."""
    site = Site(spark, data_dir)
    spec = METADATA.spec("contacts").with_settings(infer_types=False)
    sources = site.sources("contact_files")
    feed = sources.feed(spec, site.lake.table(spec.target))
    files = sources.landing.unpack(site.read("contact_files"), spec)
    typed_df = project(
        feed.table_rows(feed.decode(files)), METADATA.contract("contact_details")
    )
    return typed_df.withColumn("checksum_hex", F.hex("checksum")).drop("checksum")


def contract_cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the polls that cast successfully. Quarantine the rest and return their raw values and failed columns."""
    site = Site(spark, data_dir)
    polls = site.read("position_polls")
    base_contract = METADATA.contract(POSITIONS_CONTRACT_ID).with_columns(
        ColumnMapping("load_no", "load_no", "int")
    )
    contract = base_contract.with_options(on_cast_error="quarantine")
    target = site.lake.table("silver.dbo.typed_polls")
    quarantine = site.lake.table("silver.dbo.typed_polls_quarantine")
    writes = [
        (target, project(polls, contract)),
        (quarantine, find_cast_failures(polls, contract)),
    ]
    run_concurrently(lambda write: write[0].append(write[1]), writes)
    return quarantine.read().select(
        "timestamp", "latitude", "longitude", "ingested_at", "load_no", FAILED_COLUMNS
    )


def required_null_drop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default null rule: drop a reading only if both its craft and channel are null."""
    contract = METADATA.contract("identified_readings")
    return drop_missing_required(
        project(Site(spark, data_dir).read("sensor_readings"), contract), contract
    )


def required_null_drop_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict null rule: drop a reading if its craft, channel, value or measurement time is null."""
    contract = METADATA.contract("complete_readings")
    return drop_missing_required(
        project(Site(spark, data_dir).read("sensor_readings"), contract), contract
    )


def quality_procedures_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the spacecraft table by applying a lenient contract's procedures in order, skipping unknown ones."""
    contract = METADATA.contract("register_labels")
    return apply_procedures(
        project(Site(spark, data_dir).read("spacecraft"), contract), contract
    )


def quality_custom_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the spacecraft table with a custom procedure, referenced by name like the built-in ones."""
    register_procedure("squeeze_space_columns", text_procedure(squeeze_space))
    contract = METADATA.contract("register_names")
    return apply_procedures(
        project(Site(spark, data_dir).read("spacecraft"), contract), contract
    )


def squeeze_space(text: Column) -> Column:
    """Collapse consecutive spaces, tabs, line breaks and non-breaking spaces into a single space."""
    return F.regexp_replace(text, r"[ \t\r\n\xA0]+", " ")


def contract_draft_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft contract from the poll data, assign it the next available id, and save it for review.

    Returns one row per column, with its inferred settings, the supporting statistics, and the full draft as JSON.
    """
    site = Site(spark, data_dir)
    polls = site.read("position_polls")
    existing_ids = [
        contract.contract_id
        for contract in Metadata.from_table(site.read("metadata_files")).contracts()
    ]
    next_id = str(
        max(
            (
                int(contract_id)
                for contract_id in existing_ids
                if contract_id.isdecimal()
            ),
            default=0,
        )
        + 1
    )
    draft = draft_contract(polls, next_id, ignore=["load_no"])
    tables = {
        "source_table": "bronze.dbo.position_polls",
        "destination_table": "silver.dbo.position_polls",
    }
    contract = replace(draft.contract, **tables)
    require_valid(contract, polls.schema, BUILT_IN_PROCEDURES)
    Journal.named(site.lake.system / "drafts", next_id).append(contract.to_json())

    rows = [
        (
            *(
                next_id,
                mapping.source,
                mapping.destination,
                mapping.type,
                mapping.nullable,
            ),
            *(
                mapping.destination in contract.keys,
                mapping.destination == contract.watermark_column,
            ),
            ",".join(
                name
                for name, columns in contract.procedures
                if mapping.destination in columns
            ),
            *(
                stats.null_share,
                stats.unconvertible_share,
                stats.distinct_share,
                json.dumps(contract.to_json()),
            ),
        )
        for mapping, stats in zip(contract.columns, draft.evidence)
    ]
    return create_small_df(
        spark,
        rows,
        "contract_id string, source_column string, destination_column string, type string, nullable boolean, "
        "is_key boolean, is_watermark boolean, procedures string, "
        "null_share double, unconvertible_share double, distinct_share double, contract_json string",
    )

"""Bronze, silver and gold tables on Spark, driven by JSON specs and data contracts."""

from lakeloom.layers.bronze import BronzeIngest, run_ingests
from lakeloom.layers.gold import build_report, publish_grants, refresh_report
from lakeloom.layers.silver import SilverJob
from lakeloom.layers.silver_jobs import run_jobs
from lakeloom.operators.quality import register_procedure, text_procedure
from lakeloom.plans.contract import Contract
from lakeloom.plans.metadata import Metadata
from lakeloom.plans.report import Report
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.environment import Sources
from lakeloom.storage.lakehouse import Lakehouse

__all__ = [
    "BronzeIngest",
    "Contract",
    "IngestSpec",
    "Lakehouse",
    "Metadata",
    "Report",
    "SilverJob",
    "Sources",
    "build_report",
    "publish_grants",
    "refresh_report",
    "register_procedure",
    "run_ingests",
    "run_jobs",
    "text_procedure",
]

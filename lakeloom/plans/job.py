"""Silver job definitions, each applying a contract to a source and a destination table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from lakeloom.plans.settings import required


@dataclass(frozen=True)
class JobSpec:
    """A silver job. Its table names override the contract's, so one contract can serve several environments."""

    name: str
    contract_id: str
    source_table: str | None = None
    destination_table: str | None = None

    @classmethod
    def all_from_json(cls, document: Mapping[str, Any]) -> list[JobSpec]:
        """Parse one spec per task with ``base_parameters``, falling back to the job-level ``base_parameters``."""
        name = required(document, "name", "a silver job")
        parameters_by_task = {
            task.get("task_key"): task_config["base_parameters"]
            for task in document.get("tasks") or ()
            for task_config in task.values()
            if isinstance(task_config, Mapping) and "base_parameters" in task_config
        } or {None: document.get("base_parameters") or {}}
        return [
            cls(
                name=name if len(parameters_by_task) == 1 else f"{name}/{task_key}",
                contract_id=str(parameters.get("data_contract_id", "")),
                source_table=parameters.get("source_table"),
                destination_table=parameters.get("destination_table"),
            )
            for task_key, parameters in parameters_by_task.items()
        ]

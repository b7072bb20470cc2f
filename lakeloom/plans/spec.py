"""Ingest specs, which define the source files or topic for a bronze table and how to decode them."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from lakeloom.errors import DeclarationError
from lakeloom.plans.settings import flag, parse_choice, required

FILE_FORMATS = ("json", "csv", "parquet", "xml")

REQUIRED_SETTINGS = {
    "json": ("source_path",),
    "csv": ("source_path",),
    "parquet": ("source_path",),
    "xml": ("source_path", "row_tag"),
    "kafka_json": ("kafka_topic", "json_schema"),
    "kafka_avro": ("kafka_topic",),
}

_SECRET_SETTING = re.compile(
    r"secret|password|token|credential|user_info|jaas|[._]key$", re.IGNORECASE
)


@dataclass(frozen=True)
class IngestSpec:
    """An ingest spec as declared. Call ``check`` to validate it; see docs/declarations.md for supported settings."""

    name: str
    format: str | None
    catalog: str
    schema: str | None
    continuous: bool = False
    configuration: Mapping[str, Any] = field(default_factory=dict, repr=False)
    fault: str | None = None

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> IngestSpec:
        name = required(document, "name", "an ingest spec")
        configuration = document.get("configuration") or {}
        return cls(
            name=name,
            format=str(document.get("format") or "").strip().lower()
            or _infer_format(name, configuration),
            catalog=document.get("catalog") or "bronze",
            schema=document.get("schema") or configuration.get("target_schema"),
            continuous=flag(document.get("continuous") or False, "continuous"),
            configuration=configuration,
        )

    def check(self) -> None:
        """Validate the spec, raising an error that names the first missing or invalid setting."""
        if self.fault:
            raise DeclarationError(f"{self._owner}: {self.fault}")
        required(vars(self), "format", self._owner)
        required(vars(self), "schema", self._owner)
        for setting in (
            *REQUIRED_SETTINGS[parse_choice(self.format, REQUIRED_SETTINGS, "format")],
            "target_table",
        ):
            self.required(setting)
        if self.setting("reject_when") and self.on_malformed == "null":
            raise DeclarationError(
                f"{self._owner}: 'reject_when' needs 'on_malformed' to be quarantine or fail"
            )

    def with_settings(self, **settings: Any) -> IngestSpec:
        return replace(self, configuration={**self.configuration, **settings})

    def triggered(self) -> IngestSpec:
        """Return a copy in triggered mode, which processes the available data and then stops."""
        return replace(self, continuous=False)

    def setting(self, name: str, default: Any = None) -> Any:
        """Return a setting's value, resolving ``{"env": "NAME"}`` from the environment (recommended for secrets)."""
        value = self.configuration.get(name)
        if isinstance(value, Mapping) and list(value) == ["env"]:
            value = required(
                os.environ, value["env"], f"the environment of {self._owner}"
            )
        return default if value is None or value == "" else value

    def required(self, name: str) -> Any:
        return required({name: self.setting(name)}, name, self._owner)

    def flag(self, name: str, default: bool = False) -> bool:
        return flag(self.setting(name, default), name)

    def choice(self, name: str, *choices: str) -> str:
        """Return a setting that must be one of ``choices``, defaulting to the first."""
        return parse_choice(self.setting(name, choices[0]), choices, name)

    def struct(self, name: str) -> StructType:
        """A setting that declares fields in DDL, as ``a int, b string`` or as ``struct<a:int,b:string>``."""
        if not self.setting(name):
            return StructType()
        try:
            parsed_type = StructType.fromDDL(self.setting(name))
        except PySparkException as error:
            raise DeclarationError(
                f"{self._owner}: '{name}' is not a schema"
            ) from error
        if not isinstance(parsed_type, StructType):
            raise DeclarationError(f"{self._owner}: '{name}' must declare fields")
        return parsed_type

    def without_secrets(self) -> dict[str, Any]:
        """Return the spec as a dict with secrets removed, safe to store and display."""
        safe_config = {
            key: value
            for key, value in self.configuration.items()
            if not _SECRET_SETTING.search(key)
        }
        return {**vars(self), "configuration": safe_config}

    @property
    def target(self) -> str:
        return f"{self.catalog}.{self.schema or ''}.{self.setting('target_table', '')}"

    @property
    def quarantine(self) -> str:
        return self.setting("quarantine_table", f"{self.target}_quarantine")

    @property
    def on_malformed(self) -> str:
        """How to handle a malformed record: emit a row of nulls, quarantine it, or fail the batch."""
        if self.format == "kafka_avro" and not self.setting("on_malformed"):
            mode = self.choice(
                "schema_registry_from_avro_mode", "failfast", "permissive"
            )
            return "fail" if mode == "failfast" else "null"
        return self.choice("on_malformed", "null", "quarantine", "fail")

    @property
    def needs_origin(self) -> bool:
        """Whether each record's source file must be tracked."""
        return self.flag("keep_origin") or self.on_malformed != "null"

    @property
    def _owner(self) -> str:
        return f"ingest '{self.name}'"


def _infer_format(name: str, configuration: Mapping[str, Any]) -> str | None:
    """Infer a missing format from the spec's topic settings, or from a name such as ``files_to_json-...``."""
    if configuration.get("kafka_topic"):
        return "kafka_json" if configuration.get("json_schema") else "kafka_avro"
    candidate = name.split("-")[0].rsplit("_", 1)[-1]
    return candidate if candidate in FILE_FORMATS else None

"""Schema registries: look up each subject's Avro schema versions and the schema IDs that messages reference."""

from __future__ import annotations

import base64
import json
import urllib.request
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any, Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame

from lakeloom.frames import collect_bounded
from lakeloom.plans.spec import IngestSpec

TIMEOUT_SECONDS = 30


@dataclass(frozen=True, order=True)
class RegisteredSchema:
    subject: str
    version: int
    schema_id: int
    schema_json: str


class SchemaRegistry(Protocol):
    def versions(self, subject: str) -> list[RegisteredSchema]:
        """Return the subject's schema versions, oldest first."""


class StaticSchemaRegistry:
    """In-memory registry of predefined schemas, such as a registry export."""

    def __init__(self, schemas: Iterable[RegisteredSchema]):
        self.schemas = sorted(schemas)

    @classmethod
    def from_table(cls, schemas_df: DataFrame) -> StaticSchemaRegistry:
        rows = collect_bounded(
            schemas_df.select("subject", "version", "schema_id", "schema_json"),
            "registered schemas",
        )
        return cls(RegisteredSchema(*row) for row in rows)

    def versions(self, subject: str) -> list[RegisteredSchema]:
        return [schema for schema in self.schemas if schema.subject == subject]


class RestSchemaRegistry:
    """Client for the standard schema registry REST API. Credentials are held in memory and never persisted."""

    def __init__(self, url: str, user_info: str | None = None):
        self.url = url.rstrip("/")
        self._authorization = (
            user_info and "Basic " + base64.b64encode(user_info.encode()).decode()
        )
        self._fetched: dict[tuple[str, int], RegisteredSchema] = {}

    @classmethod
    def from_spec(cls, spec: IngestSpec) -> RestSchemaRegistry:
        """Create a client. Explicit user info takes precedence over an API key, which is ignored without its secret."""
        key = spec.setting("schema_registry_api_key")
        secret = spec.setting("schema_registry_api_secret")
        user_info = spec.setting(
            "schema_registry_basic_auth_user_info",
            f"{key}:{secret}" if key and secret else None,
        )
        return cls(spec.required("schema_registry_url"), user_info)

    def versions(self, subject: str) -> list[RegisteredSchema]:
        path = f"subjects/{quote(subject, safe='')}/versions"
        versions = sorted(self._get(path))
        for version in versions:
            if (subject, version) not in self._fetched:
                entry = self._get(f"{path}/{version}")
                self._fetched[subject, version] = RegisteredSchema(
                    subject, version, entry["id"], entry["schema"]
                )
        return [self._fetched[subject, version] for version in versions]

    def _get(self, path: str) -> Any:
        request = urllib.request.Request(f"{self.url}/{path}")
        if self._authorization:
            request.add_unredirected_header("Authorization", self._authorization)
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return json.load(response)

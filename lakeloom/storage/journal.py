"""Versioned storage for small JSON documents, such as a saved schema or a high-water mark."""

from __future__ import annotations

import hashlib
import json
import re
from typing import Any

from lakeloom.errors import ConcurrentWrite
from lakeloom.storage.location import Location


class Journal:
    """An append-only directory of JSON documents, versioned from 1. The highest version is current.

    Files are never overwritten, so an interrupted write leaves either the old version or the new one.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._known = 0
        self._last_read = (0, "null")

    @classmethod
    def named(cls, parent: Location, name: str) -> Journal:
        """Return the journal ``name`` under ``parent``. Any name is allowed and matches exactly on any file system."""
        slug = re.sub(r"[^0-9A-Za-z]+", "-", name)[:60]
        return cls(parent / f"{hashlib.sha256(name.encode()).hexdigest()[:16]}-{slug}")

    def version(self) -> int:
        """Return the latest version, or 0 if empty. Uses exponential search to avoid listing a large directory."""
        version, step = self._known, 1
        while step:
            if self._file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = version
        return version

    def latest(self) -> dict[str, Any] | None:
        """Return the latest document, with its version number under the ``version`` key."""
        return self.at(self.version())

    def at(self, version: int) -> dict[str, Any] | None:
        """Return the document at ``version``, or None for 0. Documents are immutable, so the last read is cached."""
        cached_version, text = self._last_read
        if cached_version != version:
            text = self._file(version).read_text() if version else "null"
            self._last_read = version, text
        return json.loads(text)

    def append(self, document: dict[str, Any], after: int | None = None) -> int:
        """Append a document and return its version. ``after`` is the base version, used to detect concurrent writes."""
        version = (self.version() if after is None else after) + 1
        if not self._file(version).publish_text(
            json.dumps({**document, "version": version}) + "\n"
        ):
            raise ConcurrentWrite(
                f"another writer published version {version} of {self.folder}"
            )
        self._known = version
        return version

    def update(self, document: dict[str, Any]) -> bool:
        """Append a document if it differs from the latest one. Return whether it was appended."""
        latest = self.latest() or {"version": 0}
        if latest == {**document, "version": latest["version"]}:
            return False
        self.append(document, after=latest["version"])
        return True

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"

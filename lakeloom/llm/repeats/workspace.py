"""Arrays and a priority queue that spill to a task's local directory when they exceed their memory budget.

Spill files are anonymous and are deleted when the task ends, like Spark's own spills. A retried task rebuilds them.
"""

from __future__ import annotations

import heapq
import math
import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from lakeloom.llm.texts import run_starts


@dataclass(frozen=True)
class Workspace:
    """Task memory limits: process ``page`` items at a time and hold at most ``memory`` bytes per array or queue."""

    page: int = 32_768
    memory: int = 8 * 1024 * 1024

    def pages(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.page, length))
            for start in range(0, length, self.page)
        ]

    def array(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if length * np.dtype(dtype).itemsize <= self.memory:
            return np.zeros(length, dtype)
        with open_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def gather(
        self, chunks: Iterator[np.ndarray], max_items: int, dtype: type
    ) -> np.ndarray:
        """Concatenate chunks into one array. Their total length must not exceed ``max_items``."""
        result, offset = self.array(max_items, dtype), 0
        for chunk in chunks:
            result[offset : offset + len(chunk)] = chunk
            offset += len(chunk)
        return result[:offset]


def open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file in one of this executor's Spark local directories."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


class SpillingQueue:
    """A priority queue of 64-bit items that spills to disk. Items with equal priority are returned in FIFO order."""

    def __init__(self, file: BinaryIO, memory: int):
        self.spilled_bytes = 0
        self._file, self._free = file, memory
        self._runs: dict[int, deque[np.ndarray | tuple[int, int]]] = {}
        self._priorities: list[int] = []

    def least(self) -> int | None:
        while self._priorities and self._priorities[0] not in self._runs:
            heapq.heappop(self._priorities)
        return self._priorities[0] if self._priorities else None

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items. Equal priorities should be contiguous, because each run is stored as a single chunk."""
        starts = run_starts(priorities)
        for priority, (start, end) in zip(
            priorities[starts].tolist(), pairwise([*starts.tolist(), len(items)])
        ):
            if priority not in self._runs:
                self._runs[priority] = deque()
                heapq.heappush(self._priorities, priority)
            self._runs[priority].append(self._store(items[start:end]))

    def pop(self, priority: int, min_items: float = math.inf) -> np.ndarray:
        """Dequeue the oldest runs with this priority until at least ``min_items`` are collected or none remain."""
        chunks, count = [np.zeros(0, np.int64)], 0
        while count < min_items and priority in self._runs:
            chunks.append(self._load(self._runs[priority].popleft()))
            count += len(chunks[-1])
            if not self._runs[priority]:
                del self._runs[priority]
        return np.concatenate(chunks)

    def _store(self, run: np.ndarray) -> np.ndarray | tuple[int, int]:
        if run.nbytes <= self._free:
            self._free -= run.nbytes
            return run.copy()
        self._file.seek(self.spilled_bytes)
        self.spilled_bytes += self._file.write(run.tobytes())
        return self.spilled_bytes - run.nbytes, run.nbytes

    def _load(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self._free += run.nbytes
            return run
        self._file.seek(run[0])
        return np.frombuffer(self._file.read(run[1]), np.int64)

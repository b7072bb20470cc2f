"""Fault injection: fail a job at a critical point to verify that a restart neither loses nor duplicates data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import suppress

from lakeloom.streaming.batches import AfterBatch, BatchId


class InjectedFailure(Exception):
    """Raised to simulate a crash at a point where the job performs no cleanup."""


def inject_failure_after(step: str) -> Callable[[str], None]:
    """Return an ``on_step`` listener that fails a silver run after ``step`` completes."""

    def fail_after_step(completed_step: str) -> None:
        if completed_step == step:
            raise InjectedFailure(f"stopped on purpose after step '{step}'")

    return fail_after_step


def stop_before_progress(batch: BatchId) -> None:
    """Fail a stream between writing a batch and checkpointing it. Use as an ``after_batch`` listener."""
    raise InjectedFailure(f"stopped on purpose after writing batch {batch.number}")


def run_after_each_delivery(
    deliveries: Iterable[int], run_stream: Callable[[AfterBatch | None], object]
) -> None:
    """Run a stream after each delivery. Fail the second run before it checkpoints, then restart it."""
    for run_number, _ in enumerate(deliveries, start=1):
        if run_number == 2:
            with suppress(InjectedFailure):
                run_stream(stop_before_progress)
        run_stream(None)


def run_with_crash_recovery(
    deliveries: Iterable[int], run_stream: Callable[[AfterBatch | None], object]
) -> None:
    """Run a stream on the first delivery, fail it on the second, and restart it once the rest have landed."""
    delivery_iter = iter(deliveries)
    for after_batch in (None, stop_before_progress):
        next(delivery_iter, None)
        with suppress(InjectedFailure):
            run_stream(after_batch)
    list(delivery_iter)
    run_stream(None)

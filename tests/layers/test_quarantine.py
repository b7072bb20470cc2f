import pytest

from lakeloom import SilverJob
from lakeloom.layers.quarantine import ValidatingLoader
from lakeloom.plans.rules import CheckRule
from tests.declarations import contract
from tests.helpers import SimulatedCrash, collect_sorted_rows, stop

SOURCE_SCHEMA = "key int, at int, value string"
INVALID_ROW = (1, 9, "n/a")
KEYED_CONTRACT = contract(
    "key int", "at int", "value int", keys="key", ordering="at", watermark="at"
)
QUARANTINE_CONTRACT = KEYED_CONTRACT.with_options(on_cast_error="quarantine")


def test_quarantine_keeps_duplicates_across_batches_and_skips_replays(lake, frame):
    job = SilverJob(lake, QUARANTINE_CONTRACT)
    for receipt in (None, None, {"batch": 1}, {"batch": 2}, {"batch": 2}):
        assert (
            job.load(frame(SOURCE_SCHEMA, INVALID_ROW), receipt=receipt).rows_rejected
            == 1
        )
    assert (
        collect_sorted_rows(job.quarantine.read(), "key", "at", "value")
        == [INVALID_ROW] * 4
    )


def test_quarantine_writes_are_idempotent_per_source_version(lake, frame):
    source_table = lake.table(QUARANTINE_CONTRACT.source_table)
    job = SilverJob(lake, QUARANTINE_CONTRACT)
    for run_number in (1, 2):
        source_table.append(
            frame(
                "key int, at string, value string",
                (7, "never", "1"),
                (run_number, str(run_number), "1"),
            )
        )
        with pytest.raises(SimulatedCrash):
            SilverJob(lake, QUARANTINE_CONTRACT, on_step=stop).run()
        job.run()
        assert job.quarantine.snapshot().rows == run_number
    lake.control.reset(QUARANTINE_CONTRACT.contract_id)
    assert (job.run().rows_rejected, job.quarantine.snapshot().rows) == (2, 2)


def test_reprocess_releases_rows_only_after_write_and_preserves_higher_ranked_rows(
    lake, frame
):
    ranked_contract = QUARANTINE_CONTRACT.with_options(replace="if_ranked_higher")
    job = SilverJob(lake, ranked_contract)
    strict_rules = [CheckRule("late", "at > 4")]
    relaxed_rules = [CheckRule("late", "at > 1")]
    for _ in range(2):
        source_df = frame(
            SOURCE_SCHEMA,
            (1, 5, "1"),
            (1, 3, "2"),
            (2, 2, "3"),
            (3, 1, "4"),
            (3, 1, "4"),
        )
        ValidatingLoader(job, strict_rules).load(source_df, receipt={"batch": 1})
    loader = ValidatingLoader(job, relaxed_rules)
    with pytest.raises(SimulatedCrash):
        ValidatingLoader(
            SilverJob(lake, ranked_contract, on_step=stop), relaxed_rules
        ).reprocess()
    assert loader.quarantine.read().count() == 4
    assert (loader.reprocess(), loader.reprocess()) == (2, 0)
    assert collect_sorted_rows(job.table.read(), "key", "value", "released") == [
        (1, 1, False),
        (2, 3, True),
    ]
    assert collect_sorted_rows(loader.quarantine.read()) == [(3, 1, "4", ["late"])] * 2

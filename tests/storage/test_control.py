from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import LongType

from lakeloom.layers.silver_jobs import advance_watermark
from lakeloom.storage.control import Watermark
from tests.helpers import collect_sorted_rows


def test_control_table_keeps_current_watermark_and_history_per_contract(lake):
    assert collect_sorted_rows(lake.control.read()) == []
    for contract_id, value in (("1", "5"), ("01", "6"), ("1", "7"), ("1", "7")):
        lake.control.put(Watermark(contract_id, "a.b.c", "at", value, "bigint"))
    assert collect_sorted_rows(
        lake.control.read(), "contract_id", "watermark_value"
    ) == [("01", "6"), ("1", "7")]
    assert lake.control.history().count() == 3


def test_imported_watermarks_keep_microsecond_precision(lake, frame):
    schema = "destination_table string, contract_id string, watermark_column string, watermark_value timestamp_ntz"
    watermarks = ("a.b.c", "1", "at", datetime(2025, 3, 9, 2, 30, 0, 1)), (
        "a.b.c",
        "2",
        "at",
        None,
    )
    lake.control.adopt(frame(schema, *watermarks))
    assert [lake.control.get(contract_id).watermark_value for contract_id in "12"] == [
        "2025-03-09 02:30:00.000001",
        None,
    ]
    assert lake.control.get("3") is None


def test_watermark_advances_monotonically(lake, frame):
    advanced = [
        advance_watermark(lake.control, "c", "a.b.c", frame("at int", [None], [value]))
        for value in (9, 9, 8, 10)
    ]
    assert advanced == [True, False, False, True]
    assert lake.control.get("c").watermark_value == "10"


def test_watermark_cast_failure_raises_instead_of_skipping_rows(spark):
    watermark = Watermark("c", "a.b.c", "at", "yesterday", "string")
    with pytest.raises(PySparkException, match="reset it"):
        spark.range(1).select(watermark.as_type(LongType())).collect()

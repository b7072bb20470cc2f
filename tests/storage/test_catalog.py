import uuid

import pytest

from lakeloom import BronzeIngest, Lakehouse
from lakeloom.errors import DeclarationError
from lakeloom.storage.control import Watermark
from lakeloom.storage.lakehouse import WATERMARKS_TABLE
from tests.declarations import spec
from tests.helpers import collect_sorted_rows

TABLE_NAME = "bronze.test.feed"


@pytest.fixture
def lake(spark, tmp_path):
    name_template = f"of_{uuid.uuid4().hex}_{{catalog}}_{{schema}}.{{table}}"
    return Lakehouse(spark, str(tmp_path / "a lake"), name_template).set_up()


@pytest.fixture
def by_name(spark, lake):
    return lambda name: spark.read.table(lake.catalog_name(name))


def test_catalog_table_reflects_every_write(lake, by_name, frame):
    table = lake.table(TABLE_NAME)
    table.append(frame("a int", [1]))
    assert collect_sorted_rows(by_name(TABLE_NAME), "a") == [(1,)]
    old_snapshot = table.append(frame("a int, b string", (2, "x")))
    assert collect_sorted_rows(by_name(TABLE_NAME), "a", "b") == [(1, None), (2, "x")]
    table.overwrite(frame("a int, b string", (3, "y")))
    assert collect_sorted_rows(by_name(TABLE_NAME), "a") == [(3,)]
    table.clear()
    assert (
        by_name(TABLE_NAME).isEmpty()
        and table.scan(old_snapshot.parts, old_snapshot.schema).count() == 2
    )


def test_ingest_sets_table_comment_and_widens_types(spark, lake, by_name, tmp_path):
    (tmp_path / "in").mkdir()
    ingest_spec = spec(
        "json", source_path=str(tmp_path / "in"), description="It's ${raw} \\ data"
    )
    for index, record in enumerate(['{"code": 7}', '{"code": "x"}']):
        (tmp_path / "in" / f"{index}.json").write_text(record)
        BronzeIngest(lake, ingest_spec).run()
    assert collect_sorted_rows(by_name(TABLE_NAME), "code") == [("7",), ("x",)]
    assert spark.catalog.getTable(
        lake.catalog_name(TABLE_NAME)
    ).description == ingest_spec.setting("description")


def test_set_up_syncs_stale_catalog(spark, lake, by_name, frame):
    lake.table(TABLE_NAME).append(frame("a int", [1]))
    table_without_catalog = Lakehouse(spark, str(lake.root)).table(TABLE_NAME)
    table_without_catalog.overwrite(frame("a int", [2]))
    table_without_catalog.append(frame("a int", [3]))
    lake.set_up()
    assert collect_sorted_rows(by_name(TABLE_NAME), "a") == [(2,), (3,)]


def test_watermarks_table_has_one_row_per_contract(lake, by_name):
    assert by_name(WATERMARKS_TABLE).isEmpty()
    for contract_id, value in (("a", "1"), ("b", "5"), ("a", "2")):
        lake.control.put(
            Watermark(contract_id, "silver.test.table", "at", value, "int")
        )
    assert collect_sorted_rows(
        by_name(WATERMARKS_TABLE), "contract_id", "watermark_value"
    ) == [("a", "2"), ("b", "5")]


def test_name_collision_raises_and_preserves_existing_table(
    spark, lake, by_name, frame
):
    spark.sql(f"CREATE SCHEMA {lake.catalog_name(TABLE_NAME).split('.')[0]}")
    frame("other int", [9]).write.saveAsTable(lake.catalog_name(TABLE_NAME))
    with pytest.raises(DeclarationError, match="already has"):
        lake.table(TABLE_NAME).append(frame("a int", [1]))
    assert collect_sorted_rows(by_name(TABLE_NAME)) == [(9,)]

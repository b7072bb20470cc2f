from types import SimpleNamespace

import pytest

from lakeloom.errors import LakeloomError, TooManyRows
from lakeloom.frames import collect_bounded, materialize
from lakeloom.session import (
    SHARED_FOLDER_SETTING,
    session_settings,
    shared_folder,
    run_concurrently,
)


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_path():
    assert (
        shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    with pytest.raises(LakeloomError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_fake_session(master, {}))


def test_materialize_truncates_lineage_by_writing_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(TooManyRows):
        collect_bounded(spark.range(4), "rows", limit=3)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.lakeloom.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.lakeloom.unset", None),
    ) == ("8", None)


def test_run_concurrently_preserves_input_order(spark):
    assert run_concurrently(lambda size: spark.range(size).count(), [30, 1, 20]) == [
        30,
        1,
        20,
    ]

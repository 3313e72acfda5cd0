"""Tests for lake tables, datasets and scratch paths."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from forecourt import Lake
from forecourt.runtime import new_scratch_path
from forecourt.schemas import STORED_TABLES
from forecourt.sources.folders import SUCCESS_MARKER_SETTING
from tests.support import (
    TABLE_SCHEMAS,
    get_file_mtimes,
    make_df,
    read_latest_output,
    collect_sorted,
)


def make_indicators_df(spark, *rows):
    return make_df(spark, "dim_indicator", rows)


def make_failing_df(spark):
    """Return a DataFrame whose write fails after some tasks have already written their output."""
    series_id_expr = "if(id = 99, raise_error('disk full'), 'X') AS series_id"
    return spark.range(100, numPartitions=20).selectExpr(
        "id AS indicator_id", series_id_expr
    )


def test_append_to_working_copy_leaves_base_unchanged(spark, tables, lake_dir):
    data_dir = tables(dim_indicator=[(1, "A")])
    base_mtimes = get_file_mtimes(data_dir)
    appended_df = (
        Lake.open(spark, data_dir, lake_dir)
        .table("dim_indicator")
        .append(make_indicators_df(spark, (2, "B")))
    )

    assert collect_sorted(appended_df) == [(2, "B")]
    assert collect_sorted(
        Lake.open(spark, data_dir, lake_dir).read("dim_indicator")
    ) == [(1, "A"), (2, "B")]
    assert collect_sorted(Lake.open(spark, data_dir).read("dim_indicator")) == [
        (1, "A")
    ]
    assert get_file_mtimes(data_dir) == base_mtimes


def test_reading_working_copy_without_base_raises(spark, tables, lake_dir):
    lake = Lake.open(spark, tables(dim_indicator=[(1, "A")]), lake_dir)
    lake.table("dim_indicator").append(make_indicators_df(spark, (2, "B")))
    with pytest.raises(FileNotFoundError, match="name its data folder too"):
        Lake.open(spark, None, lake_dir).table("dim_indicator").read_or_empty()


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, lake, write):
    table = lake.table("dim_indicator")
    table.append(make_indicators_df(spark, (1, "A")))
    with pytest.raises(Exception, match="disk full"):
        getattr(table, write)(make_failing_df(spark))

    assert collect_sorted(table.read()) == [(1, "A")]
    table.append(make_indicators_df(spark, (2, "B")))
    assert collect_sorted(table.read()) == [(1, "A"), (2, "B")]


def test_files_without_success_marker_are_ignored(spark, lake):
    table = lake.table("dim_indicator")
    make_indicators_df(spark, (1, "A")).write.option(
        SUCCESS_MARKER_SETTING, False
    ).parquet(f"{table.folder}/version=0/load=1")

    assert not table.exists()
    table.append(make_indicators_df(spark, (2, "B")))
    assert collect_sorted(table.read()) == [(2, "B")]


def test_compaction_preserves_rows_and_removes_dependency_on_base(
    spark, tables, lake_dir
):
    lake = Lake.open(spark, tables(dim_indicator=[(0, "base")]), lake_dir)
    table = lake.table("dim_indicator")
    for indicator_id in range(1, 12):
        table.append(make_indicators_df(spark, (indicator_id, "X")))
    uncompacted_df = table.read()
    assert collect_sorted(table.read_after(9)) == [(10, "X"), (11, "X")]

    table.compact()
    assert len(table.paths()) == 1
    assert collect_sorted(
        Lake.open(spark, None, lake_dir).read("dim_indicator")
    ) == collect_sorted(uncompacted_df)
    assert collect_sorted(table.read_after(9)) == collect_sorted(uncompacted_df)


def test_create_tables_is_idempotent(lake):
    with pytest.raises(FileNotFoundError):
        lake.read("fact_sales")
    lake.create_tables()
    initial_mtimes = get_file_mtimes(lake.root)
    lake.create_tables()

    assert get_file_mtimes(lake.root) == initial_mtimes
    for table_name in STORED_TABLES:
        assert lake.table(table_name).read_as_stored().dtypes == list(
            TABLE_SCHEMAS[table_name].items()
        )


def test_partition_overwrite_leaves_other_partitions_untouched(spark, lake):
    dataset = lake.dataset("monthly", ["month"])
    dataset.write(make_df(spark, "units int, month int", [(1, 1), (2, 2), (3, 2)]))
    january_mtimes = get_file_mtimes(f"{dataset.folder}/month=1")
    dataset.write_partitions(make_df(spark, "units int, month int", [(9, 2)]))

    assert collect_sorted(dataset.read("units int, month int")) == [(1, 1), (9, 2)]
    assert get_file_mtimes(f"{dataset.folder}/month=1") == january_mtimes
    assert (
        collect_sorted(dataset.replace(make_df(spark, "units int, month int", [])))
        == []
    )


def test_latest_output_is_last_successfully_published_version(spark, lake):
    first_version_df = lake.publish("marts/names", make_indicators_df(spark, (1, "A")))
    lake.publish("marts/names", make_indicators_df(spark, (2, "B")))
    with pytest.raises(Exception, match="disk full"):
        lake.publish("marts/names", make_failing_df(spark))

    assert collect_sorted(read_latest_output(lake, "marts/names")) == [(2, "B")]
    assert collect_sorted(first_version_df) == [(1, "A")]


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda checkpoint_dir: setattr(
        context, "folder", checkpoint_dir
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/forecourt-x-"
    )
    assert new_scratch_path(cluster_session, "x") != new_scratch_path(
        cluster_session, "x"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_on_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session(master, {}), "x")


def test_local_mode_creates_scratch_dir():
    assert Path(
        new_scratch_path(make_fake_session("local[2]", {}), "x")
    ).parent.is_dir()

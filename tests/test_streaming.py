"""Streams give the same tables however their input is cut, ordered and interrupted."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc

from forecourt import Lake
from forecourt.definitions import read_sql_definition
from forecourt.sources.folders import SUCCESS_MARKER_SETTING
from forecourt.sources.tables import Table
from forecourt.streaming import loaders, streams
from forecourt.streaming.upserts import UpsertTable
from tests.odd_tables import EDGE_CASE_TABLES, STG_SALES
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_close,
    make_df,
    sort_rows,
    collect_sorted,
    run_sql,
)


def inject_failure_before_commit(monkeypatch, batches):
    """Make streams die once they have loaded some batches, before Spark records the last one as done."""

    def drain(lake, name, stream, load, **options):
        loaded = []

        def load_and_die(batch):
            loaded.append(load(batch))
            if len(loaded) == batches:
                raise OSError("stopped")

        streams.drain(lake, name, stream, load_and_die, **options)

    monkeypatch.setattr(loaders, "drain", drain)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loaders.stream_sheet_loader, "sheet_files"),
        (loaders.stream_series_load, "series_responses"),
        (loaders.stream_ingestion_monitor, "series_responses"),
        (loaders.stream_new_recall_alerts, "record_files"),
    ],
)
def test_late_files_and_a_replayed_batch_change_nothing(
    spark, tmp_path, lake_dir, monkeypatch, job, table
):
    data_dir = str(tmp_path / "data")

    def deliver(name, part, rows):
        folder = Path(data_dir, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), folder / f"part-{part}.parquet"
        )

    for name in EDGE_CASE_TABLES.keys() - {table}:
        deliver(name, 0, EDGE_CASE_TABLES[name])
    deliver(table, 0, EDGE_CASE_TABLES[table][2::3])
    job(spark, data_dir, lake_dir)
    deliver(table, 1, EDGE_CASE_TABLES[table][1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_before_commit(patch, batches=1)
        job(spark, data_dir, lake_dir)
    deliver(table, 2, EDGE_CASE_TABLES[table][0::3])
    result = job(spark, data_dir, lake_dir)

    expected = run_sql(data_dir, read_sql_definition(job.__name__))
    assert_close(
        collect_sorted(result.select(*expected.column_names)), collect_sorted(expected)
    )


def test_a_streamed_warehouse_keeps_its_ids_across_batches_and_stops(
    spark, odd_dir, lake_dir, monkeypatch
):
    facts = Lake(spark, f"{lake_dir}/streams/sales_star").table("fact_sales")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_before_commit(patch, batches=2)
        loaders.stream_sales_warehouse_load(spark, odd_dir, lake_dir)
    before = collect_sorted(facts.read())
    result = collect_sorted(
        loaders.stream_sales_warehouse_load(spark, odd_dir, lake_dir)
    )

    assert len(facts.loads()) == loaders.MIN_WAREHOUSE_BATCHES + 1
    assert before and collect_sorted(facts.read())[: len(before)] == before
    assert sorted(row[3:6] for row in result) == sorted(
        {row[:3] for row in STG_SALES if None not in row[:3]}
    )
    assert {row[3:] for row in result} <= {row[:4] for row in STG_SALES}
    for ids_and_names in (
        {(row[1], row[3]) for row in result},
        {(row[2], row[4:6]) for row in result},
    ):
        assert all(len(set(side)) == len(ids_and_names) for side in zip(*ids_and_names))


@pytest.mark.parametrize("rows", [3, 4, 10])
def test_a_replay_has_enough_batches_and_every_row_once(spark, tables, lake_dir, rows):
    lake = Lake.open(spark, tables(stg_sales=STG_SALES[:rows]), lake_dir)
    batches = []
    streams.drain(
        lake,
        "all",
        streams.replay(lake, "stg_sales", 3),
        lambda one: batches.append(collect_sorted(one)),
    )

    assert len(batches) >= 3
    assert sort_rows(row for batch in batches for row in batch) == sort_rows(
        STG_SALES[:rows]
    )


def test_an_upsert_table_merges_its_loads_now_and_then(spark, lake_dir):
    table = Table(spark, lake_dir, {"key": "int", "turn": "int"})
    newest = UpsertTable(table, ["key"], [desc("turn")], max_loads=2)
    for turn in (2, 3, 0, 1):
        newest.upsert(
            make_df(spark, "key int, turn int", [(0, turn), (10 + turn, turn)])
        )

    assert len(table.paths()) == 2
    assert collect_sorted(newest.read()) == [(0, 3), (10, 0), (11, 1), (12, 2), (13, 3)]


@pytest.mark.parametrize("files", [1, 3])
@pytest.mark.parametrize(
    "read", [streams.follow, lambda lake, name: streams.replay(lake, name, 3)]
)
def test_late_files_and_appends_are_streamed_once_and_nothing_else_is(
    spark, tmp_path, lake_dir, read, files
):
    given = tmp_path / "data" / "dim_indicator.parquet"
    seen = []
    given.mkdir(parents=True)
    lake = Lake.open(spark, str(given.parent), lake_dir)
    table = lake.table("dim_indicator")

    def deliver(number):
        pq.write_table(
            make_arrow_table(table.columns, [(number, "given")]),
            given / f"part-{number}.parquet",
        )

    def catch_up():
        streams.drain(
            lake,
            "all",
            read(lake, "dim_indicator"),
            lambda batch: seen.extend(collect_sorted(batch)),
        )

    for number in range(files):
        deliver(number)
    catch_up()
    deliver(7)
    table.append(make_df(spark, "dim_indicator", [(8, "appended")]))
    unfinished = make_df(spark, "dim_indicator", [(0, "unfinished")]).write.option(
        SUCCESS_MARKER_SETTING, False
    )
    unfinished.parquet(f"{table.folder}/version=base/load=2")
    catch_up()
    table.compact()
    table.append(make_df(spark, "dim_indicator", [(9, "appended after a compaction")]))
    catch_up()

    assert sorted(number for number, _ in seen) == [*range(files), 7, 8, 9]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loaders.stream_sheet_loader, "sheet_files"),
        (loaders.stream_series_load, "series_responses"),
        (loaders.stream_ingestion_monitor, "series_responses"),
        (loaders.stream_new_recall_alerts, "record_files"),
        (loaders.stream_sales_warehouse_load, "stg_sales"),
    ],
)
def test_every_stream_takes_up_what_the_lake_appends(
    spark, tables, odd_dir, lake_dir, job, table
):
    data_dir = tables(**{**EDGE_CASE_TABLES, table: EDGE_CASE_TABLES[table][:1]})
    job(spark, data_dir, lake_dir)
    Lake.open(spark, data_dir, lake_dir).table(table).append(
        make_df(spark, table, EDGE_CASE_TABLES[table][1:]).coalesce(1)
    )

    expected = run_sql(odd_dir, read_sql_definition(job.__name__))
    assert_close(
        collect_sorted(job(spark, data_dir, lake_dir).select(*expected.column_names)),
        collect_sorted(expected),
    )

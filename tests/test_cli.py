"""End-to-end CLI tests, from raw input files to a report. The files are synthetic test data."""

import json

import pytest

from forecourt import Lake, cli
from forecourt.catalog import discover_jobs
from forecourt.schemas import WAREHOUSE_SCHEMAS
from forecourt.sources.database import embedded_database_url
from tests.odd_tables import RECALL, payload
from tests.support import collect_sorted, write_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(discover_jobs())


def test_ingest_report_and_export_end_to_end(spark, tmp_path, lake_dir, capsys):
    files = {
        "sheets/export_1/a.csv": "Make,Model,Jan-25,Feb-25\nAcme,Bolt,150,50\n",
        "series/series_id=JOBLESS/2025-03-01.json": payload(("2025-01-01", "0")),
        "records/year=2025/a.json": json.dumps({"Results": [RECALL]}),
    }
    raw_dir = write_files(tmp_path / "raw", files)
    source_args = [
        f"--{feed}={raw_dir}/{feed}" for feed in ("sheets", "series", "records")
    ]

    assert (
        cli.main(
            [
                "daily",
                "--lake",
                lake_dir,
                "--run-time",
                "2025-03-01T06:00",
                *source_args,
            ]
        )
        == 1
    )
    assert capsys.readouterr().out.splitlines() == [
        "sales: added 2 facts",
        "series: stopped at quality: cleaned series failed not_all_zero",
        "recalls: added 1 facts",
    ]
    assert cli.main(["skip", "series", "2025-03-01", "--lake", lake_dir]) == 0
    assert cli.main(["daily", "--lake", lake_dir, *source_args]) == 0
    assert cli.main(["check", source_args[0], source_args[2]]) == 0
    assert capsys.readouterr().out.splitlines()[2:] == [
        "recalls: added 0 facts",
        "recalls (PASSED): 1 OK",
        "sales (PASSED): 1 OK",
    ]
    assert cli.main(["compact", "fact_sales", "--lake", lake_dir]) == 0
    report_dir = str(tmp_path / "report")
    assert (
        cli.main(
            [
                "run",
                "recalls_per_units_sold",
                "--lake",
                lake_dir,
                "--output",
                report_dir,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(report_dir)) == [
        ("Acme", 2025, 200, 1, 1, 500.0)
    ]

    url = embedded_database_url()
    assert cli.main(["export", "--lake", lake_dir, "--url", url]) == 0
    for table in WAREHOUSE_SCHEMAS:
        assert collect_sorted(spark.read.jdbc(url, table)) == collect_sorted(
            Lake(spark, lake_dir).read(table)
        )


def test_missing_table_exits_with_message_instead_of_traceback(lake_dir):
    with pytest.raises(SystemExit, match="there is no table at .*fact_sales"):
        cli.main(["run", "sales_rollup", "--lake", lake_dir])

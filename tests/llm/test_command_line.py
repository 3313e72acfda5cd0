"""Tests for the corpus operators' command-line interface."""

from forecourt.llm import __main__ as command_line
from tests.llm.corpus import write_corpus
from tests.support import collect_sorted


def test_writes_query_result_to_output_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = write_corpus(tmp_path / "data", [(1, "Hello world", "web")])
    output_path = str(tmp_path / "counts")
    command_line.main(["token_counts", "--data", data_dir, "--output", output_path])
    assert collect_sorted(spark.read.parquet(output_path)) == [(1, 11, 2, False)]

"""Tests for source mixing: target sizes, sampling rates and copy counts."""

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from forecourt.definitions import read_sql_definition
from forecourt.llm import queries
from forecourt.llm.mixing import MixConfig, source_sizes, assign_weights_round_robin
from tests.support import assert_close, make_df, collect_sorted

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def test_targets_match_reference_sql_and_copies_match_sampling_rate(spark, any_corpus):
    mixed = queries.source_mix(spark, any_corpus).toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{any_corpus}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            read_sql_definition("source_targets")
        ).to_arrow_table()

    assert_close(
        collect_sorted(mixed.select(expected.column_names)), collect_sorted(expected)
    )
    for row in mixed.to_pylist():
        assert (
            abs(row["copies"] - row["rate"]) < 1
            and row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_max_epochs(spark):
    sources = [
        ("a", 10, 5.0),
        ("b", 200, 2.0),
        ("c", 790, 1.0),
        ("empty", 0, 5.0),
        ("unwanted", 0, None),
    ]
    rates = (
        MixConfig()
        .rates(make_df(spark, SOURCES_SCHEMA, sources))
        .select("source", "target", "rate")
    )
    expected = [
        ("a", 30.0, 3.0),
        ("b", 600.0, 3.0),
        ("c", 370.0, 370 / 790),
        ("empty", 0.0, 0.0),
        ("unwanted", 0.0, 0.0),
    ]
    assert_close(collect_sorted(rates), expected)

    capped_rates = MixConfig(budget=9.0, max_epochs=2.0).rates(
        make_df(spark, SOURCES_SCHEMA, sources[:3])
    )
    assert collect_sorted(capped_rates.select("rate")) == [(2.0,)] * 3


def test_sampling_approximates_targets_and_depends_only_on_seed(spark, scattered):
    def run_mix(session, num_partitions, seed=0):
        docs = session.range(30_000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "if(id % 3 = 0, 'a', NULL) AS source"
        )
        rates = MixConfig().rates(
            make_df(session, SOURCES_SCHEMA, [("a", 10_000, 4.0), (None, 20_000, 1.0)])
        )
        return collect_sorted(
            MixConfig(seed=seed).apply(docs, rates).select("source", "doc_id", "copy")
        )

    copies = run_mix(spark, 1)
    sources = [source for source, _, _ in copies]
    assert (sources.count("a"), sources.count(None)) == pytest.approx(
        (24_000, 6_000), abs=200
    )
    assert len(set(copies)) == len(copies) and copies == run_mix(
        scattered, 7
    ) != run_mix(spark, 1, seed=1)


def test_balancing_approximates_small_source_targets_without_length_bias(
    spark, scattered
):
    def run_mix(session, num_partitions, trials):
        docs = session.range(4_000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id",
            "nullif(string(id % 80), '0') AS source",
            "if(id < 800, 900, 100) + id % 7 AS size",
        )
        config = MixConfig(budget=0.4)
        rates = config.rates(
            source_sizes(docs, col("size")).withColumn("weight", col("source_size"))
        )
        return (
            config.repetitions(docs, config.balanced(docs, rates, trials))
            .toArrow()
            .sort_by("doc_id")
            .to_pandas()
        )

    def relative_errors(pdf):
        return (
            (pdf["copies"] * pdf["size"] / pdf["target"])
            .groupby(pdf["source"], dropna=False)
            .sum()
            - 1
        ).abs()

    baseline = run_mix(spark, 1, trials=1)
    balanced = run_mix(spark, 1, trials=32)
    assert (
        relative_errors(balanced).max() < 0.1 < 0.3 < relative_errors(baseline).max()
        and (relative_errors(balanced) <= relative_errors(baseline)).all()
    )
    assert balanced.groupby(balanced["size"] > 500)[
        "copies"
    ].mean().tolist() == pytest.approx([0.4, 0.4], abs=0.03)
    assert balanced.equals(run_mix(scattered, 7, trials=32))


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", None), (1, "a", None), (None, "a", 0), (2, "unknown", 5)]]
)
def test_sources_without_documents_or_sizes_default_to_first_trial(spark, rows):
    docs = make_df(spark, "doc_id bigint, source string, size bigint", rows)
    docs_with_collisions = docs.withColumns(
        {name: lit("given") for name in ("trial", "target", "rate")}
    )
    rates = MixConfig().rates(
        make_df(spark, SOURCES_SCHEMA, [("a", 3, 1.0), (None, 4, 1.0)])
    )
    assert collect_sorted(
        MixConfig().balanced(docs_with_collisions, rates)
    ) == collect_sorted(rates)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(scattered):
    names = [
        *sorted(["Z", "a", "é", "￿", "\N{AUTOMOBILE}", "", *map(str, range(500))]),
        None,
    ]
    docs = make_df(scattered, "source string", [(name,) for name in reversed(names)])
    weighted = assign_weights_round_robin(source_sizes(docs, lit(1)), [5, 2, 1])
    assert dict(collect_sorted(weighted.select("source", "weight"))) == {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(names)
    }


def test_handles_duplicate_rows_null_ids_unknown_sources_and_column_collisions(spark):
    docs = make_df(
        spark,
        "doc_id bigint, source string",
        [(1, "a"), (1, "a"), (None, "a"), (2, "unknown")],
    )
    docs_with_collisions = docs.withColumns(
        {
            name: lit("given")
            for name in ("rate", "copies", "copy", "weight", "trial", "own", "theirs")
        }
    )
    mixed = MixConfig().apply(
        docs_with_collisions,
        MixConfig(budget=2.0).rates(make_df(spark, SOURCES_SCHEMA, [("a", 3, 1.0)])),
    )
    expected = [
        (doc_id, copy, "given")
        for doc_id, copy in [(None, 0), (None, 1), (1, 0), (1, 0), (1, 1), (1, 1)]
    ]
    assert collect_sorted(mixed.select("doc_id", "copy", "weight")) == expected

"""Validate the star schema's key constraints after loading, since Parquet does not enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forecourt.operators.frames import explode_records, union_all
from forecourt.operators.gates import GateError
from forecourt.sources.lake import Lake
from forecourt.warehouse.star import DIMENSIONS, FACTS, Dimension, Fact


def build_integrity_report(lake: Lake) -> DataFrame:
    """Return violation counts, with one row per table and primary, natural or foreign key."""
    checks = [_check_unique_keys(lake, table) for table in (*DIMENSIONS, *FACTS)]
    return union_all([*checks, _check_foreign_keys(lake)]).selectExpr(
        "table_name", "rule", "rows_checked", "violations", "violations = 0 AS passed"
    )


def enforce_integrity(lake: Lake) -> None:
    """Raise `GateError` if any key constraint is violated."""
    failed_check = (
        build_integrity_report(lake)
        .filter("NOT passed")
        .orderBy("table_name", "rule")
        .first()
    )
    if failed_check:
        raise GateError(failed_check.table_name, failed_check.rule)


def _check_unique_keys(lake: Lake, table: Dimension | Fact) -> DataFrame:
    totals = lake.read(table.table).selectExpr(
        f"'{table.table}' AS table_name",
        "count(*) AS rows_checked",
        f"count(*) - count(DISTINCT {table.id}) AS primary_key",
        f"count(*) - count(DISTINCT struct({', '.join(table.key)})) AS natural_key",
    )
    return totals.unpivot(["table_name", "rows_checked"], None, "rule", "violations")


def _check_foreign_keys(lake: Lake) -> DataFrame:
    """Check all foreign keys in one scan per table. Facts are pre-aggregated by id to avoid join skew."""

    def build_references(fact: Fact, fact_count: int) -> list[dict]:
        foreign_keys = {
            dimension.id: col(dimension.id) if fact_count else None
            for dimension in fact.dimensions
        }
        return [
            {"table_name": fact.table, "rule": rule, "id": key, "facts": fact_count}
            for rule, key in foreign_keys.items()
        ]

    # Zero-count placeholders ensure that empty fact tables still appear in the report.
    placeholders = lake.spark.range(1, numPartitions=1).select(
        explode_records(row for fact in FACTS for row in build_references(fact, 0))
    )
    references = union_all(
        [
            *(
                lake.read(fact.table).select(explode_records(build_references(fact, 1)))
                for fact in FACTS
            ),
            placeholders,
        ]
    )
    dimension_ids = union_all(
        lake.read(dimension.table).selectExpr(
            f"'{dimension.id}' AS rule", f"{dimension.id} AS id", "true AS known"
        )
        for dimension in DIMENSIONS
    )
    return (
        references.groupBy("table_name", "rule", "id")
        .agg(F.sum("facts").alias("facts"))
        .join(dimension_ids.distinct(), ["rule", "id"], "left")
        .groupBy("table_name", "rule")
        .agg(
            expr("sum(facts) AS rows_checked"),
            expr("sum(if(id IS NOT NULL AND known IS NULL, facts, 0)) AS violations"),
        )
    )

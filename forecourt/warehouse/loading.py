"""Load staged rows into the star schema.

Parquet has no multi-table transactions. Instead, every step inserts only missing rows, and
facts look up their foreign keys in dimensions that are already committed. An interrupted load
therefore leaves no orphaned facts, and can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from forecourt.operators.frames import skew_aware_join, union_all
from forecourt.operators.incremental import (
    find_new_rows,
    filter_to_batch_periods,
    generate_surrogate_key,
)
from forecourt.runtime import materialize, run_concurrently
from forecourt.sources.lake import Lake
from forecourt.warehouse.star import (
    DATES,
    DIMENSIONS,
    WAREHOUSE_COLUMN_MAPPING,
    Dimension,
    Fact,
)


def load_staged(lake: Lake, *facts: Fact) -> dict[Fact, DataFrame]:
    """Load the full staging tables of the given facts; return the inserted rows per fact table."""
    return load_star_schema(lake, {fact: lake.read(fact.staging) for fact in facts})


def load_pending(lake: Lake, *facts: Fact) -> dict[Fact, DataFrame]:
    """Load incrementally: like `load_staged`, but process only the rows staged since the last call.

    Once the facts are written, the last processed staging load number is recorded in `<staging>_merges`
    as a high-water mark. Without one, the full staging table is loaded. If there are no new
    staging loads, nothing is written.
    """
    inserted = {}
    pending = {}
    increments = []
    checkpoint_writes = []
    for fact in facts:
        staging = lake.table(fact.staging)
        merge_log = lake.table(f"{fact.staging}_merges")
        last_staged = staging.last_number()
        last_merged = merge_log.greatest("load_no")
        if last_merged and last_merged == last_staged:
            inserted[fact] = lake.table(fact.table).read_or_empty().limit(0)
            continue
        checkpoint_writes.append(
            partial(
                merge_log.append,
                lake.spark.sql(f"SELECT {last_staged} AS load_no, now() AS merged_at"),
            )
        )
        increments += [fact] if last_merged else []
        pending[fact] = (
            staging.read_after(last_merged) if last_merged else staging.read_or_empty()
        )
    inserted |= load_star_schema(lake, pending, increments)
    run_concurrently(lake.spark, checkpoint_writes)
    return inserted


def load_star_schema(
    lake: Lake, staged: Mapping[Fact, DataFrame], increments: Collection[Fact] = ()
) -> dict[Fact, DataFrame]:
    """Load dimensions and then facts; return the inserted rows per fact table.

    `increments` lists the facts whose staged rows are an incremental batch rather than the full history.
    """
    load_dimensions(lake, staged)
    tasks = [
        partial(load_facts, lake, fact, df, fact in increments)
        for fact, df in staged.items()
    ]
    return dict(zip(staged, run_concurrently(lake.spark, tasks)))


def load_dimensions(lake: Lake, staged: Mapping[Fact, DataFrame]) -> None:
    """Load each dimension once, from all the feeds that share it."""
    tasks = []
    for dimension in DIMENSIONS:
        if sources := [
            df for fact, df in staged.items() if dimension in fact.dimensions
        ]:
            tasks.append(partial(load_dimension, lake, dimension, *sources))
    run_concurrently(lake.spark, tasks)


def load_dimension(lake: Lake, dimension: Dimension, *staged: DataFrame) -> DataFrame:
    """Insert new dimension members and return them."""
    table = lake.table(dimension.table)
    existing = table.read_or_empty()
    natural_key = dimension.key
    members = union_all(
        df.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING).select(*natural_key)
        for df in staged
    )
    new_members = find_new_rows(
        members.distinct(), existing, natural_key, nullable=natural_key, unique=True
    )
    derived_columns = {
        dimension.id: generate_surrogate_key(
            natural_key, existing.select(dimension.id)
        ),
        **dimension.attributes(),
    }
    return table.append(new_members.withColumns(derived_columns))


def load_facts(
    lake: Lake, fact: Fact, staged: DataFrame, is_increment: bool = False
) -> DataFrame:
    """Insert one fact for each new staged key and return the inserted facts.

    Only new rows are deduplicated by key; the preceding joins can split a skewed key across tasks.
    An incremental batch is compared only with existing facts for its own dates, and reads the
    maximum id from the latest facts, since ids increase with every load.
    """
    table = lake.table(fact.table)
    staged = staged.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
    existing = table.read_or_empty()
    existing_ids = (table.read_newest() if is_increment else existing).select(fact.id)
    if is_increment and DATES in fact.dimensions and table.exists():
        batch_dates = lake.read(DATES.table).join(
            staged.select(*DATES.key).distinct(), list(DATES.key)
        )
        existing = filter_to_batch_periods(existing, batch_dates, DATES.id)
    # Put the date last: a sort-merge join sorts fastest with a high-cardinality leading key.
    join_keys = sorted(fact.key, key=lambda column: column == DATES.id)
    new_rows = find_new_rows(
        lookup_dimension_ids(lake, fact, staged),
        existing,
        join_keys,
        nullable=fact.own_key,
        unique=True,
    )
    deduplicated = new_rows.groupBy(*join_keys).agg(
        expr(fact.winner).alias(fact.measure)
    )
    return table.append(
        deduplicated.withColumn(fact.id, generate_surrogate_key(fact.key, existing_ids))
    )


def upsert_facts(lake: Lake, fact: Fact, source_df: DataFrame) -> DataFrame:
    """Upsert facts from staged rows that are unique by key; return the changes.

    The result has the fact's columns, `action` (INSERT or UPDATE) and `old_value`. Only changed
    rows are written, as a single atomic revision, so a failure leaves the table unchanged.
    """
    load_dimensions(lake, {fact: source_df})
    table = lake.table(fact.table)
    existing = table.read_or_empty()
    old_facts = existing.toDF(*(f"old_{column}" for column in existing.columns))
    old_id = col(f"old_{fact.id}")
    old_value = col(f"old_{fact.measure}")
    changed_rows = (
        lookup_dimension_ids(
            lake, fact, source_df.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
        )
        .join(
            old_facts,
            [col(key).eqNullSafe(col(f"old_{key}")) for key in fact.key],
            "left",
        )
        .filter(old_id.isNull() | ~old_value.eqNullSafe(col(fact.measure)))
        .select(
            coalesce(
                old_id, generate_surrogate_key(fact.key, existing.select(fact.id))
            ).alias(fact.id),
            *fact.key,
            fact.measure,
            when(old_id.isNull(), "INSERT").otherwise("UPDATE").alias("action"),
            old_value.alias("old_value"),
        )
    )
    changes = materialize(changed_rows, "fact-changes")
    if not changes.isEmpty():
        table.revise(changes)
    return changes


def lookup_dimension_ids(lake: Lake, fact: Fact, df: DataFrame) -> DataFrame:
    """Look up dimension ids by natural key. Rows with a null key column never match and are dropped."""
    for dimension in fact.dimensions:
        join_keys = dimension.key[::-1]  # Most granular column first.
        members = lake.read(dimension.table).groupBy(*join_keys)
        df = skew_aware_join(
            df, members.agg(F.min(dimension.id).alias(dimension.id)), join_keys
        )
    return df


def lookup_natural_keys(lake: Lake, fact: Fact, df: DataFrame) -> DataFrame:
    """Join facts to the stored dimensions, replacing dimension ids with natural keys."""
    non_key_columns = [
        column for column in df.columns if column not in (fact.id, *fact.key)
    ]
    for dimension in fact.dimensions:
        members = (
            lake.table(dimension.table)
            .read_or_empty()
            .select(dimension.id, *dimension.key)
        )
        df = df.join(members, dimension.id)
    return df.select(fact.id, *fact.named_key, *non_key_columns)

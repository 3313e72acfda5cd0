"""Merge duplicate dimension members that represent the same entity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.operators.incremental import deduplicate_by_key
from forecourt.runtime import materialize, run_concurrently
from forecourt.sources.folders import write_success_marker
from forecourt.sources.lake import Lake
from forecourt.warehouse.star import FACTS, Dimension, Fact


def get_referencing_facts(dimension: Dimension) -> list[Fact]:
    return [fact for fact in FACTS if dimension in fact.dimensions]


def conform_dimension(
    lake: Lake, target: Lake, dimension: Dimension, mapping: DataFrame
) -> None:
    """Write a dimension and its facts to the empty lake `target`, remapping members to their `standard_id`.

    Facts keep their ids and measures. A remapped fact is dropped if its key collides with an existing fact
    of the canonical member or a remapped fact with a lower id. The dimension is written first, so a failure
    leaves no orphaned facts, and the success marker for `target` is written last.
    """
    id_mapping = mapping.filter(col(dimension.id) != col("standard_id")).select(
        dimension.id, "standard_id"
    )
    id_mapping = materialize(id_mapping, "merged-members")
    target.table(dimension.table).append(
        lake.read(dimension.table).join(id_mapping, dimension.id, "left_anti")
    )

    def write_conformed_facts(fact: Fact) -> None:
        facts = lake.read(fact.table)
        remapped_facts = facts.join(id_mapping, dimension.id).withColumn(
            dimension.id, col("standard_id")
        )
        canonical_facts = facts.join(
            id_mapping.select(col("standard_id").alias(dimension.id)),
            dimension.id,
            "left_semi",
        )
        candidates = remapped_facts.unionByName(
            canonical_facts, allowMissingColumns=True
        )
        is_remapped = col("standard_id").isNotNull()
        deduplicated = (
            deduplicate_by_key(candidates, fact.key, [is_remapped, fact.id])
            .filter(is_remapped)
            .drop("standard_id")
        )
        target.table(fact.table).append(
            facts.join(id_mapping, dimension.id, "left_anti").unionByName(deduplicated)
        )

    run_concurrently(
        lake.spark,
        [
            partial(write_conformed_facts, fact)
            for fact in get_referencing_facts(dimension)
        ],
    )
    write_success_marker(lake.spark, target.root)

"""Find the connected components of a within-group relation without materializing all pairs.

Each member is first compared with its group's *hub*. This resolves a group of true duplicates of any size
with one comparison per member. If multiple components remain, members outside the largest are compared
with all other members. These comparisons are split into *tiles*: pairs of size-bounded blocks that can run
in any task. A tile skips pairs it has already connected, so every pair in a group is either compared or
known to be connected, and each tile emits at most one edge per member.

The tile count is quadratic in the group size. Oversized groups (`is_crowded`) are first split by a prefix
filter, which separates only pairs whose overlap is too small for them to be linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    least,
    struct,
)

from forecourt.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_slices,
)
from forecourt.llm.prefixes import OverlapConstraint, split_groups
from forecourt.operators.components import connected_components
from forecourt.runtime import materialize

# Tile entry roles: ROW is compared with all columns, BOTH with all later entries, and COLUMN is only a target.
ROW, BOTH, COLUMN = range(3)

# Tiling a group with at most this many blocks outside its largest component replicates each member only a few times.
MAX_OPEN_BLOCKS = 4

# Takes a batch of items and returns a function that maps two index arrays to a boolean mask of linked pairs.
Comparator = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def link_within_groups(
    members_df: DataFrame,
    items_df: DataFrame,
    comparator: Comparator,
    block_bytes: int,
    overlap: OverlapConstraint | None = None,
) -> DataFrame:
    """Return each linked `node` with its `component`, identified by the ID of one of its members.

    `members_df` has one row per (`group`, `id`), with the group's `size` and `hub` ID.
    `items_df` maps each `id` to the `item` passed to `comparator` and its size in `bytes`.
    If `overlap` is provided, oversized groups are split using that constraint on linked items.
    """
    components_df = connected_components(
        _find_hub_edges(members_df, items_df, comparator)
    )
    labelled_df, plans_df = _plan_groups(
        _label_members(members_df.where("size > 2"), items_df, components_df),
        block_bytes,
    )
    if plans_df.isEmpty():
        return components_df
    if overlap is None or plans_df.where("is_crowded").isEmpty():
        return _complete_components(
            components_df, labelled_df.join(plans_df, "group"), items_df, comparator
        )

    oversized_df = labelled_df.join(
        plans_df.where("is_crowded"), "group", "semi"
    ).select("group", "id")
    subgroups_df = materialize(
        split_groups(oversized_df.join(items_df, "id"), overlap), "parts"
    )
    components_df = connected_components(
        components_df.toDF("a", "b").union(
            _find_hub_edges(subgroups_df, items_df, comparator)
        )
    )
    subgroups_df = subgroups_df.selectExpr("struct(group AS whole, hub) AS group", "id")
    subgroups_df, subgroup_plans_df = _plan_groups(
        _label_members(subgroups_df, items_df, components_df), block_bytes
    )
    return _complete_components(
        components_df,
        _choose_cheaper_plans(labelled_df, plans_df, subgroups_df, subgroup_plans_df),
        items_df,
        comparator,
    )


def find_candidate_components(
    members_df: DataFrame, items_df: DataFrame, comparator: Comparator, block_bytes: int
) -> DataFrame:
    """Like `link_within_groups`, but may over-merge components (never split them), so the caller must verify links.

    Groups that share their largest component are merged, so a cluster that spans many groups is tiled once.
    An oversized merged group skips tiling and becomes a single component.
    """
    components_df = connected_components(
        _find_hub_edges(members_df, items_df, comparator)
    )
    labelled_df, plans_df = _plan_groups(
        _label_members(members_df.where("size > 2"), items_df, components_df),
        block_bytes,
    )
    if plans_df.isEmpty():
        return components_df

    merged_df = (
        labelled_df.join(plans_df, "group")
        .selectExpr("main AS group", "id", "bytes", "label")
        .distinct()
    )
    merged_df, plans_df = _plan_groups(merged_df, block_bytes)
    if not (oversized_df := plans_df.where("is_crowded")).isEmpty():
        components_df = components_df.union(
            merged_df.join(oversized_df, "group").select("id", "main")
        )
    return _complete_components(
        components_df,
        merged_df.join(plans_df.where("NOT is_crowded"), "group"),
        items_df,
        comparator,
    )


def _find_hub_edges(
    members_df: DataFrame, items_df: DataFrame, comparator: Comparator
) -> DataFrame:
    # Each ID belongs to few groups, so a single shuffle on `id` covers both deduplication and the item join.
    hub_pairs_df = (
        members_df.where("id != hub").select("hub", "id").repartition("id").distinct()
    )
    hubs_df = items_df.selectExpr("id AS hub", "bytes AS hub_bytes", "item AS hub_item")
    tiles_df = (
        hub_pairs_df.join(items_df, "id")
        .join(hubs_df, "hub")
        .selectExpr(
            f"array(struct({ROW} AS role, hub AS label, hub_bytes AS bytes, hub_item AS item),"
            f" struct({COLUMN} AS role, id AS label, bytes, item)) AS entries"
        )
    )
    return _find_tile_edges(tiles_df, comparator)


def _label_members(
    members_df: DataFrame, items_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    labelled_df = items_df.join(
        components_df.toDF("id", "label"), "id", "left"
    ).withColumn("label", coalesce("label", "id"))
    return members_df.select("group", "id").join(labelled_df.drop("item"), "id")


def _plan_groups(
    labelled_df: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the labelled members and their groups' tiling plans."""
    members_df = materialize(labelled_df, "members")
    return members_df, materialize(_build_plans(members_df, block_bytes), "tile-plans")


def _choose_cheaper_plans(
    members_df: DataFrame,
    plans_df: DataFrame,
    subgroups_df: DataFrame,
    subgroup_plans_df: DataFrame,
) -> DataFrame:
    """Join members to their plans, replacing an oversized group with its subgroups if their tiles total fewer bytes."""
    split_costs_df = subgroup_plans_df.groupBy(col("group.whole").alias("group")).agg(
        F.sum("tiled_bytes").alias("split_bytes")
    )
    unsplit_plans_df = plans_df.join(split_costs_df, "group", "left").where(
        "NOT is_crowded OR split_bytes >= tiled_bytes"
    )
    unsplit_plans_df = materialize(unsplit_plans_df.drop("split_bytes"), "tile-plans")
    split_plans_df = subgroup_plans_df.join(
        unsplit_plans_df.selectExpr("group AS unsplit"),
        expr("group.whole = unsplit"),
        "anti",
    )
    unsplit_df = members_df.join(unsplit_plans_df, "group").withColumn(
        "group", expr("struct(group AS whole, main AS hub)")
    )
    return subgroups_df.join(split_plans_df, "group").unionByName(unsplit_df)


def _complete_components(
    components_df: DataFrame,
    planned: DataFrame,
    items_df: DataFrame,
    comparator: Comparator,
) -> DataFrame:
    tiles_df = _tiles(planned.join(items_df.select("id", "item"), "id"))
    # A recomputed tile may emit different edges for the same components, so materialize them before any shuffle.
    edges_df = materialize(_find_tile_edges(tiles_df, comparator), "edges").distinct()
    return connected_components(components_df.toDF("a", "b").union(edges_df))


def _build_plans(members_df: DataFrame, block_bytes: int) -> DataFrame:
    """Plan tiling for each multi-component group: its largest component by bytes (`main`), block counts and cost."""
    return (
        members_df.groupBy("group", "label")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("group")
        .agg(
            F.max(struct("bytes", "label")).alias("heaviest"),
            F.sum("bytes").alias("total"),
        )
        .selectExpr(
            "group", "total", "heaviest.label AS main", "heaviest.bytes AS settled"
        )
        .where("total > settled")
        .selectExpr(
            "group",
            "main",
            f"ceil((total - settled) / {block_bytes}) AS open_blocks",
            # A group that fits in one block needs only one tile.
            f"if(total > {block_bytes}, ceil(settled / {block_bytes}), 0) AS main_blocks",
            "double(total) * open_blocks + double(total - settled) * main_blocks AS tiled_bytes",
            f"open_blocks > {MAX_OPEN_BLOCKS} AS is_crowded",
        )
    )


def _tiles(planned: DataFrame) -> DataFrame:
    """Build tiles covering all pairs except those within `main`, from members joined to their items and plans."""
    block_expr = """CASE WHEN label != main THEN pmod(xxhash64(id), open_blocks)
                    WHEN main_blocks > 0 THEN open_blocks + pmod(xxhash64(id), main_blocks) ELSE 0 END"""
    role_expr = f"CASE WHEN label = main OR block > other THEN {COLUMN} WHEN block = other THEN {BOTH} ELSE {ROW} END"
    return (
        planned.withColumn("block", expr(block_expr))
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, open_blocks + if(label = main, 0, main_blocks) - 1))"
            ),
        )
        .groupBy("group", least("block", "other"), greatest("block", "other"))
        .agg(
            collect_list(
                struct(expr(role_expr).alias("role"), "label", "bytes", "item")
            ).alias("entries")
        )
    )


def _find_tile_edges(tiles_df: DataFrame, comparator: Comparator) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["entries"]
            for tile_slice in iter_slices(
                lengths_to_offsets(entries.values.field("bytes").to_numpy())[
                    entries.offsets.to_numpy()
                ]
            ):
                yield _merge_labels(entries[tile_slice], comparator)

    return tiles_df.select("entries").mapInArrow(compare_tiles, "a long, b long")


def _merge_labels(tiles: pa.ListArray, comparator: Comparator) -> pa.RecordBatch:
    """Process tiles in lockstep, one row from each per iteration, and return edges between the merged labels."""
    offsets = lengths_to_offsets(tiles.value_lengths().to_numpy())
    tile_ids = offsets_to_parent_indices(offsets)
    entries = tiles.flatten()
    entries = entries.take(np.lexsort((entries.field("role").to_numpy(), tile_ids)))
    roles = entries.field("role").to_numpy()
    labels = entries.field("label").to_numpy()
    are_linked = comparator(entries.field("item"))

    # Each component is identified by the index of one of its entries.
    _, first_indices, inverse = np.unique(
        pd.factorize(labels)[0] * len(tiles) + tile_ids,
        return_index=True,
        return_inverse=True,
    )
    component_ids = first_indices[inverse]
    n_rows = np.bincount(tile_ids[roles != COLUMN], minlength=len(tiles))
    for step in range(n_rows.max()):
        active_tiles = np.flatnonzero(n_rows > step)
        row_indices = offsets[active_tiles] + step
        starts = np.where(
            roles[row_indices] == BOTH,
            row_indices + 1,
            offsets[active_tiles] + n_rows[active_tiles],
        )
        counts = offsets[active_tiles + 1] - starts
        left = np.repeat(row_indices, counts)
        right = np.arange(len(left)) + np.repeat(
            starts - lengths_to_offsets(counts)[:-1], counts
        )

        is_disconnected = component_ids[left] != component_ids[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        if (is_linked := are_linked(left, right)).any():
            component_map = np.arange(len(component_ids))
            component_map[component_ids[right[is_linked]]] = component_ids[
                left[is_linked]
            ]
            component_ids = component_map[component_ids]
    merged_indices = first_indices[component_ids[first_indices] != first_indices]
    return pa.record_batch(
        {"a": labels[merged_indices], "b": labels[component_ids[merged_indices]]}
    )

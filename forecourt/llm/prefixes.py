"""Split groups of token sets with exact prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

Tokens are ordered by ascending frequency within each group. Two members have no overlap before their first
shared token, so each must have enough tokens remaining from that position. Only a member's prefix is therefore
needed to generate candidates, and a member with too many unique tokens has no candidates.

Members that match on a token are assigned to a *hub*, the one among them whose tokens are most frequent. This
collapses the many tokens shared by a cluster of similar members into a single subgroup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, struct

from forecourt.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_slices,
)
from forecourt.operators.frames import skew_aware_join
from forecourt.runtime import materialize


@dataclass(frozen=True)
class OverlapConstraint:
    """Minimum overlap of any two linked items: `share` times the sum of their token counts.

    `tokens` returns the distinct 64-bit tokens of each item in a batch, along with the item offsets.
    """

    tokens: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    share: Fraction


def split_groups(members: DataFrame, overlap: OverlapConstraint) -> DataFrame:
    """Return (`group`, `hub`, `id`) rows such that any two group members with enough overlap share a hub.

    `members` has one row per (`group`, `id`), with the `item` and its size in `bytes`.
    """

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(lengths_to_offsets(batch["bytes"].to_numpy())):
                tokens, offsets = overlap.tokens(batch["item"][rows])
                parent_indices = offsets_to_parent_indices(offsets)
                columns = {
                    name: batch[name][rows].cast(pa.int64()).take(parent_indices)
                    for name in ("group", "id")
                }
                yield pa.record_batch(
                    columns
                    | {
                        "length": np.diff(offsets)[parent_indices],
                        "token": tokens.view(np.int64),
                    }
                )

    member_tokens = members.mapInArrow(
        explode_tokens, "group long, id long, length long, token long"
    )
    token_frequencies = member_tokens.groupBy("group", "token").agg(
        count("*").alias("holders")
    )
    shared_tokens = skew_aware_join(
        member_tokens, token_frequencies.filter("holders > 1"), ["group", "token"]
    )
    member_window = Window.partitionBy("group", "id")
    numerator, denominator = overlap.share.as_integer_ratio()
    prefixes = (
        shared_tokens.withColumn(
            "tokens_left",
            row_number().over(member_window.orderBy(desc("holders"), "token")),
        )
        .withColumn("popularity", F.sum("holders").over(member_window) / col("length"))
        # Maximum candidate length for which the remaining tokens could still satisfy the overlap constraint.
        .withColumn(
            "reach",
            expr(f"bigint(tokens_left) * {denominator} DIV {numerator} - length"),
        )
        .filter(f"reach * {denominator - numerator} >= length * {numerator}")
    )
    prefixes = materialize(prefixes.drop("holders", "tokens_left"), "prefixes")
    token_stats = prefixes.groupBy("group", "token").agg(
        F.min("length").alias("shortest"),
        F.max("reach").alias("furthest"),
        F.max(struct("popularity", "id"))["id"].alias("hub"),
    )
    candidates = skew_aware_join(prefixes, token_stats, ["group", "token"]).filter(
        "reach >= shortest AND length <= furthest"
    )
    return candidates.select("group", "hub", "id").distinct()

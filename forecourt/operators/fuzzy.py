"""Exact search for the closest name within edit distance two, without comparing all pairs.

When a name is split into segments, two edits change at most two of them. Each candidate is
therefore indexed under every way of masking two segments, and each query probes every mask
it could have been derived from. Only names that share a bucket are compared.

Names that differ only within the masked segments share one bucket. If a bucket is skewed on both
the candidate and query sides, the search is repeated on the masked text, which is a third as long.
First, the candidates' common prefix and suffix are stripped, and any edits a query needs there count
against its budget of two. Buckets that then hold identical candidates are merged.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, levenshtein, struct

from forecourt.operators.frames import union_all
from forecourt.runtime import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 6
HOT_BUCKET_THRESHOLD = 300

# Two segment indices, the change in each segment's length in the query, and the minimum
# remaining edit budget at which a query needs this mask.
Mask = tuple[int, int, int, int, int]


def fuzzy_match_names(
    queries: DataFrame,
    candidates: DataFrame,
    crowded_bucket: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Match queries to candidates in the same scope. Both inputs have columns `(id, scope, name)`.

    Returns `id`, `matched_id` and the Levenshtein `distance` for every query that has a candidate
    within two edits. The closest candidate is selected, with ties broken by the smallest id.
    """
    initial_columns = (
        "xxhash64(scope) AS bucket",
        "name AS rest",
        f"{MAX_EDITS} AS edits_left",
    )
    distinct_names = candidates.groupBy("scope", "name").agg(
        F.min("id").alias("matched_id")
    )
    index = distinct_names.selectExpr(
        "matched_id", "scope", "name AS matched_name", *initial_columns
    )
    probes = queries.selectExpr("id", "scope", "name", *initial_columns)

    candidate_pairs = []
    while True:
        index = _apply_masks(index, _build_masks([0]))
        probes = _apply_masks(probes, _build_masks([-1, 0, 1]))
        skewed = _find_skewed_buckets(index, probes, crowded_bucket)
        # Force a sort-merge join: Spark estimates an explode's size from its input and would broadcast it.
        unskewed = (
            index.join(skewed, "bucket", "left_anti")
            .drop("rest", "edits_left")
            .hint("merge")
        )
        candidate_pairs.append(probes.drop("rest").join(unskewed, ["bucket", "scope"]))
        if skewed.isEmpty():
            break
        index, probes = _strip_common_affixes(
            index.join(skewed, "bucket", "left_semi"),
            probes.join(skewed, "bucket", "left_semi"),
        )

    return (
        union_all(candidate_pairs)
        .withColumn("distance", levenshtein("name", "matched_name", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("id")
        .agg(F.min(struct("distance", "matched_id")).alias("best"))
        .select("id", "best.matched_id", "best.distance")
    )


def _find_skewed_buckets(
    index: DataFrame, probes: DataFrame, threshold: int
) -> DataFrame:
    """Return the buckets that would need more than `threshold` comparisons per name they contain."""
    sizes = (
        index.filter(f"length(rest) > {MAX_EDITS}")
        .groupBy("bucket")
        .agg(count("*").alias("filed"))
    )
    large_buckets = materialize(sizes.filter(f"filed > {threshold}"), "large-buckets")
    if large_buckets.isEmpty():
        return large_buckets
    probe_counts = (
        probes.groupBy("bucket").agg(count("*").alias("sought")).hint("merge")
    )
    skewed = large_buckets.join(probe_counts, "bucket").filter(
        f"filed * sought > {threshold} * (filed + sought)"
    )
    return materialize(skewed, "crowded-buckets")


def _strip_common_affixes(
    index: DataFrame, probes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Strip each bucket's common candidate prefix and suffix from both sides, then rekey buckets by content hash."""
    index = materialize(index, "crowded-candidates")
    probes = materialize(probes, "crowded-queries")
    affixes = (
        index.groupBy("bucket")
        .agg(
            expr("min(rest) AS sample"),
            expr(f"{_common_prefix_length_sql('min(rest)', 'max(rest)')} AS front"),
            expr(
                f"{_common_prefix_length_sql('min(reverse(rest))', 'max(reverse(rest))')} AS back"
            ),
        )
        .selectExpr(
            "bucket",
            "left(sample, front) AS front",
            "right(substring(sample, front + 1), back) AS back",
        )
    )
    affixes = materialize(affixes, "shared-ends")

    def strip(prefix_len: str, suffix_len: str) -> Column:
        return expr(
            f"substring(rest, {prefix_len} + 1, length(rest) - {prefix_len} - {suffix_len})"
        )

    index = (
        index.join(affixes, "bucket")
        .withColumn("rest", strip("length(front)", "length(back)"))
        .select(*index.columns)
    )
    hashes = materialize(
        index.groupBy("bucket").agg(
            expr("bit_xor(xxhash64(matched_id, rest)) AS content")
        ),
        "cores",
    )

    # An affix that the query matches exactly can be stripped without changing any distance.
    splits = probes.join(affixes, "bucket")
    for affix, substring_fn, exact_match in (
        ("front", "left", "startswith(rest, front)"),
        ("back", "right", "endswith(substring(rest, front_cut + 1), back)"),
    ):
        max_delta = f"if({exact_match}, 0, edits_left)"
        lengths = f"sequence(greatest(length({affix}) - {max_delta}, 0), length({affix}) + {max_delta})"
        splits = (
            splits.withColumn(f"{affix}_cut", explode(expr(lengths)))
            .withColumn(
                "edits_left",
                expr(
                    f"edits_left - levenshtein({substring_fn}(rest, {affix}_cut), {affix})"
                ),
            )
            .filter("edits_left >= 0")
        )
    probes = (
        splits.filter("front_cut + back_cut <= length(rest)")
        .join(hashes.hint("merge"), "bucket")
        .groupBy(
            "id",
            "scope",
            "name",
            col("content").alias("bucket"),
            strip("front_cut", "back_cut").alias("rest"),
        )
        .agg(F.max("edits_left").alias("edits_left"))
    )
    index = (
        index.join(hashes, "bucket")
        .withColumn("bucket", col("content"))
        .drop("content")
        .distinct()
    )
    return materialize(index, "crowded-candidates"), materialize(
        probes, "crowded-queries"
    )


def _common_prefix_length_sql(left: str, right: str) -> str:
    """Build SQL for the common prefix length of two equal-length strings."""
    char_matches = f"zip_with(split({left}, ''), split({right}, ''), (one, other) -> one <=> other)"
    return f"int(array_position(array_append({char_matches}, false), false)) - 1"


def _build_masks(length_deltas: list[int]) -> list[Mask]:
    """Build the masks for all pairs of segments and length deltas.

    For adjacent segments only the total delta matters, so one mask is kept per sum. A single edit is
    always covered by a mask that includes the first segment, and an exact match needs just one mask.
    """
    masks = {}
    for (first, second), deltas in product(
        combinations(range(NUM_SEGMENTS), 2), product(length_deltas, repeat=2)
    ):
        net_deltas = (sum(deltas),) if second == first + 1 else deltas
        min_edits = max(sum(map(abs, net_deltas)), (first > 0) + (second > 1))
        masks[first, second, net_deltas] = (first, second, *deltas, min_edits)
    return list(masks.values())


def _apply_masks(names: DataFrame, masks: list[Mask]) -> DataFrame:
    """Emit one row per mask, hashing the unmasked text into `bucket` and keeping the masked text as `rest`."""
    masks_sql = ", ".join(f"struct{mask}" for mask in masks)
    passthrough_columns = [
        column for column in names.columns if column not in ("bucket", "rest")
    ]

    def slice_sql(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    unmasked = [
        slice_sql("0", "from_1"),
        slice_sql("to_1", "from_2"),
        slice_sql("to_2", "length(rest)"),
    ]
    return (
        names.selectExpr(
            "*",
            f"inline(array({masks_sql})) AS (piece_1, piece_2, grown_1, grown_2, needed)",
        )
        .filter("needed <= edits_left")
        .selectExpr("*", "length(rest) - grown_1 - grown_2 AS size")
        .selectExpr(
            "*",
            f"int(size * piece_1 DIV {NUM_SEGMENTS}) AS from_1",
            f"int(size * (piece_2 + 1) DIV {NUM_SEGMENTS}) + grown_1 + grown_2 AS to_2",
        )
        .selectExpr(
            "*",
            f"if(piece_2 = piece_1 + 1, to_2, int(size * (piece_1 + 1) DIV {NUM_SEGMENTS}) + grown_1) AS to_1",
            f"if(piece_2 = piece_1 + 1, to_2, int(size * piece_2 DIV {NUM_SEGMENTS}) + grown_1) AS from_2",
        )
        .filter("size >= 0 AND from_1 <= to_1 AND from_2 <= to_2")
        .selectExpr(
            *passthrough_columns,
            f"xxhash64(bucket, size, piece_1, piece_2, {', '.join(unmasked)}) AS bucket",
            f"concat({slice_sql('from_1', 'to_1')}, {slice_sql('from_2', 'to_2')}) AS rest",
        )
    )

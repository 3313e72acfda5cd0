"""Compute Merkle tree document fingerprints using only built-in Spark functions.

Leaves are the SHA-256 hashes of newline-delimited paragraphs. Each section hashes its paragraph
hashes, and the root hashes the section hashes. Sections use content-defined chunking: a section ends at
an empty paragraph or at one whose hash ends in a boundary digit (about one in eight). Inserting a
paragraph therefore changes one branch rather than all subsequent ones.

Equal roots imply equal texts. When roots differ, only the changed sections need to be compared.
Each leaf also stores a compact signature per sentence, used to measure how much of an edited paragraph is unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

# A paragraph ends a section if its hash ends in one of these hex digits.
SECTION_BOUNDARY_DIGITS = ("0", "8")

# A sentence ends at Latin or CJK terminators, or after 1,000 characters. Its length with terminators is at most 1,023.
SENTENCE = r"(?s).[^.!?。！？]{0,999}+[.!?。！？\n]{0,23}+"
# The low bits of a sentence signature store its length. The remaining bits come from its hash.
LENGTH_MASK = 1023


def build_merkle_tree(text_col: Column | str) -> Column:
    """Build a struct of `root`, `sections` (hash, first, size) and `paragraphs` (hash, n_chars, sentences).

    `first` is the 1-based index of a section's first paragraph. Null text is treated as an empty string,
    which has one empty paragraph. Runs in time linear in the text length.
    """

    def build_signature(sentence: Column) -> Column:
        return xxhash64(sentence).bitwiseAND(~LENGTH_MASK).bitwiseOR(length(sentence))

    def build_leaf(paragraph: Column) -> Column:
        sentences = regexp_extract_all(concat(paragraph, lit("\n")), lit(SENTENCE), 0)
        return struct(
            _hash("paragraph", paragraph).alias("hash"),
            length(paragraph).alias("n_chars"),
            transform(sentences, build_signature).alias("sentences"),
        )

    def build_tree(paragraphs: Column, sections: Column) -> Column:
        root = _hash("root", array_join(sections["hash"], ""))
        return struct(
            root.alias("root"),
            sections.alias("sections"),
            paragraphs.alias("paragraphs"),
        )

    leaves = transform(split(coalesce(text_col, lit("")), "\n"), build_leaf)
    return _let(
        leaves,
        lambda paragraphs: _let(
            _build_sections(paragraphs),
            lambda sections: build_tree(paragraphs, sections),
        ),
    )


def fingerprint(docs_df: DataFrame) -> DataFrame:
    """Add each text's Merkle tree as `tree` and its root hash as `fingerprint`.

    Null text is treated as an empty string, and long texts are never truncated. All rows are preserved,
    including duplicates and rows without an ID. Existing columns with these names are overwritten.
    No shuffle is required.
    """
    return docs_df.withColumn("tree", build_merkle_tree("text")).withColumn(
        "fingerprint", col("tree.root")
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two trees, from 0 to 1, as the fraction of text their leaves have in common.

    A shared paragraph counts in full, including its newline, while an edited paragraph contributes only its
    shared sentences. Each distinct sentence is weighted by its length, regardless of frequency or position.
    """

    def get_signatures(tree: Column) -> Column:
        return array_distinct(flatten(tree["paragraphs"]["sentences"]))

    def sum_lengths(signatures: Column) -> Column:
        return aggregate(
            signatures,
            lit(0.0),
            lambda acc, signature: acc + signature.bitwiseAND(LENGTH_MASK),
        )

    def dice_coefficient(a: Column, b: Column) -> Column:
        return (
            2 * sum_lengths(array_intersect(a, b)) / (sum_lengths(a) + sum_lengths(b))
        )

    similarity = _let(
        get_signatures(left),
        lambda a: _let(get_signatures(right), lambda b: dice_coefficient(a, b)),
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def locate_edits(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compute a paragraph-level diff of two fingerprinted corpus versions without reading their text.

    Returns `doc_id`, `change` (removed, added or moved), `old_paragraph`, `new_paragraph` and `n_chars`.
    An edited paragraph is reported as removed and added. A paragraph is moved if its rank among the
    paragraphs common to both versions changes. A document present on only one side is removed or added in
    full. Rows with the same `doc_id` are deduplicated by keeping the smallest fingerprint.
    """
    pruned_leaves = transform(
        "tree.paragraphs", lambda leaf: leaf.dropFields("sentences")
    )
    pruned_tree = col("tree").withField("paragraphs", pruned_leaves)
    old_df, new_df = (
        df.groupBy("doc_id")
        .agg(min_by(pruned_tree, "tree.root").alias("tree"))
        .alias(side)
        for side, df in (("old", before_df), ("new", after_df))
    )
    changed_df = old_df.join(new_df, expr("old.doc_id <=> new.doc_id"), "full").filter(
        "NOT old.tree.root <=> new.tree.root"
    )
    trees_df = changed_df.selectExpr(
        "coalesce(old.doc_id, new.doc_id) AS doc_id",
        "stack(2, 'old', old.tree, 'new', new.tree) AS (side, tree)",
    )
    sections_with_leaves = transform(
        "tree.sections",
        lambda s: s.withField(
            "leaves", F.slice("tree.paragraphs", s["first"], s["size"])
        ),
    )
    sections_df = trees_df.select(
        "doc_id", "side", inline(sections_with_leaves)
    ).withColumnRenamed("first", "place")
    paragraphs_df = (
        _diff_nodes(sections_df)
        .select("doc_id", "side", "place", posexplode("leaves").alias("offset", "leaf"))
        .selectExpr("doc_id", "side", "place + offset AS place", "leaf.*")
    )
    return (
        _diff_nodes(paragraphs_df)
        .filter("side = 'old' OR old_place IS NULL")
        .selectExpr(
            "doc_id",
            "CASE WHEN new_place IS NULL THEN 'removed' WHEN old_place IS NULL THEN 'added' ELSE 'moved' END AS change",
            "old_place AS old_paragraph",
            "new_place AS new_paragraph",
            "n_chars",
        )
    )


def _diff_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes of one tree level that exist on only one side or whose rank among shared nodes changed."""
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "side", "hash").orderBy("place")
    )
    match_window = Window.partitionBy("doc_id", "hash", "occurrence")
    position_cols = {
        f"{side}_place": F.max(when(col("side") == side, col("place"))).over(
            match_window
        )
        for side in ("old", "new")
    }
    is_shared = expr("old_place IS NOT NULL AND new_place IS NOT NULL")
    rank = count_if(is_shared).over(
        Window.partitionBy("doc_id", "side").orderBy("place")
    )
    return (
        nodes_df.repartition("doc_id")
        .withColumn("occurrence", occurrence)
        .withColumns(position_cols)
        .withColumn("rank", rank)
        .withColumn(
            "has_moved",
            F.min("rank").over(match_window) != F.max("rank").over(match_window),
        )
        .filter(~is_shared | col("has_moved"))
    )


def _build_sections(paragraphs: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        is_boundary = (leaf["n_chars"] == 0) | substring(leaf["hash"], -1, 1).isin(
            *SECTION_BOUNDARY_DIGITS
        )
        return when(is_boundary | (index + 1 == size(paragraphs)), index + 1)

    def build_section(end: Column, prev_end: Column) -> Column:
        content = array_join(
            F.slice(paragraphs, prev_end + 1, end - prev_end)["hash"], ""
        )
        return struct(
            _hash("section", content).alias("hash"),
            (prev_end + 1).alias("first"),
            (end - prev_end).alias("size"),
        )

    def split_sections(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, index: build_section(
                end, coalesce(get(ends, index - 1), lit(0))
            ),
        )

    return _let(
        F.filter(transform(paragraphs, get_section_end), lambda end: end.isNotNull()),
        split_sections,
    )


def _hash(level: str, content: Column) -> Column:
    """Hash `content` with a `level` prefix for domain separation, so text cannot collide with a list of hashes."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlining it in a lambda would re-evaluate it per element."""
    return transform(array(value), body)[0]

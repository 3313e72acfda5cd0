"""Tests that the compiled transducer's token counts exactly match the tokenizers library."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.token_counts import TokenCounter, count_tokens, prefix_scan
from forecourt.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    compile_added_token_pattern,
    parse_byte_merges,
    read_vocabulary,
)
from tests.llm.brute_force import byte_level_ids
from tests.llm.corpus import to_arrow_array, make_docs_df, read_sample_rows
from tests.support import collect_sorted

FRAGMENTS = [*"'stremvld a0!\n\t é漢", "  ", "the", "<|endoftext|>", "<|", "=" * 9]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.characters(codec="utf-8")), max_size=60
).map("".join)


def make_token_counter(**options):
    definition = json.loads(read_vocabulary(BYTE_LEVEL_FILE))
    return TokenCounter(
        parse_byte_merges(definition),
        compile_added_token_pattern(definition),
        **options,
    )


def test_counts_match_reference_tokenizer(spark, any_corpus):
    expected = [
        (doc_id, len((text or "").encode()), count, count > 512)
        for doc_id, text in read_sample_rows(any_corpus, "documents", "doc_id", "text")
        for count in [len(byte_level_ids(text))]
    ]
    assert collect_sorted(queries.token_counts(spark, any_corpus)) == expected


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 3, "max_transitions": 500}])
def test_counts_are_correct_regardless_of_chunk_boundaries(options):
    count = make_token_counter(**options).count

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=8))
    def check(texts):
        assert count(to_arrow_array(texts)).to_pylist() == [
            len(byte_level_ids(text)) for text in texts
        ]

    check()


def test_counts_long_runs_across_scans_when_lookback_cannot_resolve_state():
    texts = [
        "x" + "-" * 700_003,
        "ba" + "a" * 100_001,
        "1" + "0" * 50_000,
        "\n" * 9_999 + "x",
    ]
    assert make_token_counter(max_transitions=0).count(
        to_arrow_array(texts)
    ).to_pylist() == [len(byte_level_ids(t)) for t in texts]


def test_prefix_scan_matches_sequential_traversal():
    rng = np.random.default_rng(0)
    successors = rng.integers(0, 50, 50)
    emitted = rng.integers(0, 9, 50)
    path, running_totals = prefix_scan(successors, emitted, 37)
    assert (path[1:] == successors[path[:-1]]).all() and (
        np.diff(running_totals) == emitted[path[:-1]]
    ).all()
    assert (len(path), path[0], running_totals[0]) == (38, 0, 0)


def test_preserves_rows_and_overwrites_colliding_columns(spark):
    docs = make_docs_df(
        spark,
        [(None, "a b c"), (1, "a b"), (1, "a b")],
        "n_tokens",
        "over_limit",
        "other",
    )
    actual = count_tokens(docs, BYTE_LEVEL_FILE, limit=2).select(
        "doc_id", "n_tokens", "over_limit", "other"
    )
    assert collect_sorted(actual) == [
        (None, 3, True, "given"),
        (1, 2, False, "given"),
        (1, 2, False, "given"),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        count_tokens(make_docs_df(spark, []), "word_bpe_49k.json", limit=1)

"""Tests for token ID round trips through the token store and for its configurable file layout."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.batches import get_byte_buffers
from forecourt.llm.segments import SegmentCache
from forecourt.llm.token_ids import TokenEncoder
from forecourt.llm.token_store import StorageLayout, TokenStore
from forecourt.llm.vocabularies import BYTE_LEVEL_FILE, read_vocabulary
from tests.llm.brute_force import byte_level_ids, crc32
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    make_docs_df,
    read_sample_rows,
)
from tests.llm.test_token_counts import TEXTS
from tests.support import collect_sorted, count_scanned_rows


def test_stored_ids_match_reference_tokenizer_in_order(spark, any_corpus):
    docs = read_sample_rows(any_corpus, "documents", "doc_id", "text")
    ids_per_doc = [[*byte_level_ids(text), 2] for _, text in docs]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, _), ids, start in zip(docs, ids_per_doc, starts)
    ]
    assert collect_sorted(queries.stored_token_ids(spark, any_corpus)) == expected


def test_per_word_encoding_matches_reference_tokenizer():
    encode = TokenEncoder(read_vocabulary(BYTE_LEVEL_FILE)).encode

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=8))
    def check(texts):
        assert encode(to_arrow_array(texts)).to_pylist() == list(
            map(byte_level_ids, texts)
        )

    check()


def test_non_byte_level_tokenizer_encodes_whole_texts():
    definition = read_vocabulary("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_buffer(definition).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        TokenEncoder(definition).encode(to_arrow_array(texts)).to_pylist() == expected
    )


@pytest.mark.parametrize(("capacity", "encoded"), [(1 << 20, "abc"), (0, "abbc")])
def test_segment_is_encoded_once_until_cache_is_full(capacity, encoded):
    cache_misses = []

    def encode_code_points(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [[ord(letter)] for letter in segments.to_pylist()], pa.list_(pa.int32())
        )

    cache = SegmentCache(encode_code_points, capacity)
    for text in ("abab", "bcb"):
        ids = cache.encode(
            *get_byte_buffers(to_arrow_array([text])), np.ones(len(text) + 1, bool)
        )
        assert ids.to_pylist() == [list(text.encode())]
    assert "".join(cache_misses) == encoded


@pytest.mark.parametrize(
    ("dictionary", "encoding"),
    [(True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")],
)
def test_parquet_encodings_row_groups_and_page_indexes_support_selective_reads(
    spark, tmp_path, dictionary, encoding
):
    store = TokenStore(spark.newSession(), str(tmp_path / "store"))
    text_expr = "array_join(transform(sequence(1, 60), n -> string(pmod(hash(id, n), 300))), ' ') AS text"
    layout = StorageLayout(
        row_group_bytes=24_000,
        documents_per_page=20,
        dictionary=dictionary,
        compression="none",
    )
    num_docs = 1_000 * spark.sparkContext.defaultParallelism
    store.write(
        store.spark.range(num_docs).selectExpr("id AS doc_id", text_expr),
        BYTE_LEVEL_FILE,
        2,
        layout,
    )

    for path in Path(store.folder, "shards").glob("*.parquet"):
        metadata = pq.read_metadata(path)
        doc_ids = metadata.row_group(0).column(0)
        ids = metadata.row_group(0).column(3)
        assert (
            metadata.num_row_groups > 1
            and encoding in ids.encodings
            and "DELTA_BINARY_PACKED" in doc_ids.encodings
        )
        assert doc_ids.has_column_index and ids.has_offset_index
    assert (
        count_scanned_rows(store.tokens(500, 502), "shards")
        <= 2 * layout.documents_per_page
    )
    assert [row.doc_id for row in store.tokens(500, 502).collect()] == [500, 501, 502]
    assert (
        "ids" not in store.positions()._jdf.queryExecution().executedPlan().toString()
    )


def test_stores_null_and_duplicate_doc_ids_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    docs = make_docs_df(
        spark,
        [(1, "b c"), (1, "a"), (None, "a"), (1, "a")],
        "ids",
        "shard",
        "n_tokens",
        "source",
    )
    store.write(docs, BYTE_LEVEL_FILE, None, metadata=["source"])
    positions = store.positions().select("doc_id", "start", "n_tokens")

    assert collect_sorted(positions) == [(None, 0, 1), (1, 1, 1), (1, 2, 1), (1, 3, 2)]
    assert collect_sorted(store.tokens().groupBy("source").sum("n_tokens")) == [
        ("given", 5)
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.write(docs, BYTE_LEVEL_FILE, None)


@pytest.mark.parametrize("hot_id", [None, 150])
def test_skewed_doc_id_is_split_across_shards_preserving_order(spark, tmp_path, hot_id):
    rows = [(doc_id, "a b") for doc_id in range(300)] + [
        (hot_id, text) for text in ["a", "a", "b", "a b c"] * 150
    ]
    default_store, split_store = (
        TokenStore(spark, str(tmp_path / name)) for name in ("whole", "split")
    )
    default_store.write(
        make_docs_df(spark, rows, "serial"), BYTE_LEVEL_FILE, 2, metadata=["serial"]
    )
    split_store.write(
        make_docs_df(spark, rows, "serial"),
        BYTE_LEVEL_FILE,
        2,
        StorageLayout(documents_per_shard=100),
        ["serial"],
    )

    def read_contents(store):
        joined = (
            store.positions()
            .select("shard", "row", "start")
            .join(store.tokens(), ["shard", "row"])
        )
        return collect_sorted(
            joined.selectExpr("start", "doc_id", "string(ids)", "serial")
        )

    assert max(shard.n_documents for shard in split_store.manifest().collect()) <= 150
    assert read_contents(split_store) == read_contents(
        default_store
    ) and split_store.tokens().count() == len(rows)

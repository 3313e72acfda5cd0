"""Encoding and decoding for SentencePiece BPE models with byte fallback.

Token ids are computed by `BpeMerger` in `agenda.py`. The `sentencepiece` library loads the model, normalizes
the text and, unless `verify` is disabled, reprocesses every Arrow batch as a check. Any mismatch fails the job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, size
from sentencepiece import SentencePieceProcessor

from forecourt.llm.agenda import BpeMerger
from forecourt.llm.batches import (
    SLICE_BYTES,
    TextFunction,
    flatten_lists,
    build_list_array,
    map_texts,
    lengths_to_offsets,
    iter_slices,
    ids_to_bytes,
    get_byte_buffers,
)
from forecourt.llm.segments import SegmentCache
from forecourt.llm.vocabularies import read_vocabulary

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
ESCAPED_BYTE = "[\udc80-\udcff]"


def encode_pieces(docs: DataFrame, model: str, verify: bool = True) -> DataFrame:
    """Tokenize each text without truncation or BOS/EOS tokens, adding the `ids` and `n_tokens` columns.

    Null or empty text yields no ids. Out-of-vocabulary characters fall back to byte tokens. Merges with equal
    scores are applied leftmost first. Returns one row per input row, including duplicates and rows without
    an id, and overwrites existing columns with these names. No shuffle is required.
    """
    codec = PieceCodec(read_vocabulary(model), verify)
    encoded = docs.withColumn("ids", map_texts("text", codec.encoder, "array<int>"))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def decode_pieces(df: DataFrame, model: str, verify: bool = True) -> DataFrame:
    """Decode each row's token `ids` into a `decoded` text column.

    Null ids are skipped, and a null or empty list decodes to an empty string. Each invalid UTF-8 byte
    becomes U+FFFD. An out-of-vocabulary id fails the job. Returns one row per input row and overwrites
    any existing `decoded` column.
    """
    codec = PieceCodec(read_vocabulary(model), verify)

    def decode_batch(ids: pa.Array) -> pa.Array:
        slices = iter_slices(flatten_lists(ids)[1], SLICE_BYTES // 4)
        return pa.concat_arrays([codec.decode(ids[row_slice]) for row_slice in slices])

    ids_col = coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
    return df.withColumn(
        "decoded",
        arrow_udf(lambda ids: decode_batch(_drop_null_ids(ids)), "string")(ids_col),
    )


class PieceCodec:
    """Encoder and decoder for one SentencePiece model. Its lookup tables store `SPACE_MARK` as a plain space."""

    def __init__(self, model: bytes, verify: bool = True) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._verify = verify
        self._size = processor.get_piece_size()
        all_ids = list(range(self._size))
        raw_pieces = processor.id_to_piece(all_ids)
        self._is_control = np.array(processor.is_control(all_ids))
        self._opens_word = np.array(
            [piece.startswith(SPACE_MARK) for piece in raw_pieces]
        )
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)

        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if processor.unk_id() in self._byte_ids:
            raise ValueError("only vocabularies with byte fallback are supported")
        special_tokens = {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self._byte_ids.tolist())
        }
        special_tokens |= dict.fromkeys(np.flatnonzero(self._is_control).tolist(), b"")
        special_tokens[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()

        texts = [piece.replace(SPACE_MARK, " ") for piece in raw_pieces]
        self._spellings = pa.array(
            [
                special_tokens.get(token_id, text.encode())
                for token_id, text in enumerate(texts)
            ]
        )
        piece_to_id = {
            text: token_id
            for token_id, text in enumerate(texts)
            if token_id not in special_tokens
        }
        self._char_ids = {
            ord(piece): token_id
            for piece, token_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._agenda = BpeMerger(piece_to_id, np.array(processor.get_score(all_ids)))

        # It is safe to split between two characters if no piece contains their adjoining bytes: no merge spans them.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in piece_to_id for pair in pairwise(piece.encode())
        }:
            self._may_cut[pair] = False

    def encoder(self) -> TextFunction:
        """Return a function that encodes texts to token ids, with its own segment cache."""
        return partial(self._encode, SegmentCache(self._encode_segments))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        id_lists = _split_id_lists(ids)
        byte_strings = ids_to_bytes(ids, self._spellings).to_pylist()
        texts = [
            self._text_of(row_ids, data)
            for row_ids, data in zip(id_lists, byte_strings)
        ]
        if self._verify:
            for row_ids, text in zip(id_lists, texts):
                if len(row_ids) and text != self._library.decode(row_ids):
                    raise ValueError(
                        f"sentencepiece decodes the ids of {text[:80]!r} differently"
                    )
        return pa.array(texts, pa.string())

    def _encode(self, cache: SegmentCache, texts: pa.StringArray) -> pa.ListArray:
        raw_texts = texts.to_pylist()
        normalized = [
            self._library.normalize(text).replace(SPACE_MARK, " ") for text in raw_texts
        ]
        data, offsets = get_byte_buffers(pa.array(normalized, pa.string()))
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = self._may_cut[data[:-1], data[1:]]
        ids = cache.encode(data, offsets, split_mask)
        if self._verify:
            expected = self._library.encode(
                raw_texts, num_threads=1, return_type="numpy"
            )
            for text, actual_ids, expected_ids in zip(
                raw_texts, _split_id_lists(ids), expected
            ):
                if not np.array_equal(actual_ids, expected_ids):
                    raise ValueError(
                        f"sentencepiece encodes {text[:80]!r} differently; is the model a BPE?"
                    )
        return ids

    def _encode_segments(self, segments: pa.StringArray) -> pa.ListArray:
        chars = np.frombuffer(
            get_byte_buffers(segments)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        alphabet = np.unique(chars)
        symbols = np.array(
            [self._char_ids.get(char, self._size + char) for char in alphabet.tolist()],
            int,
        )
        offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        merged, offsets = self._agenda.merge(
            symbols[np.searchsorted(alphabet, chars)], offsets
        )

        is_unknown = merged >= self._size
        fallbacks = [
            chr(char).encode() for char in (merged[is_unknown] - self._size).tolist()
        ]
        token_counts = np.ones(len(merged), int)
        token_counts[is_unknown] = [len(fallback) for fallback in fallbacks]
        ids = np.repeat(merged, token_counts)
        ids[ids >= self._size] = self._byte_ids[
            np.frombuffer(b"".join(fallbacks), np.uint8)
        ]
        return build_list_array(
            ids.astype(np.int32), lengths_to_offsets(token_counts)[offsets]
        )

    def _text_of(self, ids: np.ndarray, token_bytes: bytes) -> str:
        is_control = self._is_control[ids]
        parts = [token_bytes]
        if is_control.any():
            # Control tokens decode to nothing, but a multi-byte character cannot span one.
            bounds = np.r_[0, np.flatnonzero(is_control), len(ids)]
            parts = ids_to_bytes(
                build_list_array(ids, bounds), self._spellings
            ).to_pylist()
        text = "".join(map(_decode_utf8, parts))
        has_dummy_prefix = (
            text and self._adds_space and self._opens_word[ids[is_control.argmin()]]
        )
        return text[1:] if has_dummy_prefix else text


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            ESCAPED_BYTE,
            "\N{REPLACEMENT CHARACTER}",
            data.decode(errors="surrogateescape"),
        )


def _split_id_lists(ids: pa.ListArray) -> Sequence[np.ndarray]:
    values, offsets = flatten_lists(ids)
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _drop_null_ids(ids: pa.ListArray) -> pa.ListArray:
    if not ids.values.null_count:
        return ids
    is_valid = ids.values.is_valid().to_numpy(zero_copy_only=False)
    return build_list_array(
        ids.values.drop_null(), lengths_to_offsets(is_valid)[ids.offsets.to_numpy()]
    )

"""Encode texts to token ids with the `tokenizers` library."""

from __future__ import annotations

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from forecourt.llm.batches import (
    flatten_lists,
    build_list_array,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    iter_slices,
    get_byte_buffers,
)
from forecourt.llm.segments import SegmentCache
from forecourt.llm.vocabularies import (
    compile_added_token_pattern,
    is_plain_byte_level,
    read_vocabulary,
)

# The library uses on the order of 100 bytes per input byte, and is fastest when that fits in the CPU cache.
CALL_BYTES = 2048

LETTER, STOP, SPACE, VISIBLE = 1, 2, 4, 8
# UTF-8 lead bytes of non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def token_ids(
    text: Column | str, tokenizer_file: str, end_id: int | None = None
) -> Column:
    """Encode the full text without inserting special tokens, and append `end_id` if given."""
    definition = read_vocabulary(tokenizer_file)
    encoder_factory = cache_per_worker(lambda: TokenEncoder(definition, end_id).encode)
    return map_texts(text, encoder_factory, "array<int>")


class TokenEncoder:
    """Encoder for any tokenizer. With a plain byte-level tokenizer, results are cached per distinct word."""

    def __init__(self, definition: bytes, end_id: int | None = None) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self._cache = None

        config = json.loads(definition)
        if is_plain_byte_level(config):
            self._cache = SegmentCache(self._encode_segments)
            self._added_tokens = compile_added_token_pattern(config)
            byte_lengths = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            byte_lengths |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.bincount(
                list(byte_lengths), list(byte_lengths.values())
            ).astype(np.int32)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if self._cache:
            data, offsets = get_byte_buffers(texts)
            ids = self._cache.encode(data, offsets, self._cuts(data, offsets))
        else:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = pa.array(encoded, pa.list_(pa.int32()))
        if self._end_id is None:
            return ids
        values, offsets = flatten_lists(ids)
        return build_list_array(
            np.insert(values, offsets[1:], self._end_id),
            offsets + np.arange(len(offsets)),
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed pre-tokenizer splits: after a word, and before the next word's leading space."""
        content = data.tobytes()
        byte_classes = np.frombuffer(
            content.translate(bytes(map(_classify_lead_byte, range(256)))), np.uint8
        )
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = np.logical_and(
            byte_classes[:-1] & LETTER, byte_classes[1:] & STOP
        )
        split_mask[:-2] |= np.logical_and(
            byte_classes[:-1] & SPACE, byte_classes[1:] & VISIBLE
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for match in self._added_tokens.finditer(content, start, end):
                split_mask[max(match.start() - 1, 0) : match.end()] = False
        return split_mask

    def _encode_segments(self, segments: pa.StringArray) -> pa.ListArray:
        """Encode segments, concatenating them wherever the pre-tokenizer is guaranteed to split them again."""
        data, bounds = get_byte_buffers(segments)
        content = data.tobytes()
        is_text_boundary = ~self._cuts(data, bounds[[0, -1]])[bounds]
        is_text_boundary[[rows.start for rows in iter_slices(bounds, CALL_BYTES)]] = (
            True
        )
        texts = [
            content[start:end].decode()
            for start, end in pairwise(bounds[is_text_boundary].tolist())
        ]
        encodings = (
            self._tokenizer.encode_batch_fast(
                [texts[rows]], is_pretokenized=True, add_special_tokens=False
            )[0]
            for rows in iter_slices(bounds[is_text_boundary], CALL_BYTES)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return build_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )


def _classify_lead_byte(byte: int) -> int:
    """Return the character class flags that hold for every character starting with `byte`."""
    if byte >= 128:
        return 0 if byte in WHITESPACE_LEAD_BYTES else VISIBLE
    char_class = LETTER if chr(byte).isalpha() else STOP
    return char_class | (SPACE if byte == 32 else VISIBLE if byte > 32 else 0)

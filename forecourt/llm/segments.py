"""Tokenization cache that avoids re-encoding repeated words.

A text can be split at any boundary that no token spans, and the parts encoded independently.
Splitting a corpus this way yields short segments, most of which are cache hits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import build_list_array, get_byte_buffers
from forecourt.llm.words import splitmix64

CACHE_BYTES = 48 << 20
SLOT_BITS = 23


class SegmentCache:
    """Cache of the token ids that `encode` returns for each segment, cleared when it exceeds `capacity` bytes."""

    def __init__(
        self,
        encode: Callable[[pa.StringArray], pa.ListArray],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of the texts stored in `data` at `offsets`.

        `split_mask` marks the bytes before which a text may be split, with one extra element for the end.
        """
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        dict_encoded = segments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return build_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def _ids_of(self, unique_segments: pa.StringArray) -> pa.ListArray:
        if self._segments.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        slots = _hash_to_slots(unique_segments)
        indices = self._places[slots]
        # Hashes can collide, so verify each lookup. A segment evicted from its slot is re-encoded.
        is_miss = pc.not_equal(self._segments.take(indices), unique_segments).to_numpy(
            zero_copy_only=False
        )
        misses = unique_segments.filter(is_miss)
        self._places[slots[is_miss]] = indices[is_miss] = len(
            self._segments
        ) + np.arange(len(misses))
        self._segments = pa.concat_arrays([self._segments, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        return self._ids.take(indices)

    def _forget(self) -> None:
        self._places = np.zeros(1 << SLOT_BITS, np.int32)
        self._segments = pa.array([""], pa.string())
        self._ids = pa.array([[]], pa.list_(pa.int32()))


def _hash_to_slots(segments: pa.StringArray) -> np.ndarray:
    """Map each segment to a slot using a fast hash of its length and its first and last eight bytes."""
    data, offsets = get_byte_buffers(segments)
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = np.diff(offsets)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefix = windows[offsets[:-1]] << excess_bits
    suffix = windows[np.maximum(offsets[:-1], offsets[1:] - 8)] << excess_bits
    return splitmix64(splitmix64(prefix) + suffix + lengths.astype(np.uint64)) >> (
        64 - SLOT_BITS
    )

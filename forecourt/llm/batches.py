"""Apply vectorized functions to a text column in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 4 << 20

TextFunction = Callable[[pa.StringArray], pa.Array]


def map_texts(
    text_col: Column | str, func_factory: Callable[[], TextFunction], return_type: str
) -> Column:
    """Apply an Arrow UDF that maps arrays of complete texts to arrays of `return_type` values.

    Each task calls `func_factory` once to create the function, so the function can keep a cache. Nulls are
    passed to it as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            texts = batch.cast(pa.string())
            for row_slice in iter_slices(get_byte_buffers(texts)[1]):
                yield func(texts[row_slice])
                pa.default_memory_pool().release_unused()
        # The worker outlives the task, so release the cache to avoid holding its memory while idle.
        del func
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(make_valid_utf8(coalesce(text_col, lit(""))))


def cache_per_worker(
    func_factory: Callable[[], TextFunction],
) -> Callable[[], TextFunction]:
    """Wrap a `map_texts` factory so consecutive tasks on a worker reuse the same function and its cache.

    This relies on a worker retaining a broadcast value until it runs a task that does not use it.
    """
    worker_cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> TextFunction:
        if not worker_cache.value:
            worker_cache.value.append(func_factory())
        return worker_cache.value[0]

    return get_or_create


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given fields of `struct_col` as top-level columns."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def iter_slices(offsets: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Given row `offsets`, yield contiguous row slices whose size without the last row is at most `target_size`."""
    starts = np.unique(offsets[:-1] // target_size, return_index=True)[1]
    for start, end in pairwise([*starts.tolist(), len(offsets) - 1]):
        yield slice(start, end)


def get_byte_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets delimiting each value."""
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(array) + 1, 4 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array, and the offsets delimiting each list."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and offsets. This is the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ids_to_bytes(ids: pa.ListArray, vocab: pa.BinaryArray) -> pa.BinaryArray:
    """Decode each list of IDs by concatenating the corresponding byte strings from `vocab`."""
    values, offsets = flatten_lists(ids)
    data, byte_offsets = get_byte_buffers(vocab.take(values))
    return pa.Array.from_buffers(
        pa.binary(),
        len(ids),
        [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)],
    )

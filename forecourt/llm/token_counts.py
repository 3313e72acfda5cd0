"""Exact token counting without materializing the tokens.

Texts are split into fixed-size chunks, ignoring word and character boundaries. The transducer in
`transducer.py` processes all chunks in parallel and builds a *state map* for each, which maps every
possible entry state to an exit state and the number of tokens emitted. Map composition is
associative, so a parallel prefix scan yields the cumulative count at the end of every chunk.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from forecourt.llm.batches import map_texts, lengths_to_offsets, cache_per_worker
from forecourt.llm.transducer import ADDED_TOKEN, END, CountingTransducer
from forecourt.llm.vocabularies import (
    compile_added_token_pattern,
    parse_byte_merges,
    is_plain_byte_level,
    read_vocabulary,
)

CHUNK_BYTES = 128
# This many preceding bytes are almost always enough to determine a chunk's entry state.
LOOK_BACK_BYTES = 16
CHUNKS_PER_SCAN = 4096
# A compiled transition takes about 400 bytes.
MAX_TRANSITIONS = 600_000


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (whether the token count exceeds `limit`).

    `tokenizer_file` is a byte-level BPE definition for the `tokenizers` library, and counts match that
    library: no special tokens are inserted, and an added token in the text counts as one. Null or empty
    texts have zero bytes and tokens. Texts are never truncated, and no shuffle is needed. Returns one row per
    input row, including duplicates and rows without an id. Existing columns with these names are overwritten.
    """
    definition = json.loads(read_vocabulary(tokenizer_file))
    if not is_plain_byte_level(definition):
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level BPE, so it cannot be compiled"
        )
    merges = parse_byte_merges(definition)
    added_token_pattern = compile_added_token_pattern(definition)
    count_columns = {
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        "n_tokens": map_texts(
            "text",
            cache_per_worker(lambda: TokenCounter(merges, added_token_pattern).count),
            "long",
        ),
    }
    return docs.withColumns(count_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )


class TokenCounter:
    """Token counter backed by one transducer, whose transition table is cleared when it exceeds `max_transitions`."""

    def __init__(
        self,
        merges: Sequence[tuple[bytes, bytes]],
        added_token_pattern: re.Pattern[bytes],
        chunk_bytes: int = CHUNK_BYTES,
        max_transitions: int = MAX_TRANSITIONS,
    ) -> None:
        self._machine = CountingTransducer(merges)
        self._added_tokens = added_token_pattern
        self._chunk_bytes = chunk_bytes
        self._max_transitions = max_transitions

    def count(self, texts: pa.StringArray) -> pa.Array:
        transducer = self._machine
        chunk_bytes = self._chunk_bytes
        marked = (
            self._added_tokens.sub(ADDED_TOKEN, text)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        padded = [
            text + END * (chunk_bytes - len(text) % chunk_bytes) for text in marked
        ]
        chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, chunk_bytes)

        totals = np.zeros(len(chunks) + 1, np.int64)
        state = transducer.START
        for start in range(0, len(chunks), CHUNKS_PER_SCAN):
            if transducer.transitions > self._max_transitions:
                transducer.forget()
            window = chunks[start : start + CHUNKS_PER_SCAN]
            entry_states, successors, emitted = build_state_maps(
                transducer, window, transducer.number_of(state)
            )
            path, cumulative = prefix_scan(successors, emitted, len(window))
            totals[start : start + len(cumulative)] = totals[start] + cumulative
            state = transducer.states[entry_states[path[-1]]]
        return pa.array(
            np.diff(
                totals[
                    lengths_to_offsets([len(text) // chunk_bytes for text in padded])
                ]
            )
        )


def build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, start_state: int
) -> tuple[np.ndarray, ...]:
    """Build the state maps of consecutive chunks, with one entry per chunk and candidate entry state.

    Returns each entry's state, its successor entry in the next chunk, and its emitted token count.
    Entry 0 is the first chunk in `start_state`; entries past the last chunk are self-loops.

    Each chunk first runs speculatively from a state predicted from the preceding bytes. Any exit state
    missing from the next chunk's map is then added, so counts stay exact after a misprediction. Long runs
    of one character need the same state repeatedly, so each pass propagates it to more chunks ahead.
    """
    n_chunks, chunk_stride = len(chunks), 1 << 32
    predicted_states, _ = transducer.run(
        np.full(n_chunks - 1, start_state), chunks[:-1, -LOOK_BACK_BYTES:]
    )
    pending = np.arange(n_chunks) * chunk_stride + np.r_[start_state, predicted_states]
    keys = targets = emitted = np.zeros(0, np.int64)
    lookahead = 1
    while len(pending):
        chunk_indices, entry_states = np.divmod(pending, chunk_stride)
        exit_states, token_counts = transducer.run(entry_states, chunks[chunk_indices])
        next_keys = (chunk_indices + 1) * chunk_stride + exit_states
        keys = np.r_[keys, pending]
        targets = np.r_[targets, next_keys]
        emitted = np.r_[emitted, token_counts]

        missing_keys = np.setdiff1d(next_keys, keys)
        key_offsets = (
            np.arange(min(lookahead, n_chunks // (len(missing_keys) + 1) + 1))
            * chunk_stride
        )
        pending = np.setdiff1d(np.add.outer(missing_keys, key_offsets), keys)
        pending = pending[pending < n_chunks * chunk_stride]
        lookahead = 2 * lookahead

    final_keys = np.setdiff1d(targets, keys)
    keys = np.r_[keys, final_keys]
    targets = np.r_[targets, final_keys]
    emitted = np.r_[emitted, 0 * final_keys]
    order = np.argsort(keys)
    return (
        keys[order] % chunk_stride,
        np.searchsorted(keys[order], targets[order]),
        emitted[order],
    )


def prefix_scan(
    successors: np.ndarray, emitted: np.ndarray, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry reached from entry 0 and the cumulative token count after each of 0 to `n_chunks` chunks.

    Uses pointer doubling: each pass composes every map with its successor, doubling the chunks it spans.
    """
    path = np.zeros(1, np.int64)
    cumulative = np.zeros(1, np.int64)
    while len(path) <= n_chunks:
        path, cumulative = (
            np.r_[path, successors[path]],
            np.r_[cumulative, cumulative + emitted[path]],
        )
        successors, emitted = successors[successors], emitted + emitted[successors]
    return path[: n_chunks + 1], cumulative[: n_chunks + 1]

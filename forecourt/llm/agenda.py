"""Byte-pair encoding (BPE) merges, applied in score order.

The merge candidates of a text are its adjacent symbol pairs that form a vocabulary piece. The
highest-scoring pair is merged, with ties going to the leftmost, and the new symbol's two adjacent
pairs are considered as candidates. This repeats until no candidates remain.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from forecourt.llm.batches import lengths_to_offsets

# Segments up to this many characters are merged in vectorized batches, longer ones individually with a heap.
MAX_LOCKSTEP_WIDTH = 48
NONE = -1


class BpeMerger:
    """Applies a vocabulary's BPE merges. A symbol is a piece ID, or any larger number for an unknown character."""

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray) -> None:
        self._joins = {
            self._key(vocab[piece[:split]], vocab[piece[split:]]): piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(self._joins.keys(), np.int64)
        # Each array ends with a sentinel, which is returned when indexing with NONE (-1).
        self._joined = np.array([*self._joins.values(), NONE])
        self._scores = np.r_[scores, -np.inf]

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each segment delimited by `offsets` and return the merged symbols and new offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        merged = np.full(len(symbols), NONE)
        self._merge_in_step(symbols, starts, lengths, merged)
        for start, length in zip(
            starts[lengths > MAX_LOCKSTEP_WIDTH], lengths[lengths > MAX_LOCKSTEP_WIDTH]
        ):
            pieces = self._merge_on_heap(symbols[start : start + length].tolist())
            merged[start : start + len(pieces)] = pieces
        return merged[merged != NONE], lengths_to_offsets(merged != NONE)[offsets]

    def _merge_in_step(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge the best pair in all segments of one width at once, then batch them with the next smaller width."""
        max_width = min(lengths.max(initial=0), MAX_LOCKSTEP_WIDTH)
        # Pad each row with NONE at both ends so that every symbol has two neighbours.
        row_starts, rows, candidates = (
            starts[:0],
            np.zeros((0, max_width + 2), int),
            np.zeros((0, max_width + 1), int),
        )
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_rows = np.full((len(new_starts), width + 2), NONE)
            new_rows[:, 1:-1] = symbols[new_starts[:, None] + np.arange(width)]
            row_starts, rows = np.r_[row_starts, new_starts], np.r_[rows, new_rows]
            candidates = np.r_[
                candidates, self._join(new_rows[:, :-1], new_rows[:, 1:])
            ]

            best = self._scores[candidates].argmax(axis=1)
            pieces = candidates[np.arange(len(best)), best]
            done = pieces == NONE
            out[row_starts[done, None] + np.arange(width)] = rows[done, 1:-1]
            row_starts, rows, candidates, best, pieces = (
                arr[~done] for arr in (row_starts, rows, candidates, best, pieces)
            )

            left_mask = np.arange(width + 1) < best[:, None]
            row_indices = np.arange(len(best))
            rows = np.where(left_mask, rows[:, :-1], rows[:, 1:])
            candidates = np.where(
                left_mask[:, :-1], candidates[:, :-1], candidates[:, 1:]
            )
            rows[row_indices, best] = pieces
            candidates[row_indices, best - 1] = self._join(
                rows[row_indices, best - 1], pieces
            )
            candidates[row_indices, best] = self._join(
                pieces, rows[row_indices, best + 1]
            )

    def _merge_on_heap(self, segment: list[int]) -> list[int]:
        symbols = [NONE, *segment, NONE]
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        heap: list[tuple[float, int, int]] = []

        def lookup_merge(left: int) -> int | None:
            return self._joins.get(self._key(symbols[left], symbols[next_index[left]]))

        def push_candidate(left: int) -> None:
            if (piece := lookup_merge(left)) is not None:
                heapq.heappush(heap, (-self._scores.item(piece), left, piece))

        for left in range(1, len(segment)):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if lookup_merge(left) == piece:
                right = next_index[left]
                symbols[left], symbols[right] = piece, NONE
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != NONE]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._joined[
            self._pairs.get_indexer(self._key(left, right).ravel())
        ].reshape(left.shape)

    @staticmethod
    def _key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
        return (left << 32) + right

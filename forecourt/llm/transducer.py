"""A byte-level BPE tokenizer, compiled into a deterministic transducer that counts tokens.

It composes two transducers: `PreTokenizer` applies the split pattern to find piece boundaries, and
`ByteMerger` buffers the bytes of a piece whose tokens still depend on later input. Each transition
consumes one byte and is annotated with the number of tokens that the byte finalizes.

The state space is finite but too large to enumerate, so transitions are compiled lazily on first use,
as in regex engines. Texts are then processed in batches with vectorized array lookups.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Sentinels for a whole added token and for the end of a text. Neither byte occurs in valid UTF-8.
ADDED_TOKEN, END = b"\xfe", b"\xff"

# The split pattern matches these before any other alternative.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

FRESH, LETTER, NUMBER, OTHER, BLANK, APOSTROPHE = range(6)
PIECE_END = None

SplitState = tuple[int, str]
SplitOutput = list[str | None]


class PreTokenizer:
    """A character-level state machine that implements the split pattern.

    A state holds the character class of the current piece and the characters buffered until their
    piece is known. The output is the input characters with `PIECE_END` between pieces.
    """

    START: SplitState = (FRESH, "")

    def __init__(self) -> None:
        self._pattern = ByteLevel(add_prefix_space=False)
        self._kinds: dict[str, int] = {}

    def step(self, state: SplitState, char: str) -> tuple[SplitState, SplitOutput]:
        (mode, buffer), kind = state, self._kind_of(char)
        if mode == APOSTROPHE:
            if buffer + char in CONTRACTIONS:
                return self.START, [buffer + char, PIECE_END]
            if any(
                contraction.startswith(buffer + char) for contraction in CONTRACTIONS
            ):
                return (APOSTROPHE, buffer + char), []
            state, flushed = self._give_up_contraction(buffer)
            state, output = self.step(state, char)
            return state, flushed + output
        if mode == kind:
            return ((BLANK, char), [buffer]) if kind == BLANK else (state, [char])
        if buffer == " ":
            return (kind, ""), [PIECE_END, " " + char]

        # The last character of a whitespace run is a separate piece, unless it is a plain space.
        boundary = [PIECE_END, buffer, PIECE_END] if buffer else [PIECE_END]
        if char == "'":
            return (APOSTROPHE, char), boundary
        return (
            ((BLANK, char), boundary)
            if kind == BLANK
            else ((kind, ""), [*boundary, char])
        )

    def finish(self, state: SplitState) -> SplitOutput:
        mode, buffer = state
        return [
            *(self._give_up_contraction(buffer)[1] if mode == APOSTROPHE else [buffer]),
            PIECE_END,
        ]

    @staticmethod
    def _give_up_contraction(buffer: str) -> tuple[SplitState, SplitOutput]:
        return (
            ((LETTER, ""), ["'", PIECE_END, buffer[1:]])
            if buffer[1:]
            else ((OTHER, ""), ["'"])
        )

    def _kind_of(self, char: str) -> int:
        """Classify `char` with the tokenizer's own pattern, whose Unicode version may differ from Python's."""
        if char not in self._kinds:
            probes = {"a": LETTER, "0": NUMBER, "!": OTHER}
            kinds = (
                kind
                for probe, kind in probes.items()
                if len(self._pattern.pre_tokenize_str(probe + char)) == 1
            )
            self._kinds[char] = next(kinds, BLANK)
        return self._kinds[char]


class ByteMerger:
    """A state machine that applies BPE merges within one piece. A state holds the bytes not yet finalized."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = {left + right for left, right in merges}
        self._beginnings = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self.forget()

    def forget(self) -> None:
        self._known_ends: dict[bytes, int] = {}

    def step(self, pending: bytes, new_bytes: bytes) -> tuple[bytes, int]:
        """Return the next state and the number of tokens that further input can no longer change.

        For any continuation, a token starts either at the end of these bytes or at a suffix that is a
        prefix of some token, and the text before that position tokenizes as it would on its own.
        Token boundaries common to all these cases are final.
        """
        pending += new_bytes
        common_ends = self._token_ends(pending)
        for offset in range(len(pending)):
            if pending[offset:] in self._beginnings:
                common_ends &= self._token_ends(pending[:offset])
        return pending[common_ends.bit_length() :], common_ends.bit_count()

    def finish(self, pending: bytes) -> int:
        return self._token_ends(pending).bit_count()

    def _token_ends(self, piece: bytes) -> int:
        """Return a bitmask marking the last byte of each token in `piece`."""
        if piece not in self._known_ends:
            parts = [piece[offset : offset + 1] for offset in range(len(piece))]
            no_merge = float("inf")
            while ranks := [
                self._ranks.get(pair, no_merge) for pair in pairwise(parts)
            ]:
                best = ranks.index(min(ranks))
                if ranks[best] == no_merge:
                    break
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self._known_ends[piece] = sum(
                1 << (end - 1) for end in accumulate(map(len, parts))
            )
        return self._known_ends[piece]


class CountingTransducer:
    """The composed transducer and its lazily compiled transition table.

    The table has rows of 16 slots, and a state's id is the offset of its row. The high nibble of a
    byte looks up a second row from there, and the low nibble selects the transition's slot in it.
    Row 0 stays empty and means "not compiled".
    """

    # Pre-tokenizer state, merger state and the leading bytes of an incomplete UTF-8 character.
    START = (PreTokenizer.START, b"", b"")

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._splitter = PreTokenizer()
        self._merger = ByteMerger(merges)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled transitions. This invalidates existing state ids."""
        self._merger.forget()
        self.transitions = 0
        self.states: dict[int, tuple] = {}
        self._numbers: dict[tuple, int] = {}
        self._used = 16
        self._targets, self._emitted = np.zeros(1 << 16, np.int32), np.zeros(
            1 << 16, np.uint16
        )

    def number_of(self, state: tuple) -> int:
        if state not in self._numbers:
            self._numbers[state] = state_id = self._new_row()
            self.states[state_id] = state
        return self._numbers[state]

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each row of bytes from its start state; return the final states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            slots = self._targets.take(states + (column >> 4)) + (column & 15)
            next_states = self._targets.take(slots)
            if not next_states.all():
                misses = np.flatnonzero(next_states == 0)
                keys, inverse = np.unique(
                    states[misses].astype(np.int64) << 8 | column[misses],
                    return_inverse=True,
                )
                slots[misses] = np.array(
                    [self._compile(*divmod(key, 256)) for key in keys.tolist()]
                )[inverse]
                next_states[misses] = self._targets[slots[misses]]
            token_counts += self._emitted.take(slots)
            states = next_states
        return states, token_counts

    def _compile(self, state_id: int, byte: int) -> int:
        target, token_count = self._step(self.states[state_id], bytes([byte]))
        target_id = self.number_of(target)
        row = self._targets.item(state_id + (byte >> 4)) or self._new_row()
        slot = row + (byte & 15)
        (
            self._targets[state_id + (byte >> 4)],
            self._targets[slot],
            self._emitted[slot],
        ) = (row, target_id, token_count)
        self.transitions += 1
        return slot

    def _step(self, state: tuple, byte: bytes) -> tuple[tuple, int]:
        split_state, pending, partial_char = state
        if byte in (ADDED_TOKEN, END):
            split_state, output = PreTokenizer.START, self._splitter.finish(split_state)
        else:
            # A speculative run from a guessed state may start mid-character, so skip invalid bytes.
            char, consumed = codecs.utf_8_decode(partial_char + byte, "ignore", False)
            if not char:
                return (split_state, pending, (partial_char + byte)[consumed:]), 0
            split_state, output = self._splitter.step(split_state, char)

        token_count = int(byte == ADDED_TOKEN)
        for text in output:
            if text is PIECE_END:
                pending, num_finalized = b"", self._merger.finish(pending)
            else:
                pending, num_finalized = self._merger.step(pending, text.encode())
            token_count += num_finalized
        return (split_state, pending, b""), token_count

    def _new_row(self) -> int:
        if self._used == len(self._targets):
            self._targets = np.concatenate(
                [self._targets, np.zeros_like(self._targets)]
            )
            self._emitted = np.concatenate(
                [self._emitted, np.zeros_like(self._emitted)]
            )
        self._used += 16
        return self._used - 16

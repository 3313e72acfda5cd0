"""Exact and fuzzy matching of words against a lexicon.

Terms are stored in a trie, which is intersected with the word's Levenshtein automaton, whose states are
(characters consumed, edits used). After each character, the *frontier* holds the reachable trie nodes and
their minimum edit counts. An edit is an insertion, deletion, substitution or transposition. Frontiers do
not depend on the rest of the word, so transitions between them are cached and shared across words. Most
words are rejected after three or four dictionary lookups.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

# Minimum term lengths for allowing one and two edits. Shorter terms are too similar to unrelated words.
EDIT_LENGTHS = (5, 9)
MAX_CACHED_TRANSITIONS = 200_000

# Maps digits, symbols and Cyrillic letters used for filter evasion to the Latin letters they resemble.
HOMOGLYPHS = (
    str.maketrans("013457", "oieast")
    | str.maketrans("!$@", "isa")
    | str.maketrans("аеіорсух", "aeiopcyx")
)
REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1++")
OBFUSCATION_PATTERN = re.compile(
    f"[{''.join(map(chr, HOMOGLYPHS))}]|{REPEATED_CHAR_PATTERN.pattern}"
)


@dataclass(frozen=True)
class Term:
    """A lowercase word with a `weight` from 0 to 1. A stem also matches as a prefix of longer words."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        # A stem accepts any suffix, so its last characters do less to prevent false matches.
        effective_length = len(self.text) - 2 * self.is_stem
        return sum(effective_length >= min_length for min_length in EDIT_LENGTHS)


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    terms: list[Term] = field(default_factory=list)
    # `budget` is the largest `max_edits` in this subtree. `ending` is the wildcard node for a stem's suffix.
    budget: int = 0
    ending: _TrieNode | None = None


@dataclass(eq=False)
class _Frontier:
    # Minimum edit count, keyed by trie node and the character needed to complete a pending transposition, if any.
    reached: dict[tuple[_TrieNode, str], int]
    best: tuple[Term, int] | None
    steps: dict[str, _Frontier] = field(default_factory=dict)


class TermMatcher:
    def __init__(self, terms: Iterable[Term]) -> None:
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term.text:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].terms.append(term)
            if term.is_stem:
                path.append(_TrieNode(terms=[term]))
                path[-2].ending = path[-1].ending = path[-1]
            for node in path:
                node.budget = max(node.budget, term.max_edits)
        self._forget()

    def match(self, word: str) -> tuple[Term, int] | None:
        """Return the closest term within its `max_edits` and the edit distance, breaking ties by highest weight."""
        if self._remembered > MAX_CACHED_TRANSITIONS:
            self._forget()
        frontier = self._start
        for char in word:
            frontier = frontier.steps.get(char) or self._step(frontier, char)
            if not frontier.reached:
                return None
        return frontier.best

    def recognize(self, word: str) -> tuple[Term, int] | None:
        """Like `match`, but count any number of homoglyphs and repeated characters as a single edit.

        The normalized word must match the term exactly. All-digit words are never treated as obfuscated.
        """
        if (
            (match := self.match(word))
            or not OBFUSCATION_PATTERN.search(word)
            or word.isdigit()
        ):
            return match
        normalized = word.translate(HOMOGLYPHS)
        for replacement in (r"\1", r"\1\1"):
            term, edits = self.match(
                REPEATED_CHAR_PATTERN.sub(replacement, normalized)
            ) or (None, None)
            if edits == 0:
                return term, 1
        return None

    def _step(self, frontier: _Frontier, char: str) -> _Frontier:
        next_states = []
        for (node, pending_char), edits in frontier.reached.items():
            if pending_char:
                next_states += [(node, "", edits)] if char == pending_char else []
                continue
            next_states.append((node, "", edits + 1))
            if node.ending:
                next_states.append((node.ending, "", edits))
            for edge_char, child in node.children.items():
                next_states.append((child, "", edits + (edge_char != char)))
                if char in child.children:
                    next_states.append((child.children[char], edge_char, edits + 1))
        self._remembered += 1
        frontier.steps[char] = self._frontier(next_states)
        return frontier.steps[char]

    def _frontier(self, states: list[tuple[_TrieNode, str, int]]) -> _Frontier:
        """Get or create the frontier for `states`, including nodes reachable by deleting characters from a term."""
        min_edits: dict[tuple[_TrieNode, str], int] = {}
        while states:
            node, pending_char, edits = states.pop()
            if edits < min_edits.get((node, pending_char), node.budget + 1):
                min_edits[node, pending_char] = edits
                if not pending_char:
                    states += [
                        (child, "", edits + 1) for child in node.children.values()
                    ]

        key = frozenset(min_edits.items())
        if key not in self._frontiers:
            candidates = [
                (term, edits)
                for (node, pending_char), edits in key
                if not pending_char
                for term in node.terms
            ]
            matches = [
                (term, edits) for term, edits in candidates if edits <= term.max_edits
            ]
            best = min(
                matches,
                key=lambda hit: (hit[1], -hit[0].weight, hit[0].text, hit[0].is_stem),
                default=None,
            )
            self._frontiers[key] = _Frontier(min_edits, best)
            self._remembered += len(min_edits)
        return self._frontiers[key]

    def _forget(self) -> None:
        self._frontiers: dict[frozenset, _Frontier] = {}
        self._remembered = 0
        self._start = self._frontier([(self._root, "", 0)])

"""Match lexicon terms in text and use their context to distinguish abuse from mere mention."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

from forecourt.llm.lexicon import Term, TermMatcher

# An alphanumeric word, including any inner symbols used to obfuscate letters.
WORD = re.compile(r"[^\W_]+(?:[*@$!#]+[^\W_]+)*")

# Quoted text within a single line, or a line of a quoted reply.
QUOTATION = re.compile(
    r"""(?<!\w)"[^"\n]*"|(?<!\w)'[^'\n]*'(?!\w)|“[^“”\n]*”|‘[^‘’\n]*’|„[^„“”\n]*[“”]|«[^«»\n]*»|^>.*""",
    re.MULTILINE,
)

# Cue words for reported speech or mention, negation and direct address, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted quote word words term slur insult means "
    "sagte schrieb nannte zitat wort begriff dit écrit traité cite mot terme dijo escribió llamó cita palabra".split()
)
NEGATION_WORDS = frozenset(
    "not never nobody isn aren nicht kein keine niemand pas jamais nunca nadie".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dein deine bist tu toi vous eres tú usted".split()
)

# The baseline log-odds that a term is used abusively, and the adjustment for each context cue.
ABUSE_LOG_ODDS = 2.0
CUE_LOG_ODDS = {
    "quoted": -3.5,
    "reported": -2.0,
    "denied": -0.75,
    "addressed": 1.0,
    "piled_up": 0.5,
}
WINDOW_WORDS = 5
# Multiplier applied to a term's weight for each edit.
EDIT_DISCOUNT = 0.8
MAX_CACHED_NON_MATCHES = 500_000

SPAN_SCHEMA = (
    "struct<start: long, end: long, word: string, term: string, edits: long, "
    "cues: array<string>, context_score: double, span_score: double>"
)


@dataclass(frozen=True)
class Lexicon:
    """The `terms` to match, an allowlist of similar `ordinary` words, and their count per term (`neighbours`)."""

    terms: Sequence[Term]
    ordinary: frozenset[str] = frozenset()
    neighbours: Mapping[str, int] = field(default_factory=dict)


def extract_words(text: str) -> list[str]:
    return WORD.findall(_lower_preserving_offsets(text))


class SpanFinder:
    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._matcher = TermMatcher(lexicon.terms)
        self._dismissed = set(lexicon.ordinary)

    def find(self, text: str) -> tuple[int, list[dict]]:
        """Return the word count of `text` and a `SPAN_SCHEMA` span for each word that matches a term."""
        if len(self._dismissed) > MAX_CACHED_NON_MATCHES + len(self._lexicon.ordinary):
            self._dismissed = set(self._lexicon.ordinary)
        words = extract_words(text)
        candidates = set(words) - self._dismissed
        matches = {
            word: match
            for word in candidates
            if (match := self._matcher.recognize(word))
        }
        self._dismissed |= candidates - matches.keys()
        return len(words), list(self._spans(text, words, matches)) if matches else []

    def _spans(
        self, text: str, words: list[str], matches: Mapping[str, tuple[Term, int]]
    ) -> Iterator[dict]:
        quotation_bounds = np.array(
            [bound for quoted in QUOTATION.finditer(text) for bound in quoted.span()]
        )
        for index, (word, word_match) in enumerate(
            zip(words, WORD.finditer(_lower_preserving_offsets(text)))
        ):
            if word not in matches:
                continue
            before = words[max(index - WINDOW_WORDS, 0) : index]
            after = words[index + 1 : index + 1 + WINDOW_WORDS]
            cue_flags = {
                "quoted": quotation_bounds.searchsorted(word_match.start(), "right")
                % 2,
                "reported": not REPORTING_WORDS.isdisjoint(before + after),
                "denied": not NEGATION_WORDS.isdisjoint(before),
                "addressed": not SECOND_PERSON_WORDS.isdisjoint(before + after),
                "piled_up": not matches.keys().isdisjoint(before + after),
            }
            cues = [cue for cue, is_present in cue_flags.items() if is_present]
            # Quoted text is someone else's speech, so ignore cues that would raise its score.
            adjustments = [
                CUE_LOG_ODDS[cue]
                for cue in cues
                if CUE_LOG_ODDS[cue] < 0 or not cue_flags["quoted"]
            ]
            context_score = 1 / (1 + math.exp(-ABUSE_LOG_ODDS - sum(adjustments)))

            # A fuzzy match is more likely a false positive when many ordinary words resemble the term.
            term, edits = matches[word]
            match_score = (
                EDIT_DISCOUNT**edits / (1 + self._lexicon.neighbours.get(term.text, 0))
                if edits
                else 1.0
            )
            yield {
                "start": word_match.start(),
                "end": word_match.end(),
                "word": text[word_match.start() : word_match.end()],
                "term": term.text,
                "edits": edits,
                "cues": cues,
                "context_score": context_score,
                "span_score": term.weight * match_score * context_score,
            }


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase text while preserving offsets. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "i").lower()

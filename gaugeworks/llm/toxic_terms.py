"""Match lexicon terms in text, using the surrounding context to distinguish direct use from quotation."""

import math
import re
from bisect import bisect_right
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from gaugeworks.llm.lexicon import LexiconAutomaton

STEM_LENGTHS = (4, 5, 6)
FEATURES = ("bias", "exact", "inflected", "misspelled", "aimed", "quoted", "length")

# Context window size, in words on each side of a term.
WINDOW = 5

# Allow symbols used as letter substitutes inside a word.
_WORD_PATTERN = re.compile(r"\w+(?:[*@$]+\w+)*")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|[“„][^“”„\n]{1,400}[”“]|«[^«»\n]{1,400}»|‘[^‘’\n]{1,400}’|^>.*',
    re.MULTILINE,
)

# Cue words for reported speech and second-person address, in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calling quoted quote word words term slur insult "
    "sagte schrieb nannte wort zitat écrit traité mot citation dijo escribió llamó palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dein deine toi vous eres usted".split()
)

# Maximum number of non-matching words cached per Python worker.
_MAX_CACHED_WORDS = 300_000


def extract_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


class Hit(NamedTuple):
    """A term match at a word position. `quotation` ranges from 0 (direct use) to 1 (reported speech in quotes)."""

    position: int
    word: str
    term: str
    kind: str
    quotation: float
    aimed: bool


@dataclass(frozen=True)
class Lexicon:
    """Lowercase `terms`, the `stems` that prefix their inflections, and an allowlist of similar but `harmless` words."""

    terms: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    harmless: frozenset[str] = frozenset()

    def __reduce__(self):
        return Lexicon, (self.terms, self.stems, self.harmless)

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms)

    @cached_property
    def _ordinary(self) -> set[str]:
        return set(self.harmless - self.terms)

    @cached_property
    def _stem(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, sorted(self.stems))) or "(?!)")

    def recognise(self, words: list[str]) -> dict[str, tuple[str, str]]:
        """Map each matching word to its term and match type: "exact", "inflected" or "misspelled"."""
        matches = {}
        negative_cache = self._ordinary
        find_nearest = self._automaton.nearest
        match_stem = self._stem.match
        for word in set(words) - negative_cache:
            match = find_nearest(word)
            if match and not match.edits:
                matches[word] = match.term, "exact"
            elif stem := match_stem(word):
                matches[word] = stem[0], "inflected"
            elif match:
                matches[word] = match.term, "misspelled"
            elif len(negative_cache) < _MAX_CACHED_WORDS and len(word) < 32:
                negative_cache.add(word)
        return matches

    def hits(self, text: str) -> tuple[list[Hit], int]:
        """Return all term occurrences, annotated from their context, and the word count of the text."""
        words = extract_words(text)
        matches = self.recognise(words)
        if not matches:
            return [], len(words)
        text = text.lower()
        quote_boundaries = [
            offset
            for quote in _QUOTATION_PATTERN.finditer(text)
            for offset in quote.span()
        ]
        hits = []
        for position, word in enumerate(_WORD_PATTERN.finditer(text)):
            if word[0] in matches:
                window = words[max(position - WINDOW, 0) : position + WINDOW + 1]
                in_quotes = bisect_right(quote_boundaries, word.start()) % 2
                is_reported = not _REPORTED_SPEECH_WORDS.isdisjoint(window)
                is_targeted = not _SECOND_PERSON_WORDS.isdisjoint(window)
                quotation_score = 0.6 * in_quotes + 0.4 * (
                    is_reported and (in_quotes or not is_targeted)
                )
                hits.append(
                    Hit(
                        position,
                        word[0],
                        *matches[word[0]],
                        quotation_score,
                        is_targeted,
                    )
                )
        return hits, len(words)


def features(hits: list[Hit], n_words: int) -> list[float]:
    """Build the feature vector in FEATURES order. Each hit is split between direct use and quotation by its quotation score."""
    totals = dict.fromkeys(FEATURES[1:], 0.0) | {"length": n_words / 500}
    for hit in hits:
        totals[hit.kind] += 1 - hit.quotation
        totals["aimed"] += (1 - hit.quotation) * hit.aimed
        totals["quoted"] += hit.quotation
    return [1.0, *map(math.log1p, totals.values())]

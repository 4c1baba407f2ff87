"""Weighted lexicon matching with Aho-Corasick, on text normalized to undo homoglyph and leetspeak obfuscation."""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick

# Cyrillic and Greek letters, digits and symbols used as substitutes for Latin letters. Because 1 can replace
# either i or l, both letters fold to the same character.
HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "lıіι1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оοø0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

# Smoothing term added to every word count, so a single hit in a short text does not dominate.
BASE_WORDS = 20

_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_SYMBOL_SUBSTITUTION_PATTERN = re.compile(
    r"(?<=\w)[@!](?=\w)|(?<!\$)\$(?=\w)|(?<=\w)\$\$?(?!\$)"
)


class _FoldingTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, codepoint: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(codepoint)).lower()
        visible = (
            char
            for char in normalized
            if unicodedata.category(char) != "Cf" and not unicodedata.combining(char)
        )
        cleaned = (
            char if unicodedata.category(char)[0] in "LMN" else " " for char in visible
        )
        self[codepoint] = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char) for char in cleaned
        )
        return self[codepoint]


_FOLDING_TABLE = _FoldingTable()


def fold(text: str | None) -> str:
    """Lowercase the text, strip invisible characters, undo obfuscation and surround each word with spaces.

    Accented letters are preserved because they distinguish words in many languages.
    """
    text = unicodedata.normalize("NFC", text or "")
    if any(symbol in text for symbol in SYMBOL_SUBSTITUTIONS):
        text = _SYMBOL_SUBSTITUTION_PATTERN.sub(
            lambda match: "".join(map(SYMBOL_SUBSTITUTIONS.get, match[0])), text
        )
    return " ".join(("", *text.translate(_FOLDING_TABLE).split(), ""))


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases and their ``weights``. A trailing ``*`` makes a term a prefix match.

    Matches inside any of the ``exceptions`` are ignored. A text with ``threshold`` weight per word scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Iterable[str] = ()
    threshold: float = 0.005


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions in a single pass over folded text, using one automaton."""

    def __init__(self, lexicon: Lexicon):
        patterns: dict[str, float | None] = {}
        for term, weight in lexicon.weights.items():
            patterns[fold(term).rstrip() if term.endswith("*") else fold(term)] = weight
        patterns |= dict.fromkeys(map(fold, lexicon.exceptions))
        self._automaton = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def hits(self, folded_text: str) -> dict[int, float]:
        """Return the maximum term weight at each match position, keyed by the offset of the preceding space."""
        hits: dict[int, float] = {}
        excluded_offsets = set()
        for end, (length, weight) in (
            self._automaton.iter(folded_text) if len(self._automaton) else ()
        ):
            start = end - length + 1
            if weight is None:
                excluded_offsets.update(range(start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0))
        return {
            start: weight
            for start, weight in hits.items()
            if start not in excluded_offsets
        }

    def density(self, folded_text: str) -> tuple[float, int]:
        """Return the smoothed hit weight per word and the number of hits."""
        hits = self.hits(folded_text)
        return sum(hits.values()) / (folded_text.count(" ") - 1 + BASE_WORDS), len(hits)

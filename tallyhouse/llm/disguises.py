"""Transducers that normalise obfuscated identifiers and track character offsets back to the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from tallyhouse.llm.edits import apply_edits

# The digits from zero to nine in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# Far more often an article than a digit, so it is only decoded next to another spelled-out digit.
AMBIGUOUS_DIGIT_NAME = "un"
# Cyrillic and Greek letters, dashes and full stops, mapped to their ASCII lookalikes.
CONFUSABLES = {
    "аеорсухіјѕԁһӏАВЕКМНОРСТУХІЈЅ": "aeopcyxijsdhlABEKMHOPCTYXIJS",
    "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "aikvopuABEZHIKMNOPTYX",
    "‐‑‒–—―−。｡": "-------..",
}
LETTER_TO_DIGIT_TABLE = str.maketrans("OoIl", "0011")
AT_NAMES = "at|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"

OPEN, CLOSE = r"[\[({<] ?", r" ?[\])}>]"
# Matches any character except ASCII and the accented letters of Latin-1.
NON_LATIN_CHAR_PATTERN = r"[^\x00-\x7f\xc0-\xff]"
# Every identifier, plain or obfuscated, contains a match of this pattern.
PREFILTER_PATTERN = (
    rf"[0-9@]|{NON_LATIN_CHAR_PATTERN}|(?i:{OPEN}(?:{AT_NAMES}|\.){CLOSE}"
    rf"|\b(?:{DOT_NAMES}|{'|'.join(name for name in DIGIT_BY_NAME if name != AMBIGUOUS_DIGIT_NAME)})\b)"
)

_DIGIT_NAME_PATTERN = rf"(?:{'|'.join(DIGIT_BY_NAME)})\b"
_DOT_PATTERN = rf"(?: ?{OPEN}(?:{DOT_NAMES}|\.){CLOSE} ?| (?:{DOT_NAMES}) )"
# A bare "at" is a common word, so it only matches before a domain whose dot is also obfuscated.
_AT_PATTERN = rf"(?: ?{OPEN}(?:{AT_NAMES}|@){CLOSE} ?| @ | (?:{AT_NAMES}) (?=[a-z0-9.-]++{_DOT_PATTERN}[a-z]))"


@dataclass(frozen=True)
class Transducer:
    """A rule that rewrites each match of a pattern and leaves the remaining text unchanged."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]


@dataclass(frozen=True)
class NormalisedText:
    """Normalised text with each transducer's length-changing edits as ``(new_start, new_end, old_start, old_end)``."""

    text: str
    alignments: Sequence[Sequence[tuple[int, int, int, int]]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text back to its span in the original text."""
        for changes in reversed(self.alignments):
            start = _get_source_range(changes, start)[0]
            end = _get_source_range(changes, end - 1)[1]
        return start, end


def normalise(text: str, chain: Sequence[Transducer]) -> NormalisedText:
    """Apply each transducer to the text in order, recording the offset alignments."""
    alignments = []
    for transducer in chain:
        edits = [
            (*match.span(), transducer.rewrite(match[0]))
            for match in transducer.pattern.finditer(text)
        ]
        changes, shift = [], 0
        for start, end, replacement in edits:
            if len(replacement) != end - start:
                changes.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
        alignments.append(changes)
        text = apply_edits(text, edits)
    return NormalisedText(text, alignments)


@cache
def transducers() -> tuple[Transducer, ...]:
    """Return the rules in order: homoglyphs, at, dot, spelled digits, plus, digit lookalikes and adjacent numbers."""
    homoglyph_map = _build_homoglyph_map()
    rules = [
        (NON_LATIN_CHAR_PATTERN, lambda char: homoglyph_map.get(char, char)),
        (rf"(?i)(?=[ \[({{<])(?<=\w){_AT_PATTERN}(?=\w)", lambda _: "@"),
        (rf"(?i)(?=[ \[({{<])(?<=\w){_DOT_PATTERN}(?=\w)", lambda _: "."),
        (
            rf"(?i)\b{_DIGIT_NAME_PATTERN}(?:[ -]{_DIGIT_NAME_PATTERN})*+",
            _decode_spelled_digits,
        ),
        (r"(?i)plus(?<!\wplus) ?(?=[0-9]{1,3}[ (.-]|[0-9]{9,15}\b)", lambda _: "+"),
        (r"[0-9OoIl](?<!\w.)[0-9OoIl]++\b(?!@|\.[A-Za-z])", _decode_lookalike_digits),
        (
            r"[0-9](?<![0-9].)(?:[0-9]{11,}+|[0-9]*+(?:\.[0-9]++){3}) (?=[0-9])",
            lambda number: number[:-1] + "\n",
        ),
        (r" (?<=[0-9] )(?=[0-9]{12}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})", lambda _: "\n"),
    ]
    return tuple(Transducer(re.compile(pattern), rewrite) for pattern, rewrite in rules)


def _build_homoglyph_map() -> dict[str, str]:
    """Map Unicode digits and full-width, styled and lookalike characters to ASCII, and invisible characters to ""."""
    homoglyph_map = {}
    for char in map(chr, range(0x80, 0x20000)):
        if char.isdecimal():
            homoglyph_map[char] = str(int(char))
        elif unicodedata.category(char) == "Cf":
            homoglyph_map[char] = ""
        elif (normalised := unicodedata.normalize("NFKC", char)).isascii():
            homoglyph_map[char] = normalised
    for chars, normalised in CONFUSABLES.items():
        homoglyph_map.update(zip(chars, normalised, strict=True))
    return homoglyph_map


def _decode_spelled_digits(spelled: str) -> str:
    names = re.split("[ -]", spelled.lower())
    return (
        spelled
        if set(names) == {AMBIGUOUS_DIGIT_NAME}
        else "".join(DIGIT_BY_NAME.get(name, name) for name in names)
    )


def _decode_lookalike_digits(word: str) -> str:
    return word if word.isalpha() else word.translate(LETTER_TO_DIGIT_TABLE)


def _get_source_range(
    changes: Sequence[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Return the range of a transducer's input that produced the output character at ``position``."""
    index = bisect_right(changes, position, key=lambda change: change[0])
    _, new_end, old_start, old_end = changes[index - 1] if index else (0, 0, 0, 0)
    source_position = old_end + position - new_end
    return (
        (old_start, old_end)
        if position < new_end
        else (source_position, source_position + 1)
    )

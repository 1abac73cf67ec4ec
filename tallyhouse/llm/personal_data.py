"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers, plain or obfuscated."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import as_column
from tallyhouse.llm.batches import with_arrow_columns
from tallyhouse.llm.disguises import (
    PREFILTER_PATTERN,
    Transducer,
    normalise,
    transducers,
)
from tallyhouse.llm.edits import apply_edits, normalise_edits

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
TLD_PATTERN = re.compile(r"\.[A-Za-z]{2,}$")
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII match's code point offsets, end exclusive. ``disguised`` means it matched only in the normalised text."""

    kind: str
    start: int
    end: int
    disguised: bool


class PiiDetector(NamedTuple):
    """The pattern for one kind of PII, a cheaper prefilter that every match contains, and a validator for matches."""

    pattern: regex.Pattern
    hint: re.Pattern
    is_valid: Callable[[str], bool]


def _is_ipv4_address(found: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    digits = [int(digit) for digit in reversed(NON_DIGIT_PATTERN.sub("", found))]
    return (
        12 <= len(digits) <= 19
        and (
            sum(digits[::2]) + sum(LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2])
        )
        % 10
        == 0
    )


def _is_phone_number(found: str) -> bool:
    return 9 <= len(NON_DIGIT_PATTERN.sub("", found)) <= 15


# A run that fails to match from its first character also fails from later ones, so (*SKIP) keeps the search linear.
PII_DETECTORS = {
    "email": PiiDetector(
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        re.compile("@"),
        lambda _: True,
    ),
    "ip": PiiDetector(
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        re.compile(r"\.[0-9]"),
        _is_ipv4_address,
    ),
    "card": PiiDetector(
        regex.compile(r"[0-9](?:[ -]?[0-9])+"), re.compile("[0-9]"), _is_card_number
    ),
    "phone": PiiDetector(
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        re.compile(r"\+[0-9]"),
        _is_phone_number,
    ),
}


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: a :class:`Span` for each PII match in the full text, sorted by start and then by kind.

    Plain matches are the leftmost matches of each kind that pass validation. Deobfuscation only adds to them.
    A null or empty text has no spans. The row count is preserved, and an existing ``spans`` column is replaced.
    """
    transducer_chain = transducers()
    return with_arrow_columns(
        docs,
        lambda texts: [_find_spans_batch(texts, transducer_chain)],
        SPANS_SCHEMA,
        text,
    )


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder such as ``[EMAIL]``, and add the ``spans`` of the original text.

    Overlapping spans are redacted in full. Texts without PII, including nulls, are left unchanged.
    """
    transducer_chain = transducers()

    def redact_batch(texts: pa.Array) -> list[list]:
        batch_spans = _find_spans_batch(texts, transducer_chain)
        return [
            [
                (spans, _mask_spans(value.as_py(), spans) if spans else None)
                for value, spans in zip(texts, batch_spans)
            ]
        ]

    masked_df = with_arrow_columns(
        docs, redact_batch, f"spans struct<{SPANS_SCHEMA}, masked string>", text
    )
    return masked_df.withColumns(
        {text: F.coalesce("spans.masked", text), "spans": F.col("spans.spans")}
    )


def redaction_edits(spans: Column | str) -> Column:
    """Return the edits that :func:`redact` applies, for updating token counts incrementally."""

    def to_edit(span: Column) -> Column:
        placeholder = F.format_string("[%s]", F.upper(span["kind"]))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            placeholder.alias("replacement"),
        )

    return F.transform(as_column(spans), to_edit)


def find_spans(text: str, transducer_chain: Sequence[Transducer]) -> list[Span]:
    """Find the plain PII matches in a text, plus those in its normalised form mapped back to source offsets."""
    spans = {match: Span(*match, False) for match in _iter_pii_matches(text)}
    normalised = normalise(text, transducer_chain)
    for kind, start, end in (
        _iter_pii_matches(normalised.text) if normalised.text != text else ()
    ):
        if kind != "email" or TLD_PATTERN.search(normalised.text[start:end]):
            match = (kind, *normalised.source_span(start, end))
            spans.setdefault(match, Span(*match, True))
    return sorted(
        spans.values(),
        key=lambda span: (span.start, list(PII_DETECTORS).index(span.kind), span.end),
    )


def _iter_pii_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, detector in PII_DETECTORS.items():
        if detector.hint.search(text):
            yield from (
                (kind, *match.span())
                for match in detector.pattern.finditer(text)
                if detector.is_valid(match[0])
            )


def _find_spans_batch(
    texts: pa.Array, transducer_chain: Sequence[Transducer]
) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_spans(text.as_py(), transducer_chain) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    edits = [(span.start, span.end, f"[{span.kind.upper()}]") for span in spans]
    return apply_edits(text, normalise_edits(edits, len(text)))

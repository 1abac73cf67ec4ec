"""Text edits, represented as ``(start, end, replacement)`` with code point offsets and an exclusive end."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

Edit = tuple[int, int, str]


def normalise_edits(edits: Iterable[Sequence], length: int) -> list[Edit]:
    """Sort edits by position and clamp them so that they stay within the text and do not overlap earlier edits.

    Edits with the same range keep their order. An edit with a null bound is ignored, and a null replacement deletes.
    """
    normalised, prev_end = [], 0
    for start, end, replacement in sorted(
        (edit for edit in edits if None not in edit[:2]), key=lambda edit: edit[:2]
    ):
        start = min(max(start, prev_end), length)
        prev_end = min(max(end, start), length)
        normalised.append((start, prev_end, replacement or ""))
    return normalised


def apply_edits(text: str, edits: Iterable[Edit]) -> str:
    """Apply sorted, non-overlapping edits to the text."""
    parts, prev_end = [], 0
    for start, end, replacement in edits:
        parts += [text[prev_end:start], replacement]
        prev_end = end
    return "".join([*parts, text[prev_end:]])

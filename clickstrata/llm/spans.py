"""Text spans reported by detectors, and a helper to mask them."""

from collections.abc import Iterable
from typing import NamedTuple

SPANS = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A labelled text range, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def mask(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind, e.g. ``[EMAIL]``. Overlaps merge into one placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

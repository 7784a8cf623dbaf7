"""Candidate generation and feature extraction for PII detection.

Every pattern runs in time linear in the length of the text.
"""

import ipaddress
import re
from collections.abc import Iterator

import regex

from clickstrata.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")

# Strict patterns. The leading assertions only skip start positions that cannot match.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns for candidate generation.
_DIGITS = re.compile(r"[0-9]+")
_DIGIT_SEPARATOR = re.compile(r"[ .\-/]| ?\(|\)[ -]?")
_NUMBER_PREFIX = re.compile(r"\(?\+?\Z")
_EMAIL_DOMAIN = re.compile(
    r"(?: ?@ ?| at | ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\w-]++)++",
    re.I,
)
_EMAIL_LOCAL_PART = regex.compile(r"(?r)[\w.%+-]{1,64}")
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b", re.I)
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b")

_DIGIT_COUNTS = {"phone": range(7, 16), "ssn": range(9, 10), "card": range(13, 20)}
_MAX_GROUPS = 6
_CONTEXT_CHARS = 32

# Context keywords for each PII kind in English, German, French and Spanish. Keywords under
# "other" indicate numbers that are not PII.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|courriel|correo",
    "ip": "ip|ipv[46]|host|server|client|address|login",
    "card": "card|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|handy|téléphone|tél|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "other": "order|invoice|isbn|version|serial|tracking|ref|sku|total|build|date|id|timestamp",
}
_CONTEXT_PATTERN = re.compile(
    "|".join(rf"\b(?P<{kind}>{words})\b" for kind, words in _CONTEXT_KEYWORDS.items()),
    re.I,
)
_UNIT = re.compile(r" ?(?:[€$£%]|(?:eur|usd|km|kg|ms|bytes|views|people)\b)", re.I)
_DATE = re.compile(
    r"(?:19|20)\d\d[-/.]\d\d?[-/.]\d\d?\b|\d\d?[-/.]\d\d?[-/.](?:19|20)\d\d\b"
)


def extract_digits(value: str) -> str:
    """Return the value with all non-digit characters removed."""
    return "".join(_DIGITS.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_checksum(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip(value: str) -> bool:
    if ":" not in value:
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return len(digits) in _DIGIT_COUNTS["card"] and passes_luhn(digits)


_VALIDATORS = {
    "email": lambda value: re.search(r"\W[A-Za-z]{2,6}\Z", value) is not None,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 9 <= len(extract_digits(value)) <= 15,
    "ssn": lambda value: re.fullmatch(r"(?!000|666|9)\d{3}[ -]\d\d[ -]\d{4}", value)
    is not None,
    "iban": lambda value: iban_checksum(value) == 1,
}


def find_strict_spans(text: str) -> list[Span]:
    """Return validated matches of the strict patterns, ordered by kind and then by start."""
    spans = (
        [Span("email", *match.span()) for match in _EMAIL.finditer(text)]
        if "@" in text
        else []
    )
    if _DIGITS.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _VALIDATORS[kind](match[0])
            ]
    return spans


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each run of up to ``_MAX_GROUPS`` digit groups once per kind matching its digit count."""
    groups: list[re.Match] = []
    for group in _DIGITS.finditer(text):
        is_adjacent = groups and _DIGIT_SEPARATOR.fullmatch(
            text, groups[-1].end(), group.start()
        )
        groups = [*groups[1 - _MAX_GROUPS :], group] if is_adjacent else [group]
        n_digits = 0
        for first in reversed(groups):
            n_digits += first.end() - first.start()
            for kind, valid_counts in _DIGIT_COUNTS.items():
                if n_digits in valid_counts:
                    prefix = _NUMBER_PREFIX.search(
                        text, max(first.start() - 2, 0), first.start()
                    )
                    yield Span(
                        kind,
                        (prefix if kind == "phone" else first).start(),
                        group.end(),
                    )


def find_candidates(text: str) -> Iterator[Span]:
    """Yield high-recall candidate spans. They may overlap, and most may be false positives."""
    for domain in _EMAIL_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART.match(text, 0, domain.start()):
            yield Span("email", local_part.start(), domain.end())
    if _DIGITS.search(text):
        yield from _find_numeric_candidates(text)
        yield from (Span("iban", *match.span()) for match in _IBAN.finditer(text))
        yield from (Span("ip", *match.span()) for match in _IPV6.finditer(text))


def extract_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    separators = set(_DIGITS.split(value)[1:-1])
    context_kind = [
        None,
        *(match.lastgroup for match in _CONTEXT_PATTERN.finditer(before)),
    ][-1]
    separator_before = re.search(r"\d(\D{0,2})\Z", before)
    separator_after = re.match(r"(\D{1,2})\d", after)
    return [
        *(kind == other for other in KINDS),
        _VALIDATORS[kind](value),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(extract_digits(value)[:1] or -1),
        len(separators),
        *(
            value.count(token)
            for token in (" ", "-", ".", "/", "+", "(", "[", "@", " dot ")
        ),
        value.count("(") != value.count(")"),
        _DATE.match(value) is not None,
        context_kind == kind,
        context_kind not in (kind, None),
        _UNIT.match(after) is not None or before.rstrip().endswith(tuple("€$£#")),
        before[-1:].isalnum() or after[:1].isalnum(),
        separator_before is not None,
        separator_after is not None,
        any(
            separator and separator[1] != " "
            for separator in (separator_before, separator_after)
        ),
    ]

"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

Trigrams are three UTF-8 bytes with ASCII letters lowercased, so one index supports case-sensitive
and case-insensitive rules. A query may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern that matches more strings than this is treated as a wildcard.
_MAX_EXACT_STRINGS = 16

_UNKNOWN = (syntax.ANY, None)
_EMPTY = frozenset([b""])
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """An AND query that matches if every part matches. A part is a trigram or a nested query."""

    parts: tuple


@dataclass(frozen=True)
class AnyOf:
    """An OR query that matches if at least one part matches."""

    parts: tuple


Query = bytes | AllOf | AnyOf

MATCH_ALL = AllOf(())


def _all_of(parts: Iterable[Query]) -> Query:
    required = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(parts))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)


def _query_from_strings(strings: Iterable[bytes]) -> Query:
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(strings)
    )


def _flatten_sequence(sequence: Iterable[tuple]) -> Iterator[tuple]:
    """Inline groups and unroll up to three required iterations of each repeat."""
    for opcode, value in sequence:
        if opcode == syntax.SUBPATTERN:
            _, added_flags, _, body = value
            yield from (
                [_UNKNOWN] if added_flags & re.UNICODE else _flatten_sequence(body)
            )
        elif opcode == syntax.ATOMIC_GROUP:
            yield from _flatten_sequence(value)
        elif opcode in _REPEATS and value[:2] == (0, 1):
            yield syntax.BRANCH, (None, [[], value[2]])
        elif opcode in _REPEATS:
            min_repeats, max_repeats, body = value
            for _ in range(min(min_repeats, 3)):
                yield from _flatten_sequence(body)
            if max_repeats > min(min_repeats, 3):
                yield _UNKNOWN
        elif opcode not in _ZERO_WIDTH:
            yield opcode, value


def _concat_string_sets(
    prefixes: frozenset, suffixes: frozenset | None
) -> frozenset | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS:
        return None
    return frozenset(prefix + suffix for prefix in prefixes for suffix in suffixes)


def _union_string_sets(string_sets: list[frozenset | None]) -> frozenset | None:
    return (
        None
        if None in string_sets
        else _concat_string_sets(_EMPTY, frozenset().union(*string_sets))
    )


def _exact_strings(opcode, value) -> frozenset | None:
    """Return all strings that one regex node matches, or None if there are too many."""
    if opcode == syntax.LITERAL:
        return frozenset([chr(value).encode(errors="surrogatepass").lower()])
    if opcode == syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
        return _union_string_sets(
            [
                _exact_strings(syntax.LITERAL, code)
                for code in range(value[0], value[1] + 1)
            ]
        )
    if opcode == syntax.IN:
        return _union_string_sets([_exact_strings(*member) for member in value])
    if opcode == syntax.BRANCH:
        return _union_string_sets(
            [_sequence_exact_strings(branch) for branch in value[1]]
        )
    return None


def _sequence_exact_strings(sequence: Iterable[tuple]) -> frozenset | None:
    strings = _EMPTY
    for node in _flatten_sequence(sequence):
        if (strings := _concat_string_sets(strings, _exact_strings(*node))) is None:
            break
    return strings


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Build a query by tracking match suffixes, emitting a condition when there are too many."""
    conditions, suffixes = [], _EMPTY
    for opcode, value in _flatten_sequence(sequence):
        node_strings = _exact_strings(opcode, value)
        extended = _concat_string_sets(suffixes, node_strings)
        if extended is None:
            conditions.append(_query_from_strings(suffixes))
            overlap = frozenset(suffix[-2:] for suffix in suffixes)
            extended = (
                _concat_string_sets(overlap, node_strings) or node_strings or _EMPTY
            )
        if node_strings is None and opcode == syntax.BRANCH:
            conditions.append(_any_of(map(_sequence_query, value[1])))
        suffixes = extended
    return _all_of([*conditions, _query_from_strings(suffixes)])


def required_trigrams(pattern: str) -> Query:
    """Build the trigram query for a pattern that is matched with ``re.ASCII``.

    Returns ``MATCH_ALL`` if the pattern has no required trigrams.
    """
    return _sequence_query(syntax.parse(pattern, re.ASCII))

"""Word-level column expressions. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
)

# In Java regexes, \s matches only the space and the characters from tab to carriage return.
_WORD = r"\S+"
_WORD_END = r"(?<=\S)(?=\s)"


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("long")


def split_words(text: Column) -> Column:
    """Return the words of a text in order."""
    return regexp_extract_all(text, lit(_WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null text."""
    return count_matches(text, _WORD)


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"\S")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate text to its first ``n_words`` words, preserving the whitespace between them."""
    return array_join(F.slice(split(text, _WORD_END), 1, n_words.cast("int")), "")

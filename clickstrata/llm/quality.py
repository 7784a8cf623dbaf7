"""Quality rules kept in a ledger of bits, with built-in functions only.

The texts are measured once. The ledger holds the measurements and one bit per failed rule, so
trying another policy, or asking what a rule is worth, never reads a text again. Most thresholds
are those published for Gopher (Rae et al., 2021), C4 (Raffel et al., 2020) and FineWeb (Penedo et
al., 2024).
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_and,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clickstrata.llm.text import count_matches, has_word, split_words

# Common English insults.
_INSULTS = "clown|disgusting|dumb|idiot|imbecile|loser|moron|pathetic|scum|stupid|trash|worthless"

# Measurements that count the matches of a pattern in the text.
_PHRASE_PATTERNS = {
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
    "n_placeholders": r"(?i)lorem ipsum",
    "n_insults": rf"(?i)(?<!\w)(?:{_INSULTS})s?(?!\w)",
}

# Those that count characters, none of them a space or a small letter.
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\d",
    "n_broken_chars": r"[\x00-\x08\x0E-\x1F\x{FFFD}]",
}

# Those that count lines by their last three characters.
_LINE_ENDING_PATTERNS = {
    "n_ellipsis_lines": r"(\.\.\.|…)\z",
    "n_finished_lines": r"[.!?\"'”。！？]\z",
}

# When each rule fails. Its place here is its bit in stored ledgers, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "placeholder_text": "n_placeholders > 0",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "too_long": "n_words > 100000",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_digits": "100 * n_digits > 20 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "abusive": "n_insults > 1 AND 200 * n_insults > n_words",
    "any_insult": "n_insults > 0",
}
RULE_BITS = {name: 1 << place for place, name in enumerate(RULES)}


def _build_bitmask(rules: Iterable[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails a ``fatal`` rule, or more than ``tolerance`` ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        """Give the verdict on a document from its bits alone."""
        faults = bit_count(failed_bits.bitwiseAND(_build_bitmask(self.minor)))
        return (failed_bits.bitwiseAND(_build_bitmask(self.fatal)) == 0) & (
            faults <= self.tolerance
        )


MINIMAL = Policy(1, fatal=("too_short", "repeated_phrases"))
STANDARD = Policy(
    2,
    fatal=(
        *MINIMAL.fatal,
        "many_symbols",
        "few_letters",
        "odd_word_length",
        "shouting",
        "placeholder_text",
        "broken_encoding",
    ),
    minor=(
        "too_long",
        "repeated_lines",
        "many_digits",
        "mostly_bullets",
        "trailing_off",
        "unfinished_lines",
        "abusive",
    ),
)
STRICT = Policy(3, fatal=(*STANDARD.fatal, *STANDARD.minor))
INOFFENSIVE = Policy(4, fatal=(*STANDARD.fatal, "any_insult"), minor=STANDARD.minor)
POLICIES = (MINIMAL, STANDARD, STRICT, INOFFENSIVE)


def _trigram_at(start: Column) -> list[Column]:
    return [get("tokens", start + step) for step in range(3)]


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries of a sorted array whose key is also that of a neighbour."""

    def has_twin(entry: Column, place: Column) -> Column:
        return key(entry).isin(
            key(get(entries, place - 1)), key(get(entries, place + 1))
        )

    return F.filter(entries, has_twin)


def _with_repeated_positions(rows: DataFrame) -> DataFrame:
    """Add ``repeated``, the positions of the ``tokens`` in three-word windows that occur twice.

    Numbers sort much faster than phrases. So all windows are sorted by a hash, with their start
    in its low bits, and only those that share a hash are compared as text.
    """
    low_bits = 2**31 - 1

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*_trigram_at(start)), 31).bitwiseOR(start)

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(low_bits).cast("int")
        return struct(
            concat_ws(" ", *_trigram_at(start)).alias("phrase"), start.alias("start")
        )

    starts = when(size("tokens") >= 3, sequence(lit(0), size("tokens") - 3))
    suspects = _filter_duplicate_keys(
        col("hashes"), lambda entry: shiftright(entry, 31)
    )
    repeats = _filter_duplicate_keys(col("phrases"), lambda entry: entry["phrase"])[
        "start"
    ]
    covered = flatten(
        transform(repeats, lambda start: array(start, start + 1, start + 2))
    )
    return (
        rows.withColumn("hashes", sort_array(transform(starts, hashed)))
        .withColumn("phrases", sort_array(transform(suspects, spelled)))
        .withColumn("repeated", array_distinct(covered))
    )


def _count_matches(strings: str, pattern: str) -> Column:
    return size(F.filter(strings, lambda string: string.rlike(pattern)))


def build_ledger(
    docs: DataFrame, carry: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return for each input row the ``carry`` columns, the measurements and ``failed_bits``.

    This is one pass without a shuffle; write the result down to use it more than once. Every row
    is judged alone and on its whole text, so null ids and repeated rows pass through as they are.
    A null or empty text measures zero throughout and is too short. Other columns are ignored.
    """
    text = col("text")
    tokens = col("tokens")
    lines = col("lines")
    parts = {
        "tokens": split_words(text),
        "lines": F.filter(F.split(text, "\n"), has_word),
        "unusual": regexp_replace(text, "[a-z ]+", ""),
    }
    endings = transform(lines, lambda line: right(rtrim(line, lit(" \t\r")), lit(3)))
    texts = docs.select(struct(*carry).alias("carried"), text).fillna("", ["text"])
    split = _with_repeated_positions(texts.withColumns(parts)).withColumn(
        "endings", endings
    )
    measures = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": _count_matches("lines", r"^[ \t]*+[-*•] "),
        "n_repeat_words": coalesce(array_size("repeated"), lit(0)),
        **{
            name: count_matches(text, pattern)
            for name, pattern in _PHRASE_PATTERNS.items()
        },
        **{
            name: count_matches(col("unusual"), pattern)
            for name, pattern in _CHARACTER_PATTERNS.items()
        },
        **{
            name: _count_matches("endings", pattern)
            for name, pattern in _LINE_ENDING_PATTERNS.items()
        },
    }
    # A filter on the ledger can't be pushed through this generator. Otherwise the optimizer would
    # copy the measuring into it, once for each rule and once for each word.
    entry = struct(
        *(value.cast("long").alias(name) for name, value in measures.items())
    )
    return mark_failures(split.select("carried.*", inline_outer(array(entry))))


def mark_failures(measured: DataFrame) -> DataFrame:
    """Set ``failed_bits`` from the measurements. A stored ledger so catches up with new rules."""
    bits = [
        when(expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    ]
    return measured.withColumn("failed_bits", reduce(operator.add, bits).cast("long"))


def rule_names(bits: Column) -> Column:
    """Spell out bits as the comma-separated names of their rules."""
    return concat_ws(
        ",", *(when(bits.bitwiseAND(bit) > 0, name) for name, bit in RULE_BITS.items())
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the verdict ``kept`` and the ``policy_version`` that gave it."""
    verdict = {
        "kept": policy.keeps(col("failed_bits")),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(verdict)


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that the policy keeps, unchanged and with all their columns."""
    ledger = build_ledger(docs, [struct("*").alias("doc")])
    return apply_policy(ledger, policy).filter("kept").select("doc.*")


def _aggregate_by_failed_rules(ledger: DataFrame) -> DataFrame:
    """Shrink a ledger to one row for each combination of failed rules."""
    return ledger.groupBy("failed_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _conditional_totals(prefix: str, condition: Column) -> list[Column]:
    return [
        F.sum(when(condition, col(unit)).otherwise(0)).alias(f"{prefix}_{unit}")
        for unit in ("docs", "words")
    ]


def ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Report for each rule that ever fails what the policy would keep in addition without it.

    ``implied_rules`` are the others that fail whenever it does.
    """
    bits, bit = col("failed_bits"), col("bit")
    rules = map_from_arrays(lit(list(RULE_BITS)), lit(list(RULE_BITS.values())))
    other_bits = bits.bitwiseXOR(bit)
    return (
        _aggregate_by_failed_rules(ledger)
        .select("*", explode(rules).alias("rule", "bit"))
        .filter(bits.bitwiseAND(bit) > 0)
        .groupBy("rule")
        .agg(
            *_conditional_totals("failed", lit(True)),
            *_conditional_totals(
                "rescued", policy.keeps(other_bits) & ~policy.keeps(bits)
            ),
            rule_names(bit_and(other_bits)).alias("implied_rules"),
        )
    )


def compare_policies(
    ledger: DataFrame, current: Policy = STANDARD, others: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report what each policy keeps, and what it gains and loses against the current one."""
    bits, kept = col("failed_bits"), col("kept")
    verdicts = [
        struct(
            lit(policy.version).alias("policy_version"),
            policy.keeps(bits).alias("kept"),
        )
        for policy in others
    ]
    return (
        _aggregate_by_failed_rules(ledger)
        .select("*", inline(array(*verdicts)))
        .groupBy("policy_version")
        .agg(
            *_conditional_totals("kept", kept),
            *_conditional_totals("gained", kept & ~current.keeps(bits)),
            *_conditional_totals("lost", ~kept & current.keeps(bits)),
        )
    )

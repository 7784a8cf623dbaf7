"""Secret scanning with a trigram inverted index.

The index is partitioned by document, as in code search engines: each segment holds about a megabyte
of text and a posting list per trigram. Common trigrams therefore never become hot keys, and
postings are co-located with their texts, so no shuffle is needed. Each rule compiles to a Boolean
query over the posting lists, and its regex runs only on the documents that match that query.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_union,
    coalesce,
    col,
    explode_outer,
    inline,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

from clickstrata.llm.spans import SPANS, Span, mask
from clickstrata.llm.tables import select_id_and_text
from clickstrata.llm.tasks import Columns, map_slices
from clickstrata.llm.trigram_query import MATCH_ALL, AnyOf, Query, required_trigrams
from clickstrata.llm.words import run_starts, sorted_unique

SEGMENT_BYTES = 2**20

_SEGMENT_SCHEMA = (
    "docs array<struct<doc_id: long, text: string>>, postings map<int, array<short>>"
)


def _entropy(value: str) -> float:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost non-overlapping matches of ``pattern``.

    A match is dropped if the secret captured by ``group`` is shorter than ``min_length``, or has
    fewer than ``min_entropy`` bits of entropy per character.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    def find(self, text: str) -> Iterator[Span]:
        """Yield a span for each match of the rule in the text."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            secret = match[self.group] or ""
            if len(secret) >= self.min_length and _entropy(secret) >= self.min_entropy:
                yield Span(self.kind, *match.span())


# Credential assignments, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules, plus published formats of common tokens and generic high-entropy strings.
RULES = (
    *BASE_RULES,
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\s\w+/=]*(-----END [A-Z ]+-----)?",
    ),
    Rule("github", r"\b(gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{50,})"),
    Rule("gitlab", r"\bglpat-[\w-]{20,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule(
        "bearer",
        r"(?i)\bbearer +([\w.~+/-]+=*)",
        group=1,
        min_length=20,
        min_entropy=3.5,
    ),
    Rule("url", r"://[^\s/:@]+:([^\s/@]+)@", group=1, min_length=4),
    Rule("random", r"\b[A-Za-z0-9+/]{40,}={0,2}", min_entropy=4.6),
)


def _build_index_segment(docs: pa.RecordBatch) -> Columns:
    """Index a slice of documents by sorting packed ``trigram << 16 | doc_index`` integers."""
    texts = pc.ascii_lower(docs["text"]).cast(pa.large_binary()).to_pylist()
    content = np.frombuffer(b"".join(texts), np.uint8)
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int16), list(map(len, texts))
    )
    entry_chunks = []
    for start in range(0, len(content) + 1, SEGMENT_BYTES):
        window = slice(start, start + SEGMENT_BYTES + 2)
        byte_values = content[window].astype(np.int32)
        doc_index = doc_indices[window]
        trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
        entries = trigrams.astype(np.int64) << 16 | doc_index[2:]
        entry_chunks.append(sorted_unique(entries[doc_index[:-2] == doc_index[2:]]))
    entries = sorted_unique(np.concatenate(entry_chunks))
    starts = run_starts(entries >> 16)
    posting_lists = pa.ListArray.from_arrays(
        [*starts, len(entries)], entries.astype(np.int16)
    )
    keys = pa.array(entries[starts] >> 16, pa.int32())
    return {
        "docs": pa.ListArray.from_arrays([0, len(texts)], docs.to_struct_array()),
        "postings": pa.MapArray.from_arrays([0, len(keys)], keys, posting_lists),
    }


def build_index(docs: DataFrame) -> DataFrame:
    """Build the trigram index, one row per segment. It can be stored and reused with new rules."""
    return map_slices(
        select_id_and_text(docs), _build_index_segment, _SEGMENT_SCHEMA, SEGMENT_BYTES
    )


def _matching_positions(query: Query) -> Column:
    """Return the positions of a segment's documents that satisfy a query."""
    if isinstance(query, bytes):
        posting_list = try_element_at("postings", lit(int.from_bytes(query)))
        return coalesce(posting_list, array().cast("array<short>"))
    if query == MATCH_ALL:
        return sequence(lit(0), size("docs") - 1).cast("array<short>")
    first, *rest = map(_matching_positions, query.parts)
    combine = array_union if isinstance(query, AnyOf) else array_intersect
    return aggregate(array(*rest), first, lambda left, right: combine(left, right))


def find_candidates(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``text`` and the indices of the ``rules`` that may match the text."""
    matches = array(
        *(_matching_positions(required_trigrams(rule.pattern)) for rule in rules)
    )
    rule_indices = lit(list(range(len(rules))))

    def with_candidate_rules(doc: Column, position: Column) -> Column:
        def is_candidate(rule_index: Column) -> Column:
            return array_contains(col("passing")[rule_index], position.cast("short"))

        return doc.withField("rules", F.filter(rule_indices, is_candidate))

    # The generator ensures that posting lists are intersected once per segment, not per document.
    segments = index.select("docs", explode_outer(array(matches)).alias("passing"))
    return segments.select(inline(transform("docs", with_candidate_rules)))


def scan(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each document's ``spans``, sorted by start and then by rule, and its ``masked_text``.

    ``masked_text`` is null for documents with no matches.
    """
    if not rules:
        raise ValueError("there are no rules to scan for")

    def verify(docs: pa.RecordBatch) -> Columns:
        spans, masked_texts = [], []
        for text, rule_indices in zip(
            docs["text"].to_pylist(), docs["rules"].to_pylist()
        ):
            matches = [
                span
                for rule_index in rule_indices
                for span in rules[rule_index].find(text)
            ]
            spans.append(sorted(matches, key=lambda span: span.start))
            masked_texts.append(mask(text, matches) if matches else None)
        return {"doc_id": docs["doc_id"], "spans": spans, "masked_text": masked_texts}

    candidate_text = when(size("rules") > 0, col("text"))
    candidates = find_candidates(index, rules).withColumn("text", candidate_text)
    return map_slices(
        candidates, verify, f"doc_id long, spans {SPANS}, masked_text string"
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Index and scan texts in one pass, without truncation; see ``scan`` for the output.

    Returns one row per input row, including duplicates and rows with null ids. Null or empty text
    has no spans. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return scan(build_index(docs), rules)

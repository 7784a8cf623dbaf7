"""Synthetic labelled sentences for training a PII detector when no annotated data is available.

All values are randomly generated, not taken from real people. PII values are mixed with hard
negatives such as dates, amounts and order numbers, with and without a preceding context keyword.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickstrata.llm.pii_candidates import extract_digits, iban_checksum, passes_luhn
from clickstrata.llm.spans import SPANS, Span
from clickstrata.llm.tasks import Columns, map_slices

# Each template is (kind, context prefixes, value formats); kind is None for hard negatives.
# Placeholders: # is a digit, N a digit from 2 to 9, ~ a word, ! a Luhn digit, ?? an IBAN checksum.
_TEMPLATES = (
    (
        "email",
        "||email: |write to |contact |courriel : ",
        "~@~.com|~.~@~.co.uk|~é@~.fr|~ @ ~.org|~ [at] ~ [dot] com|~(at)~.de|~ at ~ dot net",
    ),
    ("email", "email |mail: ", "~ at ~.com|~.~ at ~.org"),
    (
        "phone",
        "|||phone: |call |Tel. |fax |Telefon |móvil ",
        "(N##) N##-####|N##-N##-####|N##.N##.####|+1 (N##) N##-####|+1-N##-N##-####|+N###########"
        "|+44 20 #### ####|+49 N# #######|+33 # ## ## ## ##|0# ## ## ## ##|0N# #### ####"
        "|0N##/#######",
    ),
    (
        "phone",
        "phone |tel: |mobile: |call ",
        "N#########|N##-####|N## ### ###|0N########",
    ),
    (
        "card",
        "||card |Visa |tarjeta ",
        "4##############!|5### #### #### ###!|4###-####-####-###!|4###.####.####.###!"
        "|37## ###### ####!",
    ),
    (
        "card",
        "card number |credit card: |Kreditkarte ",
        "4### #### #### ####|5###############",
    ),
    (
        "ssn",
        "|SSN |social security number ",
        "1##-##-####|2##-##-####|4##-##-####|5##-##-####",
    ),
    ("ssn", "SSN: |social security no. ", "3########|5## ## ####"),
    (
        "iban",
        "|IBAN |account ",
        "DE?? #### #### #### #### ##|GB??WEST##############|ES??####################",
    ),
    ("ip", "||from |IP ", "1##.N#.1##.#|N#.1##.1##.N#|1##.#.#.1##"),
    (
        "ip",
        "|from |IP |host ",
        "2001:db8::#a#:###|2001:db8:##:#f:###:a#:##:#e##|fe80::#c##:##",
    ),
    (
        None,
        "||on |date: ",
        "202#-0N-1#|1#.0N.202#|0N/2#/19##|202#-0N-2# 1#:3#:0#|1#:2#:4#|19##-202#|#a:#b:##:c#:##:#f",
    ),
    (
        None,
        "||total |$|€ ",
        "N ### ###|N## ### ### EUR|N.###.###.###|N######.##|N.#########",
    ),
    (
        None,
        "|||order |invoice |tracking |serial |id ",
        "N######|N########|1#########|N###########|1############|N###############|~#########",
    ),
    (
        None,
        "order |ref |SKU |serial |ISBN |version |build ",
        "N##-N##-####|N##-##-####|####-####-####-####|978-#-###-#####-#|1#.#.#####.###",
    ),
    (
        None,
        "",
        "## ## ### # ####|#### #### ####|### ## # ### ##|19## 19## 20##|XK## #### ####",
    ),
    (None, "", "#|N#|N##|20##"),
    (None, "||look |sold ", "~ at ~.com|~ at ~.~|~ at #.##|~ @ #.##"),
)

_SYLLABLES = (
    "an",
    "bel",
    "cor",
    "da",
    "en",
    "fi",
    "gur",
    "lo",
    "mi",
    "nor",
    "ra",
    "sen",
    "tu",
)


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def _generate_value(rng: random.Random, value_format: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        return (
            _generate_word(rng)
            if match[0] == "~"
            else str(rng.randint(2 * (match[0] == "N"), 9))
        )

    value = re.sub(r"[#N~]", fill_placeholder, value_format)
    if value.endswith("!"):
        candidates = (f"{value[:-1]}{digit}" for digit in range(10))
        return next(
            candidate
            for candidate in candidates
            if passes_luhn(extract_digits(candidate))
        )
    if "??" in value:
        return value.replace(
            "??", f"{98 - iban_checksum(value.replace('??', '00')):02d}"
        )
    return value


def made_up_example(seed: int) -> tuple[str, list[Span]]:
    """Return a synthetic sentence containing three values, and the spans of those that are PII."""
    rng, text, spans = random.Random(seed), "", []
    for kind, prefixes, formats in rng.choices(_TEMPLATES, k=3):
        text += "".join(f"{_generate_word(rng)} " for _ in range(rng.randint(-2, 9)))
        text += rng.choice(prefixes.split("|"))
        value = _generate_value(rng, rng.choice(formats.split("|")))
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", ", ", ". ", "\n"])
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, count: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` deterministic rows of ``doc_id``, ``text`` and ``spans``."""

    def generate_batch(batch: pa.RecordBatch) -> Columns:
        texts, spans = zip(*map(made_up_example, batch["id"].to_pylist()))
        return {"doc_id": batch["id"], "text": texts, "spans": spans}

    seeds = spark.range(first_seed, first_seed + count)
    return map_slices(seeds, generate_batch, f"doc_id long, text string, spans {SPANS}")

"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size key offset range epoch doc row kept spans rules tokens lines count cluster copy block "
    "node label n_words failed_bits fingerprint weight cut words ids shard slot"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with twelve words per line, ending each line with a full stop."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiolnrstm")
    words = [
        f"w{rng.randrange(vocabulary):03d}".translate(digits_to_letters)
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


def make_docs_table(rows: list[tuple]) -> pa.Table:
    """Create an Arrow table of documents from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (row[0], row[1], "en", (*row, "web")[2], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of documents, with extra columns to expose name collisions."""
    extra_cols = dict.fromkeys([*CONFLICTING_COLUMNS, "dotted.name"], lit("extra"))
    return spark.createDataFrame(make_docs_table(rows)).withColumns(extra_cols)


# Edge-case rows with unique IDs.
EDGE_CASE_TEXT_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r ", None),
    (4, "one", None),
    (5, "Two WORDS", "b"),
    (6, "two\twords\n", "b"),
    (7, "É é 😀 x\x1cy\x85z \x00 <|endoftext|>", "é"),
    (8, generate_text(8, 120), "b"),
    (9, generate_text(8, 120), "c"),
    (-10, generate_text(10, 30_000), "a"),
    (11, "x" * 300_000, "c"),
    (2**63 - 1, "la la la la la\nla la la la la\n\n\nla la la la la\r", "😀"),
]

# The rows above, plus rows with null and duplicate IDs.
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXT_ROWS,
    (None, generate_text(20, 70), "b"),
    (None, None, None),
    *[(30, generate_text(30, 60), "c")] * 3,
    (30, generate_text(31, 60), "c"),
]


def assert_matches_corpus_sql(
    df: DataFrame, data_dir: str, sql: str, table: str = "documents"
) -> None:
    """Assert that a DataFrame's columns and rows match the reference SQL run on ``table``."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())

"""Small test corpora. All text is synthetic, built from invented words."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhaul.sources.tables import table_path
from tests.awkward import frame
from tests.compare import assert_rows

VOCABULARY = list(
    map("".join, product("bdfgklmnprst", "aeiou", "lmnrs", ["", "a", "et"]))
)

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """
    block bucket context copies count group held_out host id key label length logit node number
    order path payload piece place position rank row score seed shingles sketch start text_key words
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "bal"),
    (5, generate_text(5, 30)),
    (5, generate_text(5, 30)),
    (None, generate_text(6, 30)),
    (
        -7,
        "ÉCOLE école İx 日本語　語 \U0001f600 a\x00b  <|endoftext|> it's\n \nBAL, é x ",
    ),
    (8, generate_text(8, 60_000)),
    (9, "x" * 50_000),
    (2**62, "bal " * 3_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ID and text, plus columns that must be ignored."""
    return add_conflicting_columns(
        frame(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own columns."""
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_matches_corpus_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match a DuckDB query on the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = connection.sql(sql)
        assert actual_df.columns == list(expected.columns)
        assert_rows(actual_df, expected.fetchall())

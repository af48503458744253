"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.statements import statement
from tests.support import build_arrow_table, get_query_plan

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally or return.
CLASHING_COLUMNS = """
    row doc_key range on_edge content run kept key hash position size target weight time epoch
    count score label language seed bucket pivots region node turn n_tokens term code payload page
""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate synthetic text. With the default vocabulary, different seeds share no n-grams."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def replace_random_words(text: str, seed: int, num_changes: int) -> str:
    """Replace `num_changes` randomly chosen words with new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, blank, short, non-ASCII and very long texts, including duplicates."""
    return [
        None,
        "",
        " \t\r\n",
        "\n\n",
        "one",
        "ONE",
        "Ärger\u00a0im Büro 😀 漢字",
        "ärger\u00a0im Büro 😀 漢字",
        "nul\0byte and\x0bother\x0cblanks here too",
        "x" * 70_000,
        "la " * 300,
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(1, 80).replace(" ", "\n"),
        generate_text(2, 60_000),
    ]


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional language and source."""
    return spark.createDataFrame(_to_arrow_table(rows), SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit("of"), F.lit(name)) for name in CLASHING_COLUMNS}
    )


def write_corpus(corpus_dir: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(_to_arrow_table(rows), corpus_dir / "documents.parquet")
    return str(corpus_dir)


def run_duckdb_statement(query_name: str, corpus_dir: str) -> list[tuple]:
    """Run the named query's SQL statement in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        return connection.sql(statement(query_name)).fetchall()


def assert_built_in_only(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert not any(
        keyword in plan for keyword in ("Python", "InArrow", "InPandas", "Cartesian")
    )


def _to_arrow_table(rows: Iterable[tuple]):
    columns = ("doc_id", "text", "lang", "source")
    return build_arrow_table((dict(zip(columns, row)) for row in rows), SCHEMA)

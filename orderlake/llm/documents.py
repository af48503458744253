"""Shared document conventions: word tokenization, sort order and unique keys."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

# Words are separated by ASCII whitespace only.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory."""
    return spark.read.parquet(posixpath.join(corpus_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def id_order() -> Column:
    """Return `doc_id` as a sort key that puts nulls last."""
    return F.coalesce("doc_id", F.lit(MAX_DOC_ID))


def to_document_rows(docs: DataFrame) -> DataFrame:
    """Project each row to `doc_id`, `text` and `row`, a struct of the original columns.

    Nesting the caller's columns avoids name collisions with an operator's. Spark prunes the struct
    if it is unused.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty(),
        F.struct("*").alias("row"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate the output of `to_document_rows` and add a unique join key, `doc_key`.

    Rows with the same id and text count as one document. Rows with a duplicate or null id but
    different text are separate documents. The key is the id wherever that is unique, so a table
    with unique, non-null ids needs only one pass over the ids and no shuffle of the text.
    """
    rows = to_document_rows(docs)
    ambiguous_ids = rows.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    if ambiguous_ids.isEmpty():
        return rows.withColumn("doc_key", id_order())
    flagged = lookup_join(rows, materialize(ambiguous_ids), "doc_id", spread="text")
    is_unique = F.expr("doc_id IS NOT NULL AND count IS NULL")
    deduplicated = (
        flagged.filter(~is_unique)
        .groupBy("doc_id", "text")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .withColumn("doc_key", F.xxhash64("doc_id", "text"))
    )
    unique_rows = (
        flagged.filter(is_unique).drop("count").withColumn("doc_key", id_order())
    )
    return unique_rows.unionByName(deduplicated)

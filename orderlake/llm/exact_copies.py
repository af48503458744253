"""Sort-based exact deduplication, using only built-in Spark functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Rows are range-partitioned on the normalized bytes using sampled splitters, Spark's external
sort makes duplicates adjacent, and each row's full content is compared with the previous row's.
Equality never relies on a hash.

The splitters include the id to avoid skew, so a heavily duplicated text can span many ranges. The
first rows of the runs on range boundaries are then compared with each other, again by full content.

Fully identical rows are counted separately, and one of them is kept. Null text is treated as
empty. A row with a null id is kept only if none of its duplicates has an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import to_document_rows, id_order
from orderlake.llm.ranges import repartition_by_range_id, with_range_id
from orderlake.sources.scratch import materialize

# Length of the text prefix in a splitter. Texts that share a prefix are distinguished by hash.
SPLITTER_BYTES = 32
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalize_text(text: Column) -> Column:
    """Collapse whitespace runs to single spaces and cast to binary for comparison."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id` (the group's retained id), `group_size` and `kept` for each row.

    `text_sha256` is the digest of the normalized text.
    """
    runs = _sort_into_runs(to_document_rows(docs).drop("row"), F.col("text"))
    run_window = Window.partitionBy("run", "range")
    local_groups = materialize(
        runs.select(
            "doc_id",
            "range",
            "run",
            "starts_run",
            F.sha2("content", 256).alias("text_sha256"),
            F.expr("if(starts_run AND on_edge, content, NULL) AS content"),
        ).withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": F.count("*").over(run_window),
            }
        )
    )
    # Each range has at most two boundary runs, which bounds the collected list and the broadcast.
    boundary_runs = (
        local_groups.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.collect_list(F.struct("range", "run")).alias("runs"),
            F.min("range").alias("first_range"),
            F.min("keep_id").alias("joined_id"),
            F.sum("group_size").alias("joined_size"),
        )
        .select(F.inline("runs"), "first_range", "joined_id", "joined_size")
    )
    return local_groups.join(
        F.broadcast(boundary_runs), ["range", "run"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(joined_id, keep_id) AS keep_id",
        "coalesce(joined_size, group_size) AS group_size",
        "starts_run AND range = coalesce(first_range, range) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the original rows that `find_duplicate_groups` keeps. The sort shuffles full rows."""
    rows = to_document_rows(docs).drop("text")
    rows = rows.withColumn("tie_breaker", F.xxhash64(F.to_json("row")))
    run_starts = _sort_into_runs(rows, F.col("row.text"), "tie_breaker").filter(
        "starts_run"
    )
    boundary_rows = (
        run_starts.filter("on_edge")
        .groupBy("content")
        .agg(F.min_by("row", "range").alias("row"))
    )
    return (
        run_starts.filter("NOT on_edge")
        .select("row")
        .union(boundary_rows.select("row"))
        .select("row.*")
    )


def _sort_into_runs(rows: DataFrame, text: Column, *tie_breakers: str) -> DataFrame:
    """Sort each range by normalized `content` and label duplicates with `run` and `starts_run`."""
    content = normalize_text(text)
    prefix = F.substring(content, 1, SPLITTER_BYTES).alias("beginning")
    ranged = with_range_id(
        rows, F.struct(prefix, F.xxhash64(content).alias("rest")), id_order()
    )
    range_window = Window.partitionBy("range").orderBy(
        "content", "id_order", *tie_breakers
    )
    cumulative_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        repartition_by_range_id(ranged)
        .withColumns({"content": content, "id_order": id_order()})
        .withColumn(
            "starts_run",
            ~F.lag("content").over(range_window).eqNullSafe(F.col("content")),
        )
        .withColumn("run", F.count_if("starts_run").over(cumulative_window))
    )

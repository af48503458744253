"""Queries that run each operator on a corpus directory's tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.curriculum import plan_mix, build_ramp_schedules
from orderlake.llm.documents import read_table
from orderlake.llm.exact_copies import find_duplicate_groups
from orderlake.llm.jaccard_join import find_near_duplicate_groups
from orderlake.llm.packing import plan_batches
from orderlake.llm.repeated_lines import apply_bitmaps, build_keep_bitmaps
from orderlake.llm.repeated_passages import remove_repeated_passages
from orderlake.llm.token_shards import write_token_shards
from orderlake.llm.toxicity import ToxicityClassifier, fit_classifier
from orderlake.llm.warc import read_pages, resolve_revisits, write_archives
from orderlake.sources.scratch import materialize, create_scratch_folder

# Hold out the labels of 20% of documents from training to evaluate the model.
IS_HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 5 = 0, false)"


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in a mix ramping up to weights 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    mix = plan_mix(docs, build_ramp_schedules(docs))
    draw_stats = mix.draws.groupBy("doc_key").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    return (
        mix.sizes.join(draw_stats, "doc_key", "left")
        .fillna({"taken": 0})
        .drop("doc_key", "source")
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token shards, then read back each document's location and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    shards = write_token_shards(docs, create_scratch_folder(spark, "tokens"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)


def bucketed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training sequence's length bucket, batch and row index within the batch."""
    return plan_batches(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read back each page's record and payload digest."""
    archives = write_archives(
        read_table(spark, sf_dir, "pages"), create_scratch_folder(spark, "archives")
    )
    pages = materialize(read_pages(archives).drop("url", "payload"))
    return resolve_revisits(
        pages, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(response.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(response.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "response.page_id AS refers_to",
        "status",
    )


def toxicity_classifier(spark: SparkSession, sf_dir: str) -> ToxicityClassifier:
    """Fit the toxicity classifier on the corpus labels, excluding the holdout set."""
    train_labels = read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return fit_classifier(read_table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predictions at the 0.5 and per-language thresholds."""
    predictions = toxicity_classifier(spark, sf_dir).verdicts()
    return predictions.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "threshold",
        "rejected",
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the 50-word passages that occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).drop(
        "doc_key"
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it is linked to."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents")).drop(
        "doc_key", "kept"
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_duplicate_groups(read_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, count the lines that occur in an earlier document and hash the remaining text."""
    docs = read_table(spark, sf_dir, "documents")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )

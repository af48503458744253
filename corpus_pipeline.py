"""Build training batches from raw documents: filter, deduplicate (exact and near), mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder with the `documents`
and `labels` tables. Every stage except the last preserves the `documents` schema.

Run it with `spark-submit corpus_pipeline.py CORPUS OUTPUT` to write the training batches.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.curriculum import plan_mix, build_ramp_schedules
from orderlake.llm.documents import read_table
from orderlake.llm.exact_copies import drop_exact_duplicates
from orderlake.llm.jaccard_join import drop_near_duplicates
from orderlake.llm.packing import fill_batches, plan_batches, storage_order
from orderlake.llm.queries import toxicity_classifier
from orderlake.session import build_session
from orderlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below their language's toxicity threshold."""
    return toxicity_classifier(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and return them in training order."""
    return plan_mix(docs, build_ramp_schedules(docs)).in_training_order()


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every sequence to a batch, keeping the training order within each length bucket."""
    return plan_batches(docs, order=storage_order(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run_stages(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Run all stages, materializing each to shared storage, and return the results by name."""
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = materialize(stage(spark, docs, sf_dir))
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents` and return each training sequence's batch assignment."""
    return run_stages(spark, sf_dir)["packing"]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn a corpus into padded batches of token ids."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the tables `plan` and `batches`"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    results = run_stages(spark, args.corpus)
    results["packing"].write.parquet(f"{args.output}/plan")
    fill_batches(results["packing"], results["mixing"]).write.parquet(
        f"{args.output}/batches"
    )


if __name__ == "__main__":
    main()

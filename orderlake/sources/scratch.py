"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Sequence
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.sources.files import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MOUNT_SETTING = "spark.orderlake.mount.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    If none is set, fall back to a temporary folder in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return FileSystemClient(spark).create_temporary_folder(
        get_checkpoint_folder(spark), f"orderlake-{purpose}"
    )


def create_mounted_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder that every node can access as a local path, as SQLite requires.

    Use the configured mount, or fall back to the checkpoint folder, which must then be mounted.
    """
    mount = urlparse(
        spark.conf.get(MOUNT_SETTING, None) or get_checkpoint_folder(spark)
    )
    if mount.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {MOUNT_SETTING} to a folder that every machine has mounted"
        )
    return FileSystemClient(spark).create_temporary_folder(
        f"file:{mount.path}", f"orderlake-{purpose}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Writing Parquet instead of checkpointing gives downstream steps column pruning and accurate
    size statistics for join planning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_control_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small control DataFrame (e.g. one row per file) that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns)

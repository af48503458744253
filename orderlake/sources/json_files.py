"""Read JSON array files, and read and write JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.sources.files import FileSystemClient


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files that each contain one JSON array of records. Malformed JSON fails the job."""
    return spark.read.options(multiLine=True, mode="FAILFAST").schema(schema).json(path)


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with JSON Lines, which is splittable, unlike a JSON array."""
    FileSystemClient(df.sparkSession).require_only(folder, "part-*.json*")
    df.write.option("ignoreNullFields", False).mode("overwrite").json(folder)


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files. Malformed JSON fails the job."""
    return spark.read.option("mode", "FAILFAST").schema(schema).json(folder)

"""Direct file I/O from tasks, for formats that Spark has no writer for.

Files are content-addressed and get their final name only once complete, so task retries are
idempotent. Readers use a manifest committed by Spark, so orphaned files from a lost executor are
never read.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.sizes import shuffle_partitions
from orderlake.sources.files import FileSystemClient, temp_sibling_path

_MANIFEST = "manifest"


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path, raising if it holds committed output.

    A folder left behind by a failed run can be reused.
    """
    fs = FileSystemClient(spark)
    if fs.names(posixpath.join(folder, _MANIFEST)):
        raise FileExistsError(f"{folder} already holds a finished output")
    return fs.qualified(folder)


def write_file(folder: str, suffix: str, content: bytes) -> str:
    """Write `content` to a content-addressed file in `folder` and return the file name."""
    name = hashlib.sha256(content).hexdigest()[:32] + suffix
    fs, folder_path = _locate(folder)
    fs.create_dir(folder_path)
    path = posixpath.join(folder_path, name)
    temp_path = temp_sibling_path(path)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
    return name


def open_file(path: str) -> pa.NativeFile:
    """Open a file as a raw byte stream."""
    fs, file_path = _locate(path)
    return fs.open_input_stream(file_path, compression=None)


def write_manifest(files_df: DataFrame, folder: str) -> None:
    """Atomically commit the manifest. `files_df` has one row per file, with a `name` column."""
    manifest_path = posixpath.join(folder, _MANIFEST)
    temp_path = temp_sibling_path(manifest_path)
    files_df.write.parquet(temp_path)
    FileSystemClient(files_df.sparkSession).move(temp_path, manifest_path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's manifest and add each committed file's fully qualified `path`."""
    files_df = spark.read.parquet(posixpath.join(folder, _MANIFEST))
    return files_df.withColumn(
        "path", F.concat(F.lit(f"{FileSystemClient(spark).qualified(folder)}/"), "name")
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Distribute files across all tasks.

    By default, Spark would partition by the size of the listing rather than of the files.
    """
    return files_df.repartition(shuffle_partitions(files_df))


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and path.

    Hadoop paths are not percent-encoded and use the `s3a` scheme for S3.
    """
    uri = quote(re.sub("^s3a:", "s3:", path), safe=":/@")
    return FileSystem.from_uri(path if path.startswith("/") else uri)

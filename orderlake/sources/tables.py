"""Parquet-backed tables that are overwritten or upserted one batch at a time.

Each write produces one `batch=N` partition. Its files are staged and committed only after the job
succeeds, so a failed job leaves existing rows intact and a table can be rebuilt from itself.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from itertools import dropwhile

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.times import shop_time_literal
from orderlake.operators.sizes import fits_broadcast, input_bytes
from orderlake.sources.buckets import (
    BUCKET_BYTES,
    BucketSpec,
    bucket_count,
    parquet_options,
)
from orderlake.sources.files import FileSystemClient, temp_sibling_path
from orderlake.sources.scratch import create_empty_df, create_scratch_folder

# Number of change batches at which they are merged into a single batch.
MERGE_BATCH_THRESHOLD = 24
# Changes are compacted into the snapshot once they reach both this size ratio and a minimum size.
COMPACTION_RATIO_THRESHOLD = 0.25
COMPACT_MIN_BYTES = 64 << 20


class Table:
    """A table stored as numbered batches. One that is always fully overwritten has only batch 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self.batches())

    def batches(self) -> list[int]:
        """Return the stored batch numbers in ascending order."""
        return sorted(
            int(name.removeprefix("batch=")) for name in self._files.names(self.path)
        )

    def folder(self, number: int) -> str:
        """Return the partition path of a batch."""
        return f"{self.path}/batch={number}"

    def size(self) -> int:
        """Return the stored size in bytes."""
        return sum(self._files.size(self.folder(number)) for number in self.batches())

    def read(self) -> DataFrame:
        return self.read_numbered().drop("batch")

    def read_numbered(self) -> DataFrame:
        """Read all rows, including the `batch` partition column."""
        if self._schema is not None:
            return self.spark.read.schema(self._schema).parquet(self.path)
        df = self.spark.read.parquet(self.path)
        self._schema = df.schema
        return df

    def schema(self) -> StructType:
        """Return the schema without the `batch` partition column."""
        return (self._schema or self.read_numbered().schema)[:-1]

    def query(self) -> str:
        """Return SQL that reads the table as of execution time, for use in view definitions."""
        return f"SELECT * EXCEPT (batch) FROM parquet.`{self.path}`"

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's rows and schema."""
        self.write_batch(rows, 0)

    def write_batch(
        self, rows: DataFrame, number: int, buckets: BucketSpec | None = None
    ) -> None:
        """Write one batch, overwriting any previous attempt."""
        batch_df = rows.withColumn("batch", F.lit(number))
        folder = self.folder(number)
        if buckets or self._files.exists(folder):
            previous_files = self._files.names(folder)
            if buckets:
                buckets.overwrite(self.path, batch_df, "batch")
            else:
                writer = batch_df.write.option("partitionOverwriteMode", "dynamic")
                writer = writer.options(**parquet_options(rows))
                writer.parquet(self.path, "overwrite", partitionBy="batch")
            if self._files.names(folder) == previous_files:
                # An empty dynamic partition overwrite is a no-op, which would leave stale rows.
                create_empty_df(self.spark, rows.schema).write.mode(
                    "overwrite"
                ).parquet(folder)
        else:
            staging_path = temp_sibling_path(folder)
            rows.write.options(**parquet_options(rows)).parquet(staging_path)
            self._files.move(staging_path, folder)
        self._schema = batch_df.schema


class KeyedTable:
    """A merge-on-read table: a snapshot plus change batches, where the latest batch per key wins.

    A daily file updates orders of almost every age, so rewriting the affected partitions would
    rewrite the table. An upsert therefore writes only its own rows, and `compact_if_due` compacts
    them periodically. Previously read DataFrames remain valid after an upsert, but not after a
    replace or compaction. Keys are never null; a key may have a few rows.

    The snapshot is bucketed by key, so reading the table and grouping it by key shuffle only the
    changes. Each bucket is sorted by `sort_by`, by default the first key column, so that a filter
    on that column skips most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.sort_by = sort_by or self.key[0]
        self._files = FileSystemClient(spark)
        # Changes are stored in a hidden subfolder of the data they update. Overwriting a folder
        # also removes its changes, so an interruption cannot leave a mix of old and new data.
        self._snapshot = Table(spark, path)
        self._merged = Table(spark, f"{self._snapshot.folder(0)}/_changes")
        self._recent = Table(spark, f"{self._merged.folder(0)}/_changes")

    def exists(self) -> bool:
        return self._snapshot.exists()

    def batches(self) -> list[int]:
        """Return the batch numbers of the snapshot (batch 0) and the unmerged changes."""
        return self._snapshot.batches() + self._recent.batches()

    def buckets(self) -> BucketSpec | None:
        """Return the snapshot's bucket spec, or None if unknown."""
        num_buckets = self._note(self._snapshot.folder(0)).get("buckets")
        return BucketSpec(self.key, self.sort_by, num_buckets) if num_buckets else None

    def read(self) -> DataFrame:
        """Read the current rows by applying the changes to the snapshot."""
        snapshot_folder, *change_folders = self._folders()
        df = self._scan(snapshot_folder)
        if buckets := self.buckets():
            df = buckets.read(snapshot_folder, df)
        if change_folders:
            changes = (
                buckets.deal(self._scan(*change_folders))
                if buckets
                else self._scan(*change_folders)
            )
            fits_in_memory = (
                bool(buckets) and input_bytes(changes) <= buckets.count * BUCKET_BYTES
            )
            # Spark preserves bucketing through a union only if the catalog table is not first.
            df = self._not_superseded(changes.unionByName(df), changes, fits_in_memory)
        return df.filter("NOT deleted").drop("version", "deleted")

    def read_batch(self, number: int) -> DataFrame:
        """Read the rows written in one batch, excluding tombstones."""
        part = self._recent if number else self._snapshot
        return (
            self._scan(part.folder(number))
            .filter("NOT deleted")
            .drop("version", "deleted")
        )

    def since(self, start_time: datetime) -> DataFrame:
        """Read the current rows whose `sort_by` value, in shop time, is at or after `start_time`.

        Each write records its maximum timestamp, so batches before the first to reach `start_time`
        are skipped. For a recent time, this prunes the snapshot and most of the changes.
        """
        *older_folders, last_folder = self._folders()
        first_folder, *later_folders = (
            *dropwhile(
                lambda folder: self._latest_time(folder) < start_time, older_folders
            ),
            last_folder,
        )
        in_range = F.col(self.sort_by) >= shop_time_literal(start_time)
        df = self._scan(first_folder).filter(in_range)
        if later_folders:
            changes = self._scan(*later_folders)
            # Out-of-range changes still supersede older rows, so keep their keys as tombstones.
            tombstones = changes.filter(~in_range | F.isnull(self.sort_by)).select(
                *self.key, "version"
            )
            df = (
                df.unionByName(changes.filter(in_range))
                .unionByName(
                    tombstones.withColumn("deleted", F.lit(True)),
                    allowMissingColumns=True,
                )
                .withColumn(
                    "latest", F.max("version").over(Window.partitionBy(*self.key))
                )
                .filter("version = latest")
            )
        return df.filter("NOT deleted").drop("version", "latest", "deleted")

    def newest(self) -> datetime | None:
        """Return the maximum `sort_by` timestamp of the current rows, or None if there is none.

        Every row of the last batch is current, so its metadata is enough unless an earlier batch
        held a later timestamp, which may since have been superseded.
        """
        *earlier_max_times, last_max_time = map(self._latest_time, self._folders())
        recorded_times = [
            time
            for time in (*earlier_max_times, last_max_time)
            if datetime.min < time < datetime.max
        ]
        if last_max_time in recorded_times and all(
            time <= last_max_time for time in earlier_max_times
        ):
            return last_max_time
        for lower_bound in (*recorded_times[-1:], datetime.min):
            if max_time := self.since(lower_bound).agg(F.max(self.sort_by)).first()[0]:
                return max_time
        return None

    def query(self) -> str:
        """Return SQL that reads the current rows at execution time, for use in view definitions."""
        folders = (
            self._snapshot.folder(0),
            self._merged.folder(0),
            f"{self._recent.path}/batch=*",
        )
        pattern = ",".join(folder.removeprefix(f"{self.path}/") for folder in folders)
        key = ", ".join(self.key)
        return f"""
            WITH stored AS (SELECT * FROM parquet.`{self.path}/{{{pattern}}}`)
            SELECT * EXCEPT (version, latest, deleted)
            FROM stored LEFT JOIN (
                SELECT {key}, max(version) AS latest FROM stored WHERE version > 0 GROUP BY {key}
            ) USING ({key})
            WHERE version = coalesce(latest, 0) AND NOT deleted
        """

    def replace(self, rows: DataFrame, lying_in: BucketSpec | None = None) -> None:
        """Replace all rows. Pass their existing key bucketing as `lying_in` to avoid a shuffle."""
        num_buckets = lying_in.count if lying_in else bucket_count(input_bytes(rows))
        buckets = BucketSpec(self.key, self.sort_by, num_buckets)
        # Add the constant columns after repartitioning to keep them out of the shuffle.
        versioned_df = buckets.deal(rows).withColumns(
            {"version": F.lit(0), "deleted": F.lit(False)}
        )
        self._write(self._snapshot, 0, versioned_df, buckets)

    def upsert(
        self,
        rows: DataFrame,
        *,
        replacing: DataFrame | None = None,
        number: int | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same key.

        Keys that occur in `replacing` but not in `rows` are deleted. A caller that numbers its
        own batches, such as a stream, passes `number`.
        """
        stored_batches = self.batches()
        if not stored_batches:
            self.replace(rows)
            return
        number = number or stored_batches[-1] + 1
        batch_df = rows.withColumn("deleted", F.lit(False))
        if replacing is not None:
            tombstones = (
                replacing.select(*self.key)
                .distinct()
                .withColumn("deleted", F.lit(True))
            )
            batch_df = batch_df.unionByName(tombstones, allowMissingColumns=True)
        # Cast on write so that incompatible types fail here rather than on every later read.
        columns = [
            F.col(field.name).cast(field.dataType) for field in self._snapshot.schema()
        ]
        self._write(
            self._recent,
            number,
            batch_df.withColumn("version", F.lit(number + 1))[columns],
        )

    def compact(self) -> None:
        """Merge the changes into the snapshot."""
        if self._merged.exists():
            self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact if the changes are large relative to the snapshot, or merge them if numerous."""
        change_bytes = self._merged.size()
        if change_bytes >= max(
            COMPACT_MIN_BYTES,
            COMPACTION_RATIO_THRESHOLD * (self._snapshot.size() - change_bytes),
        ):
            self.compact()
        elif len(self._recent.batches()) >= MERGE_BATCH_THRESHOLD:
            changes = self._scan(*self._folders()[1:])
            merged_df = self._not_superseded(changes, changes).withColumn(
                "version", F.lit(1)
            )
            self._write(self._merged, 0, merged_df.orderBy(self.sort_by))

    def _folders(self) -> list[str]:
        """List the data folders in order, from the snapshot to the latest batch."""
        merged_folders = (
            [self._merged.folder(0)]
            if self._files.names(self._merged.folder(0))
            else []
        )
        recent_folders = map(self._recent.folder, self._recent.batches())
        return [self._snapshot.folder(0), *merged_folders, *recent_folders]

    def _scan(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self._snapshot.schema()).parquet(*folders)

    def _not_superseded(
        self, rows: DataFrame, changes: DataFrame, fits_in_memory: bool = False
    ) -> DataFrame:
        """Drop superseded rows, avoiding a sort when each task's changed keys fit in memory."""
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("version").alias("latest")
        )
        if fits_in_memory and not fits_broadcast(latest_versions):
            latest_versions = latest_versions.hint("shuffle_hash")
        current_df = rows.join(latest_versions, self.key, "left").filter(
            "version = coalesce(latest, 0)"
        )
        return current_df.select(*rows.columns)

    def _write(
        self,
        part: Table,
        number: int,
        rows: DataFrame,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Write a batch, then its metadata file. Missing metadata only makes reads slower."""
        observation = Observation()
        max_sort_value = F.expr(
            f"string(max(if(deleted, NULL, {self.sort_by}))) AS greatest"
        )
        part.write_batch(
            rows.observe(observation, max_sort_value, F.expr("count(*) AS rows")),
            number,
            buckets,
        )
        num_buckets = buckets.count if buckets and observation.get["rows"] else None
        metadata = json.dumps(
            {"greatest": observation.get["greatest"], "buckets": num_buckets}
        )
        self._files.create_text(f"{part.folder(number)}/_note", metadata)

    def _latest_time(self, folder: str) -> datetime:
        """Return an upper bound on the batch's `sort_by` timestamps."""
        max_time = self._note(folder).get("greatest", str(datetime.max))
        return datetime.fromisoformat(max_time) if max_time else datetime.min

    def _note(self, folder: str) -> dict:
        path = f"{folder}/_note"
        return (
            json.loads(self._files.first_line(path)) if self._files.exists(path) else {}
        )


def write_and_reload(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Overwrite the table at `path` (default: a new table on shared storage) and read it back."""
    table = Table(
        rows.sparkSession, path or create_scratch_folder(rows.sparkSession, "table")
    )
    table.replace(rows)
    return table.read()

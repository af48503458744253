"""Bucketed Parquet tables that Spark can join and group by the bucket key without a shuffle.

Spark supports bucketing only through its catalog. A directory is registered as an external table
for the duration of a read or write, so the directory remains the only persistent state.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

# One task joins and sorts a whole bucket, which needs about 20x its Parquet size in memory.
BUCKET_BYTES = 16 << 20
# The minimum gives small tables some parallelism; the maximum stays within Spark's bucket limit.
MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 16
# Maximum decimal precision that Parquet stores as an integer.
INTEGER_DIGITS = 18


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet write options, preferring v2, which delta-encodes IDs and sorted timestamps.

    Spark's reader cannot skip values in the v2 encoding for high-precision decimals, so tables
    with those columns use v1.
    """
    types = (field.dataType for field in df.schema)
    max_precision = max(
        (t.precision for t in types if isinstance(t, DecimalType)), default=0
    )
    version = "v2" if max_precision <= INTEGER_DIGITS else "v1"
    return {"compression": "zstd", "parquet.writer.version": version}


def bucket_count(table_bytes: int) -> int:
    """Return a power-of-two bucket count, so that similarly sized tables get the same count."""
    return min(
        max(1 << (table_bytes // BUCKET_BYTES).bit_length(), MIN_BUCKETS), MAX_BUCKETS
    )


@dataclass(frozen=True)
class BucketSpec:
    """A table layout with `count` buckets hashed by `key`, each sorted by the `order` column."""

    key: Sequence[str]
    order: str
    count: int

    def read(self, path: str, template_df: DataFrame) -> DataFrame:
        """Read the bucket files directly under `path` using the schema of `template_df`."""
        with self._listed(path, template_df) as table_name:
            return template_df.sparkSession.table(table_name)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the bucket key into one partition per bucket."""
        return df.repartition(self.count, *self.key)

    def overwrite(self, path: str, bucketed_df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in `bucketed_df`, writing one file per bucket."""
        options = {"partitionOverwriteMode": "dynamic", **parquet_options(bucketed_df)}
        options_sql = ", ".join(
            f"{name!r} {value!r}" for name, value in options.items()
        )
        clauses = f"PARTITIONED BY ({partition_col}) OPTIONS ({options_sql})"
        with self._listed(path, bucketed_df, clauses) as table_name:
            columns = [*bucketed_df.drop(partition_col).columns, partition_col]
            bucketed_df.select(*columns).write.insertInto(table_name, overwrite=True)

    @contextmanager
    def _listed(
        self, path: str, template_df: DataFrame, clauses: str = ""
    ) -> Iterator[str]:
        table_name = f"orderlake_{uuid.uuid4().hex}"
        schema_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in template_df.dtypes
        )
        template_df.sparkSession.sql(
            f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet {clauses}
            CLUSTERED BY ({", ".join(self.key)}) SORTED BY ({self.order}) INTO {self.count} BUCKETS
            LOCATION {path!r}"""
        )
        try:
            yield table_name
        finally:
            template_df.sparkSession.sql(f"DROP TABLE {table_name}")

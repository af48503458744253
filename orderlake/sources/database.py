"""Distributed full-table reads and overwrites for relational databases."""

from __future__ import annotations

import shutil
import sqlite3
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import islice
from pathlib import Path
from typing import Protocol
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.schemas import undeclared_columns

INSERT_CHUNK_ROWS = 1000
MAX_CONNECTIONS = 16
_MIN_ROWS_PER_READER = 50_000
_LOCK_WAIT_SECONDS = 60


class Database(Protocol):
    def read(
        self,
        spark: SparkSession,
        table: str,
        types: dict[str, str],
        *,
        keep_others: bool = False,
    ) -> DataFrame:
        """Read the `types` columns of `table`. With `keep_others`, append the rest as strings.

        The first column in `types` partitions the read and should be an evenly distributed
        number or date.
        """

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite `table` with `rows`."""


def open_database(url_or_path: str) -> Database:
    """Return a JDBC database for a `jdbc:` URL, otherwise the SQLite database at that path."""
    if url_or_path.startswith("jdbc:"):
        return JdbcDatabase(url_or_path)
    parsed_url = urlparse(url_or_path)
    if parsed_url.scheme not in ("", "file"):
        raise ValueError(f"SQLite needs a mounted file system, not {parsed_url.scheme}")
    return SqliteDatabase(parsed_url.path if parsed_url.scheme else url_or_path)


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed through a JDBC driver on Spark's classpath.

    `options` are passed to Spark's JDBC source, for example `user` and `password`.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    def read(
        self,
        spark: SparkSession,
        table: str,
        types: dict[str, str],
        *,
        keep_others: bool = False,
    ) -> DataFrame:
        """Read `table` in parallel, pushing down the partition bounds query so it can use an index."""

        def load(source: str, **options: object) -> DataFrame:
            reader = spark.read.format("jdbc").options(
                url=self.url, fetchsize=10_000, **options
            )
            return reader.options(dbtable=source, **self.options).load()

        df, first_column = load(table), next(iter(types))
        partition_column = next(
            (name for name in df.columns if name.lower() == first_column), first_column
        )
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        bounds_sql = (
            "(SELECT MIN({0}) AS low_key, MAX({0}) AS high_key FROM {1}) key_bounds"
        )
        lower_bound, upper_bound = load(
            bounds_sql.format(dialect.quoteIdentifier(partition_column), table)
        ).first()
        if lower_bound is not None:
            partition_options = {
                "partitionColumn": partition_column,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
            df = load(table, numPartitions=self.connections, **partition_options)
        return _cast_columns(
            df, types, _extra_columns(df.columns, types) if keep_others else {}
        )

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite `table`, truncating instead of dropping to keep its grants, indexes and views."""
        rows.write.format("jdbc").options(
            url=self.url,
            dbtable=table,
            truncate=True,
            batchsize=INSERT_CHUNK_ROWS,
            numPartitions=self.connections,
            **self.options,
        ).mode("overwrite").save()


@dataclass(frozen=True)
class SqliteDatabase:
    """A SQLite file on a mount shared by all executors.

    SQLite has no exact decimal or date type, so everything but integers is stored as text. The
    task functions are closures, so executors do not need this package installed.
    """

    path: str
    connections: int = MAX_CONNECTIONS

    def read(
        self,
        spark: SparkSession,
        table: str,
        types: dict[str, str],
        *,
        keep_others: bool = False,
    ) -> DataFrame:
        """Read `table` in parallel, partitioned by rowid range so that no index is required."""
        if not Path(self.path).is_file():
            raise FileNotFoundError(f"no such database: {self.path}")
        uri = f"{Path(self.path).absolute().as_uri()}?mode=ro"
        source = _quote_identifier(table)
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            (min_rowid,) = connection.execute(
                f"SELECT ifnull(min(rowid), 0) FROM {source}"
            ).fetchone()
            (max_rowid,) = connection.execute(
                f"SELECT ifnull(max(rowid), 0) FROM {source}"
            ).fetchone()
            table_columns = [
                name
                for name, *_ in connection.execute(
                    f"SELECT * FROM {source}"
                ).description
            ]
        stride = max(
            (max_rowid - min_rowid) // self.connections + 1, _MIN_ROWS_PER_READER
        )
        extra_columns = _extra_columns(table_columns, types) if keep_others else {}
        storage_types = _stored_types(types) | dict.fromkeys(extra_columns, "string")
        select_list = ", ".join(
            (
                f"t.{_quote_identifier(name)}"
                if data_type == "bigint"
                else f"CAST(t.{_quote_identifier(name)} AS TEXT)"
            )
            for name, data_type in storage_types.items()
        )
        select_sql = (
            f"SELECT {select_list} FROM {source} AS t WHERE rowid BETWEEN ? AND ?"
        )
        schema = pa.schema(
            (name, pa.int64() if data_type == "bigint" else pa.string())
            for name, data_type in storage_types.items()
        )

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(sqlite3.connect(uri, uri=True)) as connection:
                for batch in batches:
                    for start in batch.column(0).to_pylist():
                        cursor = connection.execute(
                            select_sql, (start, min(start + stride - 1, max_rowid))
                        )
                        while rows := cursor.fetchmany(10_000):
                            yield pa.record_batch(
                                list(zip(*rows, strict=True)), schema=schema
                            )

        range_starts_df = spark.range(
            min_rowid,
            max_rowid + 1,
            stride,
            len(range(min_rowid, max_rowid + 1, stride)),
        )
        return _cast_columns(
            range_starts_df.mapInArrow(read_ranges, from_arrow_schema(schema)),
            types,
            extra_columns,
        )

    def replace(self, rows: DataFrame, table: str) -> None:
        """Load a staging table and swap it in atomically, so readers never see a partial load.

        SQLite allows one writer per file, so each task writes its own part file to avoid lock
        contention. A single task then copies the parts within SQLite, without decoding the records.
        """
        storage_types = _stored_types(dict(rows.dtypes))
        path = Path(self.path).absolute()
        columns_ddl = ", ".join(
            f"{_quote_identifier(name)} {'INTEGER' if data_type == 'bigint' else 'TEXT'}"
            for name, data_type in storage_types.items()
        )
        target_table = _quote_identifier(table)
        staging_table = f"incoming_{uuid.uuid4().hex}"

        def to_python_list(column: pa.Array) -> list:
            # NumPy is much faster, but would turn integers with nulls into floats.
            is_lossless = not (pa.types.is_integer(column.type) and column.null_count)
            return (
                column.to_numpy(zero_copy_only=False) if is_lossless else column
            ).tolist()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            part_path = f"{parts_folder}/{uuid.uuid4().hex}.db"
            insert_sql = (
                f"INSERT INTO part VALUES ({', '.join('?' * len(storage_types))})"
            )
            with closing(sqlite3.connect(part_path)) as connection, connection:
                connection.execute(f"CREATE TABLE part ({columns_ddl})")
                for batch in batches:
                    records = zip(*map(to_python_list, batch.columns), strict=True)
                    while chunk := list(islice(records, INSERT_CHUNK_ROWS)):
                        connection.executemany(insert_sql, chunk)
            yield pa.record_batch({"part": [part_path]})

        def commit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(
                sqlite3.connect(path, timeout=_LOCK_WAIT_SECONDS)
            ) as connection:
                # Without this setting, a view on the target table would make the rename fail.
                connection.execute("PRAGMA legacy_alter_table = ON")
                connection.execute(f"DROP TABLE IF EXISTS {staging_table}")
                connection.execute(f"CREATE TABLE {staging_table} ({columns_ddl})")
                for batch in batches:
                    for part_path in batch["part"].to_pylist():
                        connection.execute("ATTACH ? AS sent", (part_path,))
                        copy_sql = f"INSERT INTO {staging_table} SELECT * FROM sent.part; DETACH sent"
                        connection.executescript(copy_sql)
                    yield batch
                swap_sql = f"DROP TABLE IF EXISTS {target_table}; ALTER TABLE {staging_table} RENAME TO {target_table}"
                connection.executescript(f"BEGIN IMMEDIATE; {swap_sql}; COMMIT")

        with tempfile.TemporaryDirectory(
            prefix=f"{path.name}-parts-", dir=path.parent
        ) as parts_folder:
            shutil.copymode(path.parent, parts_folder)
            positional_df = _cast_columns(rows, storage_types, {}).toDF(
                *(f"field_{n}" for n in range(len(storage_types)))
            )
            part_paths_df = positional_df.mapInArrow(write_partition, "part string")
            part_paths_df.repartition(1).mapInArrow(
                commit_parts, "part string"
            ).collect()


def _stored_types(types: dict[str, str]) -> dict[str, str]:
    return {
        name: "bigint" if data_type in ("int", "bigint") else "string"
        for name, data_type in types.items()
    }


def _extra_columns(table_columns: list[str], types: dict[str, str]) -> dict[str, str]:
    """Map columns not declared in `types` to output names, ignoring case as databases do."""
    return undeclared_columns(
        (name for name in table_columns if name.lower() not in types), types
    )


def _cast_columns(
    rows: DataFrame, types: dict[str, str], extra_columns: dict[str, str]
) -> DataFrame:
    """Cast the columns in `types` and append `extra_columns` as strings under their output names."""

    def quoted_col(name: str) -> Column:
        return F.col(f"`{name.replace('`', '``')}`")

    return rows.select(
        *(
            quoted_col(name).cast(data_type).alias(name)
            for name, data_type in types.items()
        ),
        *(
            quoted_col(name).cast("string").alias(output_name)
            for name, output_name in extra_columns.items()
        ),
    )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'

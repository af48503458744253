"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.dataset import EXTRACT_SCHEMAS, RAW_EXTRACTS
from orderlake.jobs.loads import replace_raw
from orderlake.jobs.warehouse import Warehouse
from orderlake.schemas import ORDER_COLUMNS

HEADER = ",".join(ORDER_COLUMNS)

# Disable automatic broadcast joins and partition coalescing to mimic query plans on large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def data_dir(scale: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(folder) / scale)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each extract in `folder` registered as a view."""
    connection = duckdb.connect()
    for name in EXTRACT_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(folder: str | Path, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted for order-independent comparison."""
    return _sort_rows(map(tuple, df.collect()))


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected = _sort_rows(expected)
    if len(actual_rows) != len(expected) or not all(
        map(_rows_match, actual_rows, expected)
    ):
        extra = Counter(actual_rows) - Counter(expected)
        missing = Counter(expected) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows, expected {len(expected)}\n"
            f"unexpected: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"
        )


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        assert actual.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types, strict=True)
        ]
        assert_same_rows(actual, expected.fetchall())


def build_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table with the given DDL schema, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_extract_df(
    spark: SparkSession, name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from `rows` using the named extract's schema."""
    schema = EXTRACT_SCHEMAS[name]
    return spark.createDataFrame(build_arrow_table(rows, schema), schema)


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write all extracts as Parquet and return the folder path. Omitted extracts are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def overwrite_raw_tables(warehouse: Warehouse, **sources: list[dict]) -> Warehouse:
    """Replace the named raw tables with the given rows."""
    for source, rows in sources.items():
        replace_raw(
            warehouse,
            source,
            create_extract_df(warehouse.spark, RAW_EXTRACTS[source], rows),
        )
    return warehouse


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def order(order_id: int | None, **changes: object) -> dict:
    """Build an order history row. Decimals and timestamps may be passed as strings."""
    row = _order_fields(order_id, changes)
    parsers = dict.fromkeys(("unit_price", "discount_pct", "total_amount"), Decimal)
    parsers |= dict.fromkeys(("order_date", "updated_at"), at)
    return {
        name: (
            parsers[name](value)
            if name in parsers and isinstance(value, str)
            else value
        )
        for name, value in row.items()
    }


def record(order_id: int | None, **changes: object) -> str:
    """Build a CSV record in `HEADER` column order, with the same defaults as `order`."""
    row = _order_fields(order_id, changes)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in ORDER_COLUMNS
    )


def write_csv(path: Path, *records: str, header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in (header, *records)), "utf-8", newline=""
    )
    return str(path)


def customer(customer_id: int | None, **changes: object) -> dict:
    """A customer row. The person is made up for the tests."""
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Test",
        "email": f"user{customer_id}@example.test",
        "state": "TX",
        "membership_tier": "Basic",
        "created_at": "2026-01-01",
        **changes,
    }


def product(product_id: int | None, **changes: object) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "category": "Wallets",
        "price": Decimal(10),
        "active": True,
        **changes,
    }


def stock(product_id: int | None, **changes: object) -> dict:
    return {
        "product_id": product_id,
        "warehouse": "Dallas",
        "quantity_on_hand": Decimal(20),
        "reorder_level": 10,
        "last_updated": "2026-07-31T08:00:00",
        **changes,
    }


def _order_fields(order_id: int | None, changes: dict) -> dict:
    row = {
        "order_id": order_id,
        "customer_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": "10",
        "discount_pct": "0",
        "total_amount": "10",
        "status": "completed",
        "order_date": "2026-07-20T12:00:00",
        **changes,
    }
    row.setdefault("updated_at", row["order_date"])
    return row


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=non_float_sort_key)


def _rows_match(left: tuple, right: tuple) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )

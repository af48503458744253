"""Full loads into the raw layer. Rows are cast and timestamped, but never cleaned or filtered."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.errors import SourceRejected, summarize_error
from orderlake.jobs.control_totals import key_totals
from orderlake.jobs.warehouse import Warehouse
from orderlake.operators.joins import union_all
from orderlake.schemas import (
    RAW_CUSTOMER_TYPES,
    RAW_INVENTORY_TYPES,
    RAW_ORDER_TYPES,
    RAW_PRODUCT_TYPES,
    UNROUNDED,
)
from orderlake.sources import catalog_api
from orderlake.sources.csv_files import read_csv
from orderlake.sources.database import Database
from orderlake.sources.json_files import read_json_arrays
from orderlake.sources.scratch import create_control_df, materialize

log = logging.getLogger(__name__)

_RAW_TYPES = {
    "orders": RAW_ORDER_TYPES,
    "customers": RAW_CUSTOMER_TYPES,
    "products": RAW_PRODUCT_TYPES,
    "inventory": RAW_INVENTORY_TYPES,
}


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one source.

    `status` is LOADED, FAILED or SKIPPED (an earlier source failed).
    """

    source: str
    status: str
    error: str | None = None


def to_raw_schema(
    warehouse: Warehouse,
    source: str,
    rows: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Cast `rows` to the source's raw schema, adding a constant `loaded_at` if it is missing.

    Orders also keep `file_name` and `line_id`, where available, as the lineage columns
    `source_file` and `source_line`. Other columns are dropped unless listed in `extra_columns`.
    """
    columns = [
        f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in _RAW_TYPES[source].items()
    ]
    if source == "orders":
        file_name = (
            "file_name" if "file_name" in rows.columns else "CAST(NULL AS string)"
        )
        line_id = "line_id" if "line_id" in rows.columns else "CAST(NULL AS bigint)"
        columns += [f"{file_name} AS source_file", f"{line_id} AS source_line"]
    if "loaded_at" not in rows.columns:
        rows = rows.withColumn("loaded_at", F.lit(warehouse.clock()))
    return rows.selectExpr(
        *columns, *(f"`{name}`" for name in extra_columns), "loaded_at"
    )


def replace_raw(warehouse: Warehouse, source: str, rows: DataFrame) -> None:
    """Overwrite a raw table with `rows`, leaving its views and the ledger unchanged."""
    warehouse.raw[source].replace(to_raw_schema(warehouse, source, rows))


def upsert_orders(warehouse: Warehouse, orders: DataFrame) -> None:
    """Upsert orders, fully replacing matched rows even if the incoming `updated_at` is older."""
    warehouse.orders.upsert(to_raw_schema(warehouse, "orders", orders))


def load_customers(
    warehouse: Warehouse, database: Database, table: str = "customers"
) -> None:
    """Overwrite raw customers from the operational table, keeping extra columns as strings."""
    customers_df = database.read(
        warehouse.spark, table, RAW_CUSTOMER_TYPES, keep_others=True
    )
    _load(warehouse, "customers", materialize(customers_df))


def load_product_files(warehouse: Warehouse, path: str) -> None:
    """Overwrite raw products from JSON array files, applying the same casts as an API pull."""
    records = read_json_arrays(warehouse.spark, path, catalog_api.RECORD_FIELDS)
    typed_df = catalog_api.cast_product_columns(
        records.select(F.struct("*").alias("record")), UNROUNDED
    )
    error_expr = "raise_error('a value cannot be converted: ' || to_json(record))"
    validated_df = typed_df.withColumn(
        "product_id", F.expr(f"if(is_unreadable, {error_expr}, product_id)")
    )
    _load(warehouse, "products", validated_df.select(*RAW_PRODUCT_TYPES))


def load_product_pulls(
    warehouse: Warehouse, requests: DataFrame, fetch: catalog_api.Fetcher | None = None
) -> dict[date, str | None]:
    """Overwrite raw products with each valid API pull, in date order.

    `requests` lists the `pull_date` and `url` of each page, and each is fetched once. One invalid
    page rejects the entire pull, because a partial catalog would orphan orders. Returns the
    rejection reason for each pull date, or None where the pull was valid.
    """
    fetch = fetch or catalog_api.http_fetcher()
    responses = fetch(requests.select("pull_date", "url").distinct())
    records = materialize(catalog_api.parse_catalog_records(responses))
    validation_results = catalog_api.validate_pulls(records).select(
        "pull_date", "problem"
    )
    errors_by_date = dict(sorted(validation_results.collect()))
    for pull_date, error in errors_by_date.items():
        if error:
            log.warning("the catalog pull of %s was refused: %s", pull_date, error)
        else:
            pull_records = records.filter(F.col("pull_date") == pull_date)
            replace_raw(
                warehouse, "products", pull_records.filter("position IS NOT NULL")
            )
    return errors_by_date


def load_product_pull(
    warehouse: Warehouse, urls: DataFrame, fetch: catalog_api.Fetcher | None = None
) -> None:
    """Overwrite raw products with today's pull of `urls`. Raise SourceRejected if invalid."""
    today = warehouse.clock().date()
    errors_by_date = load_product_pulls(
        warehouse, urls.withColumn("pull_date", F.lit(today)), fetch
    )
    if error := errors_by_date.get(today, "no pages"):
        raise SourceRejected(f"the catalog pull was refused: {error}")


def load_order_history(warehouse: Warehouse, path: str) -> None:
    """Overwrite raw orders from the historical CSV.

    Parquet does not enforce primary keys, so order IDs are validated before writing. The ledger is
    unchanged, so previously loaded daily files are not reloaded.
    """
    history = materialize(
        read_csv(warehouse.spark, path, RAW_ORDER_TYPES, warehouse.null_words)
    )
    invalid_ids = (
        history.groupBy("order_id").count().filter("order_id IS NULL OR count > 1")
    )
    if first_invalid := invalid_ids.orderBy("order_id").first():
        if first_invalid.order_id is None:
            raise SourceRejected(f"{path}: a row has no order_id")
        raise SourceRejected(
            f"{path}: order {first_invalid.order_id} occurs more than once"
        )
    _load(warehouse, "orders", history)


def load_inventory(warehouse: Warehouse, path: str) -> None:
    """Overwrite raw inventory from the CSV feed, keeping extra columns as strings."""
    spark = warehouse.spark
    null_values = warehouse.null_words
    inventory_df = read_csv(
        spark, path, RAW_INVENTORY_TYPES, null_values, keep_others=True
    )
    _load(warehouse, "inventory", inventory_df)


def bootstrap(
    warehouse: Warehouse,
    *,
    customers: Database,
    products: str,
    orders: str,
    inventory: str,
) -> list[LoadResult]:
    """Load all four sources sequentially, stopping at the first failure. No models are built."""
    steps = [
        ("customers", load_customers, customers),
        ("products", load_product_files, products),
        ("orders", load_order_history, orders),
        ("inventory", load_inventory, inventory),
    ]
    results: list[LoadResult] = []
    for source, load, location in steps:
        if results and results[-1].status != "LOADED":
            results.append(LoadResult(source, "SKIPPED"))
            continue
        try:
            load(warehouse, location)
        except Exception as error:
            log.exception("loading %s failed", source)
            results.append(LoadResult(source, "FAILED", summarize_error(error)))
        else:
            results.append(LoadResult(source, "LOADED"))
    return results


def describe_bootstrap(warehouse: Warehouse, results: list[LoadResult]) -> DataFrame:
    """Return each source's status and, if it loaded, its raw row count and distinct ID count."""
    summaries = []
    for step, result in enumerate(results, start=1):
        if result.status == "LOADED":
            key = next(iter(_RAW_TYPES[result.source]))
            totals = key_totals(warehouse.raw[result.source].read(), key)
        else:
            null_totals = [(None, None)]
            totals = create_control_df(
                warehouse.spark, null_totals, "row_count bigint, distinct_ids bigint"
            )
        labels = {"step": step, "source_name": result.source, "status": result.status}
        summaries.append(
            totals.select(*(F.lit(v).alias(name) for name, v in labels.items()), "*")
        )
    return union_all(summaries)


def _load(warehouse: Warehouse, source: str, rows: DataFrame) -> None:
    """Overwrite a raw table, rejecting an empty source because it usually indicates an outage."""
    if rows.isEmpty():
        raise SourceRejected(f"the {source} source has no rows")
    extra_columns = [name for name in rows.columns if name not in _RAW_TYPES[source]]
    warehouse.raw[source].replace(to_raw_schema(warehouse, source, rows, extra_columns))
    log.info("loaded raw %s", source)

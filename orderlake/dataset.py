"""Read a folder of Parquet extracts and derive models from them on the fly.

The `queries` module of each package runs its jobs on such a folder. Reports, audits and ML
models that need only orders, customers, products and inventory also run on a warehouse folder.
"""

from __future__ import annotations

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import TableNotFoundError
from orderlake.jobs.warehouse import Warehouse
from orderlake.plans import facts, lookback, order_files, pricing, staging
from orderlake.schemas import ORDER_TYPES, RAW_CUSTOMER_TYPES, REQUEST_TYPES, to_ddl
from orderlake.sources.files import FileSystemClient

# Cutoffs for the order history and the landing files, in shop-local time. Reports that depend on
# "now" default to these, so results are reproducible for the same extracts.
HISTORY_END = datetime(2026, 8, 1)
LANDING_END = datetime(2026, 8, 14)

EXTRACT_SCHEMAS = {
    "order_history": to_ddl(
        {**ORDER_TYPES, "unit_price": "decimal(12,3)", "total_amount": "decimal(12,3)"}
    ),
    "landing_files": "file_name string, header_line string, modified_at timestamp",
    "landing_orders": (
        "line_id bigint, file_name string, order_id bigint, customer_id bigint, product_id bigint, "
        "quantity string, unit_price string, discount_pct string, total_amount string, "
        "status string, order_date string, updated_at string, extra_value string"
    ),
    "ingestion_control": (
        "file_name string, source_name string, status string, started_at timestamp, "
        "completed_at timestamp, row_count bigint, error_message string"
    ),
    "crm_customers": to_ddl(RAW_CUSTOMER_TYPES),
    "crm_customers_next": to_ddl(RAW_CUSTOMER_TYPES),
    "product_catalog": (
        "record_no bigint, product_id bigint, product_name string, category string, "
        "price decimal(12,3), active boolean"
    ),
    "catalog_responses": (
        "response_id bigint, pull_date date, url string, http_status int, body string"
    ),
    "inventory_feed": (
        "product_id bigint, warehouse string, quantity_on_hand decimal(9,1), reorder_level int, "
        "last_updated string"
    ),
    "inventory_archive": (
        "snapshot_date date, product_id bigint, warehouse string, quantity_on_hand int, "
        "reorder_level int, last_updated timestamp_ntz"
    ),
    "order_requests": to_ddl(REQUEST_TYPES),
}

# Maps each raw table to its source extract.
RAW_EXTRACTS = {
    "orders": "order_history",
    "customers": "crm_customers",
    "products": "product_catalog",
    "inventory": "inventory_feed",
}


class Dataset:
    """Reader for a folder of extracts, each a file or folder named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a raw extract without cleaning it."""
        return self.spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read an extract as a file stream. `options` are passed to Spark's file source."""
        # The file source requires a folder or a glob. This glob also matches a single file.
        glob_pattern = posixpath.join(self.folder, f"{{{name}.parquet}}")
        reader = self.spark.readStream.schema(EXTRACT_SCHEMAS[name])
        return reader.options(**options).parquet(glob_pattern)

    def orders(self) -> DataFrame:
        return staging.clean_orders(self.table("order_history"))

    def customers(self, extract: str = "crm_customers") -> DataFrame:
        return staging.clean_customers(self.table(extract))

    def products(self) -> DataFrame:
        return staging.clean_products(self.table("product_catalog"))

    def current_products(self) -> DataFrame:
        return pricing.current_products(self.table("product_catalog"))

    def inventory(self) -> DataFrame:
        return staging.clean_inventory(self.table("inventory_feed"))

    def fact(self, *attributes: str) -> DataFrame:
        """Build the order fact with the given customer and product attributes (default: all)."""
        dimensions = self.customers(), self.products()
        return facts.build_order_fact(
            self.orders(), *dimensions, attributes or facts.ATTRIBUTES
        )

    def order_lines(self) -> DataFrame:
        return facts.order_lines(self.orders(), self.customers(), self.products())

    def landing_files(self) -> DataFrame:
        """Return the landing file listing, with each header split into a `columns` array."""
        listing = self.table("landing_files")
        return listing.select("file_name", F.split("header_line", ",").alias("columns"))

    def arrivals(self) -> DataFrame:
        """Return typed rows from the landing files that the loader would accept."""
        return order_files.get_loadable_orders(
            self.landing_files(),
            self.table("landing_orders"),
            self.table("ingestion_control"),
        )

    def merged(self, arrivals: DataFrame) -> DataFrame:
        """Return the orders in `arrivals` after simulating one incremental fact merge per file."""
        return lookback.simulate_incremental_merges(
            self.orders(), staging.clean_orders(arrivals, "file_name")
        )


class WarehouseDataset(Dataset):
    """A dataset backed by a warehouse. It reads the stored fact table, so reports need no joins."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.warehouse = Warehouse(spark, self.folder)

    def table(self, name: str) -> DataFrame:
        for source, extract in RAW_EXTRACTS.items():
            if extract == name:
                return self.warehouse.loaded(source)
        raise TableNotFoundError(
            f"a warehouse keeps no {name}; use a folder of extracts"
        )

    def current_products(self) -> DataFrame:
        return self.warehouse.built("dim_products")

    def fact(self, *attributes: str) -> DataFrame:
        return self.warehouse.built("fct_orders")

    def order_lines(self) -> DataFrame:
        return facts.fold_fact(self.fact())


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open `folder` as a warehouse if it contains one, otherwise as a folder of extracts."""
    is_warehouse = FileSystemClient(spark).exists(
        posixpath.join(folder, "raw", "orders")
    )
    return (WarehouseDataset if is_warehouse else Dataset)(spark, folder)

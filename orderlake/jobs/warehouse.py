"""Warehouse layout: raw and gold tables under one root directory, with silver views over raw."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import TableNotFoundError
from orderlake.functions.times import utc_now
from orderlake.jobs.ledger import Ledger
from orderlake.plans.staging import STAGING_MODELS, StagingModel
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.tables import KeyedTable, Table


class Warehouse:
    """A warehouse that stores all state under `root`, so a new job only needs that path.

    If `catalog` is set, views are registered in Spark's catalog, e.g. `silver.stg_orders`.
    Otherwise they are temporary views, e.g. `silver_stg_orders`. In CSV sources only empty fields
    are read as null, since `NA` can be a valid code; `null_words` lists additional null markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        catalog: bool = False,
        null_words: Sequence[str] = (),
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.root = root
        self.catalog = catalog
        self.null_words = null_words
        self.clock = clock
        self.ledger = Ledger(spark, f"{root}/raw/ingestion_control")
        self.order_stage = Table(spark, f"{root}/raw/orders_daily_stage")
        self.orders = KeyedTable(
            spark, f"{root}/raw/orders", ["order_id"], "updated_at"
        )
        self.fact = KeyedTable(
            spark, f"{root}/gold/fct_orders", ["order_id"], "updated_at"
        )
        self.raw = {
            "orders": self.orders,
            "customers": Table(spark, f"{root}/raw/customers"),
            "products": Table(spark, f"{root}/raw/products"),
            "inventory": Table(spark, f"{root}/raw/inventory"),
        }
        self.gold = {
            "dim_customers": Table(spark, f"{root}/gold/dim_customers"),
            "dim_products": Table(spark, f"{root}/gold/dim_products"),
            "fct_orders": self.fact,
            "mart_daily_sales": Table(spark, f"{root}/gold/mart_daily_sales"),
            "mart_inventory_health": Table(spark, f"{root}/gold/mart_inventory_health"),
        }
        self._published: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def loaded(self, source: str) -> DataFrame:
        """Read a raw table's current snapshot. Raises TableNotFoundError if it was never loaded."""
        if not self.raw[source].exists():
            raise TableNotFoundError(
                f"the raw {source} table has not been loaded in {self.root}"
            )
        return self.raw[source].read()

    def silver(self, model: StagingModel) -> DataFrame:
        """Apply a staging model to the current snapshot of its raw table."""
        return model(self.loaded(model.source))

    def built(self, model: str) -> DataFrame:
        """Read a gold table's current snapshot. Raises TableNotFoundError if it was never built."""
        if not self.gold[model].exists():
            raise TableNotFoundError(f"{model} has not been built in {self.root}")
        return self.gold[model].read()

    def publish_silver(self, model: StagingModel) -> str:
        """Create a staging model's view and return its name. The view reflects subsequent loads."""
        relation = f"({self.raw[model.source].query()})"
        return self._publish("silver", model.name, model.query(relation, "loaded_at"))

    def publish_views(self) -> None:
        """Register SQL views for all existing tables in the raw, silver and gold layers."""
        for layer, tables in (("raw", self.raw), ("gold", self.gold)):
            for name, table in tables.items():
                if table.exists():
                    self._publish(layer, name, table.query())
        for model in STAGING_MODELS:
            if self.raw[model.source].exists():
                self.publish_silver(model)

    def _publish(self, layer: str, name: str, query: str) -> str:
        view = f"{layer}.{name}" if self.catalog else f"{layer}_{name}"
        if view not in self._published:
            if self.catalog:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} WITH SCHEMA EVOLUTION AS {query}"
                )
            else:
                self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
            self._published.add(view)
        return view

"""Export jobs for daily order files, the JSON catalog and the sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import PublishFailedError
from orderlake.functions.money import money_sum
from orderlake.functions.times import day_of
from orderlake.jobs.control_totals import sales_totals
from orderlake.plans.pricing import number_requests, price_requests
from orderlake.schemas import ORDER_COLUMNS, RAW_PRODUCT_TYPES, to_ddl
from orderlake.sources.csv_files import (
    truncate_csv_partitions,
    read_csv_export,
    write_partitioned_csv,
)
from orderlake.sources.database import Database
from orderlake.sources.json_files import (
    read_json_arrays,
    read_json_lines,
    write_json_lines,
)
from orderlake.sources.scratch import materialize

PUBLISH_ATTEMPTS = 3


def process_order_requests(
    requests: DataFrame, products: DataFrame, last_order_id: int, output_dir: str
) -> DataFrame:
    """Price order requests, assign order IDs and write them as CSV partitioned by batch date.

    A daily batch that references an unknown product is rejected entirely and consumes no IDs. A
    rerun overwrites the partition of every input date, so a newly rejected batch leaves its
    partition empty. Returns one summary row per batch date.
    """
    priced_requests = price_requests(requests, products)
    batches = materialize(
        priced_requests.groupBy("batch_date").agg(
            F.count("*").alias("request_count"),
            F.count_if(~F.col("known_product")).alias("unknown_requests"),
        )
    )
    unknown_counts = dict(batches.select("batch_date", "unknown_requests").collect())
    rejected_dates = [day for day, count in unknown_counts.items() if count]
    orders = (
        number_requests(
            priced_requests.filter(~F.col("batch_date").isin(rejected_dates)),
            last_order_id,
        )
        .withColumn("updated_at", F.col("order_date"))
        .select("batch_date", *ORDER_COLUMNS)
    )
    # Truncate rejected partitions first, because later batches reuse their order IDs.
    truncate_csv_partitions(orders, output_dir, "batch_date", rejected_dates)
    write_partitioned_csv(orders, output_dir, "batch_date", keep_others=True)
    written_totals = orders.groupBy("batch_date").agg(
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        money_sum("total_amount").alias("amount"),
    )
    return batches.selectExpr(
        "batch_date",
        "if(unknown_requests > 0, 'REFUSED', 'WRITTEN') AS status",
        "request_count",
        "unknown_requests",
    ).join(written_totals, "batch_date", "left")


def export_orders_by_day(raw_orders: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with orders as CSV partitioned by order day, and read them back."""
    export_df = raw_orders.select(
        day_of("order_date").alias("batch_date"), *ORDER_COLUMNS
    )
    write_partitioned_csv(export_df, output_dir, "batch_date")
    return read_csv_export(export_df.sparkSession, output_dir, export_df.schema)


def export_catalog(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Convert JSON array files to JSON Lines, overwriting `output_dir`, and read them back."""
    schema = to_ddl(RAW_PRODUCT_TYPES)
    write_json_lines(read_json_arrays(spark, input_path, schema), output_dir)
    return read_json_lines(spark, output_dir, schema)


def publish_sales(
    mart: DataFrame, database: Database, table: str = "mart_daily_sales"
) -> DataFrame:
    """Overwrite a database table with the daily sales mart, and return its control totals.

    The totals are read back from the database and reconciled against the mart. They differ if an
    executor was lost right after committing, causing its rows to be written twice. A mismatch
    triggers a retry, and PublishFailedError is raised once all attempts are exhausted.
    """
    mart = materialize(mart)
    column_types = {"sales_date": "date", **dict(mart.dtypes)}
    for _ in range(PUBLISH_ATTEMPTS):
        database.replace(mart, table)
        published_totals = materialize(
            sales_totals(database.read(mart.sparkSession, table, column_types))
        )
        combined_totals = published_totals.unionByName(sales_totals(mart))
        if (
            combined_totals.groupBy(*combined_totals.columns)
            .count()
            .filter("count != 2")
            .isEmpty()
        ):
            return published_totals
    raise PublishFailedError(
        f"the control totals of {table} differ from those of the mart"
    )

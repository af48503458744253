"""Entry points that run the warehouse jobs on a directory of extracts in a temporary warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.dataset import Dataset
from orderlake.functions.times import shop_time_literal
from orderlake.history.orders import count_changes_by_file
from orderlake.history.snapshots import diff_daily_sales
from orderlake.jobs import build, exports, repairs
from orderlake.jobs.incremental import merge_arrivals, refresh_fact
from orderlake.jobs.loads import load_product_pulls, replace_raw, upsert_orders
from orderlake.jobs.parallel import run_in_parallel
from orderlake.jobs.restore import (
    restore_after_daily_files,
    restore_before_daily_files,
    load_latest,
    restore_fact,
    restore_warehouse,
)
from orderlake.jobs.warehouse import Warehouse
from orderlake.plans import marts, pricing
from orderlake.plans.corrections import apply_changes_to_totals, totals_to_daily_sales
from orderlake.plans.facts import order_lines
from orderlake.plans.order_files import get_last_arrivals
from orderlake.plans.staging import clean_products, round_order_amounts
from orderlake.schemas import RAW_PRODUCT_TYPES, to_ddl
from orderlake.sources.catalog_api import replay_fetcher
from orderlake.sources.database import open_database
from orderlake.sources.scratch import (
    create_control_df,
    materialize,
    create_mounted_folder,
    create_scratch_folder,
)
from orderlake.sources.tables import Table


def load_products_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved catalog pulls into raw in date order and return the cleaned products."""
    responses = Dataset(spark, data_dir).table("catalog_responses")
    warehouse = Warehouse.temporary(spark)
    errors_by_date = load_product_pulls(warehouse, responses, replay_fetcher(responses))
    last_pull_date = max(
        (day for day, error in errors_by_date.items() if not error), default=None
    )
    if last_pull_date:
        products = warehouse.loaded("products")
    else:
        products = create_control_df(spark, [], to_ddl(RAW_PRODUCT_TYPES))
    return clean_products(products).select(
        F.lit(last_pull_date).cast("date").alias("pull_date"), "*"
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial build of all nine models and return the status of each."""
    warehouse = restore_warehouse(Dataset(spark, data_dir))
    report = build.build_warehouse(warehouse)
    return build.describe_build(warehouse, report, list(report.models)).selectExpr(
        "model",
        "status",
        "if(status = 'BUILT', row_count, NULL) AS row_count",
        "failed_checks",
    )


def gated_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, load the latest data, rebuild, and report which models the quality checks blocked."""
    data = Dataset(spark, data_dir)
    warehouse, arrivals = run_in_parallel(
        spark, [partial(restore_warehouse, data), data.arrivals]
    )
    build.build_warehouse(warehouse)
    load_latest(warehouse, arrivals, data.table("crm_customers_next"))
    report = build.build_warehouse(warehouse)
    build_summary = build.describe_build(warehouse, report, list(warehouse.gold))
    return build_summary.select("model", "status", "blocked_by", "row_count")


def fct_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after one incremental merge per daily file, with a two-day lookback."""
    warehouse, arrivals = restore_before_daily_files(Dataset(spark, data_dir))
    merge_arrivals(warehouse, arrivals)
    return warehouse.fact.read()


def fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest data and return the fully refreshed fact table, including late orders."""
    data = Dataset(spark, data_dir)
    warehouse, arrivals = restore_before_daily_files(data)
    load_latest(warehouse, arrivals, data.table("crm_customers_next"))
    refresh_fact(warehouse, full_refresh=True)
    return warehouse.fact.read()


def fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders missed by the lookback window into the fact table and summarize the changes."""
    return repairs.repair_fact(restore_after_daily_files(Dataset(spark, data_dir)))


def late_customer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill attributes on fact rows whose customer first appears in the later extract."""
    data = Dataset(spark, data_dir)
    warehouse = restore_fact(data)
    replace_raw(warehouse, "customers", data.table("crm_customers_next"))
    return repairs.backfill_customers(warehouse)


def fact_after_customer_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the later customer extract, merge, and flag orders whose attributes were refreshed."""
    data = Dataset(spark, data_dir)
    warehouse = restore_fact(data)
    replace_raw(warehouse, "customers", data.table("crm_customers_next"))
    is_refreshed = F.col("updated_at") >= shop_time_literal(refresh_fact(warehouse))
    return warehouse.fact.read().select(
        "order_id",
        "customer_id",
        "updated_at",
        "customer_state",
        "membership_tier",
        F.coalesce(is_refreshed, F.lit(False)).alias("refreshed"),
    )


def daily_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored sales mart using the daily files and return the groups that changed."""
    data = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "restatement")
    mart = Table(spark, f"{scratch_dir}/mart_daily_sales")
    build_lines = partial(
        order_lines, customers=data.customers(), products=data.products()
    )

    def build_initial_mart() -> DataFrame:
        totals = materialize(marts.daily_totals(build_lines(data.orders())))
        mart.replace(totals_to_daily_sales(totals))
        return totals

    def get_changed_orders() -> DataFrame:
        merged = data.merged(data.arrivals())
        return materialize(merged.filter("file_name IS NOT NULL").drop("file_name"))

    totals, changes = run_in_parallel(spark, [build_initial_mart, get_changed_orders])
    mart.replace(
        totals_to_daily_sales(
            apply_changes_to_totals(
                totals, data.orders(), changes, build_lines, scratch_dir
            )
        )
    )
    return diff_daily_sales(totals_to_daily_sales(totals), mart.read())


def upserted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders after upserting the backlog of daily files in a single batch."""
    warehouse, arrivals = _prepare_raw_orders_and_backlog(Dataset(spark, data_dir))
    upsert_orders(warehouse, get_last_arrivals(arrivals))
    return round_order_amounts(warehouse.orders.read())


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of daily files in a single batch and return change counts per file."""
    warehouse, arrivals = _prepare_raw_orders_and_backlog(Dataset(spark, data_dir))
    orders_before = warehouse.orders.read()
    upsert_orders(warehouse, get_last_arrivals(arrivals))
    return count_changes_by_file(orders_before, arrivals)


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order requests with their catalog price and discounted amount."""
    data = Dataset(spark, data_dir)
    return pricing.price_requests(
        data.table("order_requests"), data.current_products()
    ).select(
        "request_id",
        "product_id",
        "quantity",
        "discount_pct",
        "known_product",
        "unit_price",
        "total_amount",
    )


def assign_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to order requests, starting after the highest historical order id."""
    data = Dataset(spark, data_dir)
    requests = data.table("order_requests").select("request_id", "batch_date")
    return pricing.number_requests(requests, pricing.get_max_order_id(data.orders()))


def new_order_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Price requests, assign order ids, write one file per day, and return a daily summary."""
    data = Dataset(spark, data_dir)
    return exports.process_order_requests(
        data.table("order_requests"),
        data.current_products(),
        pricing.get_max_order_id(data.orders()),
        target or create_scratch_folder(spark, "intake"),
    )


def export_daily_order_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the order history as CSV by order day, and read it back."""
    history = Dataset(spark, data_dir).table("order_history")
    return exports.export_orders_by_day(
        history, target or create_scratch_folder(spark, "export")
    )


def publish_sales_to_database(
    spark: SparkSession, data_dir: str, url_or_path: str | None = None
) -> DataFrame:
    """Publish the daily sales mart to a JDBC URL or a SQLite file and return its control totals."""
    database = open_database(
        url_or_path or f"{create_mounted_folder(spark, 'database')}/warehouse.db"
    )
    mart = marts.daily_sales(Dataset(spark, data_dir).order_lines())
    return exports.publish_sales(mart, database)


def _prepare_raw_orders_and_backlog(data: Dataset) -> tuple[Warehouse, DataFrame]:
    restore = partial(restore_warehouse, data, "orders")
    warehouse, arrivals = run_in_parallel(data.spark, [restore, data.arrivals])
    return warehouse, arrivals

"""Entry points that run each report on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.dataset import HISTORY_END, open_dataset
from orderlake.reports import customers, estimates, products, sales, stock
from orderlake.sources.tables import write_and_reload

REPORT_DAY = HISTORY_END.date()


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales measures for every combination of month, category and state."""
    return sales.cube(open_dataset(spark, data_dir).order_lines())


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category, with running totals and the weekly change."""
    return sales.revenue_trend(open_dataset(spark, data_dir).fact("category"))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a category's order count is an outlier."""
    return sales.find_anomalous_days(open_dataset(spark, data_dir).order_lines())


def tier_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and cancellation rate of each discount level per membership tier."""
    return sales.discount_costs(open_dataset(spark, data_dir).fact("membership_tier"))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in order quantity per percentage point of discount in each category."""
    return sales.discount_quantity_regression(
        open_dataset(spark, data_dir).fact("category")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per month and category."""
    return products.best_sellers(open_dataset(spark, data_dir).fact("category"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(open_dataset(spark, data_dir).orders())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least two baskets."""
    return products.bought_together(open_dataset(spark, data_dir).orders())


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return products.affinity_rank(open_dataset(spark, data_dir).orders())


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's revenue, purchase frequency, cancellations and top category."""
    return customers.lifetime_value(open_dataset(spark, data_dir).order_lines())


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5."""
    return customers.rfm_scores(open_dataset(spark, data_dir).orders(), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return customers.cohorts(open_dataset(spark, data_dir).orders())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts from both customer extracts by shared email addresses."""
    data = open_dataset(spark, data_dir)
    accounts = data.customers().unionByName(data.customers("crm_customers_next"))
    return customers.identity_clusters(accounts)


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute days of cover per product and flag idle stock."""
    data = open_dataset(spark, data_dir)
    return stock.days_of_cover(data.inventory(), data.orders(), as_of)


def replenishment_plan(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the active products that need reordering, with their order quantities."""
    data = open_dataset(spark, data_dir)
    return stock.replenishment(
        data.inventory(), data.orders(), data.current_products(), as_of
    )


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock value per warehouse and category."""
    data = open_dataset(spark, data_dir)
    return stock.valuation(data.inventory(), data.current_products())


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers between warehouses to replenish low stock."""
    return stock.transfer_plan(open_dataset(spark, data_dir).inventory())


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout periods for each product and warehouse."""
    return stock.find_stockouts(
        open_dataset(spark, data_dir).table("inventory_archive")
    )


def orders_against_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its product's latest stock snapshot before the order date."""
    data = open_dataset(spark, data_dir)
    return stock.stock_before_orders(data.orders(), data.table("inventory_archive"))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a buyer sketch per day and category, then roll them up to estimate distinct buyers."""
    sketches = estimates.buyer_sketches(open_dataset(spark, data_dir).fact("category"))
    return estimates.roll_up_buyers(write_and_reload(sketches, target))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for every day."""
    return estimates.active_buyers(open_dataset(spark, data_dir).orders())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per month and category."""
    return estimates.order_value_quantiles(
        open_dataset(spark, data_dir).fact("category")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers and products account for at least 1% of all orders."""
    return estimates.find_heavy_hitters(open_dataset(spark, data_dir).orders())


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared buyers for each category pair."""
    return estimates.category_overlap(open_dataset(spark, data_dir).fact("category"))

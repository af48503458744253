"""The gold marts: daily sales and inventory health."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import from_cents, to_cents, mean_amount
from orderlake.functions.rules import is_sale, stock_status
from orderlake.functions.times import day_of
from orderlake.operators.frequent import HotKeys
from orderlake.operators.joins import lookup_join
from orderlake.operators.sizes import task_count

DAILY_SALES_KEY = ("sales_date", "category", "customer_state")
# Additive order line measures. The last two count non-null quantities and non-null amounts.
_TOTAL_COLUMNS = ("orders", "units", "cents", "counted_rows", "priced_rows")
# Input size multiplier for tasks that only collect buyer ids, since they hold few columns.
GATHERED_SHARES = 8


def daily_sales(lines: DataFrame) -> DataFrame:
    """Compute orders, buyers, units, revenue and average order value per day, category and state.

    Null keys form their own group, so orders with unknown customers or products are included.
    """
    return daily_totals(lines).select(*DAILY_SALES_KEY, *sales_measures())


def daily_sales_from_stored_fact(lines: DataFrame) -> DataFrame:
    """Compute `daily_sales` from a stored fact table's lines, which are not partitioned by buyer.

    Each task shuffles one row per group, holding its buyer ids, instead of one row per buyer.
    Nearly every group appears in every bucket, so several buckets are coalesced into each task.
    A group too large for one task is salted by buyer, which keeps its distinct counts additive.
    """
    sales = _filter_sales_with_date(lines)
    buyer_salt = F.lit(0)
    if num_tasks := task_count(sales):
        is_hot = HotKeys(sales, DAILY_SALES_KEY).test(DAILY_SALES_KEY)
        if is_hot is not None:
            buyer_salt = F.when(is_hot, F.pmod(F.hash("customer_id"), num_tasks))
        num_cores = sales.sparkSession.sparkContext.defaultParallelism
        sales = sales.coalesce(
            num_cores * math.ceil(num_tasks / GATHERED_SHARES / num_cores)
        )
    return (
        sales.groupBy(
            F.hash(*DAILY_SALES_KEY, buyer_salt).alias("part"), *DAILY_SALES_KEY
        )
        .agg(*line_totals(), F.size(F.collect_set("customer_id")).alias("buyers"))
        .groupBy(*DAILY_SALES_KEY)
        .agg(*summed_totals(), F.sum("buyers").alias("buyers"))
        .select(*DAILY_SALES_KEY, *sales_measures())
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Compute the totals underlying `daily_sales`, which are additive across disjoint buyers.

    Pre-aggregating per buyer makes the buyer count exact. After that, only the few hot accounts
    that were salted can have multiple rows in a group.
    """
    return (
        _filter_sales_with_date(lines)
        .groupBy(*DAILY_SALES_KEY, "customer_id", "salt")
        .agg(*line_totals())
        .groupBy(*DAILY_SALES_KEY)
        .agg(*summed_totals(), buyer_count())
    )


def buyer_count() -> Column:
    """Count distinct `buyers` in a group that has one row per `customer_id` and `salt`."""
    is_unsalted = F.col("salt") == 0
    customer_id = F.col("customer_id")
    num_buyers = F.count(F.when(is_unsalted, customer_id)) + F.count_distinct(
        F.when(~is_unsalted, customer_id)
    )
    return num_buyers.alias("buyers")


def line_totals(order_count_condition: str = "true") -> list[Column]:
    """Return aggregate expressions over order lines, which `summed_totals` can roll up."""
    fact_rows = F.col("fact_rows")
    return [
        F.count_if(F.expr(order_count_condition)).alias("orders"),
        F.sum(F.col("quantity") * fact_rows).alias("units"),
        F.sum(to_cents("total_amount") * fact_rows).alias("cents"),
        F.expr("sum(if(quantity IS NULL, 0, fact_rows)) AS counted_rows"),
        F.expr("sum(if(total_amount IS NULL, 0, fact_rows)) AS priced_rows"),
    ]


def summed_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def sales_measures() -> list[Column]:
    """Derive the five sales measures from totals and `buyers`. Nulls are not treated as zero."""
    revenue = F.when(F.col("priced_rows") > 0, from_cents("cents"))
    return [
        F.col("orders").alias("total_orders"),
        F.col("buyers").alias("unique_customers"),
        F.expr("if(counted_rows > 0, units, NULL) AS units_sold"),
        revenue.alias("revenue"),
        mean_amount(revenue, F.col("priced_rows")).alias("average_order_value"),
    ]


def inventory_health(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each inventory row with its product name, category and stock status."""
    product_attributes = products.select("product_id", "product_name", "category")
    # Inventory rows have no key and may be exact duplicates, so salt on a generated row id.
    inventory_with_id = inventory.withColumn("place", F.monotonically_increasing_id())
    return lookup_join(
        inventory_with_id, product_attributes, "product_id", spread="place"
    ).select(
        "product_id",
        "product_name",
        "category",
        "warehouse",
        "quantity_on_hand",
        "reorder_level",
        stock_status().alias("inventory_status"),
    )


def _filter_sales_with_date(lines: DataFrame) -> DataFrame:
    return lines.filter(is_sale()).withColumn("sales_date", day_of("order_date"))

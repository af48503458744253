"""Inventory reports: days of cover, replenishment, valuation, transfers and stockouts.

When a feed has duplicate records for a stock position, the lowest quantity is used.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum_or_zero
from orderlake.functions.rules import is_sale
from orderlake.functions.times import day_of
from orderlake.operators.joins import lookup_join
from orderlake.operators.timelines import as_of_lookup

# Z-score for a 95% service level, the probability of no stockout before the next delivery.
SAFETY_STOCK_Z_SCORE = 1.645


def stock_positions(inventory: DataFrame) -> DataFrame:
    """Return available `stock` and its `target` (reorder level + 1) per product and warehouse."""
    reorder_level = F.col("reorder_level").cast("bigint")
    return (
        inventory.dropna(subset=["product_id", "warehouse", "quantity_on_hand"])
        .groupBy("product_id", "warehouse")
        .agg(
            F.greatest(F.min("quantity_on_hand"), F.lit(0)).alias("stock"),
            (F.max(F.when(reorder_level >= 0, reorder_level)) + 1).alias("target"),
        )
    )


def stock_readings(archive: DataFrame) -> DataFrame:
    """Deduplicate the archived feeds to one `quantity` per product, warehouse and snapshot date."""
    return (
        archive.dropna(
            subset=["product_id", "warehouse", "snapshot_date", "quantity_on_hand"]
        )
        .groupBy("product_id", F.trim("warehouse").alias("warehouse"), "snapshot_date")
        .agg(F.min("quantity_on_hand").alias("quantity"))
    )


def days_of_cover(
    inventory: DataFrame, orders: DataFrame, as_of: date, days: int = 28
) -> DataFrame:
    """Compute days of cover per product from average daily sales in the `days` before `as_of`."""
    sales = _recent_sales(orders, as_of, days)
    on_hand = stock_positions(inventory).selectExpr(
        "product_id", "stock", "0 AS quantity"
    )
    return (
        on_hand.unionByName(sales.selectExpr("product_id", "0 AS stock", "quantity"))
        .groupBy("product_id")
        .agg(
            F.sum("stock").alias("stock_units"), F.sum("quantity").alias("recent_units")
        )
        .withColumn(
            "days_of_cover", F.try_divide(days * F.col("stock_units"), "recent_units")
        )
        .withColumn("is_idle", F.expr("stock_units > 0 AND recent_units = 0"))
    )


def replenishment(
    inventory: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of: date,
    *,
    days: int = 56,
    lead_days: int = 7,
    review_days: int = 7,
) -> DataFrame:
    """Compute order quantities for active products from demand in the `days` before `as_of`.

    The reorder point covers demand and safety stock for `lead_days`. The order-up-to level covers
    `lead_days + review_days`. `products` must have one row per product ID.
    """
    demand = (
        _recent_sales(orders, as_of, days)
        .groupBy("product_id", day_of("order_date"))
        .agg(F.sum("quantity").cast("double").alias("units"))
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("units")).alias("squares"),
        )
    )
    on_hand = (
        stock_positions(inventory)
        .groupBy("product_id")
        .agg(F.sum("stock").alias("stock"))
    )
    # Days without sales have no row, but count as zero demand in the mean and variance.
    mean = F.col("units") / days
    variance = F.greatest(F.col("squares") / days - mean * mean, F.lit(0.0))

    def required_stock(horizon_days: int) -> Column:
        return F.ceil(
            mean * horizon_days + SAFETY_STOCK_Z_SCORE * F.sqrt(variance * horizon_days)
        )

    stock = F.coalesce("stock", F.lit(0))
    return (
        demand.join(
            products.filter("is_active").select("product_id"), "product_id", "left_semi"
        )
        .join(on_hand, "product_id", "left")
        .select(
            "product_id",
            stock.alias("stock_units"),
            mean.alias("daily_demand"),
            required_stock(lead_days).alias("reorder_point"),
            (required_stock(lead_days + review_days) - stock).alias("order_units"),
        )
        .filter("stock_units <= reorder_point AND order_units > 0")
    )


def valuation(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Value stock at catalog prices per warehouse and category. `products` must be unique by ID."""
    prices = products.select("product_id", "category", "product_price", "is_active")
    stock_value = F.col("stock") * F.col("product_price")
    return (
        lookup_join(
            stock_positions(inventory), prices, "product_id", spread="warehouse"
        )
        .groupBy("warehouse", "category")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("stock") == 0).alias("empty_positions"),
            F.count_if(F.col("product_price").isNull()).alias("unpriced_positions"),
            F.sum("stock").alias("stock_units"),
            money_sum_or_zero(stock_value).alias("stock_value"),
            money_sum_or_zero(F.when(~F.col("is_active"), stock_value)).alias(
                "inactive_value"
            ),
        )
    )


def transfer_plan(inventory: DataFrame) -> DataFrame:
    """Plan transfers that raise low stock to target without taking the source below its target.

    Warehouses are matched in name order. For each product, the running totals of deficits and of
    surpluses form breakpoints, and each interval between consecutive breakpoints is one transfer.
    This avoids a cross join between deficit and surplus warehouses.
    """
    surplus = F.col("stock") - F.col("target")
    allocation_window = Window.partitionBy("product_id", "gives").orderBy("warehouse")
    breakpoints = (
        stock_positions(inventory)
        .filter(surplus != 0)
        .repartition("product_id")
        .withColumn("gives", surplus > 0)
        .withColumn("reach", F.sum(F.abs(surplus)).over(allocation_window))
    )
    desc_window = Window.partitionBy("product_id").orderBy(F.desc("reach"), "gives")
    src, dst = (
        F.when(F.col("gives") == is_src, F.col("warehouse")) for is_src in (True, False)
    )
    transfers = breakpoints.select(
        "product_id",
        F.min(src).over(desc_window).alias("from_warehouse"),
        F.min(dst).over(desc_window).alias("to_warehouse"),
        (F.col("reach") - F.lead("reach", 1, 0).over(desc_window)).alias("units"),
    )
    return transfers.dropna().filter("units > 0")


def find_stockouts(archive: DataFrame) -> DataFrame:
    """Find consecutive zero-stock snapshots per product and warehouse, and when each run ended."""
    desc_window = Window.partitionBy("product_id", "warehouse").orderBy(
        F.desc("snapshot_date")
    )
    next_restock = F.min(F.when(F.col("quantity") != 0, F.col("snapshot_date"))).over(
        desc_window
    )
    return (
        stock_readings(archive)
        .withColumn("ended_date", next_restock)
        .filter("quantity = 0")
        .groupBy("product_id", "warehouse", "ended_date")
        .agg(
            F.min("snapshot_date").alias("first_out_date"),
            F.max("snapshot_date").alias("last_out_date"),
            F.count("*").cast("int").alias("readings"),
        )
        .select(
            "product_id",
            "warehouse",
            "first_out_date",
            "last_out_date",
            "readings",
            "ended_date",
            F.datediff("ended_date", "first_out_date").alias("days_out"),
        )
    )


def stock_before_orders(orders: DataFrame, archive: DataFrame) -> DataFrame:
    """Join each order to its product's latest stock snapshot before the order date."""
    stock = (
        stock_readings(archive)
        .groupBy("product_id", "snapshot_date")
        .agg(F.sum(F.greatest("quantity", F.lit(0))).alias("stock_units"))
    )
    previous_day = F.date_sub(day_of("order_date"), 1).alias("eve")
    demand = orders.select("order_id", "product_id", "quantity", previous_day)
    return (
        as_of_lookup(
            demand,
            stock,
            "product_id",
            "snapshot_date",
            F.col("eve"),
            spread="order_id",
        )
        .drop("eve")
        .withColumn("is_short", F.col("quantity") > F.col("stock_units"))
    )


def _recent_sales(orders: DataFrame, as_of: date, days: int) -> DataFrame:
    is_recent = day_of("order_date").between(
        as_of - timedelta(days), as_of - timedelta(1)
    )
    return orders.filter(
        is_sale() & is_recent & F.expr("product_id IS NOT NULL AND quantity > 0")
    )

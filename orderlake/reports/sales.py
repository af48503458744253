"""Sales reports by date, state, category and discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum_or_zero
from orderlake.functions.rules import is_cancelled, is_sale
from orderlake.functions.times import day_of, month_of
from orderlake.operators.calendar import fill_missing_days
from orderlake.plans.marts import (
    buyer_count,
    line_totals,
    sales_measures,
    summed_totals,
)
from orderlake.schemas import MONEY_TOTAL


def cube(order_lines: DataFrame) -> DataFrame:
    """Compute the five sales measures for every grouping set of month, category and state.

    The `all_*` flags distinguish rolled-up columns from null values. Buyer counts are exact at
    every level. Spark's built-in `cube` would shuffle a row per buyer and grouping set to compute
    them. Exploding the grouping sets instead lets each buyer be counted within their partition.
    """
    flags = {
        "all_months": "sales_month",
        "all_categories": "category",
        "all_states": "customer_state",
    }
    # An order with two categories or states counts in each, but only once in the rollup.
    is_counted = "(is_first_category OR NOT all_categories) AND (is_first_state OR NOT all_states)"
    is_rolled_up = {
        flag: F.getbit("subset", F.lit(bit)) == 1 for bit, flag in enumerate(flags)
    }
    return (
        order_lines.filter(is_sale())
        .withColumn("sales_month", month_of("order_date"))
        .withColumn("subset", F.explode(F.lit(list(range(1 << len(flags))))))
        .withColumns(is_rolled_up)
        .withColumns(
            {name: F.when(~F.col(flag), F.col(name)) for flag, name in flags.items()}
        )
        .groupBy("subset", *flags.values(), "customer_id", "salt")
        .agg(*line_totals(is_counted))
        .groupBy("subset", *flags.values())
        .agg(*summed_totals(), buyer_count())
        .withColumns(is_rolled_up)
        .select(*flags, *flags.values(), *sales_measures())
    )


def revenue_trend(fact: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per category, with rolling 7-day and month-to-date totals."""
    daily = (
        fact.filter(is_sale() & F.col("order_date").isNotNull())
        .groupBy("category", day_of("order_date").alias("sales_date"))
        .agg(money_sum_or_zero("total_amount").alias("revenue"))
    )
    gap_filled = fill_missing_days(daily, "sales_date", ["category"]).fillna(
        0, "revenue"
    )
    w = Window.partitionBy("category").orderBy("sales_date")
    mtd_window = Window.partitionBy("category", month_of("sales_date")).orderBy(
        "sales_date"
    )
    return gap_filled.select(
        "category",
        "sales_date",
        "revenue",
        F.sum("revenue")
        .over(w.rowsBetween(-6, 0))
        .cast(MONEY_TOTAL)
        .alias("revenue_7d"),
        F.sum("revenue").over(mtd_window).cast(MONEY_TOTAL).alias("revenue_mtd"),
        (F.col("revenue") - F.lag("revenue", 7).over(w))
        .cast(MONEY_TOTAL)
        .alias("week_change"),
    )


def find_anomalous_days(order_lines: DataFrame, threshold: float = 5) -> DataFrame:
    """Find days when a category's order count is over `threshold` MADs from its weekday median.

    The median and the median absolute deviation (MAD, floored at 1) keep outliers from widening
    the expected range. Days without sales count as 0, so missed loads are detected.
    """
    daily = (
        order_lines.filter(is_sale() & F.col("is_first_state"))
        .dropna(subset=["order_date", "category"])
        .groupBy("category", day_of("order_date").alias("sales_date"))
        .agg(F.count("*").alias("total_orders"))
    )
    weekday_window = Window.partitionBy("category", F.dayofweek("sales_date"))
    deviation = F.abs(F.col("total_orders") - F.col("usual_orders"))
    mad = F.greatest(
        F.median(deviation).over(Window.partitionBy("category")), F.lit(1.0)
    )
    return (
        fill_missing_days(daily, "sales_date", ["category"])
        .fillna(0, "total_orders")
        .withColumn("usual_orders", F.median("total_orders").over(weekday_window))
        .withColumn("spread", mad)
        .filter(deviation > threshold * F.col("spread"))
        .withColumn(
            "direction", F.expr("if(total_orders > usual_orders, 'SPIKE', 'DROP')")
        )
    )


def discount_costs(fact: DataFrame) -> DataFrame:
    """Compute the discount cost and cancellation rate per membership tier and discount level."""
    gross = F.col("quantity") * F.col("unit_price")
    is_priced = is_sale() & F.expr(
        "quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL"
    )
    return (
        fact.groupBy("membership_tier", "discount_pct")
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(is_cancelled()).alias("cancelled_rows"),
            F.try_divide(F.count_if(is_cancelled()), F.count("order_status")).alias(
                "cancel_rate"
            ),
            money_sum_or_zero(F.when(is_priced, gross)).alias("gross_revenue"),
            money_sum_or_zero(F.when(is_priced, F.col("total_amount"))).alias(
                "net_revenue"
            ),
        )
        .withColumn(
            "discount_cost", F.expr("gross_revenue - net_revenue").cast(MONEY_TOTAL)
        )
    )


def discount_quantity_regression(fact: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of order quantity on discount per category."""
    # Comparing min and max detects a constant column exactly; its variance could be 1e-30, not 0.
    x_varies = F.min("discount_pct") < F.max("discount_pct")
    y_varies = F.min("quantity") < F.max("quantity")
    return (
        fact.filter(is_sale())
        .dropna(subset=["quantity", "discount_pct"])
        .groupBy("category")
        .agg(
            F.count("*").alias("sale_rows"),
            F.when(x_varies, F.regr_slope("quantity", "discount_pct")).alias("slope"),
            F.when(x_varies, F.regr_intercept("quantity", "discount_pct")).alias(
                "intercept"
            ),
            F.when(x_varies & y_varies, F.regr_r2("quantity", "discount_pct")).alias(
                "r_squared"
            ),
        )
    )

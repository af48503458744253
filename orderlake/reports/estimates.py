"""Reports from mergeable sketches. Each scans the orders once and shuffles only the sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.rules import is_sale
from orderlake.functions.times import day_of, month_of
from orderlake.operators.calendar import fill_missing_days
from orderlake.operators.frequent import find_frequent_values
from orderlake.operators.ordering import add_running_totals

# Distinct-count sketches have 2^14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ACTIVE_PERIODS = (1, 7, 30)


def buyer_sketches(fact: DataFrame) -> DataFrame:
    """Return the sale count and a HyperLogLog sketch of buyers per day and category."""
    return _daily_buyer_sketches(fact, "category")


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge `buyer_sketches` to estimate distinct buyers by month, category, both and overall."""
    grains = F.lit(["month_category", "month", "category", "total"])
    return (
        sketches.withColumn("sales_month", month_of("sales_date"))
        .cube("sales_month", "category")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select("grain", "sales_month", "category", "sale_rows", "approx_customers")
    )


def active_buyers(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers over trailing 1-, 7- and 30-day windows for every calendar day.

    Each daily sketch is exploded to the dates whose windows include it, then merged per date.
    """
    daily = fill_missing_days(_daily_buyer_sketches(orders), "sales_date").fillna(
        0, "sale_rows"
    )
    age = F.col("age")
    return (
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_PERIODS) - 1)))
        )
        .groupBy(F.date_add("sales_date", "age").alias("sales_date"))
        .agg(
            F.max(F.when(age == 0, F.col("sale_rows"))).alias("sale_rows"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(age < days, F.col("buyers")))
                ).alias(f"active_{days}d")
                for days in ACTIVE_PERIODS
            ),
        )
        .filter("sale_rows IS NOT NULL")
    )


def order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per month and category."""
    percentiles = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        fact.filter(is_sale())
        .dropna(subset=["total_amount", "order_date"])
        .groupBy(month_of("order_date").alias("sales_month"), "category")
        .agg(
            F.count("*").alias("sale_rows"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the customers and products that each account for at least `min_share` of all orders.

    There are no false negatives, and no key below 90% of `min_share` is reported.
    """
    keys = {"customer": F.col("customer_id"), "product": F.col("product_id")}
    hits = find_frequent_values(orders, keys, min_share, min_share / 20).filter(
        "item IS NOT NULL"
    )
    return hits.toDF("key_type", "key_id", "approx_orders", "all_orders")


def category_overlap(fact: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the buyer sets for each category pair.

    Theta sketches support intersection, so the self-join uses one row per category, not per buyer.
    """
    sketches = (
        fact.filter(is_sale())
        .dropna(subset=["customer_id", "category"])
        .groupBy("category")
        .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    )
    indexed, totals = add_running_totals(sketches, ["category"], position=F.lit(1))
    max_position = totals["position"]
    left_sketches = indexed.filter(F.col("position") < max_position).select(
        F.col("category").alias("category_a"),
        F.col("buyers").alias("buyers_a"),
        F.explode(F.sequence(F.col("position") + 1, F.lit(max_position))).alias(
            "position"
        ),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers")
    )
    return left_sketches.join(indexed, "position").select(
        "category_a",
        F.col("category").alias("category_b"),
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )


def _daily_buyer_sketches(orders: DataFrame, *group_cols: str) -> DataFrame:
    return (
        orders.filter(is_sale())
        .dropna(subset=["customer_id", "order_date"])
        .groupBy(day_of("order_date").alias("sales_date"), *group_cols)
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )

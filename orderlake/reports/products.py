"""Product reports: sales rankings, ABC classification and market basket analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum_or_zero
from orderlake.functions.rules import is_sale
from orderlake.functions.times import month_of
from orderlake.operators.graphs import page_rank
from orderlake.operators.joins import null_safe_join
from orderlake.operators.ordering import add_running_totals
from orderlake.operators.pairs import join_pair_values, find_cooccurring_pairs
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.scratch import materialize

# A product is in a class if the products ranked above it make less than this share of revenue.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def best_sellers(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per month and category, with their revenue share.

    Totals are joined rather than computed over a window, so each task can keep only its local
    top N rows before the ranking shuffle.
    """
    keys = ["sales_month", "category"]
    product_sales = materialize(
        fact.filter(is_sale())
        .dropna(subset=["order_date", "product_id"])
        .groupBy(month_of("order_date").alias("sales_month"), "category", "product_id")
        .agg(
            money_sum_or_zero("total_amount").alias("revenue"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_sold"),
        )
    )
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("revenue"), "product_id")
    ranked = product_sales.withColumn("position", F.row_number().over(rank_window))
    totals = product_sales.groupBy(*keys).agg(
        F.sum("revenue").cast("double").alias("total")
    )
    return null_safe_join(
        ranked.filter(F.col("position") <= top_n), totals, keys, "inner"
    ).select(
        *keys,
        "position",
        "product_id",
        "revenue",
        "units_sold",
        F.try_divide("revenue", "total").alias("revenue_share"),
    )


def abc_classes(orders: DataFrame) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share."""
    product_revenue = (
        orders.filter(is_sale() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(money_sum_or_zero("total_amount").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked, totals = add_running_totals(
        product_revenue,
        [F.desc("revenue"), "product_id"],
        position=F.lit(1),
        cumulative_revenue=F.col("revenue"),
    )
    cumulative = F.col("cumulative_revenue").cast(MONEY_TOTAL)
    preceding_revenue = cumulative - F.col("revenue")
    total_revenue = totals["cumulative_revenue"]
    return ranked.select(
        "product_id",
        "position",
        "revenue",
        cumulative.alias("cumulative_revenue"),
        F.when(preceding_revenue < CLASS_A_SHARE * total_revenue, "A")
        .when(preceding_revenue < CLASS_B_SHARE * total_revenue, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def bought_together(orders: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two baskets, with their lift."""
    items = _build_baskets(orders)
    num_baskets = items.select("group").distinct().count()
    counts = materialize(items.groupBy("item").count())
    return join_pair_values(
        materialize(find_cooccurring_pairs(items)), counts, "baskets"
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS pair_baskets",
        "baskets_a AS a_baskets",
        "baskets_b AS b_baskets",
        f"double(shared) * {num_baskets} / (double(baskets_a) * baskets_b) AS lift",
    )


def affinity_rank(orders: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared baskets."""
    edges = find_cooccurring_pairs(_build_baskets(orders)).withColumnRenamed(
        "shared", "weight"
    )
    return page_rank(edges).toDF(
        "product_id", "linked_products", "link_weight", "score"
    )


def _build_baskets(orders: DataFrame) -> DataFrame:
    """Return distinct (basket, product) rows, with baskets keyed by customer and order time."""
    sales = (
        orders.filter(is_sale())
        .select("customer_id", "order_date", "product_id")
        .dropna()
    )
    basket_key = "struct(customer_id, order_date) AS group"
    return materialize(sales.distinct().selectExpr(basket_key, "product_id AS item"))

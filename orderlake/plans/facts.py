"""The order fact table, and a collapsed form for counting orders without a distinct count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.frequent import HotKeys
from orderlake.operators.joins import lookup_join, repeat_per_match
from orderlake.operators.sizes import fits_broadcast, repartition_by_size, task_count
from orderlake.schemas import CLEAN_ORDER_COLUMNS
from orderlake.sources.buckets import BucketSpec

ATTRIBUTES = ("customer_state", "membership_tier", "product_name", "category")
_LINE_COLUMNS = (
    "order_id",
    "customer_id",
    "quantity",
    "total_amount",
    "order_status",
    "order_date",
    "customer_state",
    "category",
)


def build_order_fact(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    lying_in: BucketSpec | None = None,
) -> DataFrame:
    """Enrich cleaned orders with customer state and tier, and product name and category.

    Unmatched ids produce null attributes. Duplicate dimension keys produce one row per match, which
    is why the build validates these keys first. Requesting fewer `attributes` returns the same rows
    and avoids shuffling the orders for a dimension that supplies none. If the orders are bucketed
    by id, pass the spec as `lying_in` to preserve that bucketing regardless of dimension size.
    """
    dimensions = {
        "customer_id": customers.withColumnRenamed("state", "customer_state"),
        "product_id": products,
    }
    fact = orders
    hot_keys = HotKeys(orders, *dimensions)
    for join_key, dimension in dimensions.items():
        attribute_cols = [name for name in attributes if name in dimension.columns]
        lookup_df = dimension.select(join_key, *attribute_cols)
        if not attribute_cols:
            fact = repeat_per_match(fact, lookup_df, spread="order_id", hot=hot_keys)
        elif (
            lying_in
            and not fits_broadcast(lookup_df)
            and orders.filter("order_id IS NULL").isEmpty()
        ):
            order_attributes = _lookup_order_attributes(
                orders, lookup_df, join_key, hot_keys, lying_in.count
            )
            fact = _join_order_attributes(
                fact, lying_in.deal(order_attributes), join_key
            )
        else:
            fact = lookup_join(
                fact, lookup_df, join_key, spread="order_id", hot=hot_keys
            )
    return fact.select(*CLEAN_ORDER_COLUMNS, *attributes)


def order_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one line per order, state and category, with its fact row count in `fact_rows`.

    Duplicates are collapsed on the dimension side of each join, so counting lines counts distinct
    orders without a shuffle by order id. If an order has several states or categories,
    `is_first_state` and `is_first_category` flag one of each. Customers are joined last so that
    aggregating by `customer_id` and `salt` needs no further shuffle. That join's partition count
    scales with the orders to keep task size bounded.
    """
    states = _collapse_dimension(customers, "customer_id", "state").withColumnRenamed(
        "state", "customer_state"
    )
    categories = _collapse_dimension(products, "product_id", "category")
    hot_keys = HotKeys(orders, "customer_id", "product_id")
    with_categories = lookup_join(
        orders, categories, "product_id", spread="order_id", hot=hot_keys
    )
    num_tasks = task_count(orders)
    lines = lookup_join(
        with_categories,
        states,
        "customer_id",
        spread="order_id",
        hot=hot_keys,
        keep_salt=True,
        tasks=num_tasks,
    )
    return lines.selectExpr(
        *_LINE_COLUMNS,
        "coalesce(state_rows, 1) * coalesce(category_rows, 1) AS fact_rows",
        "coalesce(is_first_state, true) AS is_first_state",
        "coalesce(is_first_category, true) AS is_first_category",
        "salt",
    )


def lines_of_unique_fact(fact: DataFrame) -> DataFrame:
    """Return the `fold_fact` result without a shuffle. `fact` must have one row per order."""
    constants = (
        "1 AS fact_rows",
        "true AS is_first_state",
        "true AS is_first_category",
        "0 AS salt",
    )
    return fact.selectExpr(*_LINE_COLUMNS, *constants)


def fold_fact(fact: DataFrame) -> DataFrame:
    """Collapse a stored fact table into order lines. Its attributes may lag the dimensions."""
    lines = fact.groupBy(*_LINE_COLUMNS).agg(F.count("*").alias("fact_rows"))
    return lines.selectExpr(
        "*",
        "rank() OVER (PARTITION BY order_id ORDER BY customer_state) = 1 AS is_first_state",
        "rank() OVER (PARTITION BY order_id ORDER BY category) = 1 AS is_first_category",
        "0 AS salt",
    )


def join_dimensions(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join `orders` to `customers` and `products`, keeping all dimension columns."""
    hot_keys = HotKeys(orders, "customer_id", "product_id")
    with_customers = lookup_join(
        orders, customers, "customer_id", spread="order_id", hot=hot_keys
    )
    return lookup_join(
        with_customers, products, "product_id", spread="order_id", hot=hot_keys
    )


def _lookup_order_attributes(
    orders: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hot_keys: HotKeys,
    num_tasks: int,
) -> DataFrame:
    """Look up attributes per order id. `_key` is set only for ids with several join key values."""
    key_count = F.count("*").over(Window.partitionBy("order_id"))
    order_keys = (
        orders.select("order_id", join_key)
        .distinct()
        .withColumn("has_several", key_count > 1)
    )
    matched = lookup_join(
        order_keys,
        lookup_df,
        join_key,
        spread="order_id",
        how="inner",
        hot=hot_keys,
        tasks=num_tasks,
    )
    attribute_cols = lookup_df.drop(join_key).columns
    return matched.selectExpr(
        "order_id", f"if(has_several, {join_key}, NULL) AS _key", *attribute_cols
    )


def _join_order_attributes(
    orders: DataFrame, order_attributes: DataFrame, join_key: str
) -> DataFrame:
    """Left join bucketed orders to `order_attributes` on order id and, where set, `join_key`."""
    order_attributes = order_attributes.withColumnRenamed("order_id", "_order_id")
    join_condition = F.expr(
        f"order_id = _order_id AND (_key IS NULL OR {join_key} = _key)"
    )
    return orders.join(order_attributes.hint("merge"), join_condition, "left").drop(
        "_order_id", "_key"
    )


def _collapse_dimension(
    dimension: DataFrame, key_col: str, attribute: str
) -> DataFrame:
    partitioned = repartition_by_size(
        dimension.filter(F.col(key_col).isNotNull()), key_col
    )
    counts = partitioned.groupBy(key_col, attribute).agg(
        F.count("*").alias(f"{attribute}_rows")
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(attribute))
    return counts.withColumn(f"is_first_{attribute}", row_number == 1)

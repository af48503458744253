"""Convert order requests to orders by assigning catalog prices and sequential order ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import discounted_amount
from orderlake.operators.joins import get_last_per_key, lookup_join
from orderlake.operators.ordering import add_row_numbers
from orderlake.plans.staging import clean_products


def current_products(catalog: DataFrame) -> DataFrame:
    """Clean and deduplicate the catalog, keeping each product's last record by `record_no`."""
    records = clean_products(catalog.filter("product_id IS NOT NULL"), "record_no")
    return get_last_per_key(records, ["product_id"], ["record_no"]).drop("record_no")


def price_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add `known_product`, the catalog's `unit_price` and the discounted `total_amount`.

    `products` must have one row per id. Inactive products are priced too.
    """
    prices = products.selectExpr(
        "product_id", "product_price AS unit_price", "true AS known_product"
    )
    return lookup_join(requests, prices, "product_id", spread="request_id").withColumns(
        {
            "known_product": F.col("known_product").isNotNull(),
            "total_amount": discounted_amount("quantity", "unit_price", "discount_pct"),
        }
    )


def get_max_order_id(orders: DataFrame) -> int:
    """Return the maximum order id, or 0 if there are no orders."""
    return orders.agg(F.coalesce(F.max("order_id"), F.lit(0))).first()[0]


def number_requests(requests: DataFrame, max_order_id: int) -> DataFrame:
    """Assign consecutive `order_id` values after `max_order_id`, ordered by batch and request."""
    numbered = add_row_numbers(requests, ["batch_date", "request_id"], "order_id")
    return numbered.withColumn("order_id", F.col("order_id") + max_order_id)

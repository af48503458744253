"""Source data audits: orphan keys, stale feeds, amount mismatches and duplicate deliveries."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import CENT, discounted_amount, money_sum
from orderlake.functions.parsing import parse_timestamp_ntz
from orderlake.functions.times import day_of, seconds_between, shop_time_literal
from orderlake.operators.joins import union_all
from orderlake.operators.ordering import add_previous_row
from orderlake.operators.pairs import explode_pairs
from orderlake.operators.timelines import as_of_lookup
from orderlake.schemas import MONEY_TOTAL, ORDER_COLUMNS
from orderlake.sources.scratch import materialize


def find_orphan_ids(
    orders: DataFrame, inventory: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find orphan foreign keys in orders and inventory, with the affected row counts and amounts.

    Rows are aggregated by id before the join, so a hot key is looked up only once.
    """
    stock = inventory.withColumn("total_amount", F.lit(None).cast(MONEY_TOTAL))
    relations = [
        ("order_customer", orders, customers, "customer_id"),
        ("order_product", orders, products, "product_id"),
        ("stock_product", stock, products, "product_id"),
    ]
    return union_all(
        [
            child_df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.count("*").alias("child_rows"),
                money_sum("total_amount").alias("amount"),
            )
            .join(parent_df.select(key).distinct(), key, "left_anti")
            .selectExpr(
                f"'{name}' AS relation", f"{key} AS missing_id", "child_rows", "amount"
            )
            for name, child_df, parent_df, key in relations
        ]
    )


def check_feed_freshness(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_inventory: DataFrame,
    checked_at: datetime,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Report each feed's freshness as of `checked_at`. Inventory is checked per warehouse.

    Unparseable timestamps are treated as null, so that one bad row cannot fail the report.
    """
    null_warehouse = "CAST(NULL AS string) AS warehouse"
    timestamps = union_all(
        [
            raw_orders.selectExpr(
                "'orders' AS source_name", null_warehouse, "updated_at AS seen_at"
            ),
            raw_customers.selectExpr(
                "'customers' AS source_name",
                null_warehouse,
                f"{parse_timestamp_ntz('created_at')} AS seen_at",
            ),
            raw_inventory.selectExpr(
                "'inventory' AS source_name",
                "trim(warehouse) AS warehouse",
                f"{parse_timestamp_ntz('last_updated')} AS seen_at",
            ),
        ]
    )
    seen_at = F.col("seen_at")
    cutoff = shop_time_literal(checked_at - max_age)
    return timestamps.groupBy("source_name", "warehouse").agg(
        F.count("*").alias("row_count"),
        F.count_if(seen_at.isNull()).alias("undated_rows"),
        F.count_if(seen_at < cutoff).alias("old_rows"),
        F.max(seen_at).alias("newest_at"),
        F.coalesce(F.max(seen_at) < cutoff, F.lit(True)).alias("is_stale"),
    )


def find_amount_mismatches(orders: DataFrame, tolerance: Decimal = CENT) -> DataFrame:
    """Find orders whose amount is missing or inconsistent with quantity, price and discount.

    The default tolerance is one cent, because the source system rounds ties differently.
    """
    expected = discounted_amount("quantity", "unit_price", "discount_pct")
    amounts = orders.dropna(subset=["quantity", "unit_price", "discount_pct"]).select(
        "order_id",
        F.col("total_amount").alias("stored_amount"),
        expected.alias("expected_amount"),
    )
    difference = (F.col("stored_amount") - F.col("expected_amount")).cast(MONEY_TOTAL)
    finding = (
        F.when(difference.isNull(), "MISSING")
        .when(difference > 0, "OVERCHARGED")
        .otherwise("UNDERCHARGED")
    )
    return amounts.filter(
        F.coalesce(F.abs(difference) > tolerance, F.lit(True))
    ).select(
        "order_id",
        finding.alias("finding"),
        "stored_amount",
        "expected_amount",
        difference.alias("difference"),
    )


def find_mispriced_orders(orders: DataFrame, price_history: DataFrame) -> DataFrame:
    """Find orders whose unit price differs from the catalog price on the order date.

    `price_history` has each product's `product_price` for the interval [`valid_from`, `valid_to`).
    Orders with no matching price are excluded. `overcharge` is negative for undercharged orders.
    """
    eligible_orders = orders.dropna(
        subset=["product_id", "unit_price", "order_date"]
    ).select(
        "order_id",
        "product_id",
        day_of("order_date").alias("order_day"),
        "quantity",
        "unit_price",
    )
    order_day = F.col("order_day")
    with_prices = as_of_lookup(
        eligible_orders,
        price_history,
        "product_id",
        "valid_from",
        order_day,
        spread="order_id",
    )
    return with_prices.filter(
        "unit_price != product_price AND (valid_to IS NULL OR order_day < valid_to)"
    ).selectExpr(
        *eligible_orders.columns,
        "product_price AS catalog_price",
        f"CAST(quantity * (unit_price - product_price) AS {MONEY_TOTAL}) AS overcharge",
    )


def raw_record_key(records: DataFrame) -> Column:
    """Return a struct of the ten raw order fields, with empty strings normalized to null."""
    string_columns = {name for name, dtype in records.dtypes if dtype == "string"}
    return F.struct(
        *(
            F.nullif(name, F.lit("")).alias(name) if name in string_columns else name
            for name in ORDER_COLUMNS
        )
    )


def find_overlapping_files(records: DataFrame) -> DataFrame:
    """Find pairs of files that share records, which the ledger's file name check cannot detect.

    Records are first counted per set of files that contain them. Only those few sets are then
    exploded into pairs, regardless of the number of records.
    """
    file_sets = (
        records.groupBy(raw_record_key(records).alias("record"))
        .agg(F.sort_array(F.collect_set("file_name")).alias("files"))
        .groupBy("files")
        .agg(F.count("*").alias("records"))
    )
    file_sets = materialize(file_sets)
    record_counts = (
        file_sets.select(F.explode("files").alias("file_name"), "records")
        .groupBy("file_name")
        .agg(F.sum("records"))
    )
    return (
        explode_pairs(file_sets, "files", "first_file", "second_file")
        .groupBy("first_file", "second_file")
        .agg(F.sum("records").alias("shared_records"))
        .join(record_counts.toDF("first_file", "first_records"), "first_file")
        .join(record_counts.toDF("second_file", "second_records"), "second_file")
        .selectExpr(
            "first_file",
            "second_file",
            "shared_records",
            "first_records",
            "second_records",
            "shared_records = greatest(first_records, second_records) AS same_content",
        )
    )


def find_duplicate_submissions(
    orders: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find orders that repeat a customer, product and quantity under a new id within `max_gap`."""
    purchase_key = ["customer_id", "product_id", "quantity"]
    eligible_orders = orders.select(*purchase_key, "order_date", "order_id").dropna()
    gap_seconds = seconds_between(F.col("previous.order_date"), F.col("order_date"))
    return (
        add_previous_row(eligible_orders, purchase_key, ["order_date", "order_id"])
        .filter(F.col("order_date") - F.col("previous.order_date") <= F.lit(max_gap))
        .select(
            "order_id",
            F.col("previous.order_id").alias("previous_order_id"),
            "customer_id",
            "product_id",
            F.floor(gap_seconds).cast("int").alias("gap_seconds"),
        )
    )

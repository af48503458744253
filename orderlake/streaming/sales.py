"""Streaming order aggregations: hourly totals and shopping sessions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.money import money_sum_or_zero
from orderlake.functions.rules import is_cancelled, is_sale
from orderlake.functions.times import day_of, shop_time_literal, slot_of_day
from orderlake.operators.joins import lookup_join
from orderlake.sources.tables import KeyedTable, write_and_reload
from orderlake.streaming.batches import merge_into_state, start_materialized_stream

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("customer_id", "session_start")
HOUR_KEY = ("hour_start",)


def hourly_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, cancellations, units and revenue by hour and category.

    `products` must have one row per product ID.
    """
    hour_start = F.expr(
        "CAST(date(order_date) AS timestamp_ntz) + make_dt_interval(0, hour(order_date))"
    )
    dated_orders = orders.filter("order_date IS NOT NULL")
    return (
        lookup_join(
            dated_orders,
            products.select("product_id", "category"),
            "product_id",
            spread="order_id",
        )
        .groupBy(hour_start.alias("hour_start"), "category")
        .agg(
            F.count("*").alias("placed_orders"),
            F.count_if(is_cancelled()).alias("cancelled_orders"),
            F.count_if(is_sale()).alias("sold_orders"),
            F.coalesce(F.sum(F.when(is_sale(), F.col("quantity"))), F.lit(0)).alias(
                "units_sold"
            ),
            money_sum_or_zero(F.when(is_sale(), F.col("total_amount"))).alias(
                "revenue"
            ),
        )
    )


def start_hourly_sales(
    orders: DataFrame,
    products: DataFrame,
    totals: KeyedTable,
    folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain `hourly_sales` over all orders in `totals`, keyed by `HOUR_KEY`.

    Each batch is joined separately, so skewed product keys are detected and salted per batch.
    """

    def sum_hourly_totals(hourly_df: DataFrame) -> DataFrame:
        count_columns = hourly_df.drop("hour_start", "category", "revenue").columns
        sums = (F.sum(name).alias(name) for name in count_columns)
        revenue = money_sum_or_zero("revenue").alias("revenue")
        return hourly_df.groupBy("hour_start", "category").agg(*sums, revenue)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_state(
            totals,
            write_and_reload(hourly_sales(batch_df, products), f"{folder}/hours"),
            batch_id,
            sum_hourly_totals,
        )

    return start_materialized_stream(orders, folder, process_batch, every=every)


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a customer's sessions that overlap or are no more than `gap` apart.

    Sessions starting in the same `gap`-long slot of a day always merge, so they are pre-aggregated.
    This limits the window to one row per slot, even for high-volume customers.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
        money_sum_or_zero("revenue").alias("revenue"),
    ]
    slot_totals = sessions.groupBy(
        "customer_id",
        day_of("session_start").alias("day"),
        slot_of_day("session_start", gap).alias("slot"),
    ).agg(*aggregations)
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slot_totals.withColumn(
            "follows_pause", F.col("session_start") - max_previous_end > F.lit(gap)
        )
        .withColumn("session", F.count_if("follows_pause").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(*aggregations)
        .drop("session")
    )


def start_customer_sessions(
    orders: DataFrame,
    sessions: KeyedTable,
    folder: str,
    *,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's shopping sessions in `sessions`, keyed by `SESSION_KEY`.

    A session is stored as soon as its first order arrives, and a late order may merge two sessions.
    A batch rewrites only adjacent sessions, and skips old ones if the table is sorted by end time.
    """
    single_order_sessions = orders.dropna(subset=["customer_id", "order_date"]).select(
        "customer_id",
        F.col("order_date").alias("session_start"),
        F.col("order_date").alias("session_end"),
        F.lit(1).alias("order_count"),
        F.when(is_sale(), F.col("total_amount")).alias("revenue"),
    )
    merge = partial(merge_sessions, gap=gap)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def select_affected(stored_sessions: DataFrame) -> DataFrame:
            return write_and_reload(
                find_neighbouring_sessions(stored_sessions, batch_df, gap),
                f"{folder}/neighbours",
            )

        merge_into_state(sessions, batch_df, batch_id, merge, select_affected)

    return start_materialized_stream(
        single_order_sessions, folder, process_batch, prepare=merge, every=every
    )


def find_neighbouring_sessions(
    stored_sessions: DataFrame, new_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions within `gap` of a new session for the same customer.

    Sessions are joined on customer and each day they span. Fan-out stays low because a customer
    has only a few sessions per day.
    """

    def explode_days(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return intervals.withColumn(
            "day", F.explode(F.sequence(day_of(start_col), day_of(end_col)))
        )

    min_start, max_end = new_sessions.agg(
        F.min("session_start"), F.max("session_end")
    ).first()
    if min_start is None:
        return stored_sessions.limit(0)
    candidates = stored_sessions.filter(
        F.col("session_end") >= shop_time_literal(min_start) - F.lit(gap)
    ).filter(F.col("session_start") <= shop_time_literal(max_end) + F.lit(gap))
    search_ranges = new_sessions.select(
        "customer_id",
        (F.col("session_start") - F.lit(gap)).alias("reach_start"),
        (F.col("session_end") + F.lit(gap)).alias("reach_end"),
    )
    return (
        explode_days(candidates, "session_start", "session_end")
        .join(
            explode_days(search_ranges, "reach_start", "reach_end"),
            ["customer_id", "day"],
        )
        .filter("session_start <= reach_end AND session_end >= reach_start")
        .select(*stored_sessions.columns)
        .distinct()
    )

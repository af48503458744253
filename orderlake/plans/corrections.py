"""Incrementally apply order changes to daily sales without re-aggregating the full history.

Distinct buyer counts cannot be updated from the changed orders alone, since those buyers may have
other orders in the same group. Instead, all orders for each affected buyer and day are
re-aggregated: the old totals are subtracted and the new totals added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import day_of
from orderlake.operators.joins import (
    filter_by_keys,
    lookup_join,
    union_all,
    upserted,
    filter_to_range,
)
from orderlake.operators.sizes import fits_broadcast, task_count
from orderlake.plans.marts import DAILY_SALES_KEY, daily_totals, sales_measures
from orderlake.sources.tables import write_and_reload


def apply_changes_to_totals(
    totals: DataFrame,
    orders: DataFrame,
    changes: DataFrame,
    build_lines: Callable[[DataFrame], DataFrame],
    staging_dir: str,
) -> DataFrame:
    """Return the `daily_totals` of cleaned `orders` after upserting `changes` into them.

    A group with no remaining sales is kept with zero totals. The intermediate tables under
    `staging_dir` are overwritten by the next call.
    """
    changed_ids = changes.select("order_id")
    replaced_orders = filter_by_keys(
        filter_to_range(orders, changed_ids, "order_id"), changed_ids, "semi"
    )
    day = day_of("order_date").cast("timestamp_ntz").alias("day")
    affected = (
        replaced_orders.select(_customer_day_hash(), day)
        .unionByName(changes.select(_customer_day_hash(), day))
        .distinct()
    )
    customer_days = write_and_reload(affected, f"{staging_dir}/visits")
    day_bounds = customer_days.selectExpr(
        "explode(array(day, day + INTERVAL 1 DAY)) AS order_date"
    )
    orders_in_range = filter_to_range(orders, day_bounds, "order_date").select(
        "*", _customer_day_hash()
    )
    affected_keys = customer_days.select("visit")
    num_tasks = None if fits_broadcast(affected_keys) else task_count(orders)
    affected_orders = lookup_join(
        orders_in_range,
        affected_keys,
        "visit",
        spread="order_id",
        how="semi",
        tasks=num_tasks,
    )
    old_orders = write_and_reload(
        affected_orders.drop("visit"), f"{staging_dir}/visited_orders"
    )

    measure_cols = totals.drop(*DAILY_SALES_KEY).columns
    negated_old_totals = daily_totals(build_lines(old_orders)).withColumns(
        {name: -F.col(name) for name in measure_cols}
    )
    new_totals = daily_totals(build_lines(upserted(old_orders, changes, ["order_id"])))
    return (
        union_all([totals, negated_old_totals, new_totals])
        .groupBy(*DAILY_SALES_KEY)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )


def totals_to_daily_sales(totals: DataFrame) -> DataFrame:
    """Build the daily sales mart from original or corrected `daily_totals`."""
    return totals.filter("orders > 0").select(*DAILY_SALES_KEY, *sales_measures())


def _customer_day_hash() -> Column:
    """Hash the customer id and order day. Collisions are harmless, as both keys are recomputed."""
    return F.xxhash64("customer_id", day_of("order_date")).alias("visit")

"""Repair fact rows missed by the lookback window without the cost of a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum_or_zero
from orderlake.jobs.incremental import build_fact_rows
from orderlake.jobs.warehouse import Warehouse
from orderlake.operators.joins import lookup_join
from orderlake.plans.staging import clean_customers, clean_orders
from orderlake.quality.layers import find_fact_drift
from orderlake.sources.scratch import materialize

_CUSTOMER_ATTRIBUTES = ("customer_state", "membership_tier")


def repair_fact(warehouse: Warehouse) -> DataFrame:
    """Upsert only the orders that differ between the fact table and raw, and summarize the changes.

    The fact table ends up with the same orders as after a full refresh, but only repaired orders
    are written. All others keep their attributes from the time of sale.
    """
    orders = warehouse.silver(clean_orders)
    drift = materialize(find_fact_drift(orders, warehouse.built("fct_orders")))
    drifted_orders = materialize(
        orders.join(drift.select("order_id"), "order_id", "left_semi")
    )
    warehouse.fact.upsert(build_fact_rows(warehouse, drifted_orders), replacing=drift)
    return drift.groupBy("drift", "fact_status", "raw_status").agg(
        F.count("*").alias("orders"),
        money_sum_or_zero("fact_amount").alias("amount_before"),
        money_sum_or_zero("raw_amount").alias("amount_after"),
    )


def backfill_customers(warehouse: Warehouse) -> DataFrame:
    """Backfill state and tier on orders that were merged before their customer was extracted.

    Once outside the lookback window, these orders would otherwise keep a null state permanently.
    Existing attributes are preserved, and customers with conflicting rows are skipped. Returns
    the backfilled orders.
    """
    fact = warehouse.built("fct_orders")
    attributes = F.struct(*_CUSTOMER_ATTRIBUTES)
    has_no_attributes = F.coalesce(*_CUSTOMER_ATTRIBUTES).isNull()
    customer_lookup = (
        warehouse.silver(clean_customers)
        .withColumnRenamed("state", "customer_state")
        .filter(~has_no_attributes)
        .groupBy("customer_id")
        .agg(
            F.when(F.min(attributes) == F.max(attributes), F.min(attributes)).alias(
                "found"
            )
        )
        .dropna()
    )
    orphan_orders = (
        fact.filter(has_no_attributes).select("order_id", "customer_id").distinct()
    )
    updates = materialize(
        lookup_join(
            orphan_orders,
            customer_lookup,
            "customer_id",
            spread="order_id",
            how="inner",
        )
    )
    matched_rows = fact.join(updates.drop("customer_id"), "order_id")
    new_attributes = F.when(has_no_attributes, F.col("found")).otherwise(attributes)
    warehouse.fact.upsert(
        matched_rows.withColumns(
            {name: new_attributes[name] for name in _CUSTOMER_ATTRIBUTES}
        )
    )
    return updates.select("order_id", "customer_id", "found.*")

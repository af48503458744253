"""Customer reports: lifetime value, RFM scores, cohort retention and identity resolution.

Every report aggregates before any window or join to limit skew. The guest account, which may hold
a third of all orders, is first reduced to one row per day or category.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import from_cents, to_cents, money_sum_or_zero
from orderlake.functions.rules import is_cancelled, is_sale
from orderlake.functions.times import day_of, month_of
from orderlake.operators.graphs import connected_components
from orderlake.operators.joins import lookup_join
from orderlake.operators.ordering import add_running_totals
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.scratch import materialize

RFM_GRADES = 5


def lifetime_value(order_lines: DataFrame) -> DataFrame:
    """Return each buyer's orders, cancellations, revenue, purchase days and top category."""
    is_primary_row = F.col("is_first_state") & F.col("is_first_category")
    cents = to_cents("total_amount") * F.col("fact_rows")
    category_totals = (
        order_lines.dropna(subset=["customer_id", "order_status"])
        .groupBy("customer_id", F.when(is_sale(), F.col("category")).alias("category"))
        .agg(
            F.count_if(is_sale() & is_primary_row).alias("sold"),
            F.count_if(is_cancelled() & is_primary_row).alias("cancelled"),
            F.coalesce(F.sum(F.when(is_sale(), cents)), F.lit(0)).alias("cents"),
            F.collect_set(F.when(is_sale(), day_of("order_date"))).alias("days"),
        )
    )
    rank_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("cents"), "category")
    )
    customer_totals = category_totals.groupBy("customer_id").agg(
        F.sum("sold").alias("total_orders"),
        F.sum("cancelled").alias("cancelled_orders"),
        F.sum("cents").alias("cents"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"),
        F.min(rank_key)["category"].alias("top_category"),
    )
    gap_days = F.transform(
        "days", lambda day, index: F.datediff(day, F.get("days", index - 1))
    )
    return customer_totals.filter("total_orders > 0").select(
        "customer_id",
        "total_orders",
        "cancelled_orders",
        from_cents("cents").alias("revenue"),
        F.array_min("days").alias("first_sale_date"),
        F.array_max("days").alias("last_sale_date"),
        F.size("days").cast("bigint").alias("buying_days"),
        F.array_max(gap_days).alias("longest_gap_days"),
        "top_category",
    )


def rfm_measures(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's `recency_days`, `frequency` and `monetary` from sales before `as_of`."""
    day = day_of("order_date")
    return (
        orders.filter(
            is_sale() & F.col("customer_id").isNotNull() & (day < F.lit(as_of))
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(day)).alias("recency_days"),
            F.count("*").alias("frequency"),
            money_sum_or_zero("total_amount").alias("monetary"),
        )
    )


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer's RFM measures from 1 to 5 by the share of buyers ranked strictly lower.

    Only distinct values are ranked, which gives the exact lower bound of each score. Buyers are
    compared with those twelve thresholds, avoiding a join to the ranking.
    """
    rfm = materialize(rfm_measures(orders, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    value_counts = (
        rfm.select(
            *(metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .agg(F.count("*").alias("buyers"))
    )
    ranked, totals = add_running_totals(
        value_counts, ["score", "merit"], through=F.col("buyers")
    )
    num_buyers = max(totals["through"] // len(metrics), 1)
    # Each buyer is counted once per metric, so the modulo resets the running count between metrics.
    quintile = F.expr(
        f"{RFM_GRADES} * pmod(through - buyers, {num_buyers}) DIV {num_buyers}"
    )
    thresholds = (
        ranked.groupBy("score", quintile.alias("grade")).agg(F.min("merit")).collect()
    )
    scores = {name: F.lit(1) for name in metrics}
    for name, quintile, lower_bound in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= lower_bound, quintile + 1).otherwise(
            scores[name]
        )
    return rfm.withColumns(scores)


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    monthly_spend = (
        orders.filter(is_sale())
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(money_sum_or_zero("total_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    activity = monthly_spend.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"),
        money_sum_or_zero("spend").alias("revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by shared email addresses.

    Each account is linked to the minimum customer ID for each of its emails, so an email shared by
    a million accounts produces a million edges rather than one per pair.
    """
    accounts = customers.filter("customer_id IS NOT NULL")
    emails = accounts.filter("email != ''").select("email", "customer_id")
    shared_emails = emails.groupBy("email").agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")
    )
    shared_emails = materialize(shared_emails.filter("a < last").drop("last"))
    edges = lookup_join(
        emails, shared_emails, "email", spread="customer_id", how="inner"
    )
    edges = edges.selectExpr("a", "customer_id AS b").filter("a != b").distinct()
    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    cluster_members = lookup_join(components, clusters, "component", spread="node")
    return (
        accounts.select("customer_id")
        .distinct()
        .join(
            cluster_members.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "coalesce(cluster_id, customer_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )

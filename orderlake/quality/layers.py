"""Cross-layer reconciliation: rows missed by incremental fact loads and their revenue impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum_or_zero
from orderlake.functions.rules import is_sale
from orderlake.functions.times import day_of
from orderlake.schemas import CLEAN_ORDER_COLUMNS, MONEY_TOTAL
from orderlake.sources.scratch import create_control_df

LOOKBACK_CHOICES = (0, 1, 2, 3, 7, 14, 30)


def find_fact_drift(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row per order that differs between the cleaned raw orders and the fact table.

    `drift` is MISSING when the order is only in raw, VANISHED when it is only in the fact table,
    and DIFFERENT otherwise. Customer and product attributes are not compared.
    """

    def pack_order_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select("order_id", F.struct(*CLEAN_ORDER_COLUMNS[1:]).alias(alias))

    return (
        pack_order_columns(orders, "raw")
        .join(pack_order_columns(fact, "fact"), "order_id", "full")
        .filter("raw IS DISTINCT FROM fact")
        .selectExpr(
            "order_id",
            """CASE WHEN fact IS NULL THEN 'MISSING' WHEN raw IS NULL THEN 'VANISHED'
               ELSE 'DIFFERENT' END AS drift""",
            "raw.order_status AS raw_status",
            "raw.total_amount AS raw_amount",
            "raw.updated_at AS raw_updated_at",
            "fact.order_status AS fact_status",
            "fact.total_amount AS fact_amount",
            "fact.updated_at AS fact_updated_at",
        )
        .distinct()
    )


def reconcile_days(
    orders: DataFrame, fact: DataFrame, mart: DataFrame | None = None
) -> DataFrame:
    """Reconcile raw orders against fact table row counts and mart revenue for each order day.

    If `mart` is omitted, its revenue is computed as if it were rebuilt from the fact table.
    """

    def aggregate_by_day(
        df: DataFrame, count_alias: str, revenue_alias: str
    ) -> DataFrame:
        return df.groupBy(day_of("order_date").alias("order_day")).agg(
            F.count("*").alias(count_alias),
            money_sum_or_zero(F.when(is_sale(), F.col("total_amount"))).alias(
                revenue_alias
            ),
        )

    gold_totals = aggregate_by_day(fact, "fact_rows", "mart_revenue")
    if mart is not None:
        mart_revenue = mart.selectExpr(
            "sales_date AS order_day", "revenue AS mart_revenue"
        )
        gold_totals = gold_totals.drop("mart_revenue").unionByName(
            mart_revenue, allowMissingColumns=True
        )
    return (
        aggregate_by_day(orders, "raw_rows", "raw_revenue")
        .unionByName(gold_totals, allowMissingColumns=True)
        .groupBy("order_day")
        .agg(
            F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"),
            F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("fact_rows"),
            money_sum_or_zero("raw_revenue").alias("raw_revenue"),
            money_sum_or_zero("mart_revenue").alias("mart_revenue"),
        )
        .selectExpr(
            "*",
            f"CAST(raw_revenue - mart_revenue AS {MONEY_TOTAL}) AS revenue_gap",
            "raw_revenue = mart_revenue AND raw_rows = fact_rows AS balanced",
        )
    )


def evaluate_lookback_windows(
    raw_orders: DataFrame,
    arrivals: DataFrame,
    lookback_days: Sequence[int] = LOOKBACK_CHOICES,
) -> DataFrame:
    """Count the arrivals an incremental fact load would capture and miss for each lookback window.

    Each row is compared with its file's watermark: the latest `updated_at` seen before that file.
    """
    update_times = raw_orders.select(
        F.lit("").alias("file_name"), "updated_at"
    ).unionByName(arrivals.select("file_name", "updated_at"))
    watermarks, watermark = [], None
    for file_name, max_updated_at in sorted(
        update_times.groupBy("file_name").agg(F.max("updated_at")).collect()
    ):
        watermarks.append((file_name, watermark))
        watermark = max(filter(None, (watermark, max_updated_at)), default=None)
    watermarks_df = create_control_df(
        arrivals.sparkSession, watermarks, "file_name string, mark timestamp_ntz"
    )

    result_structs = []
    for days in lookback_days:
        is_missed = F.expr(f"updated_at < mark - INTERVAL {days:d} DAYS")
        result_structs.append(
            F.struct(
                F.lit(days).alias("lookback_days"),
                (F.count("updated_at") - F.count_if(is_missed)).alias("caught_rows"),
                F.count_if(is_missed).alias("missed_rows"),
                F.count_if(F.col("updated_at").isNull()).alias("undated_rows"),
                money_sum_or_zero(F.when(is_missed, F.col("total_amount"))).alias(
                    "missed_amount"
                ),
            )
        )
    with_watermarks = arrivals.join(F.broadcast(watermarks_df), "file_name")
    return with_watermarks.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )

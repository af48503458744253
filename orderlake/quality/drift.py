"""Detect distribution drift between order files, even when every row is valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.rules import normalize_status
from orderlake.schemas import ORDER_STATUSES

DRIFT_TOLERANCE = 0.1

# The SQL expression and lower bin edges for each order measure.
_HISTOGRAM_BINS = {
    "quantity": ("quantity", (1, 2, 3, 4, 5, 6)),
    "discount_pct": ("discount_pct", (0.01, 10, 20, 30)),
    "total_amount": ("total_amount", (0.01, 25, 50, 100, 200, 400, 800)),
    "days_to_update": (
        "datediff(date(updated_at), date(order_date))",
        (0, 1, 3, 7, 30),
    ),
}


def compute_file_drift(
    typed_records: DataFrame, tolerance: float = DRIFT_TOLERANCE
) -> DataFrame:
    """Compare each file's histogram for each measure with that of all other files combined.

    `distance` is the total variation distance, or null if there are no other files. `has_drifted`
    allows for sampling noise in small files on top of `tolerance`. Nulls have their own bin, so a
    column that a feed stops populating is also detected.
    """
    bin_exprs = {
        name: F.expr(" + ".join(f"int({value_sql} >= {edge})" for edge in edges))
        for name, (value_sql, edges) in _HISTOGRAM_BINS.items()
    }
    bin_exprs["status"] = F.array_position(
        F.lit(list(ORDER_STATUSES)), normalize_status()
    )
    histograms = (
        typed_records.select(
            "file_name",
            *(expr.cast("int").alias(name) for name, expr in bin_exprs.items()),
        )
        .unpivot("file_name", list(bin_exprs), "measure", "band")
        .groupBy("file_name", "measure", "band")
        .count()
    )
    file_bin_count = F.col("count")
    file_total, bin_total, grand_total = (
        F.sum(file_bin_count).over(Window.partitionBy("measure", *columns))
        for columns in (["file_name"], ["band"], [])
    )
    excess_share = file_bin_count / file_total - F.try_divide(
        bin_total - file_bin_count, grand_total - file_total
    )
    sampling_noise = F.sqrt(F.count("*") / F.sum(file_bin_count)) / 2
    distance = F.sum(F.when(F.col("excess") < 0, 0.0).otherwise(F.col("excess")))
    return (
        histograms.withColumn("excess", excess_share)
        .groupBy("file_name", "measure")
        .agg(
            F.sum(file_bin_count).alias("row_count"),
            distance.alias("distance"),
            F.coalesce(distance > tolerance + sampling_noise, F.lit(False)).alias(
                "has_drifted"
            ),
        )
    )

"""Forecast daily units sold per category.

Trend and weekly seasonality are fitted on total demand, since small categories have too little data
to estimate them. Each category's level is then estimated from its recent non-outlier days.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.rules import is_sale
from orderlake.functions.times import day_of
from orderlake.sources.scratch import create_control_df, materialize

# Half-lives, in days, of the exponentially decaying observation weights.
TREND_HALF_LIFE = 120
LEVEL_HALF_LIFE = 42
# Days beyond this many median absolute residuals from the fit are outliers (promotions or outages).
OUTLIER_DEVIATIONS = 5


def forecast_units(
    fact: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast `horizon_days` days from `first_day`, training only on earlier sales.

    The output includes `actual_units` and `baseline_units` for evaluation. The baseline is seasonal
    naive: the same weekday of the last training week.
    """
    daily_units = materialize(
        fact.filter(is_sale())
        .dropna(subset=["order_date", "category"])
        .groupBy(
            "category",
            F.datediff(day_of("order_date"), F.lit(first_day)).alias("offset"),
        )
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )
    history = daily_units.filter("offset < 0")
    daily_totals = dict(history.groupBy("offset").sum("units").collect())
    weight_rows, total_forecast = _fit_total_demand(daily_totals, horizon_days)
    weights = create_control_df(
        fact.sparkSession, weight_rows, "offset int, weight bigint, exposure double"
    )
    level = F.try_divide(F.sum(F.col("units") * F.col("weight")), F.max("exposure"))
    levels = (
        history.join(F.broadcast(weights), "offset")
        .groupBy("category")
        .agg(level.alias("level"))
    )
    return (
        levels.select(
            "*", F.posexplode(F.lit(total_forecast)).alias("offset", "shop_units")
        )
        .withColumn("last_week", F.col("offset") % 7 - 7)
        .join(
            daily_units.toDF("category", "offset", "actual"),
            ["category", "offset"],
            "left",
        )
        .join(
            daily_units.toDF("category", "last_week", "baseline"),
            ["category", "last_week"],
            "left",
        )
        .select(
            "category",
            F.date_add(F.lit(first_day), "offset").alias("sales_date"),
            F.coalesce("actual", F.lit(0)).alias("actual_units"),
            F.coalesce("baseline", F.lit(0)).alias("baseline_units"),
            F.greatest(F.col("level") * F.col("shop_units"), F.lit(0.0)).alias(
                "forecast_units"
            ),
        )
    )


def _fit_total_demand(
    daily_totals: dict[int, int], horizon_days: int
) -> tuple[list[tuple], list[float]]:
    """Fit a log-linear model to total daily units and forecast the next `horizon_days` days.

    Also returns each training day's weight (zero for outliers) and exposure, the weighted sum of
    fitted values from that day on. A category's level is normalized by its first day's exposure.
    """
    if not daily_totals:
        return [], [0.0] * horizon_days
    offsets = np.array(sorted(daily_totals))
    log_units = np.log1p([max(daily_totals[offset], 0) for offset in offsets])
    recency_weights = 0.5 ** ((offsets[-1] - offsets) / TREND_HALF_LIFE)
    design_matrix = _terms(offsets)
    is_inlier = np.ones(len(offsets), dtype=bool)
    # The ridge penalty shrinks trend and seasonality toward zero when the history is short.
    penalty = np.diag([0, 0.5, *[0.1] * 7])
    for _ in range(3):
        weighted_design = design_matrix.T * (recency_weights * is_inlier)
        coefficients = np.linalg.lstsq(
            weighted_design @ design_matrix + penalty, weighted_design @ log_units
        )[0]
        abs_residuals = np.abs(log_units - design_matrix @ coefficients)
        is_inlier = abs_residuals <= OUTLIER_DEVIATIONS * np.median(abs_residuals)
    weights = (
        np.ceil(1000 * 0.5 ** ((offsets[-1] - offsets) / LEVEL_HALF_LIFE)) * is_inlier
    )
    exposure = np.cumsum((weights * np.exp(design_matrix @ coefficients))[::-1])[::-1]
    weight_rows = list(
        zip(offsets.tolist(), weights.astype(int).tolist(), exposure.tolist())
    )
    return weight_rows, np.exp(_terms(np.arange(horizon_days)) @ coefficients).tolist()


def _terms(offsets: np.ndarray) -> np.ndarray:
    """Build the design matrix: intercept, time in hundreds of days, and one-hot weekday."""
    return np.column_stack(
        [np.ones(len(offsets)), offsets / 100, np.eye(7)[offsets % 7]]
    )

"""Entry points that run the machine learning models on a directory of extracts.

By default, each holds out the last weeks of the order history for evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.dataset import HISTORY_END, open_dataset
from orderlake.functions.times import day_of
from orderlake.learning import assortment, demand, outliers, propensity, segments
from orderlake.reports.customers import rfm_measures

REPORT_DAY = HISTORY_END.date()


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 7, 18)
) -> DataFrame:
    """Forecast two weeks of daily units per category, alongside a naive baseline and actuals."""
    return demand.forecast_units(
        open_dataset(spark, data_dir).fact("category"), first_day
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, learn_before: date = date(2026, 6, 1)
) -> DataFrame:
    """Predict the cancellation probability of each order placed on or after `learn_before`."""
    data = open_dataset(spark, data_dir)
    return propensity.score_cancellation_risk(
        data.orders(), data.customers(), data.products(), learn_before
    )


def repeat_purchase_score(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 1)
) -> DataFrame:
    """Predict each existing buyer's probability of purchasing again in the next 31 days."""
    orders = open_dataset(spark, data_dir).orders()
    return propensity.score_repeat_purchase(orders, as_of, timedelta(days=31))


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(
        rfm_measures(open_dataset(spark, data_dir).orders(), as_of)
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into families bought by the same customers."""
    return assortment.families(
        assortment.purchases(open_dataset(spark, data_dir).orders())
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, learn_before: date = date(2026, 7, 1)
) -> DataFrame:
    """Recommend ten products that each buyer has not yet purchased."""
    orders = open_dataset(spark, data_dir).orders()
    training_orders = orders.filter(day_of("order_date") < F.lit(learn_before))
    return assortment.recommend(assortment.purchases(training_orders))


def suspicious_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for valid orders, relative to their customer and product profiles."""
    data = open_dataset(spark, data_dir)
    return outliers.score_order_anomalies(
        data.orders(), data.customers(), data.current_products()
    )

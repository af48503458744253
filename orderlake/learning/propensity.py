"""Propensity models for order cancellation and repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.rules import is_cancelled, is_sale
from orderlake.functions.times import day_of
from orderlake.learning.logistic import (
    quantize_log1p,
    fit_probability,
    with_target_encoding,
)
from orderlake.plans.facts import join_dimensions
from orderlake.sources.scratch import materialize

# Larger discounts are rare, so the excess over this threshold gets its own coefficient.
TYPICAL_DISCOUNT_PCT = 25
NIGHT_END_HOUR = 5
ACTIVITY_PERIODS = (14, 30, 60, 120)


def score_cancellation_risk(
    orders: DataFrame, customers: DataFrame, products: DataFrame, cutoff_date: date
) -> DataFrame:
    """Score cancellation risk for orders on or after `cutoff_date`, training on earlier orders.

    Uses only features available when an order is placed: discount, value, quantity, hour,
    customer tier and product category. `is_cancelled` is included for evaluation.
    """
    tiers = _deduplicate_dimension(customers, "customer_id", "membership_tier").toDF(
        "customer_id", "tier"
    )
    categories = _deduplicate_dimension(products, "product_id", "category")
    enriched_orders = join_dimensions(
        orders.dropna(subset=["order_status", "order_date"]), tiers, categories
    )

    order_value = F.coalesce(
        F.col("quantity") * F.col("unit_price").cast("double"), "total_amount"
    )
    discount = F.coalesce(F.col("discount_pct").cast("double"), F.lit(0))
    base_features = {
        "discount": F.rint(discount / 5),
        "unusual_discount": F.rint(
            F.greatest(discount - TYPICAL_DISCOUNT_PCT, F.lit(0)) / 5
        ),
        "value": quantize_log1p(order_value, steps=2),
        "has_no_value": order_value.isNull(),
        "units": quantize_log1p("quantity", steps=3),
        "is_at_night": F.hour("order_date") < NIGHT_END_HOUR,
    }
    features_df = materialize(
        enriched_orders.select(
            "order_id",
            "tier",
            "category",
            is_cancelled().alias("is_cancelled"),
            (day_of("order_date") < F.lit(cutoff_date)).alias("is_past"),
            *(feature.alias(name) for name, feature in base_features.items()),
        )
    )
    label = F.when(F.col("is_past"), F.col("is_cancelled"))
    encoded_df = with_target_encoding(
        features_df, label, "tier", "category", spread="order_id"
    )
    features = list(map(F.col, [*base_features, "tier_odds", "category_odds"]))
    risk = fit_probability(encoded_df.filter("is_past"), label, features)
    return encoded_df.filter("NOT is_past").select(
        "order_id", "is_cancelled", risk.alias("risk")
    )


def score_repeat_purchase(
    orders: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Predict each existing buyer's probability of purchasing within `horizon` from `as_of`.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed by
    `as_of`. `bought_again` is included for evaluation.
    """
    sales = orders.filter(is_sale()).select(
        "customer_id", day_of("order_date").alias("day")
    )
    purchase_days = materialize(sales.dropna().distinct())
    feature_names = [
        "recency_days",
        "tenure_days",
        *(f"visits_{days}" for days in ACTIVITY_PERIODS),
    ]
    features = [quantize_log1p(name, steps=4) for name in feature_names]
    training_df = _build_purchase_features(purchase_days, as_of - horizon, horizon)
    score = fit_probability(training_df, F.col("bought_again"), features)
    return _build_purchase_features(purchase_days, as_of, horizon).select(
        "customer_id", "recency_days", "bought_again", score.alias("score")
    )


def _build_purchase_features(
    purchase_days: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    days_ago = F.datediff(F.lit(as_of), "day")
    activity_counts = (
        F.count_if(days_ago.between(1, days)).alias(f"visits_{days}")
        for days in ACTIVITY_PERIODS
    )
    return (
        purchase_days.filter(days_ago > -horizon.days)
        .groupBy("customer_id")
        .agg(
            F.min(F.when(days_ago > 0, days_ago)).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            *activity_counts,
            F.bool_or(days_ago <= 0).alias("bought_again"),
        )
        .filter("recency_days IS NOT NULL")
    )


def _deduplicate_dimension(dimension: DataFrame, key: str, column: str) -> DataFrame:
    """Keep one lowercased value per key so that duplicate keys do not cause join fan-out."""
    return materialize(dimension.groupBy(key).agg(F.min(F.lower(column)).alias(column)))

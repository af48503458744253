"""Detect orders that pass validation but are anomalous for their customer or product."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.plans.facts import join_dimensions
from orderlake.schemas import ORDER_STATUSES
from orderlake.sources.scratch import materialize

REVIEW_Z_SCORE_THRESHOLD = 5.0
# Weight of the peer-group prior in each customer or product profile, as an equivalent order count.
PEER_PRIOR_ORDERS = 10

# Order features, each with its SQL expression and minimum standard deviation.
_MEASURES = {
    "units": ("log1p(greatest(quantity, 0))", 0.1),
    "amount": ("log1p(total_amount)", 0.1),
    "discount": ("double(discount_pct)", 2.0),
    "price": ("log1p(unit_price) - log1p(product_price)", 0.05),
}
_PROFILE_MEASURES = {
    "customer": ("units", "amount", "discount"),
    "product": ("units", "amount", "discount", "price"),
}
_MOMENTS = {"count": "count({0})", "sum": "sum({0})", "squares": "sum({0} * {0})"}
_OUTPUT_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "total_amount")


def score_order_anomalies(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Score each valid order by its largest absolute z-score against its customer and product.

    `score` is in standard deviations, `reason` names the feature and profile that produced it, and
    `needs_review` flags orders for manual review. Each order is excluded from its own baseline
    (leave-one-out). Short histories are shrunk toward the customer's tier or the product's category.
    `products` must have one row per id.
    """
    valid_orders = orders.dropna(
        subset=["customer_id", "product_id", "quantity"]
    ).filter(
        F.coalesce(F.col("order_status").isin(*ORDER_STATUSES), F.lit(True))
        & F.coalesce(F.col("total_amount") >= 0, F.lit(True))
    )
    prices = products.select("product_id", "product_price")
    features_df = materialize(
        lookup_join(valid_orders, prices, "product_id", spread="order_id").selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"{expr} AS {name}" for name, (expr, _) in _MEASURES.items()),
        )
    )
    tiers = customers.groupBy("customer_id").agg(
        F.min(F.lower("membership_tier")).alias("peers")
    )
    categories = products.select("product_id", F.lower("category").alias("peers"))
    with_profiles = join_dimensions(
        features_df,
        _build_profiles(features_df, "customer", tiers),
        _build_profiles(features_df, "product", categories),
    )
    z_scores_by_reason = {
        f"{feature} for the {entity}": _abs_z_score(entity, feature)
        for entity, features in _PROFILE_MEASURES.items()
        for feature in features
    }
    scores = F.col("scores")
    max_position = F.array_position(scores, F.array_max(scores)).cast("int")
    reason = F.element_at(F.lit(list(z_scores_by_reason)), max_position)
    return (
        with_profiles.withColumn("scores", F.array(*z_scores_by_reason.values()))
        .select(
            *_OUTPUT_COLUMNS,
            F.round(F.array_max(scores), 3).alias("score"),
            reason.alias("reason"),
        )
        .withColumn("needs_review", F.col("score") >= REVIEW_Z_SCORE_THRESHOLD)
    )


def _build_profiles(
    features_df: DataFrame, entity: str, peer_groups: DataFrame
) -> DataFrame:
    """Compute feature moments per customer or product, smoothed with a peer-group prior."""
    key = f"{entity}_id"
    moments = list(product(_PROFILE_MEASURES[entity], _MOMENTS))
    entity_stats = materialize(
        features_df.groupBy(key)
        .agg(
            *(
                F.expr(f"{_MOMENTS[m].format(feature)} AS {feature}_{m}")
                for feature, m in moments
            )
        )
        .join(peer_groups, key, "left")
        .fillna({"peers": ""})
    )
    peer_stats = entity_stats.groupBy("peers").agg(
        *(
            F.try_divide(F.sum(f"{feature}_{m}"), F.sum(f"{feature}_count")).alias(
                f"peer_{feature}_{m}"
            )
            for feature, m in moments
        )
    )
    smoothed_exprs = (
        f"coalesce({feature}_{m}, 0) + {PEER_PRIOR_ORDERS} * peer_{feature}_{m} AS {entity}_{feature}_{m}"
        for feature, m in moments
    )
    with_peers = lookup_join(entity_stats, materialize(peer_stats), "peers", spread=key)
    return materialize(with_peers.selectExpr(key, *smoothed_exprs))


def _abs_z_score(entity: str, feature: str) -> Column:
    count, total, sum_squares = (
        F.col(f"{entity}_{feature}_{moment}") for moment in _MOMENTS
    )
    value = F.col(feature)
    min_stddev = _MEASURES[feature][1]
    mean = (total - value) / (count - 1)
    variance = (sum_squares - value * value) / (count - 1) - mean * mean
    return F.abs(value - mean) / F.sqrt(F.greatest(variance, F.lit(min_stddev**2)))

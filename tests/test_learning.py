"""Test that ML models outperform naive baselines on held-out orders without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.dataset import Dataset
from orderlake.learning import (
    assortment,
    demand,
    outliers,
    propensity,
    queries,
    segments,
)
from orderlake.operators.graphs import detect_item_communities
from orderlake.plans.staging import clean_customers, clean_orders, clean_products
from orderlake.reports.customers import rfm_measures
from orderlake.sources.scratch import create_control_df, materialize
from tests.support import (
    assert_same_rows,
    customer,
    data_dir,
    create_extract_df,
    order,
    product,
    collect_sorted_rows,
    query_duckdb,
)

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def shop(request):
    return data_dir(request.param)


def area_under_curve(labels, scores):
    ranks = pd.Series(scores, dtype=float).rank()
    positives = int(np.sum(labels))
    u_statistic = ranks[np.array(labels)].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def purchases_by_customer(input_dir, condition):
    rows = query_duckdb(
        input_dir,
        f"""SELECT customer_id, list(DISTINCT product_id) FROM order_history
            WHERE lower(trim(status, ' ')) != 'cancelled' AND {condition}
              AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id""",
    )
    return {customer_id: set(products) for customer_id, products in rows}


def test_forecast_outperforms_seasonal_naive_baseline(spark, shop):
    rows = queries.demand_forecast(spark, shop).collect()
    assert len(rows) == 14 * len({row.category for row in rows})
    forecast_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert forecast_error < sum(
        abs(row.baseline_units - row.actual_units) for row in rows
    )


def test_cancellation_risk_outperforms_discount_baseline_and_is_calibrated(spark, shop):
    discounts = dict(
        query_duckdb(
            shop, "SELECT order_id, ifnull(discount_pct, 0) FROM order_history"
        )
    )
    ids, cancelled, risks = zip(
        *queries.cancellation_risk(spark, shop).collect(), strict=True
    )
    baseline_auc = area_under_curve(
        cancelled, [discounts[order_id] for order_id in ids]
    )
    assert area_under_curve(cancelled, risks) >= baseline_auc + 0.04
    assert np.mean(risks) == pytest.approx(np.mean(cancelled), abs=0.03)


def test_cancellation_risk_detects_rare_high_risk_category(spark):
    rng = Random(3)
    products = [product(n, category=f"Shelf {n % 29}") for n in range(87)]
    products.append(product(99, category="Zips"))
    rows = []
    for n in range(6000):
        product_id = 99 if n % 97 == 0 else rng.randrange(87)
        status = (
            "cancelled"
            if rng.random() < (0.7 if product_id == 99 else 0.05)
            else "shipped"
        )
        rows.append(
            order(
                n,
                product_id=product_id,
                status=status,
                order_date=f"2026-0{3 + n % 4}-10",
            )
        )
    risks = propensity.score_cancellation_risk(
        clean_orders(create_extract_df(spark, "order_history", rows)),
        clean_customers(create_extract_df(spark, "crm_customers", [])),
        clean_products(create_extract_df(spark, "product_catalog", products)),
        JUNE,
    ).collect()
    assert len(risks) == 1500
    assert all((row.risk > 0.4) == (row.order_id % 97 == 0) for row in risks)


def test_repeat_purchase_scores_outperform_recency_baseline_and_are_calibrated(
    spark, shop
):
    rows = queries.repeat_purchase_score(spark, shop).collect()
    _, recency, labels, scores = zip(*rows, strict=True)
    assert area_under_curve(labels, scores) > area_under_curve(
        labels, np.negative(recency)
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.1)


def test_segments_converge_to_compact_clusters(spark, shop):
    rows = queries.customer_segments(spark, shop).collect()
    log_rfm = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert np.mean(distances.argmin(1) == labels) >= 0.97
    assert distances[np.arange(len(labels)), labels].sum() <= 0.32 * (points**2).sum()


def test_customers_in_two_grid_cells_still_yield_five_segments(spark):
    rows = [(n, 9, 2, 1000 + n / 100) for n in range(200)] + [(200, 9, 2, 1e12)]
    rfm_df = create_control_df(
        spark, rows, "id int, recency_days int, frequency int, monetary double"
    )
    assert {row.segment for row in segments.segment_buyers(rfm_df).collect()} == set(
        range(5)
    )


def get_validated_recommendations(spark, input_dir):
    """Return past purchases and recommendations by customer.

    Assert that each recommendation list is complete, is ranked consecutively and
    excludes products the customer has already purchased.
    """
    purchased = purchases_by_customer(input_dir, "order_date < '2026-07-01'")
    known_products = set().union(*purchased.values())
    recommendations = defaultdict(list)
    for customer_id, position, product_id in collect_sorted_rows(
        queries.product_recommendations(spark, input_dir)
    ):
        recommendations[customer_id].append(product_id)
        assert position == len(recommendations[customer_id])
    assert recommendations.keys() <= purchased.keys()
    for customer_id, products in purchased.items():
        assert len(
            set(recommendations[customer_id]) & known_products - products
        ) == len(recommendations[customer_id])
        assert len(recommendations[customer_id]) == min(
            10, len(known_products) - len(products)
        )
    return purchased, recommendations


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, shop):
    purchased, recommendations = get_validated_recommendations(spark, shop)
    buyer_counts = Counter(
        product_id for products in purchased.values() for product_id in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    hits = baseline_hits = 0
    for customer_id, held_out in purchases_by_customer(
        shop, "order_date >= '2026-07-01'"
    ).items():
        if customer_id in purchased:
            popular = (item for item in ranking if item not in purchased[customer_id])
            hits += not held_out.isdisjoint(recommendations[customer_id])
            baseline_hits += not held_out.isdisjoint(islice(popular, 10))
    assert hits > baseline_hits


def test_recommendations_are_complete_with_few_candidates(spark, odd_dir, no_broadcast):
    get_validated_recommendations(spark, odd_dir)


def test_families_recover_synthetic_clusters_despite_shared_account(spark):
    rng = Random(1)
    clusters = [range(start, start + 8) for start in range(0, 40, 8)]
    pairs = [
        (buyer, item)
        for buyer in range(150)
        for item in rng.sample(clusters[buyer % 5], 4)
    ]
    pairs += [(999, item) for item in range(41)]
    rows = [
        order(n, customer_id=buyer, product_id=item)
        for n, (buyer, item) in enumerate(pairs)
    ]
    purchases_df = assortment.purchases(
        clean_orders(create_extract_df(spark, "order_history", rows))
    )
    families = defaultdict(set)
    for row in assortment.families(purchases_df).collect():
        families[row.family_id].add(row.product_id)
    assert sorted(families.values(), key=min) == [*map(set, clusters), {40}]


def test_recommendations_cover_every_purchased_family(spark):
    rows = [(buyer, 3 * (buyer % 20) + n, 1) for buyer in range(100) for n in range(3)]
    rows += [(999, 3 * family + n, 1) for family in (16, 17, 18, 19) for n in range(2)]
    purchases_df = create_control_df(
        spark, rows, "customer_id int, product_id int, times int"
    )
    recommended_df = (
        assortment.recommend(purchases_df, 4)
        .where("customer_id = 999")
        .select("product_id")
    )
    assert collect_sorted_rows(recommended_df) == [(50,), (53,), (56,), (59,)]


def test_community_detection_warns_only_when_not_converged(spark, caplog):
    rng = Random(5)
    pairs = [
        (owner, owner % 4 * 9 + n)
        for owner in range(80)
        for n in rng.sample(range(9), 3)
    ]
    edges_df = materialize(create_control_df(spark, pairs, "owner int, item int"))
    detect_item_communities(edges_df)
    assert "had not settled" not in caplog.text
    detect_item_communities(edges_df, max_iterations=1)
    assert "had not settled after 1 iterations" in caplog.text


def test_best_sellers_do_not_collapse_catalog_into_one_family(spark):
    products = queries.product_families(spark, data_dir("sf0.01")).collect()
    sizes = [row.family_size for row in products]
    assert max(sizes) < len(sizes) / 5
    assert np.median(sizes) >= 5


def test_only_injected_outliers_are_flagged_for_review(spark):
    rng = Random(1)
    normal_orders = [
        order(n, customer_id=n % 9, product_id=n % 4, quantity=rng.randint(1, 3))
        for n in range(400)
    ]
    injected_orders = [
        order(400, quantity=90),
        order(401, unit_price="0.10"),
        order(402, status="lost"),
    ]
    scored_df = outliers.score_order_anomalies(
        clean_orders(
            create_extract_df(spark, "order_history", normal_orders + injected_orders)
        ),
        clean_customers(create_extract_df(spark, "crm_customers", [customer(1)] * 2)),
        clean_products(
            create_extract_df(spark, "product_catalog", map(product, range(3)))
        ),
    )
    assert scored_df.count() == 402
    flagged = collect_sorted_rows(
        scored_df.where("needs_review").select("order_id", "reason")
    )
    assert [(order_id, reason.split()[0]) for order_id, reason in flagged] == [
        (400, "units"),
        (401, "price"),
    ]


def test_models_are_invariant_to_future_orders_and_partitioning(spark):
    dataset = Dataset(spark, data_dir("sf0.001"))
    orders_df = dataset.orders()
    dimensions = (dataset.customers(), dataset.products())

    def perturb_future_rows(df, cutoff, column, value):
        is_future = F.col("order_date").cast("date") >= F.lit(cutoff)
        perturbed_col = F.when(is_future, value).otherwise(df[column])
        return df.withColumn(column, perturbed_col).repartition(3)

    def forecast_demand(fact_df):
        return demand.forecast_units(fact_df, JULY).drop("actual_units")

    def predict_cancellation(df):
        return propensity.score_cancellation_risk(df, *dimensions, JUNE).drop(
            "is_cancelled"
        )

    def predict_repeat_purchase(df):
        return propensity.score_repeat_purchase(df, JULY, timedelta(31)).drop(
            "bought_again"
        )

    def assign_segments(df):
        return segments.segment_buyers(rfm_measures(df, JULY))

    labeled_df = orders_df.dropna(subset="order_status")
    for model, original_df, perturbed_df in (
        (
            forecast_demand,
            dataset.fact(),
            perturb_future_rows(dataset.fact(), JULY, "quantity", 99),
        ),
        (
            predict_cancellation,
            labeled_df,
            perturb_future_rows(labeled_df, JUNE, "order_status", "cancelled"),
        ),
        (
            predict_repeat_purchase,
            orders_df,
            perturb_future_rows(orders_df, JULY, "order_status", "cancelled"),
        ),
        (
            assign_segments,
            orders_df,
            perturb_future_rows(orders_df, JULY, "customer_id", 1),
        ),
    ):
        assert_same_rows(model(perturbed_df), collect_sorted_rows(model(original_df)))


@pytest.mark.parametrize(
    ("name", "column", "highest"),
    [
        ("demand_forecast", "forecast_units", 1000),
        ("cancellation_risk", "risk", 1),
        ("repeat_purchase_score", "score", 1),
        ("customer_segments", "segment", 4),
        ("product_families", "family_size", 18),
        ("product_recommendations", "position", 10),
        ("suspicious_orders", "score", 1000),
    ],
)
def test_queries_handle_edge_case_and_empty_extracts(
    spark, odd_dir, empty_dir, name, column, highest
):
    query = getattr(queries, name)
    values = [row[column] for row in query(spark, odd_dir).collect()]
    assert values
    assert all(0 <= value <= highest for value in values)
    assert query(spark, empty_dir).isEmpty()

"""Check that recommendation candidates are expanded and ranked within the same partition."""

import re

from orderlake.learning import assortment
from orderlake.sources.scratch import create_control_df, materialize
from tests.support import assert_same_rows, get_query_plan


def test_recommendations_span_pages_without_shuffling_candidates(
    spark, no_broadcast, monkeypatch
):
    families_df = create_control_df(
        spark,
        [(product, 0, 20 - product) for product in range(9)],
        "product_id long, family_id long, buyers long",
    )
    monkeypatch.setattr(assortment, "families", lambda _: families_df)
    monkeypatch.setattr(assortment, "_SLOTS_PER_PAGE", 2, raising=False)
    baskets = {customer: [customer % 9] for customer in range(600)} | {
        -1: [0, 1, 3, 4, 6]
    }
    rows = [
        (customer, product, 1)
        for customer, basket in baskets.items()
        for product in basket
    ]
    purchases_df = materialize(
        create_control_df(spark, rows, "customer_id long, product_id long, times long")
    )
    recommendations_df = assortment.recommend(purchases_df, 3)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(([^)]*)",
        get_query_plan(recommendations_df, "simple"),
    )
    assert not re.search("slot|product_id", " ".join(shuffle_keys))
    expected = [
        (customer, rank, product)
        for customer, basket in baskets.items()
        for rank, product in enumerate(sorted(set(range(9)) - set(basket))[:3], start=1)
    ]
    assert_same_rows(recommendations_df, expected)

"""Product family clustering and family-based product recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.rules import is_sale
from orderlake.operators.frequent import HotKeys
from orderlake.operators.graphs import detect_item_communities
from orderlake.operators.joins import lookup_join
from orderlake.operators.ordering import add_row_numbers
from orderlake.sources.scratch import materialize

# Weight of the global best-seller ranking, relative to 1 for a customer's top family.
BEST_SELLER_WEIGHT = 2.0

# Store evidence as integer millionths so that sums do not depend on summation order.
_EVIDENCE_SCALE = 1_000_000
_SLOTS_PER_PAGE = 128
_CANDIDATES_PER_TASK = 1_000_000


def purchases(orders: DataFrame) -> DataFrame:
    """Return the purchase count (`times`) for each customer and product pair."""
    return materialize(
        orders.filter(is_sale())
        .dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("times"))
    )


def families(purchase_counts: DataFrame) -> DataFrame:
    """Cluster the products from `purchases` into families bought by the same customers.

    Returns each product's `family_id` (the family member with the most `buyers`) and `family_size`.
    A product whose buyers have no shared preferences forms a singleton family.
    """
    edges = purchase_counts.selectExpr("customer_id AS owner", "product_id AS item")
    products = detect_item_communities(edges).toDF("product_id", "buyers", "label")
    family_lookup = products.groupBy("label").agg(
        F.min_by("product_id", F.struct(-F.col("buyers"), "product_id")).alias(
            "family_id"
        ),
        F.count("*").alias("family_size"),
    )
    return lookup_join(
        products, family_lookup, "label", spread="product_id"
    ).selectExpr(
        "product_id",
        "coalesce(family_id, product_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
        "buyers",
    )


def recommend(purchase_counts: DataFrame, count: int = 10) -> DataFrame:
    """Rank the top `count` unpurchased products for each customer from `purchases`.

    Candidates come from one ranking (`shelf`) per family the customer bought from, plus a global
    one. A product's score is the customer's affinity for a ranking times the product's share of its
    buyers. Rankings are sorted by buyer count, so only the top `count` entries, plus one per product
    already purchased from that ranking, need scoring. This is equivalent to scoring the full catalog.
    """
    products = materialize(families(purchase_counts))
    # A null family id identifies the global ranking of all products.
    ranking_key = F.explode(F.array("family_id", F.lit(None)))
    ranking_entries = products.select(
        "product_id", "buyers", ranking_key.alias("family_id")
    )
    ranked_products = materialize(
        add_row_numbers(
            ranking_entries, ["family_id", F.desc("buyers"), "product_id"], "slot"
        )
    )
    ranking_stats = ranked_products.groupBy(F.struct("family_id").alias("shelf")).agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    affinities = materialize(_compute_affinities(purchase_counts, products))
    slot_ranges = lookup_join(
        affinities, ranking_stats, "shelf", spread="customer_id", how="inner"
    )
    cutoff_slot = F.least(
        "last_slot", F.col("first_slot") + F.col("owned") + (count - 1)
    )
    is_hot_key = HotKeys(purchase_counts, "customer_id").test("customer_id")
    is_hot_key = F.lit(False) if is_hot_key is None else is_hot_key
    candidates = _generate_candidates(
        slot_ranges.withColumn("last_slot", cutoff_slot), ranked_products, is_hot_key
    )
    purchased = purchase_counts.selectExpr(
        "customer_id", "times", "array(product_id) AS product_id", "array(0L) AS buyers"
    )
    parallelism = purchase_counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        purchase_counts.count() * count // _CANDIDATES_PER_TASK, parallelism
    )
    exploded_products = F.inline(F.arrays_zip("product_id", "buyers"))
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.unionByName(purchased, allowMissingColumns=True)
        .withColumn("part", F.when(is_hot_key, F.hash("product_id")))
        .repartition(num_partitions, "customer_id", "part")
        .select(
            "customer_id", "part", "times", "liking", "shelf_buyers", exploded_products
        )
        .withColumn("score", F.expr("liking * buyers / shelf_buyers"))
        .groupBy("customer_id", "part", "product_id")
        .agg(F.max("score").alias("score"), F.count("times").alias("purchases"))
        .filter("purchases = 0")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(F.col("position") <= count)
    )


def _compute_affinities(purchase_counts: DataFrame, products: DataFrame) -> DataFrame:
    """Return affinity (`liking`) and purchased product count (`owned`) per customer and ranking."""
    # Down-weight popular products, since niche purchases are a stronger signal of preference.
    evidence = F.ceil(_EVIDENCE_SCALE * F.col("times") / F.sqrt("buyers"))
    family_evidence = materialize(
        lookup_join(purchase_counts, products, "product_id", spread="customer_id")
        .groupBy("customer_id", "family_id")
        .agg(F.sum(evidence).alias("evidence"), F.count("*").alias("owned"))
    )
    customer_stats = family_evidence.groupBy("customer_id").agg(
        F.max("evidence").alias("strongest"), F.sum("owned").alias("owned")
    )
    by_family = lookup_join(
        family_evidence,
        customer_stats.drop("owned"),
        "customer_id",
        spread="family_id",
        sized_like=family_evidence,
    )
    affinity = F.col("evidence") / F.col("strongest")
    return by_family.unionByName(customer_stats, allowMissingColumns=True).select(
        "customer_id",
        F.struct("family_id").alias("shelf"),
        "owned",
        F.when(F.col("family_id").isNull(), BEST_SELLER_WEIGHT)
        .otherwise(affinity)
        .alias("liking"),
    )


def _generate_candidates(
    slot_ranges: DataFrame, ranked_products: DataFrame, is_hot_key: Column
) -> DataFrame:
    """Return the products in each slot range as short arrays of `product_id` and `buyers`.

    The arrays are exploded only after repartitioning by customer. Hot-key customers get
    single-product arrays so that their rows can be salted by product.
    """

    def get_page_index(slot_column: str) -> Column:
        return F.expr(f"{slot_column} div {_SLOTS_PER_PAGE}")

    sorted_entries = F.sort_array(
        F.collect_list(F.struct("slot", "product_id", "buyers"))
    )
    pages = materialize(
        ranked_products.groupBy(get_page_index("slot").alias("page"))
        .agg(
            F.min("slot").alias("top"),
            F.max("slot").alias("bottom"),
            sorted_entries.alias("listed"),
        )
        .select("page", "top", "bottom", "listed.product_id", "listed.buyers")
    )
    page = F.explode(
        F.sequence(get_page_index("first_slot"), get_page_index("last_slot"))
    )
    ranges_by_page = slot_ranges.withColumn("page", page)
    matched_pages = lookup_join(
        ranges_by_page, pages, "page", spread="customer_id", how="inner"
    )
    first_slot = F.greatest("first_slot", "top")
    last_slot = F.least("last_slot", "bottom")
    start_slots = F.sequence(
        first_slot, F.when(is_hot_key, last_slot).otherwise(first_slot)
    )
    slice_start = (F.col("start") - F.col("top") + 1).cast("int")
    slice_length = (
        F.when(is_hot_key, 1).otherwise(last_slot - first_slot + 1).cast("int")
    )
    return matched_pages.withColumn("start", F.explode(start_slots)).select(
        "customer_id",
        "liking",
        "shelf_buyers",
        *(
            F.slice(name, slice_start, slice_length).alias(name)
            for name in ("product_id", "buyers")
        ),
    )

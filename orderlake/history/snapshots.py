"""Changes between successive full snapshots of customers, the catalog and the sales mart."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import get_last_per_key, null_safe_join, union_all
from orderlake.operators.timelines import build_validity_periods
from orderlake.plans.marts import DAILY_SALES_KEY
from orderlake.plans.staging import clean_products
from orderlake.sources.catalog_api import parse_catalog_records, validate_pulls
from orderlake.sources.scratch import materialize

COMPARED_COLUMNS = ("first_name", "last_name", "email", "state", "membership_tier")


def diff_customer_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customers ADDED, REMOVED or CHANGED between two cleaned extracts.

    An id with conflicting rows in either extract is AMBIGUOUS. Conflicts are detected by
    comparing the min and max row, which avoids collecting all rows for an id.
    """
    sides = [
        df.select("customer_id", F.struct(*COMPARED_COLUMNS).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    ]
    paired = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.min("old").alias("old"),
            F.min("new").alias("new"),
            F.expr("min(old) <=> max(old) AND min(new) <=> max(new)").alias("is_clear"),
        )
    )
    changed_columns_sql = ", ".join(
        f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
        for name in COMPARED_COLUMNS
    )
    return paired.filter("NOT is_clear OR old IS DISTINCT FROM new").selectExpr(
        "customer_id",
        """CASE WHEN NOT is_clear THEN 'AMBIGUOUS' WHEN old IS NULL THEN 'ADDED'
           WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change""",
        f"if(is_clear AND old != new, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
        "CASE WHEN is_clear THEN old.state END AS old_state",
        "CASE WHEN is_clear THEN new.state END AS new_state",
        "CASE WHEN is_clear THEN old.membership_tier END AS old_tier",
        "CASE WHEN is_clear THEN new.membership_tier END AS new_tier",
    )


def build_customer_scd2(extracts: Mapping[date, DataFrame]) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per customer and validity period.

    `extracts` maps each extract date to its cleaned full extract. If an extract has conflicting
    rows for an id, the period is flagged `is_ambiguous` and its attributes are null.
    """
    row = F.struct(*COMPARED_COLUMNS)
    is_consistent = F.min(row).eqNullSafe(F.max(row))
    dated_extracts = [
        df.withColumn("extract_date", F.lit(day)) for day, df in extracts.items()
    ]
    snapshots = (
        union_all(dated_extracts)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "extract_date")
        .agg(
            F.when(is_consistent, F.min(row)).alias("row"),
            (~is_consistent).alias("is_ambiguous"),
        )
        .select("customer_id", "extract_date", "row.*", "is_ambiguous")
    )
    tracked_columns = [*COMPARED_COLUMNS, "is_ambiguous"]
    return build_validity_periods(
        snapshots, "customer_id", "extract_date", extracts, tracked_columns
    )


def build_price_history(responses: DataFrame) -> DataFrame:
    """Build validity periods for each product's price and active flag from saved catalog pulls.

    Failed pulls are ignored. A period ends at the first valid pull in which the product has changed
    or is missing. Duplicates within a pull are resolved by keeping the product's last record.
    """
    records = parse_catalog_records(
        responses.select("pull_date", "response_id", "http_status", "body")
    )
    cleaned = clean_products(records, "pull_date", "response_id", "position", "problem")
    cleaned = materialize(cleaned.drop("product_name", "category"))
    valid_pulls = validate_pulls(cleaned).filter("problem IS NULL").select("pull_date")
    deduplicated = get_last_per_key(
        cleaned.filter("product_id IS NOT NULL").drop("problem"),
        ["product_id", "pull_date"],
        ["response_id", "position"],
    )
    pull_dates = (day for (day,) in valid_pulls.collect())
    tracked_columns = ["product_price", "is_active"]
    return build_validity_periods(
        deduplicated, "product_id", "pull_date", pull_dates, tracked_columns
    )


def diff_daily_sales(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the groups ADDED, REMOVED or CHANGED between two daily sales mart snapshots."""

    def nest_measures(mart: DataFrame, side: str) -> DataFrame:
        measures = [name for name in mart.columns if name not in DAILY_SALES_KEY]
        return mart.select(*DAILY_SALES_KEY, F.struct(*measures).alias(side))

    return (
        null_safe_join(
            nest_measures(old_df, "old"),
            nest_measures(new_df, "new"),
            DAILY_SALES_KEY,
            "full",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *DAILY_SALES_KEY,
            """CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED'
               ELSE 'CHANGED' END AS change""",
            "old.total_orders AS old_orders",
            "new.total_orders AS new_orders",
            "old.unique_customers AS old_customers",
            "new.unique_customers AS new_customers",
            "old.revenue AS old_revenue",
            "new.revenue AS new_revenue",
        )
    )

"""Declarative data quality checks, including the fourteen default warehouse checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import union_all
from orderlake.schemas import ORDER_STATUSES

# The column that identifies a failing row in each model.
RECORD_ID_COLUMNS = {
    "stg_orders": "order_id",
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "stg_inventory": "product_id",
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "fct_orders": "order_id",
    "mart_inventory_health": "product_id",
}


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a model. It passes when it has no failures.

    `suspect` is a SQL predicate. Each matching row is a failure, unless `per_value` is set:
    then each distinct column value found in at least `per_value` matching rows is one failure.
    Failures with `severity` ERROR block downstream models; WARN failures are only reported.
    """

    model: str
    name: str
    column: str
    suspect: str
    per_value: int | None = None
    severity: str = "ERROR"


def unique(model: str, column: str) -> Check:
    """Build a check with one failure per duplicated value. Nulls pass."""
    return Check(model, "unique", column, f"{column} IS NOT NULL", per_value=2)


def not_null(model: str, column: str) -> Check:
    """Build a check with one failure per row with a null value. Empty strings pass."""
    return Check(model, "not_null", column, f"{column} IS NULL")


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Build a check with one failure per distinct value not in `values`. Nulls pass."""
    values_sql = ", ".join(map(repr, values))
    return Check(
        model, "accepted_values", column, f"{column} NOT IN ({values_sql})", per_value=1
    )


def non_negative(model: str, column: str) -> Check:
    """Build a check with one failure per row with a negative value. Zero and null pass."""
    return Check(model, "non_negative", column, f"{column} < 0")


def warning(check: Check) -> Check:
    """Return a non-blocking copy of `check` with severity WARN."""
    return replace(check, severity="WARN")


WAREHOUSE_CHECKS = (
    unique("stg_orders", "order_id"),
    not_null("stg_orders", "order_id"),
    not_null("stg_orders", "customer_id"),
    not_null("stg_orders", "product_id"),
    not_null("stg_orders", "quantity"),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    unique("stg_customers", "customer_id"),
    not_null("stg_customers", "customer_id"),
    not_null("stg_customers", "email"),
    unique("stg_products", "product_id"),
    not_null("stg_products", "product_id"),
    not_null("stg_inventory", "product_id"),
    not_null("stg_inventory", "warehouse"),
    non_negative("fct_orders", "total_amount"),
)


def check_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return one row per check with its `failures` count and `status` (PASS or its severity)."""
    return check_counts(models, checks).drop("examined_rows")


def check_counts(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return the `check_report` columns plus `examined_rows`, which only per-value checks set.

    All row-level checks on a model share one scan.
    """

    def build_result_columns(check: Check, is_failure: Column) -> list[Column]:
        failures = F.count_if(is_failure)
        status = F.when(failures == 0, "PASS").otherwise(check.severity).alias("status")
        examined_rows = (
            F.sum("occurrences") if check.per_value else F.lit(None).cast("long")
        )
        metrics = (
            failures.alias("failures"),
            status,
            examined_rows.alias("examined_rows"),
        )
        return [*_check_metadata_columns(check), *metrics]

    count_dfs = [
        _count_values(models[check.model], check).agg(
            *build_result_columns(check, _reaches_failure_threshold(check))
        )
        for check in checks
        if check.per_value
    ]
    for model, row_checks in _group_row_checks_by_model(checks).items():
        result_structs = [
            F.struct(*build_result_columns(check, F.expr(check.suspect)))
            for check in row_checks
        ]
        aggregated = _filter_failing_rows(models[model], row_checks).agg(
            F.array(*result_structs).alias("results")
        )
        count_dfs.append(aggregated.select(F.inline("results")))
    return union_all(count_dfs)


def check_violations(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return one row per failure with its `record_id` or `bad_value` and occurrence count."""
    null_id = F.lit(None).cast("bigint")
    null_value = F.lit(None).cast("string")
    violation_dfs = []
    for check in checks:
        if check.per_value:
            value = F.col(check.column)
            is_id = check.column == RECORD_ID_COLUMNS.get(check.model)
            failing_values = _count_values(models[check.model], check).filter(
                _reaches_failure_threshold(check)
            )
            violation_dfs.append(
                failing_values.select(
                    *_check_metadata_columns(check),
                    (value if is_id else null_id).alias("record_id"),
                    (null_value if is_id else value.cast("string")).alias("bad_value"),
                    "occurrences",
                )
            )
    for model, row_checks in _group_row_checks_by_model(checks).items():
        record_id = (
            F.col(RECORD_ID_COLUMNS[model]) if model in RECORD_ID_COLUMNS else null_id
        )
        result_structs = [
            F.struct(
                *_check_metadata_columns(check),
                record_id.alias("record_id"),
                F.col(check.column).cast("string").alias("bad_value"),
                F.lit(1).cast("bigint").alias("occurrences"),
                F.expr(check.suspect).alias("failed"),
            )
            for check in row_checks
        ]
        row_results = _filter_failing_rows(models[model], row_checks).select(
            F.inline(F.array(*result_structs))
        )
        violation_dfs.append(row_results.filter("failed").drop("failed"))
    return union_all(violation_dfs)


def _check_metadata_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.model).alias("model"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
    ]


def _group_row_checks_by_model(checks: Sequence[Check]) -> dict[str, list[Check]]:
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        if not check.per_value:
            by_model.setdefault(check.model, []).append(check)
    return by_model


def _filter_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Filter to failing rows first so predicate pushdown can skip Parquet row groups with none."""
    return df.filter(" OR ".join(f"({check.suspect})" for check in checks))


def _count_values(df: DataFrame, check: Check) -> DataFrame:
    return (
        df.filter(check.suspect)
        .groupBy(check.column)
        .agg(F.count("*").alias("occurrences"))
    )


def _reaches_failure_threshold(check: Check) -> Column:
    return F.col("occurrences") >= check.per_value

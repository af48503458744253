"""Build four silver views and five gold tables, gated by data quality checks."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.errors import BuildFailed, summarize_error
from orderlake.jobs.incremental import refresh_fact
from orderlake.jobs.parallel import run_in_parallel
from orderlake.jobs.warehouse import Warehouse
from orderlake.operators.joins import union_all
from orderlake.plans.facts import fold_fact, lines_of_unique_fact
from orderlake.plans.lookback import LOOKBACK
from orderlake.plans.marts import daily_sales_from_stored_fact, inventory_health
from orderlake.plans.staging import STAGING_MODELS, StagingModel
from orderlake.quality.checks import WAREHOUSE_CHECKS, Check, check_counts, unique
from orderlake.sources.scratch import create_control_df

log = logging.getLogger(__name__)

# Direct and transitive upstream models of each gold table.
MODEL_DEPENDENCIES = {
    "dim_customers": ("stg_customers",),
    "dim_products": ("stg_products",),
    "fct_orders": ("stg_customers", "stg_orders", "stg_products"),
    "mart_daily_sales": ("fct_orders", "stg_customers", "stg_orders", "stg_products"),
    "mart_inventory_health": ("stg_inventory", "stg_products"),
}


@dataclass(frozen=True)
class ModelResult:
    """The result of building and checking one model.

    `status` is BUILT, SKIPPED or ERROR. A model that is not BUILT keeps its existing rows. For the
    two order models, `order_rows` counts rows with a non-null ID and `repeats_orders` flags
    duplicate IDs.
    """

    status: str
    failures: dict[Check, int] = field(default_factory=dict)
    blocked_by: tuple[str, ...] = ()
    error: str | None = None
    order_rows: int = 0
    repeats_orders: bool = False

    @property
    def failed_checks(self) -> list[Check]:
        return [check for check in self.broken_checks if check.severity == "ERROR"]

    @property
    def broken_checks(self) -> list[Check]:
        """Checks with at least one failure, including those with WARN severity."""
        return [check for check, count in self.failures.items() if count]

    @property
    def blocks_descendants(self) -> bool:
        return self.status == "ERROR" or bool(self.failed_checks)


@dataclass(frozen=True)
class BuildReport:
    models: dict[str, ModelResult]
    checks: Sequence[Check]

    @property
    def ok(self) -> bool:
        return not any(result.blocks_descendants for result in self.models.values())

    def tally(self) -> dict[str, int]:
        """Return passed, warned, failed and skipped counts for models and checks combined."""
        results = self.models.values()
        status_counts = Counter(result.status for result in results)
        severity_counts = Counter(
            check.severity for result in results for check in result.broken_checks
        )
        checks_run = sum(len(result.failures) for result in results)
        return {
            "passed": status_counts["BUILT"] + checks_run - severity_counts.total(),
            "warned": severity_counts["WARN"],
            "failed": status_counts["ERROR"] + severity_counts["ERROR"],
            "skipped": status_counts["SKIPPED"] + len(self.checks) - checks_run,
        }

    def problems(self) -> list[str]:
        """Return one message per model error, failed check or warning."""
        messages = [
            f"{name}: {result.error}"
            for name, result in self.models.items()
            if result.error
        ]
        return messages + [
            f"{name}.{check.column} has {result.failures[check]} {check.name} failures"
            for name, result in self.models.items()
            for check in result.broken_checks
        ]

    def raise_if_failed(self) -> None:
        if not self.ok:
            raise BuildFailed("; ".join(self.problems()))


def build_warehouse(
    warehouse: Warehouse,
    *,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
    full_refresh: bool = False,
    lookback: timedelta = LOOKBACK,
    run_id: str | None = None,
) -> BuildReport:
    """Build every model whose upstream models passed their checks.

    A model's checks run right after it is built and block only downstream models, so bad inventory
    data does not delay sales. Options other than `checks` are passed to `refresh_fact`.
    """
    silver = {model.name: warehouse.silver(model) for model in STAGING_MODELS}
    gold = warehouse.gold
    results: dict[str, ModelResult] = {}

    def build_model(name: str, write: Callable[[], object]) -> None:
        blockers = tuple(
            dep
            for dep in MODEL_DEPENDENCIES.get(name, ())
            if results[dep].blocks_descendants
        )
        if blockers:
            results[name] = ModelResult("SKIPPED", blocked_by=blockers)
            return
        try:
            write()
            model_checks = [check for check in checks if check.model == name]
            df = silver[name] if name in silver else gold[name].read()
            results[name] = _run_model_checks(name, df, model_checks)
        except Exception as error:
            results[name] = ModelResult("ERROR", error=summarize_error(error))

    def build_view(model: StagingModel) -> None:
        build_model(model.name, lambda: warehouse.publish_silver(model))

    def build_table(name: str, plan: Callable[[], DataFrame]) -> None:
        build_model(name, lambda: gold[name].replace(plan()))

    def build_sales_models() -> None:
        options = {"full_refresh": full_refresh, "lookback": lookback, "run_id": run_id}
        build_model("fct_orders", lambda: refresh_fact(warehouse, **options))
        # The fact table can only contain duplicate orders if it was written without the key checks.
        get_lines = (
            fold_fact if results["fct_orders"].repeats_orders else lines_of_unique_fact
        )
        build_table(
            "mart_daily_sales",
            lambda: daily_sales_from_stored_fact(get_lines(warehouse.fact.read())),
        )

    def compute_inventory_health() -> DataFrame:
        return inventory_health(silver["stg_inventory"], silver["stg_products"])

    run_in_parallel(
        warehouse.spark, [partial(build_view, model) for model in STAGING_MODELS]
    )
    run_in_parallel(
        warehouse.spark,
        [
            build_sales_models,
            partial(build_table, "dim_customers", lambda: silver["stg_customers"]),
            partial(build_table, "dim_products", lambda: silver["stg_products"]),
            partial(build_table, "mart_inventory_health", compute_inventory_health),
        ],
    )
    report = BuildReport({name: results[name] for name in (*silver, *gold)}, checks)
    for problem in report.problems():
        log.log(logging.WARNING if report.ok else logging.ERROR, "%s", problem)
    log.info("build %s: %s", "succeeded" if report.ok else "failed", report.tally())
    return report


def describe_build(
    warehouse: Warehouse, report: BuildReport, models: Sequence[str]
) -> DataFrame:
    """Return each model's build result and current row count (null if it has no table)."""
    results_df = create_control_df(
        warehouse.spark,
        [
            (
                name,
                result.status,
                ",".join(result.blocked_by) or None,
                len(result.failed_checks) if result.status == "BUILT" else None,
            )
            for name, result in report.models.items()
            if name in models
        ],
        "model string, status string, blocked_by string, failed_checks int",
    )
    tables = {
        model.name: warehouse.raw[model.source] for model in STAGING_MODELS
    } | warehouse.gold
    count_dfs = [
        tables[name]
        .read()
        .agg(F.lit(name).alias("model"), F.count("*").alias("row_count"))
        for name in models
        if tables[name].exists()
    ]
    empty_counts_df = create_control_df(
        warehouse.spark, [], "model string, row_count bigint"
    )
    return results_df.join(union_all([empty_counts_df, *count_dfs]), "model", "left")


def _run_model_checks(model: str, df: DataFrame, checks: list[Check]) -> ModelResult:
    key_checks = [unique(model, "order_id")] if "order_id" in df.columns else []
    checks_to_run = {(check.name, check.column): check for check in key_checks + checks}
    counts = (
        check_counts({model: df}, list(checks_to_run.values())).collect()
        if checks_to_run
        else []
    )
    counts_by_check = {(row.check_name, row.column_name): row for row in counts}
    failures = {
        check: counts_by_check[check.name, check.column].failures for check in checks
    }
    result = ModelResult("BUILT", failures)
    if key_counts := counts_by_check.get(("unique", "order_id")):
        return replace(
            result,
            order_rows=key_counts.examined_rows or 0,
            repeats_orders=key_counts.failures > 0,
        )
    return result

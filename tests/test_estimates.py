"""Test that sketch-based reports stay within their error bounds of exact DuckDB counts."""

import pytest

from orderlake.reports import queries
from orderlake.statements import statement
from tests.support import data_dir, query_duckdb


@pytest.fixture(params=["shop", "odd", "empty"])
def folder(request):
    if request.param == "shop":
        return data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def query_sales(folder, sql):
    return query_duckdb(folder, f"WITH sales AS ({statement('sales')}) {sql}")


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(0.05 * (scale or exact), 3)


def test_daily_active_customer_estimates_are_within_tolerance(spark, folder):
    exact_rows = query_duckdb(
        folder,
        """WITH visits AS (
               SELECT order_date::DATE AS day, customer_id, count(*) AS sales FROM order_history
               WHERE lower(trim(status, ' ')) != 'cancelled'
                 AND customer_id IS NOT NULL AND order_date IS NOT NULL
               GROUP BY ALL
           ), days AS (
               SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today
               FROM visits
           )
           SELECT today, coalesce(sum(sales) FILTER (day = today), 0),
                  count(DISTINCT customer_id) FILTER (day = today),
                  count(DISTINCT customer_id) FILTER (day > today - 7),
                  count(DISTINCT customer_id)
           FROM days LEFT JOIN visits ON day BETWEEN today - 29 AND today
           GROUP BY today ORDER BY today""",
    )
    approx_rows = sorted(queries.approx_active_customers(spark, folder).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        for estimate, count in zip(approx_row[2:], exact_row[2:], strict=True):
            assert is_close(estimate, count)
            assert (estimate == 0) == (count == 0)


def test_heavy_keys_are_complete_and_within_error_bounds(spark, folder):
    ((total_orders,),) = query_duckdb(folder, "SELECT count(*) FROM order_history")
    exact_counts = {
        (key_type, key): count
        for key_type in ("customer", "product")
        for key, count in query_duckdb(
            folder, f"SELECT {key_type}_id, count(*) FROM order_history GROUP BY 1"
        )
        if key is not None
    }
    heavy_keys = {
        row[:2]: row for row in queries.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_orders
    } <= heavy_keys.keys()
    for key, row in heavy_keys.items():
        assert row.all_orders == total_orders
        assert exact_counts[key] >= 0.008 * total_orders
        assert abs(row.approx_orders - exact_counts[key]) <= 0.002 * total_orders

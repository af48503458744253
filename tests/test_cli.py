"""End-to-end CLI tests covering the warehouse lifecycle."""

import json

import pytest

from orderlake import cli
from orderlake.schemas import RAW_INVENTORY_TYPES, REQUEST_TYPES
from orderlake.sources.database import open_database
from tests.support import customer, create_extract_df, product, record, write_csv


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a command in the test session and return its exit code and stdout with spaces removed."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args):
        exit_code = cli.main(list(map(str, args)))
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_command


def test_end_to_end_from_bootstrap_to_publish(spark, run, tmp_path, caplog):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    crm_path = tmp_path / "crm.db"
    open_database(str(crm_path)).replace(
        create_extract_df(spark, "crm_customers", [customer(1)]), "customers"
    )
    (tmp_path / "products.json").write_text(json.dumps([product(1, price=10)]))
    inventory_path = write_csv(
        tmp_path / "stock.csv", "1,Reno,0,5,", header=",".join(RAW_INVENTORY_TYPES)
    )
    sources = {
        "--customers": crm_path,
        "--products": tmp_path / "products.json",
        "--orders": write_csv(tmp_path / "history.csv", record(1)),
        "--inventory": inventory_path,
    }
    assert run("build", warehouse_dir)[0] == 1
    assert (
        run(
            "bootstrap",
            warehouse_dir,
            *(arg for option in sources.items() for arg in option)
        )[0]
        == 0
    )
    assert run("publish-sales", warehouse_dir, tmp_path / "out.db")[0] == 1

    write_csv(landing_dir / "orders_1.csv", record(2))
    write_csv(landing_dir / "orders_2.csv", record(3, status="returned"))
    assert run("daily", warehouse_dir, landing_dir, "--all")[0] == 1
    assert "order_status has 1 accepted_values failures" in caplog.text
    exit_code, output = run("check", warehouse_dir, "--violations")
    assert (exit_code, "|returned|1|" in output) == (1, True)
    assert (
        "|orders_2.csv|1|SUCCESS|false|true|"
        in run("pending", warehouse_dir, landing_dir)[1]
    )

    assert (
        run("ingest", warehouse_dir, write_csv(tmp_path / "orders_fix.csv", record(3)))[
            0
        ]
        == 0
    )
    assert run("watch", warehouse_dir, landing_dir)[0] == 0
    assert run("compact", warehouse_dir)[0] == 0
    assert (
        "|30.00|"
        in run("sql", warehouse_dir, "SELECT revenue FROM gold_mart_daily_sales")[1]
    )
    assert "|3|3|30.00|" in run("publish-sales", warehouse_dir, tmp_path / "out.db")[1]
    assert run("check", warehouse_dir)[0] == 0
    assert run("export-products", warehouse_dir, tmp_path / "catalog")[0] == 0
    assert spark.read.json(str(tmp_path / "catalog")).first().price == 10
    assert "false" not in run("reconcile", warehouse_dir)[1]

    assert "|1|3|0|30.00|" in run("query", "customer_value", warehouse_dir)[1]
    assert (
        "|1|5|3|30.00|"
        in run("query", "customer_rfm", warehouse_dir, "--set", "as_of=2026-07-25")[1]
    )
    assert (
        run("query", "customer_rfm", warehouse_dir, "--set", "today=2026-07-25")[0] == 1
    )
    assert run("query", "stockout_episodes", warehouse_dir)[0] == 1

    request = "1,2026-08-14,1,1,2,50,,"
    requests_path = write_csv(
        tmp_path / "new.csv", request, header=",".join(REQUEST_TYPES)
    )
    assert (
        "|WRITTEN|1|0|4|4|10.00|"
        in run("intake", warehouse_dir, requests_path, tmp_path / "intake")[1]
    )


def test_query_on_extracts_writes_parquet(spark, run, odd_dir, tmp_path):
    assert "stock_valuation" in run("queries")[1]
    assert (
        run("query", "stock_valuation", odd_dir, "--output", tmp_path / "out")[0] == 0
    )
    assert "stock_value" in spark.read.parquet(str(tmp_path / "out")).columns

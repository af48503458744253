"""Test full loads from databases, JSON, the product API and CSV, and the export jobs."""

import json
import sqlite3
from contextlib import closing
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from orderlake.errors import PublishFailedError, SourceRejected
from orderlake.jobs import exports, loads
from orderlake.jobs.ingest import ingest_order_file
from orderlake.jobs.warehouse import Warehouse
from orderlake.operators.joins import union_all
from orderlake.plans.staging import clean_inventory, clean_orders, clean_products
from orderlake.schemas import RAW_CUSTOMER_TYPES, RAW_INVENTORY_TYPES
from orderlake.sources import catalog_api, database
from orderlake.sources.database import JdbcDatabase, SqliteDatabase, open_database
from orderlake.sources.scratch import (
    MOUNT_SETTING,
    create_control_df,
    create_mounted_folder,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    customer,
    create_extract_df,
    overwrite_raw_tables,
    product,
    record,
    collect_sorted_rows,
    write_csv,
)

MART_SCHEMA = (
    "sales_date date, category string, customer_state string, total_orders bigint, "
    "units_sold bigint, revenue decimal(23,2)"
)
MART = [
    (date(2026, 8, 1), "Écharpes", "", 1, 2, Decimal("12345678901234567890.01")),
    (date(2026, 8, 1), "écharpes", None, 3, None, None),
    (None, None, "TX", 5, 6, Decimal("0.10")),
]


@pytest.fixture
def sources(spark, tmp_path):
    crm = open_database(str(tmp_path / "crm.db"))
    crm.replace(
        create_extract_df(spark, "crm_customers", [customer(1), customer(1)]),
        "customers",
    )
    catalog_path = tmp_path / "products.json"
    catalog_path.write_text(
        json.dumps([{"product_id": 1, "price": 10.005}, {"active": True}], indent=2)
    )
    return {
        "customers": crm,
        "products": str(catalog_path),
        "orders": write_csv(
            tmp_path / "orders.csv", record(1, unit_price="1.005"), record(2)
        ),
        "inventory": write_csv(
            tmp_path / "stock.csv",
            "1, Reno,2.5,,",
            header=",".join(RAW_INVENTORY_TYPES),
        ),
    }


def test_bootstrap_preserves_raw_values_with_single_load_timestamp(
    spark, tmp_path, sources
):
    now = datetime(2026, 8, 1, 12, tzinfo=timezone.utc)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), clock=lambda: now)
    for _ in range(2):
        results = loads.bootstrap(warehouse, **sources)
    assert collect_sorted_rows(loads.describe_bootstrap(warehouse, results)) == [
        (1, "customers", "LOADED", 2, 1),
        (2, "products", "LOADED", 2, 1),
        (3, "orders", "LOADED", 2, 2),
        (4, "inventory", "LOADED", 1, 1),
    ]
    inventory_df = (
        warehouse.raw["inventory"]
        .read()
        .withColumn("loaded_at", F.unix_seconds("loaded_at"))
    )
    assert collect_sorted_rows(inventory_df) == [
        (1, " Reno", Decimal("2.5"), None, None, now.timestamp())
    ]
    assert collect_sorted_rows(warehouse.orders.read().select("unit_price")) == [
        (Decimal("1.005"),),
        (10,),
    ]


def test_bootstrap_stops_on_empty_source_and_preserves_existing_table(
    warehouse, sources, tmp_path
):
    overwrite_raw_tables(warehouse, products=[product(7)])
    (tmp_path / "products.json").write_text("[]")
    results = loads.bootstrap(warehouse, **sources)
    assert [result.status for result in results] == [
        "LOADED",
        "FAILED",
        "SKIPPED",
        "SKIPPED",
    ]
    assert collect_sorted_rows(
        warehouse.raw["products"].read().select("product_id")
    ) == [(7,)]
    assert not warehouse.orders.exists()


def test_new_source_columns_are_loaded_as_strings(spark, warehouse, sources, tmp_path):
    customers_df = create_extract_df(spark, "crm_customers", [customer(1)]).withColumn(
        "phone no.", F.lit(555)
    )
    for crm in (
        sources["customers"],
        JdbcDatabase("jdbc:derby:memory:crm;create=true"),
    ):
        crm.replace(customers_df, "customers")
        loads.load_customers(warehouse, crm)
        assert warehouse.loaded("customers").first().phone_no_ == "555"

    header = ",".join(["bin", *RAW_INVENTORY_TYPES, "batch", "Warehouse"])
    extended_csv = write_csv(tmp_path / "a.csv", "07,1,Reno,2,,,x,y", header=header)
    loads.load_inventory(warehouse, extended_csv)
    extra_columns_df = warehouse.loaded("inventory").drop(
        *RAW_INVENTORY_TYPES, "loaded_at"
    )
    assert extra_columns_df.first().asDict() == {
        "bin": "07",
        "batch_": "x",
        "Warehouse_": "y",
    }
    loads.load_inventory(warehouse, sources["inventory"])
    assert "bin" not in warehouse.loaded("inventory").columns


def test_product_load_casts_strings_and_rejects_invalid_values(warehouse, tmp_path):
    catalog_path = tmp_path / "products.json"
    catalog_path.write_text('[{"product_id": "7", "price": " 1.005", "active": "on"}]')
    loads.load_product_files(warehouse, str(catalog_path))
    catalog_path.write_text('[{"product_id": 8, "active": "maybe"}]')
    with pytest.raises(Exception, match="cannot be converted"):
        loads.load_product_files(warehouse, str(catalog_path))
    assert collect_sorted_rows(warehouse.silver(clean_products)) == [
        (7, None, None, Decimal("1.01"), True)
    ]


def test_high_precision_decimals_are_rounded_only_once(warehouse, tmp_path):
    amounts = {
        "10.004999999999999": "10.00",
        "-10.0049999": "-10.00",
        "10.00500000001": "10.01",
    }
    records = (record(n, total_amount=amount) for n, amount in enumerate(amounts))
    loads.load_order_history(warehouse, write_csv(tmp_path / "a.csv", *records))
    loaded_rows = collect_sorted_rows(
        warehouse.silver(clean_orders).select("order_id", "total_amount")
    )
    assert [str(amount) for _, amount in loaded_rows] == list(amounts.values())

    inventory_records = "1,,2.50000001,,", "2,,2.50000000,,", "3,,3.49999999,,"
    inventory_csv = write_csv(
        tmp_path / "b.csv", *inventory_records, header=",".join(RAW_INVENTORY_TYPES)
    )
    loads.load_inventory(warehouse, inventory_csv)
    inventory_df = warehouse.silver(clean_inventory).select(
        "product_id", "quantity_on_hand"
    )
    assert collect_sorted_rows(inventory_df) == [(1, 3), (2, 2), (3, 3)]


def test_database_folder_uses_configured_mount_regardless_of_checkpoint_dir(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "hdfs:///scratch")
    with pytest.raises(RuntimeError, match=MOUNT_SETTING):
        create_mounted_folder(session, "database")
    session.conf.set(MOUNT_SETTING, str(tmp_path))
    assert create_mounted_folder(session, "database").startswith(f"file:{tmp_path}/")


def test_history_reload_preserves_view_and_ingestion_ledger(
    spark, warehouse, sources, tmp_path
):
    daily_csv = write_csv(tmp_path / "orders_1.csv", record(3))
    ingest_order_file(warehouse, daily_csv)
    view = warehouse.publish_silver(clean_orders)
    loads.load_order_history(warehouse, sources["orders"])
    assert collect_sorted_rows(spark.table(view).select("order_id")) == [(1,), (2,)]
    assert ingest_order_file(warehouse, daily_csv).outcome == "SKIPPED"


@pytest.mark.parametrize(
    ("header", "records", "message"),
    [
        (HEADER, [], "no rows"),
        (HEADER.replace("status", "state"), [record(5)], "lacks the columns status"),
        (HEADER, [record(5), record(5)], "more than once"),
        (HEADER, [record(5), record(None)], "no order_id"),
    ],
)
def test_invalid_history_leaves_orders_unchanged(
    warehouse, sources, tmp_path, header, records, message
):
    loads.load_order_history(warehouse, sources["orders"])
    with pytest.raises(SourceRejected, match=message):
        loads.load_order_history(
            warehouse, write_csv(tmp_path / "b.csv", *records, header=header)
        )
    assert warehouse.orders.read().count() == 2


def test_sqlite_read_uses_multiple_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(database, "_MIN_ROWS_PER_READER", 10)
    rows = [
        (n % 7 or None, f" Zoë {n}", "", None, "\t", "a\0b", "x") for n in range(100)
    ]
    with closing(sqlite3.connect(tmp_path / "crm.db")) as connection, connection:
        connection.execute(
            f"CREATE TABLE \"my people\" ({', '.join(RAW_CUSTOMER_TYPES)})"
        )
        connection.executemany(
            'INSERT INTO "my people" VALUES (?, ?, ?, ?, ?, ?, ?)', rows
        )
    result_df = SqliteDatabase(str(tmp_path / "crm.db")).read(
        spark, "my people", RAW_CUSTOMER_TYPES
    )
    assert result_df.rdd.getNumPartitions() == 10
    assert_same_rows(result_df, rows)


def test_task_retry_does_not_insert_duplicates(spark, tmp_path):
    def fail_after_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")

    target = SqliteDatabase(str(tmp_path / "target.db"))
    target.replace(
        spark.range(0, 50_000, 1, 2).mapInArrow(fail_after_first_attempt, "id long"),
        "ids",
    )
    result_df = target.read(spark, "ids", {"id": "bigint"})
    assert tuple(result_df.agg(F.count("id"), F.count_distinct("id")).first()) == (
        50_000,
        50_000,
    )


@pytest.mark.parametrize("engine", ["sqlite", "derby"])
def test_republish_overwrites_table_with_exact_copy(spark, tmp_path, engine):
    # Both engines are embedded, so no database server is needed.
    target = {
        "sqlite": SqliteDatabase(str(tmp_path / "target.db")),
        "derby": JdbcDatabase("jdbc:derby:memory:target;create=true", connections=2),
    }[engine]
    mart_df = create_control_df(spark, MART, MART_SCHEMA)
    exports.publish_sales(mart_df.limit(1), target)
    totals_df = exports.publish_sales(mart_df, target)
    assert_same_rows(target.read(spark, "mart_daily_sales", dict(mart_df.dtypes)), MART)
    assert collect_sorted_rows(totals_df.select("mart_rows", "categories")) == [
        (1, 0),
        (2, 2),
    ]


def test_publish_fails_when_target_is_missing_rows(spark, tmp_path):
    class RowDroppingDatabase(SqliteDatabase):
        def replace(self, df, table):
            super().replace(df.filter("category IS NOT NULL"), table)

    with pytest.raises(PublishFailedError):
        exports.publish_sales(
            create_control_df(spark, MART, MART_SCHEMA),
            RowDroppingDatabase(str(tmp_path / "a.db")),
        )


def test_publish_retries_when_target_has_duplicate_rows(spark, tmp_path):
    copy_counts = iter([2, 1])

    class RowDuplicatingDatabase(SqliteDatabase):
        def replace(self, df, table):
            super().replace(union_all([df] * next(copy_counts)), table)

    target = RowDuplicatingDatabase(str(tmp_path / "a.db"))
    totals_df = exports.publish_sales(
        create_control_df(spark, MART, MART_SCHEMA), target
    )
    assert collect_sorted_rows(totals_df.select("mart_rows")) == [(1,), (2,)]


def ingest_pages(warehouse, pages_dir, *bodies):
    """Ingest catalog pages from local files, which the HTTP client opens like any other URL."""
    pages = [pages_dir / f"page-{number}.json" for number in range(len(bodies))]
    for page, body in zip(pages, bodies, strict=True):
        if body is not None:
            page.write_text(body, "utf-8")
    urls_df = create_control_df(
        warehouse.spark, [(page.as_uri(),) for page in pages * 2], "url string"
    )
    loads.load_product_pull(warehouse, urls_df, catalog_api.http_fetcher(connections=2))


def test_api_load_deduplicates_urls_and_parses_records(warehouse, tmp_path):
    first_page = '[{"product_id": 1, "product_name": " É ", "price": " 1.005", "active": "On", "x": []}]'
    ingest_pages(
        warehouse,
        tmp_path,
        first_page,
        '[{"product_id": 2.0, "price": 1e2, "active": 0}, {}]',
        "[]",
    )
    assert collect_sorted_rows(warehouse.silver(clean_products)) == [
        (None, None, None, None, None),
        (1, "É", None, Decimal("1.01"), True),
        (2, None, None, Decimal(100), False),
    ]


def test_failed_api_load_preserves_existing_catalog(warehouse, tmp_path):
    overwrite_raw_tables(warehouse, products=[product(7)])
    with pytest.raises(SourceRejected, match="no answer"):
        ingest_pages(warehouse, tmp_path, '[{"product_id": 1}]', None)
    with pytest.raises(SourceRejected, match="no records"):
        ingest_pages(warehouse, tmp_path, "[]")
    assert collect_sorted_rows(
        warehouse.raw["products"].read().select("product_id")
    ) == [(7,)]


def test_invalid_api_responses_are_flagged(spark):
    # These response bodies are intentionally malformed.
    bodies = [
        None,
        "",
        "null",
        '[{"product_id": 1}',
        '[{"product_id": 1}] trailing',
        '[{"product_id": 1}],"next":"p2"',
        '[{"product_id": 1}],"complete":true}',
        '[{"product_id": 1}]]',
        '{"product_id": 1}',
        "[{'product_id': 1}]",
        "[1]",
        "[null]",
        "[[]]",
        '[{"product_id": 1.5}]',
        '[{"price": "cheap"}]',
        '[{"price": 10000000000}]',
        '[{"price": true}]',
        '[{"active": "maybe"}]',
        '[{"category": {"name": "Hats"}}]',
    ]
    responses = [(200, body) for body in bodies] + [(404, "[{}]"), (None, "[{}]")]
    rows = [(number, *response) for number, response in enumerate(responses)]
    responses_df = create_control_df(
        spark, rows, "number int, http_status int, body string"
    )
    invalid_df = catalog_api.parse_catalog_records(responses_df).filter(
        "problem IS NOT NULL"
    )
    assert collect_sorted_rows(invalid_df.select("number").distinct()) == [
        (n,) for n in range(len(responses))
    ]


def test_catalog_export_preserves_all_values(spark, tmp_path):
    records = [
        product(1, product_name=' "É"\\\n', price=10.005),
        product(None, price=None),
    ] * 2
    (tmp_path / "products.json").write_text(json.dumps(records, indent=1))
    for _ in range(2):
        exported_df = exports.export_catalog(
            spark, str(tmp_path / "products.json"), f"{tmp_path}/out"
        )
    expected = [(1, ' "É"\\\n', "Wallets", Decimal("10.005"), True)]
    assert_same_rows(
        exported_df, [*expected, (None, "Product None", "Wallets", None, True)] * 2
    )


def test_intake_writes_ingestible_files_and_rejects_entire_invalid_batch(
    spark, warehouse, tmp_path
):
    requests = [
        {
            "request_id": 9,
            "batch_date": date(2026, 8, 1),
            "product_id": 1,
            "quantity": 3,
        },
        {"request_id": 2, "batch_date": date(2026, 8, 2), "product_id": 1},
        {"request_id": 3, "batch_date": date(2026, 8, 2), "product_id": 99},
        {
            "request_id": 1,
            "batch_date": date(2026, 8, 3),
            "product_id": 1,
            "quantity": 1,
        },
    ]
    requests = create_extract_df(spark, "order_requests", requests).withColumn(
        "discount_pct", F.lit(15)
    )
    products_df = clean_products(
        create_extract_df(spark, "product_catalog", [product(1)])
    )
    for _ in range(2):
        summary_df = exports.process_order_requests(
            requests, products_df, 100, str(tmp_path / "out")
        )
    statuses = [
        status
        for _, status in collect_sorted_rows(summary_df.select("batch_date", "status"))
    ]
    assert statuses == ["WRITTEN", "REFUSED", "WRITTEN"]
    for partition_dir in sorted((tmp_path / "out").glob("batch_date=*")):
        ingest_order_file(warehouse, str(partition_dir))
    loaded_df = warehouse.silver(clean_orders).select("order_id", "total_amount")
    assert collect_sorted_rows(loaded_df) == [
        (101, Decimal("25.50")),
        (102, Decimal("8.50")),
    ]


def test_batch_rejected_on_rerun_releases_its_order_ids(spark, tmp_path):
    requests = [
        {"request_id": n, "batch_date": date(2026, 8, n), "product_id": n}
        for n in (1, 2)
    ]
    for product_ids in ([1, 2], [2]):
        products_df = clean_products(
            create_extract_df(spark, "product_catalog", map(product, product_ids))
        )
        exports.process_order_requests(
            create_extract_df(spark, "order_requests", requests),
            products_df,
            100,
            str(tmp_path),
        )
    written_df = spark.read.csv(str(tmp_path), header=True).select(
        "order_id", "batch_date"
    )
    assert collect_sorted_rows(written_df) == [("101", date(2026, 8, 2))]

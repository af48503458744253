"""Tests for CSV column mapping by header name, parallel reads and lossless exports."""

import csv
import gzip
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from orderlake.errors import SourceRejected
from orderlake.jobs.exports import export_orders_by_day
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.csv_files import open_csv, read_csv, read_csv_text
from tests.support import (
    assert_same_rows,
    create_extract_df,
    order,
    collect_sorted_rows,
    settings,
    write_csv,
)

TYPES = {"id": "bigint", "price": "decimal(12,2)"}
EDGE_CASE_VALUES = [
    " padded ",
    "a,b",
    'a "b"',
    '"',
    "C:\\",
    '\\"',
    "one\ntwo",
    "one\r\n\r\ntwo",
    "é☃",
    "#",
]


def test_maps_columns_by_each_part_file_header(spark, tmp_path):
    write_csv(tmp_path / "feed/a.csv", "1,2.50", header="id,price")
    write_csv(
        tmp_path / "feed/b.csv",
        '3.5,"x,\ny",2',
        header="\N{BYTE ORDER MARK}price,note,id",
    )
    (tmp_path / "feed/c.csv.gz").write_bytes(gzip.compress(b"id,price\r\n3,\r\n"))
    (tmp_path / "feed/d.csv").touch()
    df = read_csv(spark, str(tmp_path / "feed"), TYPES)
    assert_same_rows(df, [(1, Decimal("2.5")), (2, Decimal("3.5")), (3, None)])


@pytest.mark.parametrize(
    "extra", ["ID", "id", "malformed", "file_path", "_metadata", "a.b`", ""]
)
def test_ignores_extra_column_regardless_of_name(spark, tmp_path, extra):
    path = write_csv(tmp_path / "feed.csv", "1,x,2", header=f"id,{extra},price")
    assert collect_sorted_rows(read_csv(spark, path, TYPES)) == [(1, 2)]


def test_file_name_is_not_treated_as_glob(spark, tmp_path):
    name = "orders_[1] a+b%20é*.csv"
    path = write_csv(tmp_path / name, "1", header="id")
    write_csv(tmp_path / "orders_1 a+b%20é.csv", "2", header="id")
    assert collect_sorted_rows(
        read_csv_text(spark, [open_csv(spark, path)], ["id"])
    ) == [(name, "1", False)]


def test_rejects_invalid_sources_before_any_job_runs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"), TYPES)
    (tmp_path / "empty.csv").touch()
    with pytest.raises(SourceRejected, match="is empty"):
        read_csv(spark, str(tmp_path / "empty.csv"), TYPES)
    with pytest.raises(SourceRejected, match="lacks the columns price"):
        read_csv(
            spark, write_csv(tmp_path / "case.csv", "1,2", header="id,Price"), TYPES
        )


@pytest.mark.parametrize(
    ("line", "message"),
    [("1,cheap", "invalid price: cheap"), ("1", "its header"), ("1,2,3", "its header")],
)
def test_malformed_record_fails_job(spark, tmp_path, line, message):
    df = read_csv(
        spark, write_csv(tmp_path / "feed.csv", line, header="id,price"), TYPES
    )
    with pytest.raises(SparkRuntimeException, match=message):
        df.collect()


def read_partition_count_and_rows(spark, path):
    df = read_csv_text(spark, [open_csv(spark, str(path))], ["id", "x", "y"])
    return df.rdd.getNumPartitions(), collect_sorted_rows(df.drop("file_name"))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_same_records_regardless_of_partition_count(spark, tmp_path, ending):
    rng = Random(2)
    values = [*EDGE_CASE_VALUES, "bare\rreturn"]
    records = [(f"{n:03}", rng.choice(values), rng.choice(values)) for n in range(300)]
    unescaped_records = [(f"stray {n}", '5" belt', "y") for n in range(3)]
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as file:
        file.write(f"id,x,y{ending}")
        for index, unescaped_record in enumerate(unescaped_records):
            file.write(",".join(unescaped_record) + ending)
            writer = csv.writer(file, lineterminator=ending, quoting=csv.QUOTE_ALL)
            writer.writerows(records[index::3])
    # Inside quoted fields, the file's line ending is normalized to a line feed.
    expected = [
        (*(text.replace(ending, "\n") for text in row), False)
        for row in records + unescaped_records
    ]
    assert read_partition_count_and_rows(spark, tmp_path / "a.csv") == (1, expected)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        num_partitions, actual = read_partition_count_and_rows(
            spark, tmp_path / "a.csv"
        )
    assert num_partitions > 5 and actual == expected


def test_reads_unescaped_quotes_literally_in_140_mb_file(spark, tmp_path):
    overrides = {
        100: '5" belt',
        190: '5" belt',
        6000: '5" belt',
        9000: '"bare\rreturn"',
    }
    lines = (f"{n},{overrides.get(n, 'hat')},{'y' * 7000}" for n in range(20_000))
    path = write_csv(tmp_path / "a.csv", *lines, header="id,x,y")
    df = read_csv(spark, path, {"id": "int", "x": "string"})
    assert df.rdd.getNumPartitions() == 2
    assert collect_sorted_rows(df) == [
        (n, overrides.get(n, "hat").strip('"')) for n in range(20_000)
    ]


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    previous_df = create_extract_df(
        spark, "order_history", [order(1, order_date="2020-01-01T00:00:00")]
    )
    export_orders_by_day(previous_df, export_dir)
    rows = [
        order(2**62 + n, status=status, total_amount="0.005", order_date=timestamp)
        for n, status in enumerate([*EDGE_CASE_VALUES, "\r", "   ", "\t", "null", None])
        for timestamp in ("2026-03-08T02:30:00.000001", None)
    ]
    orders_df = create_extract_df(spark, "order_history", rows)
    assert_same_rows(
        export_orders_by_day(orders_df, export_dir).select(*ORDER_COLUMNS),
        collect_sorted_rows(orders_df),
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        export_orders_by_day(
            create_extract_df(spark, "order_history", [order(1)]), str(tmp_path)
        )
    assert (tmp_path / "thesis.txt").read_text() == "keep"

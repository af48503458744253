"""Product API source: fetch pages on the executors and parse the JSON responses.

A pull is one pass over all pages and yields a full snapshot of the catalog.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import parsing
from orderlake.schemas import MONEY, RAW_PRODUCT_TYPES

TIMEOUT_SECONDS = 30
MAX_CONNECTIONS = 16

# Adds `http_status` and `body` columns to a DataFrame of distinct (`pull_date`, `url`) requests.
Fetcher = Callable[[DataFrame], DataFrame]

# Fields are read as variants, so they accept any JSON type until `cast_product_columns` casts them.
RECORD_FIELDS = ", ".join(f"{name} variant" for name in RAW_PRODUCT_TYPES)

_WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+([.]0+)? *\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def http_fetcher(
    timeout: float = TIMEOUT_SECONDS, connections: int = MAX_CONNECTIONS
) -> Fetcher:
    """Return a fetcher that GETs each URL. Timeouts and connection errors yield a null status."""

    def fetch_url(url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                charset = response.headers.get_content_charset("utf-8")
                return response.status or 200, response.read().decode(charset)
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch.column("url").to_pylist()):
                status, body = fetch_url(url)
                yield (
                    batch.slice(index, 1)
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

    def fetch(requests_df: DataFrame) -> DataFrame:
        schema = f"{requests_df.schema.toDDL()}, http_status int, body string"
        return requests_df.repartition(connections, "url").mapInArrow(
            fetch_batches, schema
        )

    return fetch


def replay_fetcher(saved_df: DataFrame) -> Fetcher:
    """Return a fetcher that replays saved responses, to reload pulls without calling the API."""

    def fetch(requests_df: DataFrame) -> DataFrame:
        join_keys = requests_df.columns
        matched_df = saved_df.join(requests_df, join_keys, "left_semi").select(
            *join_keys, "http_status", "body"
        )
        unmatched_df = requests_df.join(
            saved_df.select(*join_keys), join_keys, "left_anti"
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)

    return fetch


def parse_catalog_records(responses_df: DataFrame) -> DataFrame:
    """Parse responses into one row per product record, with its `position` and any `problem`.

    Columns other than `http_status` and `body` are passed through. A response without usable
    records yields a single row with a null position.
    """
    passthrough_columns = [
        name for name in responses_df.columns if name not in ("http_status", "body")
    ]
    # By default, the JSON parser accepts a single object as an array and ignores trailing text.
    # Requiring the body to parse as both an object field and an array element ensures that it is
    # exactly one JSON value.
    envelope = F.from_json(
        F.concat(F.lit('{"records":'), "body", F.lit(',"complete":true}')),
        f"records array<struct<{RECORD_FIELDS}>>, complete boolean",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = (
        "envelope.complete <=> true AND json_array_length('[' || body || ']') <=> 1"
    )
    records_df = responses_df.withColumn("envelope", envelope).select(
        *passthrough_columns,
        "http_status",
        F.expr(f"envelope.records IS NOT NULL AND {is_single_value}").alias("is_array"),
        "envelope.records",
    )
    exploded_df = records_df.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    )
    typed_df = cast_product_columns(exploded_df.drop("records"), MONEY)
    problem = (
        F.when(F.col("http_status").isNull(), "no answer")
        .when(
            F.col("http_status") >= 400,
            F.format_string("HTTP status %d", "http_status"),
        )
        .when(~F.col("is_array"), "the body is not a JSON array of objects")
        .when(
            F.expr("position IS NOT NULL AND record IS NULL"),
            "a record is not an object",
        )
        .when(F.col("is_unreadable"), "a record has a value that cannot be converted")
    )
    return typed_df.select(
        *passthrough_columns, "position", *RAW_PRODUCT_TYPES, problem.alias("problem")
    )


def cast_product_columns(records_df: DataFrame, price_type: str) -> DataFrame:
    """Add typed product columns from each JSON `record`; `is_unreadable` flags failed casts."""
    text_df = records_df.withColumns(
        {f"{name}_text": F.expr(_text(name)) for name in RAW_PRODUCT_TYPES}
    )
    typed_df = text_df.selectExpr(
        "*",
        f"""CASE WHEN product_id_text RLIKE r'{_WHOLE_NUMBER_PATTERN}'
            THEN {parsing.parse_integer("product_id_text", "bigint")} END AS product_id""",
        "product_name_text AS product_name",
        "category_text AS category",
        # A JSON number with an exponent is stored as a double; the quoted form is rejected.
        f"""coalesce({parsing.parse("price_text", price_type)},
            CASE WHEN schema_of_variant(record.price) = 'DOUBLE'
            THEN try_cast(record.price AS {price_type}) END) AS price""",
        f"{parsing.parse_boolean('active_text')} AS active",
    )
    invalid_conditions = [
        *(
            f"({name}_text IS NULL AND {_is_present(name)})"
            for name in RAW_PRODUCT_TYPES
        ),
        "(product_id IS NULL AND product_id_text IS NOT NULL)",
        parsing.is_invalid("price_text", "price"),
        "(active IS NULL AND active_text IS NOT NULL)",
    ]
    return typed_df.withColumn("is_unreadable", F.expr(" OR ".join(invalid_conditions)))


def validate_pulls(records_df: DataFrame) -> DataFrame:
    """Return each pull's record count (`records`) and validation error (`problem`), if any."""
    record_count = F.count("position")
    problem = F.coalesce(F.min("problem"), F.when(record_count == 0, "no records"))
    return records_df.groupBy("pull_date").agg(
        record_count.alias("records"), problem.alias("problem")
    )


def _is_present(name: str) -> str:
    return f"(record.{name} IS NOT NULL AND NOT is_variant_null(record.{name}))"


def _text(name: str) -> str:
    """Return SQL that casts a scalar field to a string. Arrays and objects become null."""
    return (
        f"CASE WHEN left(to_json(record.{name}), 1) NOT IN ('[', '{{') "
        f"THEN CAST(record.{name} AS string) END"
    )

"""Write pages as WARC files and read them back, reassembling segmented records.

A large record is stored as a first segment followed by continuation records, which may span
files. Files are parsed as streams, in parallel. Spark then groups the segments by origin ID, sorts
them by segment number and validates their total length. Unsegmented records are never shuffled.

Corrupt data is reported in a `status` column and never fails the job:

- `ok`
- `unreadable`: a file is corrupt or truncated. Records before that point are still returned.
- `conflicting_segments`: different segments share a number. Identical segments are deduplicated.
- `missing_segments`, `wrong_length`: the segment numbers have a gap, or the total length differs
  from the declared length.
- `too_large`: the combined segments exceed the maximum record size.
- `bad_chunks`, `wrong_digest`: the chunked encoding is malformed, or the payload does not match
  the declared digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.task_files import (
    open_file,
    resolve_output_folder,
    read_manifest,
    repartition_files,
    write_file,
    write_manifest,
)
from orderlake.llm.warc_format import (
    encode_http_header,
    encode_http_response,
    parse_http,
    parse_records,
    record_id,
    encode_segments,
    decode_chunked_body,
)
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

ARCHIVE_BYTES = 64 << 20
SEGMENT_BYTES = 8 << 10
CHUNK_BYTES = 2 << 10
MAX_RECORD_BYTES = 1 << 30

_BATCH_BYTES = 4 << 20
# Maps each column to the WARC header field it is read from.
_WARC_FIELD_NAMES = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_HEADER_COLUMNS = [
    name
    for name in _WARC_FIELD_NAMES
    if name not in ("origin", "number", "total_length")
]


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) as WARC files and return a manifest with their `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is written as a response, and the others as revisits that refer to it. A null `html` becomes
    an empty payload, a null `url` becomes `about:blank`, and a null ID sorts first. Rows that match
    on all three columns are written once.
    """
    folder = resolve_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(captures: Iterator[dict]) -> Iterator[dict]:
        records = (
            record
            for capture in captures
            for record in _encode_capture(capture, date, segment_bytes, chunk_bytes)
        )
        for members in _batch_by_size(records, len, archive_bytes):
            name = write_file(folder, ".warc.gz", b"".join(members))
            yield {"name": name, "n_records": len(members)}

    files = _map_rows(
        _deduplicate_payloads(pages, min_revisit_bytes),
        write_partition,
        "name string, n_records long",
    )
    write_manifest(files, folder)
    return read_manifest(pages.sparkSession, folder)


def read_records(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read logical records (header, `block`, `status`) from plain or gzipped files in `path`."""
    schema = (
        ", ".join(f"{name} string" for name in [*_WARC_FIELD_NAMES, "status"])
        + ", block binary"
    )
    records = _map_rows(
        repartition_files(archives.select("path")), _parse_files, schema
    )
    records = records.withColumns(
        {
            name: F.col(name).try_cast("long")
            for name in ("page_id", "number", "total_length")
        }
    )
    is_segment = F.expr("number IS NOT NULL OR origin IS NOT NULL")
    unsegmented = records.where(~is_segment).select(*_HEADER_COLUMNS, "block", "status")
    return unsegmented.unionByName(
        _reassemble_segments(records.where(is_segment), max_record_bytes)
    )


def read_pages(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read responses, revisits and corrupt records, decoding any chunked transfer encoding.

    `payload_digest` is a base32 SHA-1, computed from the `payload` for a response and taken from
    the header for a revisit. A revisit has no payload; `refers_to` is its response's `record_id`.
    """
    records = read_records(archives, max_record_bytes)
    return _map_rows(
        records.where("record_type IN ('response', 'revisit') OR status != 'ok'"),
        lambda rows: map(_decode_record, rows),
        "record_id string, record_type string, page_id long, url string, refers_to string, "
        "payload binary, payload_bytes long, payload_digest string, status string",
    )


def resolve_revisits(pages: DataFrame, *columns: str) -> DataFrame:
    """Add a `response` struct with the given columns of the record each revisit refers to."""
    responses = (
        pages.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct(*columns)).alias("response"))
    )
    revisits = pages.where("refers_to IS NOT NULL")
    resolved = lookup_join(
        revisits, responses, "refers_to", spread="record_id", sized_like=pages
    )
    return pages.where("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with either its `payload` or a reference to the `response` it duplicates."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce("url", F.lit("about:blank")).alias("url")
    page = F.struct(F.col("page_id").cast("long").alias("page_id"), url).alias("page")
    # WARC digests use SHA-1, which has known collisions, so deduplicate on SHA-256 instead.
    hashed = pages.select(
        page, payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("key")
    )
    duplicate_keys = materialize(
        hashed.groupBy("key")
        .agg(F.count("*").alias("copies"), F.max("page").alias("owner"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = (F.col("page") != F.col("owner")) & (
        F.length("payload") >= min_revisit_bytes
    )
    captures = lookup_join(hashed, duplicate_keys, "key", spread="page").select(
        "page",
        F.sha1("payload").alias("sha1"),
        F.length("payload").alias("size"),
        F.when(is_revisit, F.col("owner")).alias("response"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
        F.col("owner").isNotNull().alias("is_repeated"),
    )
    return captures.where("NOT is_repeated").union(
        captures.where("is_repeated").distinct()
    )


def _encode_capture(
    capture: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    page = capture["page"]
    response = capture["response"]
    sha1 = capture["sha1"]
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": record_id(*page.values(), sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if response:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(*response.values(), sha1),
            "WARC-Refers-To-Target-URI": quote(response["url"], safe=punctuation),
            "WARC-Refers-To-Date": date,
        }
        block = encode_http_header({"Content-Length": capture["size"]})
    else:
        block = encode_http_response(capture["payload"], chunk_bytes)
    return encode_segments(fields, block, segment_bytes)


def _parse_files(archives: Iterator[dict]) -> Iterator[dict]:
    """Yield records and flag corrupt files. Storage errors propagate so Spark retries the task."""
    for archive in archives:
        with io.BufferedReader(open_file(archive["path"]), 1 << 20) as reader:
            stream = (
                gzip.open(reader) if reader.peek(2).startswith(b"\x1f\x8b") else reader
            )
            try:
                for fields, block in parse_records(stream):
                    record = {
                        name: fields.get(field)
                        for name, field in _WARC_FIELD_NAMES.items()
                    }
                    yield record | {"block": block, "status": "ok"}
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile):
                yield {"url": archive["path"], "status": "unreadable"}


def _reassemble_segments(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble segments into one row per origin ID.

    Duplicates are merged before the shuffle, and no group collects more than `max_record_bytes`.
    """
    header = F.when(F.col("number") == 1, F.struct(*_HEADER_COLUMNS))
    content_hash = F.xxhash64("block", "total_length")
    deduplicated = segments.groupBy(
        F.coalesce("origin", "record_id").alias("origin"), "number"
    ).agg(
        F.min_by("block", content_hash).alias("block"),
        F.max(header).alias("header"),
        F.max("total_length").alias("total_length"),
        (F.min(content_hash) != F.max(content_hash)).alias("conflicts"),
    )
    length = F.sum(F.length("block")).over(Window.partitionBy("origin"))
    part = F.when(F.col("length") <= max_record_bytes, F.struct("number", "block"))
    status = f"""CASE
        WHEN bool_or(conflicts) THEN 'conflicting_segments'
        WHEN NOT (min(number) <=> 1 AND max(number) <=> count(*))
            OR max_by(total_length, number) IS NULL THEN 'missing_segments'
        WHEN max_by(total_length, number) != length THEN 'wrong_length'
        WHEN length > {max_record_bytes} THEN 'too_large'
        ELSE 'ok' END"""
    # array_join accepts strings but not binary values. The casts preserve the bytes.
    block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    return (
        deduplicated.withColumn("length", length)
        .groupBy("origin", "length")
        .agg(
            F.max("header").alias("header"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.expr(status).alias("status"),
        )
        .select("*", "header.*", F.when(F.col("status") == "ok", block).alias("block"))
        .withColumn("record_id", F.col("origin"))
        .select(*_HEADER_COLUMNS, "block", "status")
    )


def _decode_record(record: dict) -> dict:
    algorithm, _, expected_digest = (
        (record["stated_digest"] or "").upper().partition(":")
    )
    expected_digest = expected_digest if algorithm in ("SHA1", "SHA-1") else None
    if record["status"] != "ok" or record["record_type"] == "revisit":
        return record | {"payload_digest": expected_digest}
    payload = record["block"]
    if (record["content_type"] or "").lower().startswith("application/http"):
        fields, payload = parse_http(payload)
        if fields.get("transfer-encoding", "").lower().endswith("chunked"):
            try:
                payload = decode_chunked_body(payload)
            except ValueError:
                return record | {"status": "bad_chunks"}
    sha1 = hashlib.sha1(payload).digest()
    digest = base64.b32encode(sha1).decode()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "status": (
            "ok"
            if expected_digest in (None, digest, sha1.hex().upper())
            else "wrong_digest"
        ),
    }


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def estimate_row_bytes(row: dict) -> int:
        return 512 + len(row.get("block") or b"")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = transform(row for batch in batches for row in batch.to_pylist())
        for output_batch in _batch_by_size(
            output_rows, estimate_row_bytes, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(output_batch, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch as soon as it reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch

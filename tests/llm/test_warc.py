"""Tests for reading and writing WARC files. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderlake.llm.queries import archived_pages
from orderlake.llm.warc import read_pages, write_archives
from orderlake.llm.warc_format import (
    encode_http_response,
    encode_segments,
    decode_chunked_body,
)
from tests.llm.corpus import edge_case_texts, generate_text, with_clashing_columns
from tests.support import build_arrow_table, assert_same_rows, data_dir

SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def create_pages_table(rows):
    return build_arrow_table(
        (dict(zip(("page_id", "url", "html"), row)) for row in rows), SCHEMA
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(table):
    payloads = {
        row["page_id"]: (row["html"] or "").encode() for row in table.to_pylist()
    }
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        yield page_id, len(payload), digest(payload), *type_and_ref, "ok"


def build_record_segments(name, block, **extra_headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    headers |= {
        "WARC-Target-URI": "http://example.test/",
        "Content-Type": "application/http",
    }
    return list(encode_segments(headers | extra_headers, block, 100))


def write_and_read_pages(spark, folder, *contents, **options):
    paths = [folder / f"{index}.warc" for index in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content)
    paths_table = build_arrow_table(
        ({"path": str(path)} for path in paths), "path string"
    )
    return read_pages(spark.createDataFrame(paths_table), **options).collect()


def test_corpus_round_trips(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/pages.parquet")
    assert_same_rows(archived_pages(spark, data_dir("sf0.01")), expected_records(table))


def test_duplicates_become_revisits_of_max_page_id_with_skewed_payloads(
    spark, tmp_path, no_broadcast
):
    texts = [
        *edge_case_texts(),
        WARC_LIKE_PAYLOAD,
        *["<p>not found</p>"] * 100,
        *[generate_text(5, 4000)] * 3,
    ]
    table = create_pages_table(
        (n, f"http://example.test/{n}", html) for n, html in enumerate(texts)
    )
    pq.write_table(table, tmp_path / "pages.parquet")
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected_records(table))


def test_reassembles_records_across_files_with_edge_case_ids_and_urls(spark, tmp_path):
    rows = [
        (1, "http://example.test/a b\r\nX: é", "😀" * 900),
        (None, None, WARC_LIKE_PAYLOAD * 20),
    ]
    rows += [(2, "u", "tiny"), (2, "u", "tiny"), (3, "u", "tiny"), (3, "u", "other")]
    pages_df = with_clashing_columns(spark.createDataFrame(create_pages_table(rows)))
    size_options = {"archive_bytes": 700, "segment_bytes": 201, "chunk_bytes": 37}
    archives_df = write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=5, **size_options
    )
    assert archives_df.count() > len(rows)
    assert_same_rows(
        read_pages(archives_df).select("page_id", "url", "payload", "status"),
        [
            (
                1,
                "http://example.test/a%20b%0D%0AX:%20%C3%A9",
                ("😀" * 900).encode(),
                "ok",
            ),
            (None, "about:blank", WARC_LIKE_PAYLOAD.encode() * 20, "ok"),
            (2, "u", b"tiny", "ok"),
            (3, "u", b"tiny", "ok"),
            (3, "u", b"other", "ok"),
        ],
    )


def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    payload = bytes(range(256))
    block = encode_http_response(payload, 60)
    corrupt_block = block[:150] + b"?" + block[151:]
    wrong_length_segment = gzip.decompress(
        build_record_segments("short", block)[-1]
    ).replace(b"Total-Length: %d" % len(block), b"Total-Length: 5")
    records = [
        *build_record_segments("shuffled", block)[::-1] * 2,
        *build_record_segments("gap", block)[::3],
        *build_record_segments("no first", block)[1:],
        *build_record_segments("no last", block)[:-1],
        *build_record_segments("conflict", block)
        + build_record_segments("conflict", corrupt_block),
        *build_record_segments("short", block)[:-1]
        + [gzip.compress(wrong_length_segment)],
        *build_record_segments("cut chunk", block[:-20]),
        *build_record_segments(
            "altered",
            corrupt_block,
            **{"WARC-Payload-Digest": f"sha1:{digest(payload)}"},
        ),
        *build_record_segments("huge", encode_http_response(payload * 5, 60)),
    ]
    files = (
        b"".join(records[::2]),
        b"".join(records[1::2]) + records[0][:30],
        b"not an archive",
    )
    pages = write_and_read_pages(spark, tmp_path, *files, max_record_bytes=1000)
    assert Counter((row.record_id, row.status) for row in pages) == {
        ("shuffled", "ok"): 1,
        ("gap", "missing_segments"): 1,
        ("no first", "missing_segments"): 1,
        ("no last", "missing_segments"): 1,
        ("conflict", "conflicting_segments"): 1,
        ("short", "wrong_length"): 1,
        ("cut chunk", "bad_chunks"): 1,
        ("altered", "wrong_digest"): 1,
        ("huge", "too_large"): 1,
        (None, "unreadable"): 2,
    }
    assert [row.payload for row in pages if row.status == "ok"] == [payload]


def test_reads_uncompressed_third_party_warc(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    block += b"4;name=value\r\nWiki\r\nA\r\npedia\r\nabc\r\n0\r\nTrailer: x\r\n\r\n"
    content = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    content += (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
    )
    content += b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    (page,) = write_and_read_pages(spark, tmp_path, content)
    assert (page.payload, page.status) == (b"Wikipedia\r\nabc", "ok")


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"-1\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(ValueError):
        decode_chunked_body(body)


def test_empty_input_produces_no_archived_pages(spark, tmp_path):
    pq.write_table(create_pages_table([]), tmp_path / "pages.parquet")
    assert archived_pages(spark, str(tmp_path)).isEmpty()

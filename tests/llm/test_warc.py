import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_rows,
    run_reference_sql,
    with_extra_columns,
)
from tests.support import assert_same_rows
from tillscope.llm import queries, warc_format
from tillscope.llm.warc import read_archives, resolve_revisits, write_archives
from tillscope.scaling.scratch import materialize

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def record(record_id, block, kind="response", **fields):
    """Build a raw WARC record to simulate output from a third-party tool."""
    fields = {"Type": kind, "Record_ID": record_id} | fields
    warc_headers = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items()
    ]
    header_lines = [
        "WARC/1.0",
        *warc_headers,
        "Content-Type: application/http;",
        " msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def continuation(origin_id, segment_number, block, **fields):
    fields |= {"Segment_Origin_ID": origin_id, "Segment_Number": segment_number}
    return record(f"{origin_id}-{segment_number}", block, "continuation", **fields)


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_framing_round_trips(payload, chunk_bytes):
    assert (
        warc_format.extract_response_payload(
            warc_format.build_chunked_response(payload, chunk_bytes)
        )
        == payload
    )


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    body = b"A;x=1\r\n0\r\n\r\n56789\r\n0\r\nEnd: 1\r\n\r\n"
    assert (
        warc_format.extract_response_payload(CHUNKED_RESPONSE_HEADER + body)
        == b"0\r\n\r\n56789"
    )
    assert (
        warc_format.extract_response_payload(b"HTTP/1.0 200 OK\n\n2\r\nab")
        == b"2\r\nab"
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nab", b"2\r\nabc\r\n0\r\n\r\n", b"-2\r\nab\r\n", b"2\r\nab\r\n"]
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(warc_format.FramingError):
        warc_format.extract_response_payload(CHUNKED_RESPONSE_HEADER + body)


def test_edge_case_pages_round_trip_with_segments_spanning_files(spark, tmp_path):
    large_html = "é" * 500
    small_html = "s" * 999
    long_html = generate_text(1, 20_000) + "\r\n\r\nWARC/1.1\r\n"
    rows = [
        (page_id, "http://a.example/", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (10, None, large_html),
        (12, "a b\r\nWARC-Type: x", large_html),
        (11, "", large_html),
        (None, "n", large_html),
    ]
    rows += [
        (20, "s", small_html),
        (21, "s", small_html),
        (30, "l", long_html),
        (30, "l", long_html),
        (-(2**63), "l", long_html),
    ]
    pages = with_extra_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2),
        "digest",
        "payload",
        "original_key",
    )
    output_dir = tmp_path / "a b+c%20"
    write_archives(
        pages, str(output_dir), segment_bytes=701, chunk_bytes=97, file_bytes=20_000
    )

    records = resolve_revisits(materialize(read_archives(spark, str(output_dir))))
    revisit_targets = {10: 12, 11: 12, None: 12, -(2**63): 30}
    expected = [
        (
            page_id,
            (html or "").encode(),
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            None,
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(
        records.select("page_id", "payload", "record_type", "refers_to", "defect"),
        expected,
    )
    assert records.filter("page_id = 12").first().url == "a%20b%0D%0AWARC-Type:%20x"
    file_prefixes = [
        gzip.decompress(path.read_bytes())[:40] for path in output_dir.glob("*.warc.gz")
    ]
    assert any(b"continuation" in prefix for prefix in file_prefixes)


def test_reassembles_third_party_archives_and_reports_defects(spark, tmp_path):
    # These archives are synthetic and intentionally corrupted.
    block = CHUNKED_RESPONSE_HEADER + b"4\r\n\xff\xfe\x00\xc3\r\n0\r\n\r\n"
    segments = (block[:-9], block[-9:-3], block[-3:])
    total_length_header = {"Segment_Total_Length": len(block)}
    first_file_records = [
        continuation("whole", 3, segments[2], **total_length_header),
        record("whole", segments[0], Segment_Number=1),
        continuation("whole", 2, segments[1]),
        record("gap", segments[0], Segment_Number=1),
        record("endless", segments[0], Segment_Number=1),
        record("short", segments[0], Segment_Number=1),
        record("framing", block[:-5]),
        record("digest", block, Payload_Digest="sha1:" + "A" * 32),
        record("orphan", CHUNKED_RESPONSE_HEADER, "revisit", Refers_To="gap"),
    ]
    second_file_records = [
        continuation("whole", 2, segments[1]),
        continuation("gap", 3, segments[2], **total_length_header),
        continuation("headless", 2, segments[1], **total_length_header),
        continuation("short", 2, segments[1], **total_length_header),
        record("cut", block)[:-20],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second_file_records))
    )
    records = resolve_revisits(materialize(read_archives(spark, str(tmp_path))))
    expected = [
        ("whole", b"\xff\xfe\x00\xc3", None),
        *(
            (record_id, None, "missing_segment")
            for record_id in ("gap", "endless", "headless")
        ),
        ("short", None, "wrong_length"),
        ("framing", None, "bad_framing"),
        ("digest", b"\xff\xfe\x00\xc3", "wrong_digest"),
        ("orphan", None, "missing_original"),
        (None, None, "damaged_file"),
    ]
    assert_same_rows(records.select("record_id", "payload", "defect"), expected)


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []


def test_sample_pages_with_duplicates_match_sql_and_python_references(spark, tmp_path):
    pages = load_sample_rows("pages", "sf0.01")
    duplicates = [
        page | {"page_id": page_id}
        for page_id, page in enumerate(pages[:20] + [pages[0]] * 120, start=1000)
    ]
    pq.write_table(pa.Table.from_pylist(pages + duplicates), tmp_path / "pages.parquet")
    rows = queries.archived_pages(spark, str(tmp_path)).collect()
    assert_same_rows(rows, run_reference_sql("archived_pages", "pages", tmp_path))
    payloads = {page["page_id"]: page["html"].encode() for page in pages + duplicates}
    for row in rows:
        payload = payloads[row.page_id]
        canonical_id = max(
            page_id for page_id in payloads if payloads[page_id] == payload
        )
        type_and_target = (
            ("response", None)
            if canonical_id == row.page_id or len(payload) < 1000
            else ("revisit", canonical_id)
        )
        assert row[1:5] == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_target,
        )

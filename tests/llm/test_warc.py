"""Test WARC round trips, the on-disk format, third-party archives and corrupt files."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from datetime import UTC, datetime

import duckdb
import pytest

from pickwise.llm import queries, warc
from tests.llm.corpus import sort_rows, make_prose, with_conflicting_columns

TIMESTAMP = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
# Synthetic pages, some containing text that mimics WARC headers and record delimiters.
PAGES = [
    *(
        (page_id, f"https://pages.example/{page_id}", "é" * 500)
        for page_id in (3, 9, 9, 1, None)
    ),
    *((page_id, "https://pages.example/short", "x" * 999) for page_id in (10, 11)),
    (12, None, None),
    (13, "", ""),
    (
        14,
        "https://pages.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00",
    ),
    (15, "https://pages.example/ü", make_prose(1, 500_000)),
]


def make_pages(spark, rows=PAGES):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df, "payload", "digest", "original")


def make_resource_record(record_id: str, payload: bytes, *fields: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
        f"content-length:{len(payload)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("rows", "broadcast_rows"), [(PAGES, 1_000), (PAGES, 0), ([], 1_000)]
)
def test_archived_pages_matches_reference_sql(
    spark, tmp_path, monkeypatch, rows, broadcast_rows
):
    monkeypatch.setattr("pickwise.operators.joins.BROADCAST_ROWS", broadcast_rows)
    make_pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == sort_rows(
        connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    )
    revisits = {
        row.page_id: row.refers_to for row in actual if row.record_type == "revisit"
    }
    assert revisits == ({3: 9, 1: 9, None: 9} if rows else {})


def test_chunks_reassemble_into_payloads_with_running_digests(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 700)
    output_dir = str(tmp_path / "with space")
    manifest = warc.write_archives(
        warc.build_page_records(make_pages(spark, PAGES[5:])).coalesce(1),
        output_dir,
        TIMESTAMP,
    ).collect()
    assert len(manifest) > 1
    assert sum(row.records for row in manifest) == len(PAGES[5:])
    chunks = warc.read_chunks(spark, output_dir, chunk_bytes=100_000)
    payloads, html_by_page = {}, {}
    for chunk in chunks.orderBy("chunk_number").collect():
        accumulated = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 100_000
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(accumulated),
            hashlib.sha1(accumulated).hexdigest(),
        )
        if chunk.is_last:
            html_by_page[int(chunk.headers["warc-page-id"])] = accumulated.decode()
    assert html_by_page == {page_id: html or "" for page_id, _, html in PAGES[5:]}
    summaries = {row.page_id: row for row in warc.summarize_pages(chunks).collect()}
    assert all(row.is_intact for row in summaries.values())
    assert summaries[12].url == "about:blank"
    assert summaries[14].url == "https://pages.example/a%20b%0D%0AWARC-Type:%20revisit"
    with pytest.raises(FileExistsError):
        warc.write_archives(
            warc.build_page_records(make_pages(spark)), output_dir, TIMESTAMP
        )


def test_records_are_separate_gzip_members_and_revisits_omit_payload(spark, tmp_path):
    records = (
        warc.build_page_records(make_pages(spark, PAGES[:2]))
        .coalesce(1)
        .sortWithinPartitions("page_id")
    )
    warc.write_archives(records, str(tmp_path), TIMESTAMP)
    (archive,) = tmp_path.glob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    revisit = decompressor.decompress(archive.read_bytes())
    response = gzip.decompress(decompressor.unused_data)
    headers = [record.split(b"\r\n\r\n")[0] for record in (revisit, response)]
    fields = [
        dict(line.split(b": ") for line in header.splitlines()[1:])
        for header in headers
    ]
    assert revisit.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
    assert revisit.endswith(b"Content-Length: 1000\r\n\r\n\r\n\r\n")
    assert response.endswith(b"\r\n\r\n" + PAGES[0][2].encode() + b"\r\n\r\n")
    assert (
        fields[0][b"WARC-Refers-To"]
        == fields[1][b"WARC-Record-ID"]
        != fields[0][b"WARC-Record-ID"]
    )
    assert fields[0][b"WARC-Date"] == b"2025-03-04T05:06:07Z"


def test_reads_third_party_and_corrupt_archives(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    valid_record = make_resource_record(
        "a",
        b"body",
        "WARC-Type: response",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Note: one",
        " two",
    )
    # Every file except the first is deliberately corrupted after one valid record.
    files = {
        "plain.warc": valid_record
        + make_resource_record("b", b"", "WARC-Type: warcinfo"),
        "cut.warc": valid_record + make_resource_record("c", b"0123456789")[:-9],
        "cut.warc.gz": gzip.compress(valid_record)
        + gzip.compress(make_resource_record("d", make_prose(1).encode()))[:-40],
        "garbage.warc": valid_record + b"<html>",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks = warc.read_chunks(spark, str(tmp_path))
    actual = [
        (row.archive.rpartition("/")[2], row.record_id, bool(row.error))
        for row in chunks.collect()
    ]
    expected_errors = [(name, None, True) for name in list(files)[1:]]
    assert sort_rows(actual) == sort_rows(
        [
            *((name, "<a>", False) for name in files),
            ("plain.warc", "<b>", False),
            *expected_errors,
        ]
    )
    assert chunks.filter("record_id = '<a>'").first().headers["note"] == "one two"
    assert [row.is_intact for row in warc.summarize_pages(chunks).collect()] == [
        True
    ] * 4


def test_streams_large_record_with_bounded_memory(tmp_path):
    size = 64 << 20
    (archive := tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_resource_record("huge", bytes(size)), 1)
    )
    tracemalloc.start()
    bytes_read = sum(
        len(row["data"]) for row in warc._read_archive_chunks(archive.as_uri(), 1 << 16)
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == size
    assert peak_memory < size / 16

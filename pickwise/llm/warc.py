"""Write WARC 1.1 archives and read them as a table of record chunks.

Records are streamed to and from their files, so a task holds only a few chunks regardless of payload size. Each
chunk row carries the running digest of the payload, so the last chunk describes the whole record.
Tasks access files through Arrow file systems: local or mounted directories, HDFS, S3 and so on.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    expr,
    length,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pickwise.llm.arrays import Batches
from pickwise.operators.joins import join_lookup
from pickwise.sources.folders import Folder
from pickwise.sources.scratch import materialize

CHUNK_BYTES = 1 << 20
# Roll over to a new archive once a record brings the current one to this size.
ARCHIVE_BYTES = 1 << 30
# Headers longer than this are treated as corrupt.
HEADER_BYTES = 1 << 24

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)

_BATCH_BYTES = 1 << 22
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_END = b"\r\n\r\n"


def build_page_records(pages: DataFrame, min_revisit_bytes: int = 1_000) -> DataFrame:
    """Build one record per row of `page_id`, `url` and `html`, with the UTF-8 encoded HTML as its payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the largest page id becomes the response and the
    other ids become revisits, with null ids sorting first. Null HTML is treated as empty, a missing URL becomes
    `about:blank`, and control characters and spaces in URLs are percent-encoded. Duplicate rows produce identical
    records. Extra columns are ignored, and empty input produces no records.
    """
    escaped_chars = r"transform(split(url, ''), part -> if(part <= ' ', printf('%%%02X', ascii(part)), part))"
    target_uri = rf"if(url RLIKE '[\\x00-\\x20]', array_join({escaped_chars}, ''), url)"
    records = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            f"coalesce(nullif({target_uri}, ''), 'about:blank') AS target",
            "binary(coalesce(html, '')) AS payload",
        )
        .withColumn("digest", sha1("payload"))
        .withColumn(
            "record_id", _record_id(to_json(struct("page_id", "target", "digest")))
        )
    )
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id", "target")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    records = join_lookup(
        records, materialize(originals.drop("copies"), "originals"), ["digest"], "left"
    )
    return records.withColumn(
        "original", expr("if(page_id <=> original.page_id, NULL, original)")
    )


def write_archives(records: DataFrame, path: str, captured_at: datetime) -> DataFrame:
    """Write `build_page_records` output to a new folder and return each file's `name`, `records` and `bytes`.

    Each record is a separate gzip member, and revisits store no payload. A file is moved to its final name only
    when complete, and a retried task produces the same names. A `_SUCCESS` marker is written last.
    """
    folder = Folder(records.sparkSession, path)
    if folder.entry_count():
        raise FileExistsError(f"{path} is not empty")
    serialized = records.select(
        _record_header(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
        .cast("binary")
        .alias("head"),
        expr("if(original IS NULL, payload, binary('')) AS payload"),
    )
    writer = partial(_write_partition, folder=quote(folder.address(), safe="/:@"))
    manifest = materialize(
        serialized.mapInArrow(writer, "name string, records long, bytes long"),
        "archives",
    )
    folder.mark("_SUCCESS")
    return manifest


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files at `path` as `CHUNK_SCHEMA` rows keyed by `record_id` and `chunk_number`.

    `data` is one chunk of the payload, which starts after any HTTP headers. `payload_bytes` and `payload_digest`
    (SHA-1) are cumulative through that chunk. The `is_last` row also carries the headers, with lowercase names.
    An empty payload produces one empty chunk, and a folder without archives produces no rows.

    A corrupt or truncated archive yields its records up to the point of failure, followed by one `error` row.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return archives.select("path").mapInArrow(
        partial(_read_archives, chunk_bytes=chunk_bytes),
        from_arrow_schema(CHUNK_SCHEMA),
    )


def summarize_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit with its payload size and digest, without reassembling the payload.

    A revisit inherits both from the response it `refers_to`; they are null if that response is not in `chunks`.
    `is_intact` indicates whether the record's declared digest matches the computed one.
    """
    records = chunks.where(
        "is_last AND headers['warc-type'] IN ('response', 'revisit')"
    ).selectExpr(
        "try_cast(headers['warc-page-id'] AS long) AS page_id",
        "record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS original_id",
        "headers['warc-payload-digest'] AS stated_digest",
        "payload_bytes",
        "payload_digest",
    )
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    referenced_originals = originals.join(
        revisits.select("original_id").distinct(), "original_id"
    ).distinct()
    revisits = join_lookup(
        revisits,
        materialize(referenced_originals, "revisited"),
        ["original_id"],
        "left",
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        *(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "record_id",
            "url",
        ),
        (_sha1_as_hex(col("stated_digest")) == col("payload_digest")).alias(
            "is_intact"
        ),
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes the same records."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sha1_as_hex(labeled_digest: Column) -> Column:
    """Normalize a base16 or base32 SHA-1 digest to hex. Return null for any other digest."""
    digits = lower(regexp_extract(labeled_digest, r"(?i)^sha-?1:(\w+)$", 1))
    base32hex = translate(
        digits, "abcdefghijklmnopqrstuvwxyz234567", "0123456789abcdefghijklmnopqrstuv"
    )
    hex_parts = [
        lpad(conv(substring(base32hex, start, 8), 32, 16), 10, "0")
        for start in (1, 9, 17, 25)
    ]
    return when(length(digits) == 40, digits).when(
        length(digits) == 32, lower(concat(*hex_parts))
    )


def _record_header(date: str) -> Column:
    """Build the WARC and HTTP headers that precede a record's payload."""

    def format_headers(start_line: str, fields: dict[str, Column]) -> Column:
        field_lines = [
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return concat_ws("\r\n", lit(start_line), *field_lines, lit("\r\n"))

    is_revisit = col("original").isNotNull()
    payload_size = length("payload").cast("long")
    http_headers = format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("target"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.target"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    return concat(format_headers("WARC/1.1", fields), http_headers)


def _write_partition(batches: Batches, folder: str) -> Batches:
    filesystem, root = fs.FileSystem.from_uri(folder)
    records = chain.from_iterable(
        zip(batch["head"], batch["payload"]) for batch in batches
    )
    for file_number, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():05}-{file_number:03}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            for record_count, (head, payload) in enumerate(
                chain([first_record], records), 1
            ):
                _write_record(archive, head.as_py(), memoryview(payload.as_buffer()))
                if (file_size := archive.tell()) >= ARCHIVE_BYTES:
                    break
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"name": [name], "records": [record_count], "bytes": [file_size]}
        )


def _write_record(archive: pa.NativeFile, head: bytes, payload: memoryview) -> None:
    compressor = zlib.compressobj(level=4, wbits=16 + zlib.MAX_WBITS)
    chunks = (
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    )
    for part in chain([head], chunks, [_RECORD_END]):
        archive.write(compressor.compress(part))
    archive.write(compressor.flush())


def _read_archives(batches: Batches, chunk_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _read_archive_chunks(path, chunk_bytes):
            rows.append(row | {"archive": path})
            buffered_bytes += len(row.get("data", b"")) + 1_000
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _read_archive_chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, file_path = fs.FileSystem.from_uri(quote(path, safe="/:@"))
    with io.BufferedReader(
        filesystem.open_input_stream(file_path, compression=None), CHUNK_BYTES
    ) as stream:
        if stream.peek().startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        # Storage errors are deliberately not caught: they fail the task so that Spark retries it.
        try:
            while version_line := stream.readline(HEADER_BYTES):
                if version_line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, chunk_bytes)
                elif version_line.strip():
                    raise ValueError(
                        f"Expected a record, but found {version_line[:40]!r}"
                    )
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield {"error": str(error)}


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers, _ = _read_header_fields(stream, HEADER_BYTES)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length")
    size = int(headers["content-length"])
    http_headers = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        start_line = stream.readline(min(size, HEADER_BYTES))
        http_headers, header_size = _read_header_fields(
            stream, min(size - len(start_line), HEADER_BYTES)
        )
        http_headers[":start-line"] = start_line.decode(errors="replace").strip()
        size -= len(start_line) + header_size
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_number in count():
        data = stream.read(read_size := min(chunk_bytes, size - bytes_read))
        bytes_read += read_size
        if len(data) < read_size or (
            bytes_read == size and stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise EOFError("A record does not end where its Content-Length says")
        digest.update(data)
        row = {
            "record_id": headers.get("warc-record-id"),
            "chunk_number": chunk_number,
            "is_last": bytes_read == size,
        }
        row |= {
            "data": data,
            "payload_bytes": bytes_read,
            "payload_digest": digest.hexdigest(),
        }
        if bytes_read == size:
            yield row | {"headers": headers, "http_headers": http_headers}
            return
        yield row


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Return the header fields up to a blank line and the number of bytes read. Repeated fields are comma-joined."""
    fields, bytes_read, name = {}, 0, None
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if not (text := line.decode(errors="replace").strip(" \t\r\n")):
            break
        if line[0] in b" \t" and name:
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.lstrip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields, bytes_read

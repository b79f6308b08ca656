"""Read and write web pages as WARC archives. Tasks stream the files directly, one record at a time.

Folders must be on a file system accessible to both PyArrow and Spark: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vialtrace.llm.tasks import (
    SLICE_BYTES,
    SLICE_ROWS,
    Batches,
    map_batches,
    slice_bounds,
    sanitize_text,
)
from vialtrace.llm.warc_format import (
    Record,
    WarcError,
    compress_record,
    read_records,
    format_sha1_digest,
)
from vialtrace.operators.joins import broadcast_or_salted_join
from vialtrace.sources.storage import Storage

MANIFEST = "manifest"
ARCHIVE_SCHEMA = "file string, records long, bytes long"
RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, page_id long, url string, date string, "
    "refers_to_record string, refers_to_page long, payload_bytes long, payload_digest string, payload binary, "
    "error string"
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
BUFFER_BYTES = 1024 * 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1_000_000_000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new folder and return the manifest: ``file``, ``records`` and ``bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a ``response`` and the others as ``revisit`` records. Page ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` fields.

    Each task attempt writes its own files, and only files from successful attempts are committed to the manifest,
    so an executor failure neither drops nor duplicates records.

    Null html is written as an empty payload, and payloads are never truncated. A null or empty url becomes
    ``about:blank``, and characters not allowed in a header are percent-encoded. A null id is omitted from the header
    and is never referenced. Duplicate rows each get a record of the same type, other columns are ignored, and empty
    input produces a folder with no archives.
    """
    storage = Storage(pages.sparkSession, folder)
    if storage.names(""):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(MANIFEST)
    root = storage.qualified("")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        slices = (
            batch[bounds]
            for batch in batches
            for bounds in slice_bounds(batch["payload"])
        )
        members = (
            _build_page_record(page, date)
            for batch_slice in slices
            for page in batch_slice.to_pylist()
        )
        for first_member in members:
            yield pa.RecordBatch.from_pylist(
                [_write_archive(root, chain([first_member], members), file_bytes)]
            )

    payloads_df = pages.select(
        col(id_column).cast("long").alias("page_id"),
        sanitize_text(url_column).alias("url"),
        coalesce(col(html_column).cast("binary"), lit(b"")).alias("payload"),
    )
    map_batches(
        _with_original_page(payloads_df, min_revisit_bytes),
        write_partition,
        ARCHIVE_SCHEMA,
    ).write.parquet(storage.url(MANIFEST), "append")
    return pages.sparkSession.read.parquet(storage.url(MANIFEST))


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the folder's archives as one row per record, using ``RECORD_SCHEMA``. Each file is read by a single task.

    Reads the archives listed in the manifest or, if there is none, all ``*.warc.gz`` files recursively. All lengths
    and digests are verified. A revisit has a null ``payload`` but carries the size and digest of the original.
    A corrupt record raises :class:`WarcError` if ``strict`` is set. Otherwise it yields a row with only ``path``,
    ``offset`` and ``error``, and subsequent valid records are still read.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows, buffered_bytes = [], 0
        for row in (row for path in paths for row in _read_archive(path, strict)):
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"")
            if buffered_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths_df = _list_archive_paths(spark, folder)
    return map_batches(
        paths_df.repartitionByRange(max(1, paths_df.count()), "path"),
        read_partition,
        RECORD_SCHEMA,
    )


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it references. ``records`` is scanned three times."""
    referenced_ids_df = (
        records.select(col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    originals_df = broadcast_or_salted_join(
        records.select("record_id", "payload"), referenced_ids_df, ["record_id"]
    )
    payloads_df = originals_df.dropDuplicates(["record_id"]).toDF(
        "refers_to_record", "revisited"
    )
    joined_df = broadcast_or_salted_join(
        records, payloads_df, ["refers_to_record"], "left"
    )
    return joined_df.withColumn("payload", coalesce("payload", "revisited")).drop(
        "revisited"
    )


def _with_original_page(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the smallest page id for each duplicated payload as ``original``. Groups by digest, not by payload."""
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    by_digest = df.filter(octet_length("payload") >= min_bytes).groupBy("content")
    duplicates_df = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    return broadcast_or_salted_join(
        df, duplicates_df.drop("pages"), ["content"], "left"
    ).drop("content")


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = format_sha1_digest(page["payload"])
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode()

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"] in (None, page["page_id"]):
        return compress_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
        "Refers-To-Page-ID": page["original"],
    }
    return compress_record(fields | revisit_fields, http_header)


def _write_archive(root: str, members: Iterable[bytes], file_bytes: int) -> dict:
    """Write gzip members to a new archive until it reaches ``file_bytes``, and return its manifest entry."""
    archive = {"file": f"{uuid.uuid4().hex}.warc.gz", "records": 0, "bytes": 0}
    filesystem, path = _resolve_filesystem(f"{root}/{archive['file']}")
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for member in members:
            archive["records"] += 1
            archive["bytes"] += stream.write(member)
            if archive["bytes"] >= file_bytes:
                break
    return archive


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    storage = Storage(spark, folder)
    if storage.exists(MANIFEST):
        manifest_df = spark.read.parquet(storage.url(MANIFEST))
        return manifest_df.select(
            concat_ws("/", lit(storage.qualified("")), "file").alias("path")
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _read_archive(url: str, strict: bool) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(url)
    with io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES) as stream:
        for record in read_records(stream):
            if strict and record.error:
                raise WarcError(
                    f"{url}, record at byte {record.offset}: {record.error}"
                )
            yield _record_to_row(url, record)


def _record_to_row(url: str, record: Record) -> dict:
    fields, payload = record.fields, record.payload
    return {
        "path": url,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to_page": _parse_int64(fields.get("refers-to-page-id")),
        "payload_bytes": (
            _parse_int64(record.http_fields.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": payload,
        "error": record.error,
    }


def _parse_int64(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, or return None if it is invalid or out of range."""
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,30}", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URL to a PyArrow file system and path."""
    scheme, _, location = url.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )

"""Tests for WARC round trips and corruption detection. The pages and the corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import shutil

import pytest

from tests.llm.texts import LONG_TEXT, records, with_conflicting_columns
from tests.records import values
from vialtrace.llm import queries, warc, warc_format
from vialtrace.llm.warc_format import compress_record, read_records, format_sha1_digest
from vialtrace.runtime import create_small_df

PAGE_SCHEMA = "page_id long, url string, html string"


def pages(spark, *rows: tuple):
    return create_small_df(
        spark, [dict(zip(("page_id", "url", "html"), row)) for row in rows], PAGE_SCHEMA
    ).coalesce(2)


def read(*members: bytes) -> list[warc_format.Record]:
    return list(read_records(io.BytesIO(b"".join(members))))


def resource(content: bytes) -> bytes:
    return compress_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": format_sha1_digest(content)},
        content,
    )


@pytest.mark.parametrize("read_bytes", [1, 7, 32_768])
def test_records_are_framed_by_length_for_any_read_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    contents = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(1).randbytes(40_000),
        b"0" * 500_000,
    ]
    members = list(map(resource, contents))
    assert [record.payload for record in read(*members)] == contents
    assert [record.offset for record in read(*members)] == [
        len(b"".join(members[:end])) for end in range(4)
    ]


def test_parses_record_with_folded_headers_and_hex_digest():
    block = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n<p>hi</p>"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'<p>hi</p>').hexdigest()}\r\nContent-Length: {len(block)}"
    )
    (record,) = read(gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"))
    assert (record.payload, record.http_fields, record.error) == (
        b"<p>hi</p>",
        {"server": "test"},
        None,
    )


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"hello", b"jello", "warc-block-digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "warc-payload-digest"),
        (b"Digest: sha1", b"Digest: rot13", "unknown algorithm"),
        (b"Length: 5", b"Length: 4", "Content-Length says"),
        (b"Length: 5", b"Length: 99999999999999999999", "Content-Length says"),
        pytest.param(
            b"Length: 5",
            b"Length: " + b"9" * 5_000,
            "no WARC header",
            id="endless length",
        ),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(old, new, error):
    corrupt_record, valid_record = read(
        gzip.compress(gzip.decompress(resource(b"hello")).replace(old, new)),
        resource(b"next"),
    )
    assert (
        error in corrupt_record.error
        and corrupt_record.payload is None
        and valid_record.payload == b"next"
    )


@pytest.mark.parametrize(
    "rest", [resource(b"cut off")[:-3], b"not gzip"], ids=["cut off", "not gzip"]
)
def test_reports_invalid_gzip_at_end_of_archive(rest):
    valid_record, corrupt_record = read(resource(b"first"), rest)
    assert valid_record.payload == b"first" and "broken gzip" in corrupt_record.error


@pytest.mark.parametrize("read_bytes", [1, 7, 32_768])
def test_corruption_at_any_byte_of_member_does_not_affect_other_records(
    monkeypatch, read_bytes
):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    first = resource(b"first")
    middle = resource(b"victim")
    last = resource(b"last")
    for offset in range(1, len(middle)):
        bit_flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        for corrupted in (
            middle[:offset],
            bit_flipped,
            middle[:offset] + gzip.compress(b"no record"),
        ):
            parsed_records = read(first, corrupted, last, last)
            assert [
                record.payload for record in (parsed_records[0], *parsed_records[-2:])
            ] == [b"first", b"last", b"last"]
            assert (
                parsed_records[-2].offset == len(first + corrupted)
                and len(parsed_records) == 4
            )
            assert parsed_records[1].error or parsed_records[1].payload == b"victim"


def test_round_trips_edge_case_pages_and_ignores_files_from_failed_attempts(
    spark, tmp_path
):
    rows = [
        (3, "http://a.example/é x\r\nEvil: 1", "copy"),
        (2, None, "copy"),
        (2, None, "copy"),
        (None, "", "copy"),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", "😀"),
        (7, "u", LONG_TEXT),
        (-8, "u", LONG_TEXT),
    ]
    archive_dir = tmp_path / "an archive%20"
    archives_df = warc.write_warc(
        with_conflicting_columns(pages(spark, *rows)),
        str(archive_dir),
        4,
        file_bytes=700,
    )
    assert sum(values(archives_df, "records")) == len(rows) and archives_df.count() > 2
    shutil.copy(
        next(archive_dir.glob("*.warc.gz")), archive_dir / "lost-attempt.warc.gz"
    )

    records_df = warc.resolve_revisit_payloads(warc.read_warc(spark, str(archive_dir)))
    assert values(
        records_df,
        "page_id",
        "record_type",
        "refers_to_page",
        "payload_bytes",
        "string(payload)",
        "url",
    ) == [
        (-8, "response", None, len(LONG_TEXT), LONG_TEXT, "u"),
        *[(2, "response", None, 4, "copy", "about:blank")] * 2,
        (3, "revisit", 2, 4, "copy", "http://a.example/%C3%A9%20x%0D%0AEvil:%201"),
        (4, "response", None, 0, "", "u"),
        (5, "response", None, 0, "", "u"),
        (6, "response", None, 4, "😀", "u"),
        (7, "revisit", -8, len(LONG_TEXT), LONG_TEXT, "u"),
        (None, "revisit", 2, 4, "copy", "about:blank"),
    ]
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark), str(archive_dir))


def test_discovers_external_archives_and_raises_on_corruption_only_in_strict_mode(
    spark, tmp_path
):
    (tmp_path / "crawl 1").mkdir()
    (tmp_path / "crawl 1" / "a.warc.gz").write_bytes(
        resource(b"sound") + b"junk" + resource(b"behind")
    )
    records_df = warc.read_warc(spark, str(tmp_path), strict=False)
    assert values(records_df, "string(payload)", "error IS NULL") == [
        ("behind", True),
        ("sound", True),
        (None, False),
    ]
    with pytest.raises(Exception, match="broken gzip"):
        warc.read_warc(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    "htmls", [[], ["é", None, "é", "", "other"]], ids=["empty", "copies"]
)
def test_archived_pages_reports_digests_and_revisits(
    spark, tmp_path, as_if_large, htmls
):
    pages(
        spark, *[(page_id, "u", html) for page_id, html in enumerate(htmls)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(html or "").encode() for html in htmls]
    assert records(queries.archived_pages(spark, str(tmp_path)).orderBy("page_id")) == [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": (
                "response" if payloads.index(payload) == page_id else "revisit"
            ),
            "refers_to": (
                None if payloads.index(payload) == page_id else payloads.index(payload)
            ),
        }
        for page_id, payload in enumerate(payloads)
    ]

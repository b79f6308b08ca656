"""WARC 1.1 serialization: one gzip member per record, framed by Content-Length and verified by digests."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/"
READ_BYTES = 32 * 1024
MAX_HEADER_BYTES = 64 * 1024 * 1024
HEADER_TERMINATOR = b"\r\n\r\n"
CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,30}")


class WarcError(ValueError):
    """Raised when an archive is corrupt or is not a WARC file."""


class Record(NamedTuple):
    """A parsed WARC record. Field names are lowercased; a corrupt record has only ``offset`` and ``error`` set."""

    offset: int
    fields: Mapping[str, str] = {}
    http_fields: Mapping[str, str] = {}
    payload: bytes | None = None
    error: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the WARC ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting null fields and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]),
        wbits=GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, keeping only one in memory at a time.

    A length or digest mismatch yields an error record and reading continues. A corrupt gzip region yields a single
    error record, and reading resumes at the next member that starts a WARC record. Only this recovery requires a
    seekable stream.
    """
    reader = _GzipMemberReader(stream)
    while reader.open_next():
        offset = reader.position
        try:
            try:
                record = _read_record(reader, offset)
            except WarcError as error:
                record = Record(offset, error=str(error))
                reader.skip_rest()
        except (zlib.error, EOFError) as error:
            record = Record(offset, error=f"broken gzip: {error}")
            reader.find_record(offset + 1)
        yield record


class _GzipMemberReader:
    """Reads the gzip members of a stream, decompressing each one on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._pending = b""
        self._taken = 0
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    @property
    def position(self) -> int:
        return self._taken - len(self._pending)

    def open_next(self) -> bool:
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        return self._has_input()

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes from the current member, or fewer if the member ends first."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            has_input = self._has_input()
            chunks.append(
                self._inflater.decompress(self._pending, min(size, MAX_HEADER_BYTES))
            )
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if not has_input and not chunks[-1]:
                raise EOFError("the file ends inside a member")
            size -= len(chunks[-1])
        return b"".join(chunks)

    def skip_rest(self) -> None:
        while self.read(READ_BYTES):
            pass

    def find_record(self, start: int) -> None:
        """Seek to the first member at or after ``start`` that begins with the WARC magic bytes, or to EOF.

        The search rewinds to ``start`` because decompressing a truncated member overruns into the valid ones after it.
        """
        self._seek(start)
        while self._find_magic():
            candidate = self.position
            with suppress(zlib.error, EOFError):
                if self.open_next() and self.read(len(WARC_MAGIC)) == WARC_MAGIC:
                    return self._seek(candidate)
            self._seek(candidate + 1)

    def _find_magic(self) -> bool:
        while (index := self._pending.find(GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(READ_BYTES)
        ):
            self._pending, self._taken = self._pending[
                1 - len(GZIP_MAGIC) :
            ] + chunk, self._taken + len(chunk)
        self._pending = self._pending[index:] if index >= 0 else b""
        return index >= 0

    def _seek(self, position: int) -> None:
        self._pending, self._taken = b"", self._stream.seek(position)

    def _has_input(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(READ_BYTES)
            self._taken += len(self._pending)
        return bool(self._pending)


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    buffer = reader.read(READ_BYTES)
    while (
        HEADER_TERMINATOR not in buffer
        and len(buffer) < MAX_HEADER_BYTES
        and (chunk := reader.read(len(buffer)))
    ):
        buffer += chunk
    header, terminator, content = buffer.partition(HEADER_TERMINATOR)
    fields = _parse_fields(header)
    if (
        not header.startswith(WARC_MAGIC)
        or not terminator
        or not CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
    ):
        raise WarcError("no WARC header with a Content-Length")

    length = int(fields["content-length"])
    content += reader.read(length + len(HEADER_TERMINATOR) + 1 - len(content))
    if content[length:] != HEADER_TERMINATOR:
        raise WarcError("the gzip member doesn't end where Content-Length says")
    http_header, payload = b"", content[:length]
    _verify_digest(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(HEADER_TERMINATOR)
    if fields.get("warc-type") == "revisit":
        return Record(offset, fields, _parse_fields(http_header))
    if "warc-truncated" not in fields and "warc-segment-number" not in fields:
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, _parse_fields(http_header), payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if name not in fields:
        return
    algorithm, _, expected = fields[name].partition(":")
    try:
        digest = hashlib.new(algorithm.lower().replace("sha-", "sha"), content).digest()
    except (ValueError, TypeError):
        raise WarcError(f"{name} uses the unknown algorithm {algorithm}") from None
    if expected.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise WarcError(f"{name} doesn't match the content")

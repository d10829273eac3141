"""Stream WARC 1.1 records (ISO 28500) to and from a single archive in chunks."""

import base64
import gzip
import hashlib
import io
import math
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# Reads and compresses several times faster than the default level, with about 10% larger output.
COMPRESSION_LEVEL = 1
MAX_HEADER_BYTES = 16 * 1024 * 1024
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CRLF = b"\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated."""


def serialize_record(
    fields: Mapping[str, str], http_header: bytes, payload: memoryview, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a record in chunks as a standalone gzip member, without copying the full payload."""
    fields = {**fields, "Content-Length": len(http_header) + len(payload)}
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items()],
        "",
        "",
    ]
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    yield compressor.compress("\r\n".join(lines).encode() + http_header)
    for start in range(0, len(payload), chunk_bytes):
        yield compressor.compress(payload[start : start + chunk_bytes])
    yield compressor.compress(2 * _CRLF) + compressor.flush()


def iter_archive_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield record chunks from a plain or gzipped archive, ending with an error row if corrupt."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 13)
    record_no = 0
    try:
        while version_line := stream.readline(MAX_HEADER_BYTES):
            if version_line.isspace():
                continue
            if not version_line.startswith(b"WARC/"):
                raise CorruptArchiveError("no record starts here")
            for chunk in _iter_record_chunks(stream, chunk_bytes):
                yield chunk | {"record_no": record_no}
            record_no += 1
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"record_no": record_no, "is_last": False, "error": str(error)}


def _iter_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _parse_fields(_read_header_lines(stream))
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no length")
    size = int(fields["content-length"])
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header = b"".join(_read_header_lines(stream, size))
        size -= len(http_header)

    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise CorruptArchiveError("a record is cut off")
        digest.update(data)
        chunk = {
            "record_id": fields.get("warc-record-id"),
            "chunk_no": chunk_no,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
            "is_last": end == size,
        }
        yield (
            chunk | {"fields": fields, "http_header": http_header}
            if end == size
            else chunk
        )


def _read_header_lines(stream: BinaryIO, record_bytes: float = math.inf) -> list[bytes]:
    """Read lines up to and including the first blank line, or to the end of the record."""
    lines, bytes_read = [], 0
    while bytes_read < record_bytes and (not lines or lines[-1].strip(_CRLF)):
        lines.append(
            stream.readline(min(record_bytes, MAX_HEADER_BYTES + 1) - bytes_read)
        )
        bytes_read += len(lines[-1])
        if not lines[-1]:
            raise CorruptArchiveError("a header is cut off")
        if bytes_read > MAX_HEADER_BYTES:
            raise CorruptArchiveError(
                f"a header is longer than {MAX_HEADER_BYTES} bytes"
            )
    return lines


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines[:-1]):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields

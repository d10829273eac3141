import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from stagewright.llm.warc import (
    list_archives,
    read_chunks,
    read_records,
    write_archives,
)
from stagewright.llm.warc_format import (
    MAX_HEADER_BYTES,
    iter_archive_chunks,
    serialize_record,
)
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 2, 1)
# Synthetic pages; one payload mimics the start of a WARC record.
PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (2, "http://b.example/é \r\nWARC-Type: fake", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (3, "", None),
    (4, "http://d.example/", ""),
    (6, "http://e.example/", "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (7, "http://f.example/", random.Random(2).randbytes(1_500_000).hex()),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(payload):
    fields = {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{len(payload)}>"}
    return b"".join(serialize_record(fields, b"", memoryview(payload), 1 << 20))


@pytest.mark.parametrize(
    "min_bytes, revisits", [(0, {5: 2, 9: 2, 4: 3}), (1, {5: 2, 9: 2})]
)
def test_pages_round_trip_as_response_and_revisit_records(
    corpus, tmp_path, min_bytes, revisits
):
    archives_df = write_archives(
        corpus(PAGES, PAGE_SCHEMA), str(tmp_path), CAPTURE_TIME, min_bytes, 100
    )
    id_cols = [
        col(name)["warc-page-id"].cast("long") for name in ("fields", "original_fields")
    ]
    records_df = read_records(archives_df).select(
        *id_cols, "record_type", "payload_bytes", "payload_digest"
    )

    def make_expected_row(page_id, html):
        record_type = "revisit" if page_id in revisits else "response"
        payload = (html or "").encode()
        return (
            page_id,
            revisits.get(page_id),
            record_type,
            len(payload),
            digest(payload),
        )

    assert_rows(
        records_df, *[make_expected_row(page_id, html) for page_id, _, html in PAGES]
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert archive_bytes.count(b"<p>same</p>") == 2
    assert archives_df.count() == len(PAGES)


def test_large_payload_is_streamed_with_running_digest(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "with a space")
    write_archives(corpus(PAGES[-1:], PAGE_SCHEMA), output_dir, CAPTURE_TIME)
    chunks = (
        read_chunks(list_archives(spark, output_dir), 70_000)
        .orderBy("chunk_no")
        .collect()
    )
    payload = PAGES[-1][2].encode()
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert [chunk.is_last for chunk in chunks] == [False] * 42 + [True]
    assert all(
        chunk.digest_so_far == digest(payload[: chunk.bytes_so_far]) for chunk in chunks
    )
    assert chunks[-1].fields["warc-payload-digest"] == f"sha1:{digest(payload)}"


def test_reading_large_record_uses_bounded_memory(tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(make_warc_record(bytes(100_000_000)))
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "rb", buffering=0) as file:
        bytes_read = sum(
            len(chunk["data"]) for chunk in iter_archive_chunks(file, 1 << 20)
        )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 100_000_000
    assert peak_memory < 10_000_000


def test_truncated_archive_yields_valid_records_and_an_error(spark, tmp_path):
    # The second record is intentionally truncated.
    archive_bytes = (
        zlib.decompress(make_warc_record(b"whole"), 31)
        + zlib.decompress(make_warc_record(b"x" * 100), 31)[:-50]
    )
    (tmp_path / "plain.warc").write_bytes(archive_bytes)
    archives_df = list_archives(spark, str(tmp_path))
    chunks_df = read_chunks(archives_df).select("record_no", "data", "error")
    assert_rows(chunks_df, (0, b"whole", None), (1, None, "a record is cut off"))
    with pytest.raises(Exception, match="cut off"):
        read_records(archives_df)


def test_read_chunks_skips_null_paths_and_deduplicates_paths(frame, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(make_warc_record(b"whole"))
    paths_df = frame("path string", *[(f"file:{tmp_path}/one.warc.gz",)] * 2, (None,))
    assert_rows(read_chunks(paths_df).select("data"), (b"whole",))


def test_oversized_http_header_is_reported_as_error():
    # The header intentionally exceeds MAX_HEADER_BYTES and must not be read as payload.
    header = b"HTTP/1.1 200 OK\r\nX: " + b"x" * MAX_HEADER_BYTES + b"\r\n\r\n"
    fields = {"Content-Type": "application/http"}
    archive = b"".join(serialize_record(fields, header, memoryview(b"payload"), 100))
    (chunk,) = iter_archive_chunks(io.BytesIO(archive), 100)
    assert "header is longer" in chunk["error"]


def test_write_archives_handles_empty_input_and_rejects_non_empty_directory(
    corpus, tmp_path
):
    assert_rows(
        read_records(
            write_archives(corpus([], PAGE_SCHEMA), str(tmp_path), CAPTURE_TIME)
        )
    )
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        write_archives(corpus(PAGES, PAGE_SCHEMA), str(tmp_path), CAPTURE_TIME)

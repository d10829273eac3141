"""Write pages as WARC records, and read WARC archives into DataFrames of payload chunks."""

import base64
import itertools
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    raise_error,
    sha1,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewright.llm.batches import SLICE_BYTES
from stagewright.llm.files import create_file, open_file
from stagewright.llm.warc_format import iter_archive_chunks, serialize_record
from stagewright.operators.skew import splittable_join
from stagewright.session import get_shuffle_partitions
from stagewright.sources.scratch import Workspace, materialise
from stagewright.sources.storage import Storage

CHUNK_BYTES = 1024 * 1024
ARCHIVE_BYTES = 256 * 1024 * 1024
PAGE_ID_FIELD = "WARC-Page-ID"
CHUNK_SCHEMA = (
    "path string, record_no long, record_id string, chunk_no long, data binary, bytes_so_far long, "
    "digest_so_far string, is_last boolean, fields map<string, string>, http_header binary, "
    "error string"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_ROW_OVERHEAD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per `page_id`, `url` and `html` row, and return each archive's `path`.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records. Rows with that same id or a null id are also responses.
    A null URL is written as `about:blank`. Other columns are ignored, and empty input produces no
    archives.

    `captured_at` must be in UTC, and the folder must be new or empty. Archive names and contents
    are deterministic, so task retries are idempotent.
    """
    spark = pages.sparkSession
    storage = Storage(spark, folder)
    if storage.exists(folder) and storage.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    folder, date = storage.absolute(folder), captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _serialize_records(batches, date)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_record in enumerate(records):
            path = f"{folder}/part-{partition_id:05}-{file_index:05}.warc.gz"
            with create_file(path) as archive:
                for record in itertools.chain([first_record], records):
                    archive.writelines(record)
                    if archive.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    with Workspace(spark) as workspace:
        originals = workspace.store(
            hashed_pages.where(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
            .where(col("original") < col("last"))
            .drop("last")
        )
        is_revisit = col("page_id") > col("original")
        records = splittable_join(hashed_pages, originals, ["content"], "left").select(
            "page_id",
            "url",
            "content",
            unhex(sha1("payload")).alias("digest"),
            when(is_revisit, col("original")).alias("original"),
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        )
        key_cols = ["page_id", "url", "content"]
        partitioned = records.repartition(
            get_shuffle_partitions(spark), *key_cols
        ).sortWithinPartitions(key_cols)
        return materialise(partitioned.mapInArrow(write_records, "path string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc` and `.warc.gz` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def read_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Read payloads from the archive at each `path` as rows of `record_id`, `chunk_no` and `data`.

    Records are streamed, so their size is not limited by memory. Each row includes the running
    length and base32 SHA-1 of the payload. The `is_last` row therefore has the values for the full
    payload, along with the header `fields` keyed by lowercase name. An empty payload yields one
    empty chunk. A corrupt archive yields its chunks up to the corruption, then a row with an
    `error`. Null paths are ignored and duplicate paths are read once.
    """
    spark_schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def stream_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                for chunk in iter_archive_chunks(file, chunk_bytes):
                    data = chunk.get("data") if with_data else None
                    rows.append(chunk | {"path": path, "data": data})
                    buffered_bytes += _ROW_OVERHEAD_BYTES + len(data or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    paths = archives.select("path").dropna()
    partitioned = paths.repartition(
        get_shuffle_partitions(archives.sparkSession), "path"
    ).distinct()
    return partitioned.mapInArrow(stream_chunks, spark_schema)


def read_records(archives: DataFrame) -> DataFrame:
    """Return one row per record with `record_type`, `fields`, `payload_bytes` and `payload_digest`.

    Length and digest are computed from the stored chunks. A revisit record inherits them from the
    record it references, whose header is in `original_fields`; they are null if that record is not
    in the input archives. A corrupt archive fails the job: use `read_chunks` to recover its data.
    """
    chunks = read_chunks(archives, with_data=False)
    corruption_error = raise_error(concat_ws(": ", "path", "error"))
    records = materialise(
        chunks.where(
            when(isnull("error"), col("is_last")).otherwise(corruption_error)
        ).select(
            "path", "record_no", "record_id", "fields", "bytes_so_far", "digest_so_far"
        )
    )
    record_type = col("fields")["warc-type"]
    is_revisit = record_type.eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("bytes_so_far", "digest_so_far")
    revisits = revisits.withColumn("refers_to", col("fields")["warc-refers-to"])
    originals = non_revisits.select(
        col("record_id").alias("refers_to"),
        col("fields").alias("original_fields"),
        "bytes_so_far",
        "digest_so_far",
    ).dropDuplicates(["refers_to"])
    resolved = splittable_join(revisits, originals, ["refers_to"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        "path",
        "record_no",
        "record_id",
        record_type.alias("record_type"),
        "fields",
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        "original_fields",
    )


def _serialize_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[Iterator[bytes]]:
    for batch in batches:
        for page, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        ):
            content = memoryview(payload.as_buffer())
            yield serialize_record(
                _fields(page, date), _HTTP_HEADER, content, CHUNK_BYTES
            )


def _fields(page: dict, date: str) -> dict[str, str]:
    def build_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['content'].hex() + str(page_id)).urn}>"

    fields = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["digest"]).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = quote(str(page["page_id"]))
    if page["original"] is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(page["original"]),
        }
    return fields

"""Extract pages of text from files.

A *document* is a row with `path`, a `pages` array and `error`; exactly one of the last two is null.
Each document is a single file, so its pages always fit in the task that holds the file's bytes.
Arbitrarily large files are read as blocks and converted directly to one row per page.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from stagewright.functions import pdf
from stagewright.operators.blocks import align_blocks
from stagewright.operators.delimited import split_decodable
from stagewright.schemas import STRING, build_schema
from stagewright.sources.scratch import Workspace

Extractor = Callable[[bytes], Sequence[str]]

_DOCUMENT_SCHEMA = build_schema(path=STRING, pages=ArrayType(STRING), error=STRING)
_PAGE_SCHEMA = build_schema(
    path=STRING, page_no=IntegerType(), text=STRING, error=STRING
)
_PAGES_PER_BATCH = 1000
_NOT_UTF8_ERROR = "not_utf8"

# Pickle the default extractor by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(pdf)


def extract_pages(
    files_df: DataFrame, extractor: Extractor = pdf.plain_pdf_pages
) -> DataFrame:
    """Parse each file into a document with `extractor`, recording its exceptions in `error`."""
    arrow_schema = to_arrow_schema(_DOCUMENT_SCHEMA)
    read_document = _make_document_reader(extractor)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["path"], batch["content"])
            documents = [
                read_document(path.as_py(), content.as_py()) for path, content in files
            ]
            yield pa.RecordBatch.from_pylist(documents, arrow_schema)

    return files_df.select("path", "content").mapInArrow(
        read_documents, _DOCUMENT_SCHEMA
    )


def extract_page_rows(
    blocks_df: DataFrame, extractor: Extractor = pdf.plain_pdf_pages
) -> DataFrame:
    """Extract one row per page from file blocks, like `extract_pages` then `explode_pages`.

    Each file is reassembled only in the memory of the worker running the extractor.
    """
    arrow_schema = to_arrow_schema(_PAGE_SCHEMA)
    read_document = _make_document_reader(extractor)

    def iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        blocks = (
            block for batch in batches for block in zip(*batch.to_pydict().values())
        )
        for path, file_blocks in itertools.groupby(blocks, lambda block: block[0]):
            document = read_document(
                path, b"".join(content for _, content in file_blocks)
            )
            if "error" in document:
                yield document | {"page_no": 0}
            for page_no, text in enumerate(document.get("pages", []), 1):
                yield {"path": path, "page_no": page_no, "text": text}

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = iter_pages(batches)
        while batch := list(itertools.islice(pages, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    sorted_df = blocks_df.repartition("path").sortWithinPartitions("path", "offset")
    return sorted_df.select("path", "content").mapInArrow(read_pages, _PAGE_SCHEMA)


def split_print_page_rows(blocks_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Split materialised blocks into page rows, like `split_print_files` then `explode_pages`.

    Blocks are processed in parallel, with page numbers offset by a running count of form feeds.
    `first_page` is the number of the first page in the same chunk of the file.
    """
    chunks_df, undecodable_df = split_decodable(
        align_blocks(blocks_df, "\f", workspace), workspace
    )
    first_page = (col("records_before") + 1).cast("int").alias("first_page")
    exploded_pages = posexplode(split(col("content").cast(STRING), "\f")).alias(
        "index", "text"
    )
    pages_df = chunks_df.select("path", first_page, exploded_pages).selectExpr(
        "path", "first_page + index AS page_no", "text", "NULL AS error", "first_page"
    )
    return pages_df.union(
        undecodable_df.select("path", *map(lit, (0, None, _NOT_UTF8_ERROR, 0)))
    )


def split_print_files(files_df: DataFrame) -> DataFrame:
    """Parse UTF-8 files into documents, splitting pages on form feeds without trimming them."""
    text = try_validate_utf8(col("content").cast("string"))
    decoded_df = files_df.select("path", text.alias("text"))
    error = when(isnull("text"), _NOT_UTF8_ERROR)
    return decoded_df.select(
        "path", split("text", "\f").alias("pages"), error.alias("error")
    )


def explode_pages(documents_df: DataFrame) -> DataFrame:
    """Return one row per page, numbered from 1. An unreadable document gives one row numbered 0."""
    pages_df = documents_df.select(
        "path", posexplode_outer("pages").alias("index", "text"), "error"
    )
    page_no = coalesce(col("index") + 1, lit(0))
    return pages_df.select("path", page_no.alias("page_no"), "text", "error")


def assemble_pages(
    pages_df: DataFrame, separator: str = "", keys: Sequence[str] = ("path",)
) -> DataFrame:
    """Concatenate the pages of each readable document or chunk into `text`, in page order."""
    sorted_texts = sort_array(collect_list(struct("page_no", "text")))["text"]
    valid_df = pages_df.where(isnull("error"))
    return valid_df.groupBy(*keys).agg(
        array_join(sorted_texts, separator).alias("text")
    )


def _make_document_reader(extractor: Extractor) -> Callable[[str, bytes], dict]:
    def read_document(path: str, content: bytes) -> dict:
        try:
            return {"path": path, "pages": list(extractor(content))}
        except (ImportError, MemoryError):
            # These indicate a problem with the executor, not the file.
            raise
        except Exception as exc:
            return {"path": path, "error": f"{type(exc).__name__}: {exc}"}

    return read_document

"""Read a folder tree as a DataFrame of files.

Spark's `binaryFile` source skips empty files and names that start with `_` or `.`, but a landing
folder must be ingested in full. Tasks therefore list and read the files directly, on any file
system that Arrow supports (a shared mount, `hdfs://`, `s3://`, `gs://`).

Listing is separate from reading, so that jobs filter by path first and fetch only what they need.
Streams, and files that may be too large for a single column value, are read as blocks instead.
"""

import itertools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from stagewright.operators.shaping import union_all
from stagewright.schemas import (
    BOOLEAN,
    INPUT_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from stagewright.session import get_shuffle_partitions
from stagewright.sources.folder_source import FolderTreeSource
from stagewright.sources.scratch import materialise_with_counts

_ENTRY_SCHEMA = build_schema(path=STRING, modified_ts=TIMESTAMP_NTZ, is_folder=BOOLEAN)
_FILE_SCHEMA = INPUT_SCHEMAS["landing_files"]
_BYTES_PER_BATCH = 32 * 1024 * 1024
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every regular file under `root` as `root`, relative `path` and `modified_ts` in UTC.

    The tree is traversed breadth-first, with each level's folders distributed across tasks.
    """
    root = _to_absolute_path(root)
    folders_df = spark.range(1).select(lit("").alias("path"))
    file_dfs = []
    while True:
        entries_df, counts = materialise_with_counts(
            _entries(folders_df, root), folders=col("is_folder")
        )
        file_dfs.append(entries_df.where(~col("is_folder")))
        if not counts["folders"]:
            return union_all(file_dfs).select(
                lit(root).alias("root"), "path", "modified_ts"
            )
        num_partitions = min(counts["folders"], get_shuffle_partitions(spark))
        folders_df = (
            entries_df.where("is_folder")
            .select("path")
            .repartition(num_partitions, "path")
        )


def with_content(files_df: DataFrame, spread: bool = False) -> DataFrame:
    """Read the listed files in evenly loaded tasks and return `path`, `modified_ts` and `content`.

    If the input already has a `content` column, it is repartitioned only when `spread` is set.
    That is worthwhile when processing a file costs more than shuffling it.
    """
    # Repartition explicitly: Spark sizes tasks by bytes and would assign too many files to one task.
    repartitioned_df = files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "path"
    )
    if "content" in files_df.columns:
        return (repartitioned_df if spread else files_df).select(*_FILE_SCHEMA.names)
    arrow_schema = to_arrow_schema(_FILE_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems, records, batch_bytes = {}, [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            if file["root"] not in filesystems:
                filesystems[file["root"]] = fs.FileSystem.from_uri(file["root"])
            filesystem, base_path = filesystems[file["root"]]
            with filesystem.open_input_file(
                f"{base_path.rstrip('/')}/{file['path']}"
            ) as stream:
                records.append({**file, "content": stream.read()})
            batch_bytes += len(records[-1]["content"]) + len(file["path"])
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return repartitioned_df.mapInArrow(read_files, _FILE_SCHEMA)


def read_blocks(
    spark: SparkSession,
    root: str,
    condition: Column | str = "true",
    **options: str | int,
) -> DataFrame:
    """Read the file blocks under `root` that match `condition`. See `folder_source` for options."""
    # Spark checks this at planning time and rejects sources that support pushdown if it is disabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FolderTreeSource)
    blocks_df = spark.read.load(
        _to_absolute_path(root), FolderTreeSource.name(), **options
    ).where(condition)
    # Pushdown barrier: later filters cannot pass this one, so the result is safe to reuse.
    return blocks_df.where(spark_partition_id() >= 0)


def stream_blocks(
    spark: SparkSession, root: str, journal: str, **options: str | int
) -> DataFrame:
    """Stream the blocks under `root`, emitting each path once with all its blocks in one batch."""
    spark.dataSource.register(FolderTreeSource)
    reader = spark.readStream.options(journal=_to_absolute_path(journal), **options)
    return reader.load(_to_absolute_path(root), FolderTreeSource.name())


def _to_absolute_path(folder: str) -> str:
    return str(folder) if ":/" in str(folder) else os.path.abspath(folder)


def _entries(folders_df: DataFrame, root: str) -> DataFrame:
    """List the files and subfolders directly inside each folder in `folders_df`."""
    arrow_schema = to_arrow_schema(_ENTRY_SCHEMA)

    def iter_entry_chunks(
        filesystem: fs.FileSystem, folder: str
    ) -> Iterator[list[fs.FileInfo]]:
        """Yield a folder's entries in chunks. Only locally mounted folders can be listed lazily."""
        if isinstance(filesystem, fs.LocalFileSystem):
            entries = (
                filesystem.get_file_info(entry.path) for entry in os.scandir(folder)
            )
        else:
            entries = iter(filesystem.get_file_info(fs.FileSelector(folder)))
        while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
            yield chunk

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in iter_entry_chunks(
                filesystem, f"{base_path.rstrip('/')}/{folder}"
            ):
                entries = [
                    {
                        "path": (
                            f"{folder}/{entry.base_name}" if folder else entry.base_name
                        ),
                        "modified_ts": (
                            entry.mtime_ns // 1000 if entry.is_file else None
                        ),
                        "is_folder": not entry.is_file,
                    }
                    for entry in chunk
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                ]
                yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return folders_df.mapInArrow(list_folders, _ENTRY_SCHEMA)

"""`folder_tree`, a batch and streaming data source for all regular files in a directory tree.

Unlike `binaryFile`, it includes empty files and names that start with `_` or `.`, and supports
files of any size: each row is one *block* of a file, and large files are split across tasks. A file
must be immutable once it has its final name, and must not be removed until it has been read.

Options:
    path: the root directory, on any file system that Arrow supports.
    pathFilter: a regular expression that must match somewhere in the relative path.
    blockBytes: the maximum number of content bytes per row.
    journal: for streaming, a shared directory that records the files belonging to each offset.
    maxBytesPerTrigger, maxFilesPerTrigger: a batch ends with the file that reaches either limit.
    follow: if 'false', a stream scans the tree only once each time it is started.

Spark 4.1 keeps one set of pushed filters per `load` and applies it to every query on that
DataFrame. Call `load` again for each query, or use `folders.read_blocks`, which guards against this.

This module is pickled by value and shipped to executors, so it imports nothing from the rest of the
library.
"""

import hashlib
import itertools
import operator
import os
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle
from pyspark.sql import datasource
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    Filter,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 * 1024 * 1024
_FILES_PER_TASK = 256
_FILES_PER_TRIGGER = 1_000_000
_BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_ts": pa.timestamp("us"),
        "length": pa.int64(),
        "offset": pa.int64(),
        "content": pa.binary(),
    }
)
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


class File(NamedTuple):
    """File metadata: relative path, modification time in epoch microseconds, and size in bytes."""

    path: str
    modified_ts: int
    length: int


@dataclass
class BlockPartition(datasource.InputPartition):
    """The blocks read by one task, as (file, byte offset) pairs."""

    blocks: list[tuple[File, int]]


class FolderTreeSource(DataSource):
    """Produces rows of `path`, `modified_ts` (UTC), file `length`, block `offset` and `content`."""

    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> str:
        return "path STRING, modified_ts TIMESTAMP_NTZ, length LONG, offset LONG, content BINARY"

    def reader(self, schema) -> DataSourceReader:
        return TreeReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TreeStreamReader(self.options)


class _BaseTreeReader:
    """File listing, partition planning and block reads shared by the batch and stream readers."""

    def __init__(self, options: Mapping[str, str]):
        self._root = options["path"]
        self._wanted = re.compile(options.get("pathFilter", ""))
        self._block_bytes = int(options.get("blockBytes", BLOCK_BYTES))

    def read(self, partition: BlockPartition | None) -> Iterator[pa.RecordBatch]:
        (filesystem, root), rows = _locate(self._root), []
        for file, offset in partition.blocks if partition else []:
            block_size = min(self._block_bytes, file.length - offset)
            with filesystem.open_input_file(f"{root}/{file.path}") as stream:
                content = stream.read_at(block_size, offset)
            if len(content) < block_size:
                raise OSError(f"{file.path} has shrunk since it was listed")
            rows.append(file._asdict() | {"offset": offset, "content": content})
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)

    def _walk(self, should_descend: Callable[[str], bool] = bool) -> Iterator[File]:
        (filesystem, root), pending_dirs = _locate(self._root), [""]
        while pending_dirs:
            directory = pending_dirs.pop()
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{root}/{directory}")
            ):
                path = directory + entry.base_name
                if entry.is_file and self._wanted.search(path):
                    yield File(path, entry.mtime_ns // 1000, entry.size)
                elif entry.type == fs.FileType.Directory and should_descend(f"{path}/"):
                    pending_dirs.append(f"{path}/")

    def _deal(self, files: Iterable[File]) -> list[BlockPartition]:
        partitions = [BlockPartition([])]
        partition_bytes = 0
        for file in files:
            for offset in range(0, max(file.length, 1), self._block_bytes):
                block_size = min(self._block_bytes, file.length - offset)
                num_blocks = len(partitions[-1].blocks)
                if num_blocks and (
                    offset
                    or partition_bytes + block_size > BLOCK_BYTES
                    or num_blocks == _FILES_PER_TASK
                ):
                    partitions.append(BlockPartition([]))
                    partition_bytes = 0
                partitions[-1].blocks.append((file, offset))
                partition_bytes += block_size
        return partitions


class TreeReader(_BaseTreeReader, DataSourceReader):
    """Batch reader for the current tree. Pushes down `path` and `length` filters to skip files."""

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._pushed: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for predicate in filters:
            if type(predicate) in _FILTER_OPERATORS and predicate.attribute in (
                ("path",),
                ("length",),
            ):
                self._pushed.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[BlockPartition]:
        prefixes = [
            f.value for f in self._pushed if isinstance(f, datasource.StringStartsWith)
        ]

        def should_descend(directory: str) -> bool:
            return all(
                directory.startswith(prefix) or prefix.startswith(directory)
                for prefix in prefixes
            )

        def matches_filters(file: File) -> bool:
            return all(
                _FILTER_OPERATORS[type(f)](getattr(file, *f.attribute), f.value)
                for f in self._pushed
            )

        return self._deal(filter(matches_filters, self._walk(should_descend)))


class TreeStreamReader(_BaseTreeReader, DataSourceStreamReader):
    """Stream reader that ingests each path exactly once, regardless of modification time.

    An offset is the number of journal entries. Each entry lists the new files of one micro-batch
    and is written before its offset is reported to Spark, so a replayed batch reads the same files.
    """

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._journal = options["journal"]
        self._batch_bytes = float(options.get("maxBytesPerTrigger", "inf"))
        self._batch_files = int(options.get("maxFilesPerTrigger", _FILES_PER_TRIGGER))
        self._follows = options.get("follow", "true").lower() == "true"
        self._entries = 0
        self._seen = set()
        self._unseen = None

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        if self._unseen is None:
            self._recall()
            self._unseen = self._new_files()
        batch, total_bytes = [], 0
        for file in itertools.islice(self._unseen, self._batch_files):
            batch.append(file)
            total_bytes += file.length
            if total_bytes >= self._batch_bytes:
                break
        if batch:
            self._record(batch)
        elif self._follows:
            self._unseen = self._new_files()
        return {"entries": self._entries}

    def partitions(self, start: dict, end: dict) -> list[BlockPartition]:
        if end["entries"] < start["entries"]:
            raise ValueError(
                f"the journal at {self._journal} is behind the stream's checkpoint"
            )
        return self._deal(self._listed(start["entries"], end["entries"]))

    def commit(self, end: dict) -> None:
        """No-op: journal entries are retained so a restarted stream can skip paths already seen."""

    def _new_files(self) -> Iterator[File]:
        return (file for file in self._walk() if _hash_path(file) not in self._seen)

    def _recall(self) -> None:
        filesystem, journal_dir = _locate(self._journal)
        filesystem.create_dir(journal_dir)
        journal_files = filesystem.get_file_info(fs.FileSelector(journal_dir))
        self._entries = sum(entry.extension == "parquet" for entry in journal_files)
        self._seen = set(map(_hash_path, self._listed(0, self._entries)))

    def _listed(self, start: int, end: int) -> Iterator[File]:
        filesystem, journal_dir = _locate(self._journal)
        for entry_id in range(start, end):
            with parquet.ParquetFile(
                f"{journal_dir}/{entry_id}.parquet", filesystem=filesystem
            ) as entry:
                yield from map(File, *entry.read().to_pydict().values())

    def _record(self, files: list[File]) -> None:
        filesystem, journal_dir = _locate(self._journal)
        temp_path = f"{journal_dir}/{uuid.uuid4().hex}.draft"
        parquet.write_table(
            pa.table([*zip(*files)], File._fields), temp_path, filesystem=filesystem
        )
        filesystem.move(temp_path, f"{journal_dir}/{self._entries}.parquet")
        self._seen.update(map(_hash_path, files))
        self._entries += 1


def _hash_path(file: File) -> bytes:
    return hashlib.blake2b(file.path.encode(), digest_size=15).digest()


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and path."""
    if ":/" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location)
    filesystem, path = fs.FileSystem.from_uri(
        quote(location, ":/@").replace("s3a://", "s3://", 1)
    )
    return filesystem, path.rstrip("/")

"""Versioned output tables with atomic commits and idempotent writes.

Plain Parquet has no transactions, and Spark cannot overwrite a directory that it is reading. Each
write therefore creates new directories, then commits a small numbered manifest listing the table's
directories and the runs applied so far. Until that manifest exists, readers see the old snapshot.

Concurrent writers are not supported. Old data is never deleted; see `Table.superseded_folders`.
"""

import dataclasses
import json
import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, StructType

from stagewright.functions.rendering import LOSSLESS_JSON_OPTIONS, named_column
from stagewright.operators.shaping import conform_to_schema, create_empty_df, union_all
from stagewright.operators.slices import Slices
from stagewright.operators.tally import PartitionRowCounter
from stagewright.session import WRITE_SETTINGS, defaults
from stagewright.sources.footers import count_from_footers
from stagewright.sources.storage import Storage, join_path

_DATA_DIR = "data"
_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "part_key"
_FORMAT_OPTIONS = {"json": LOSSLESS_JSON_OPTIONS}
_CLUSTERED_WRITE_SETTINGS = {
    # Concurrent writers let a task that writes only a few partitions skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Once decoded, a larger input split would spill while being shuffled into slices.
    "spark.sql.files.maxPartitionBytes": "32m",
}

_logger = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a table is accessed before it has been created."""


class RunId(NamedTuple):
    """Idempotency key for a write: the job plus its run time, or its query ID and batch ID."""

    job: str
    key: str
    batch: int | None = None

    def is_in(self, applied: Mapping[str, list[str]]) -> bool:
        """Return whether a table's log of applied runs covers this run."""
        keys = applied.get(self.job, [])
        if self.batch is None:
            return self.key in keys
        entries = (key.rpartition("/") for key in keys)
        return any(
            query_id == self.key and int(last_batch) >= self.batch
            for query_id, _, last_batch in entries
        )

    def added_to(self, applied: Mapping[str, list[str]]) -> dict[str, list[str]]:
        """Return `applied` plus this run. Batches are ordered, so only a query's latest is kept."""
        keys = applied.get(self.job, [])
        if self.batch is None:
            return {**applied, self.job: [*keys, self.key]}
        other_keys = [key for key in keys if key.rpartition("/")[0] != self.key]
        return {**applied, self.job: [*other_keys, f"{self.key}/{self.batch}"]}


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    file_format: str
    partition_by: str | None
    # Directory -> partition value, or None if it may contain rows from any partition.
    folders: dict[str, str | None]
    applied: dict[str, list[str]]
    state: dict[str, str]
    identity: str = ""


class Table:
    """A versioned table. Writes resolve columns by name and fail if the table does not exist.

    A write with a `run_id` is a no-op if that run has already been applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._storage = Storage(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._latest_version_file() is not None

    def create_if_missing(
        self,
        schema: StructType,
        partition_by: str | None = None,
        seed: str | None = None,
        file_format: str = "parquet",
    ) -> "Table":
        """Create the table if needed, either empty or referencing the files at `seed` in place.

        `partition_by` is a low-cardinality SQL expression that yields a non-empty string for each
        row. It allows `rewrite` to skip unaffected partitions.
        """
        if not self.exists():
            folders = {self._seed_folder(seed): None} if seed else {}
            table_spec = schema.jsonValue(), file_format, partition_by
            self._save(_Version(0, *table_spec, folders, {}, {}, uuid.uuid4().hex))
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        version = self._current()
        if partitions is None:
            return self._load(version, version.folders)
        if version.partition_by is None:
            raise ValueError(f"{self.path} is not partitioned")
        folders = [
            f
            for f, partition in version.folders.items()
            if partition is None or partition in partitions
        ]
        return self._load(version, folders).filter(
            expr(version.partition_by).isin(*partitions)
        )

    def identity(self) -> str:
        """Return the table's unique ID, which changes if it is recreated at the same path."""
        return self._current().identity

    def state(self) -> dict[str, str]:
        """Return the key-value state that jobs have committed with the data."""
        return self._current().state

    def version(self) -> int:
        """Return the current version, which is the number of commits since creation."""
        return self._current().number

    def has_applied(self, run_id: RunId) -> bool:
        """Return whether this run has already been committed to the table."""
        return self._holds(self._current(), run_id)

    def has_plain_footers(self) -> bool:
        """Return whether all files are flat Parquet with exactly the table's columns, in order."""
        version = self._current()
        schema = StructType.fromJson(version.schema)
        is_flat = all(isinstance(field.dataType, AtomicType) for field in schema)
        return (
            version.file_format == "parquet"
            and is_flat
            and all(map(_is_managed_folder, version.folders))
        )

    def append(self, df: DataFrame, run_id: RunId | None = None) -> None:
        """Append rows without rewriting existing data."""
        version = self._current()
        if not self._holds(version, run_id):
            self._publish(version, version.folders | self._write(version, df), run_id)

    def overwrite(
        self,
        df: DataFrame,
        run_id: RunId | None = None,
        state: Mapping[str, str] | None = None,
    ) -> None:
        """Replace all rows."""
        self.rewrite(lambda _: df, run_id, state=state)

    def redefine(self, df: DataFrame) -> None:
        """Overwrite both the table's data and its schema with those of `df`."""
        version = dataclasses.replace(self._current(), schema=df.schema.jsonValue())
        self._publish(version, self._write(version, df))

    def truncate(self) -> None:
        """Remove all rows, keeping the schema."""
        self._publish(self._current(), {})

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        run_id: RunId | None = None,
        touching: DataFrame | None = None,
        state: Mapping[str, str] | None = None,
        *,
        merge_keys: Sequence[str] = (),
        unique_keys: bool = False,
        tally: PartitionRowCounter | None = None,
        row_by_row: bool = False,
    ) -> None:
        """Replace the data with the result of `transform`, saving `state` in the same commit.

        If `touching` is given, such as a merge source, `transform` receives only the partitions
        that its rows belong to. Other partitions are neither read nor written.

        Two options avoid the pre-write shuffle on a partitioned table. `merge_keys` declares that
        `transform` merges `touching` on these keys, which must determine the partition.
        `row_by_row` declares a narrow transformation: each row stays in the task that reads it.

        `unique_keys` also declares that the merge keys are unique in the table. This skips hot key
        detection, so only the merge itself scans the table. A completed `tally` of `touching` does
        the same for a source that is deduplicated by key before the merge.
        """
        version = self._current()
        if self._holds(version, run_id):
            return
        is_merge = bool(merge_keys and touching is not None and version.partition_by)
        is_fully_partitioned = None not in version.folders.values()
        is_skew_free = unique_keys and is_fully_partitioned
        slices = None
        has_source_counts = (
            tally is not None and tally.partition_by == version.partition_by
        )
        source_counts, uncounted_df = (
            (tally.sizes(), None) if has_source_counts else ({}, touching)
        )

        def get_combined_counts(scanned_partitions: Collection[str]) -> Counter[str]:
            return self._partition_sizes(
                version, {*scanned_partitions, *source_counts}
            ) + Counter(source_counts)

        if is_merge and is_skew_free:
            slices = Slices.measure(
                uncounted_df, version.partition_by, merge_keys, get_combined_counts
            )
        affected_partitions = (
            slices.counts if slices else source_counts if has_source_counts else None
        )
        unchanged_folders = self._untouched_folders(
            version, touching, affected_partitions
        )
        target_df = self._load(
            version,
            [folder for folder in version.folders if folder not in unchanged_folders],
        )
        if is_merge and not is_skew_free:
            input_dfs = [target_df] if has_source_counts else [target_df, touching]
            keys_df = union_all([df.select(*merge_keys) for df in input_dfs])
            slices = Slices.measure(
                keys_df, version.partition_by, merge_keys, lambda _: source_counts
            )
        is_clustered = slices is not None or (row_by_row and is_fully_partitioned)
        new_folders = self._write(
            version,
            transform(slices.mark(target_df) if slices else target_df),
            is_clustered,
        )
        self._publish(version, unchanged_folders | new_folders, run_id, state)

    def compact(self) -> None:
        """Compact the data into well-sized managed files, for example after many appends."""
        is_partitioned = self._current().partition_by is not None
        self.rewrite(lambda df: df if is_partitioned else df.hint("rebalance"))

    def folders(self) -> list[str]:
        """Return the current version's data directories, for external readers."""
        return [self._locate(folder) for folder in self._current().folders]

    def superseded_folders(self) -> list[str]:
        """List directories from old versions and failed writes that a retention job may delete."""
        if not self._storage.exists(join_path(self.path, _DATA_DIR)):
            return []
        version = self._current()
        return [
            self._locate(folder)
            for name in self._storage.names(join_path(self.path, _DATA_DIR))
            for folder in self._written_folders(version, join_path(_DATA_DIR, name))
            if folder not in version.folders
        ]

    def _holds(self, version: _Version, run_id: RunId | None) -> bool:
        if run_id is None or not run_id.is_in(version.applied):
            return False
        _logger.info("%s already holds run %s of %s", self.path, run_id.key, run_id.job)
        return True

    def _seed_folder(self, seed: str) -> str:
        # The seed may be on a different file system from the table.
        storage = Storage(self.spark, seed)
        if not storage.exists(seed):
            raise MissingTableError(f"there is no table at {seed}")
        return storage.absolute(seed)

    def _untouched_folders(
        self,
        version: _Version,
        touching: DataFrame | None,
        affected_partitions: Collection[str] | None,
    ) -> dict[str, str]:
        """Return directories unaffected by `touching`. Known `affected_partitions` avoid a scan."""
        if touching is None or not version.folders or None in version.folders.values():
            return {}
        if affected_partitions is None:
            partitions_df = touching.select(expr(version.partition_by)).distinct()
            affected_partitions = {
                partition for (partition,) in partitions_df.collect()
            }
        return {
            folder: partition
            for folder, partition in version.folders.items()
            if partition not in affected_partitions
        }

    def _partition_sizes(
        self, version: _Version, partitions: Collection[str]
    ) -> Counter[str]:
        """Return the row count of each given partition, read from the file footers."""
        schema = StructType.fromJson(version.schema).add(_PARTITION_COLUMN, "string")
        paths_by_base = defaultdict(list)
        row_counts = Counter()
        for folder, partition in version.folders.items():
            if partition in partitions:
                path = self._locate(folder)
                paths_by_base[path.rpartition("/")[0]].append(path)

        def count_rows(base_path: str, paths: list[str]) -> list[Row]:
            df = self.spark.read.load(
                paths, version.file_format, schema, basePath=base_path
            )
            return df.groupBy(_PARTITION_COLUMN).count().collect()

        for base_path, paths in paths_by_base.items():
            row_counts.update(
                dict(
                    count_from_footers(
                        self.spark, partial(count_rows, base_path, paths)
                    )
                )
            )
        return row_counts

    def _load(self, version: _Version, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.options(**_FORMAT_OPTIONS.get(version.file_format, {}))
        # A seed may have its own partition layout, so it is read separately.
        managed_paths = [
            self._locate(folder) for folder in folders if _is_managed_folder(folder)
        ]
        seed_paths = [folder for folder in folders if not _is_managed_folder(folder)]
        dfs = [
            reader.load(paths, version.file_format, schema)
            for paths in (managed_paths, seed_paths)
            if paths
        ]
        return union_all([df.select(*map(named_column, schema.names)) for df in dfs])

    def _write(
        self, version: _Version, df: DataFrame, is_clustered: bool = False
    ) -> dict[str, str | None]:
        folder = join_path(_DATA_DIR, f"{version.number + 1}-{uuid.uuid4().hex}")
        df = conform_to_schema(df, StructType.fromJson(version.schema))
        writer = df.write
        if version.partition_by:
            keyed_df = df.withColumn(_PARTITION_COLUMN, expr(version.partition_by))
            if not is_clustered:
                # Without a rebalance, every task would write a file to every partition.
                keyed_df = keyed_df.hint("rebalance", _PARTITION_COLUMN)
            writer = keyed_df.write.partitionBy(_PARTITION_COLUMN)
        options = _FORMAT_OPTIONS.get(version.file_format, {})
        settings = WRITE_SETTINGS | (_CLUSTERED_WRITE_SETTINGS if is_clustered else {})
        with defaults(df.sparkSession, settings):
            writer.options(**options).save(self._locate(folder), version.file_format)
        return self._written_folders(version, folder)

    def _written_folders(self, version: _Version, folder: str) -> dict[str, str | None]:
        if not version.partition_by:
            return {folder: None}
        prefix = f"{_PARTITION_COLUMN}="
        return {
            join_path(folder, name): unquote(name.removeprefix(prefix))
            for name in self._storage.names(self._locate(folder))
            if name.startswith(prefix)
        }

    def _locate(self, folder: str) -> str:
        return join_path(self.path, folder) if _is_managed_folder(folder) else folder

    def _publish(
        self,
        previous: _Version,
        folders: dict[str, str | None],
        run_id: RunId | None = None,
        state: Mapping[str, str] | None = None,
    ) -> None:
        self._save(
            dataclasses.replace(
                previous,
                number=previous.number + 1,
                folders=folders,
                applied=(
                    run_id.added_to(previous.applied) if run_id else previous.applied
                ),
                state={**previous.state, **(state or {})},
            )
        )

    def _save(self, version: _Version) -> None:
        path = join_path(self.path, _VERSIONS_DIR, f"{version.number:010d}.json")
        self._storage.create_text(path, json.dumps(dataclasses.asdict(version)))
        _logger.info("published version %d of %s", version.number, self.path)

    def _latest_version_file(self) -> str | None:
        return self._storage.last_match(join_path(self.path, _VERSIONS_DIR, "*.json"))

    def _current(self) -> _Version:
        path = self._latest_version_file()
        if path is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return _Version(**json.loads(self._storage.read_text(path)))


def _is_managed_folder(folder: str) -> bool:
    """Return whether the directory is managed by the table rather than being an external seed.

    Managed paths are stored relative to the table so that it can be moved; seed paths are absolute.
    """
    return folder.startswith(f"{_DATA_DIR}/")

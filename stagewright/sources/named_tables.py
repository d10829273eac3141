"""Write to file-based catalog tables, which may be partitioned, bucketed, both or neither.

Spark's built-in overwrite deletes the old files before the new ones are in place, and Spark cannot
tell whether an interrupted append was committed. Each write therefore takes three steps:

1. Spark writes the new rows, in the table's layout, to a staging folder hidden from readers.
2. A single `ALTER TABLE` records the run and marks the folder as pending. This is the commit point.
3. Each partition is pointed at its new files, or appended files are moved into their partitions.

The last step is idempotent, and the next writer completes it after an interruption. Each partition
is always complete, in its old or new version, and readers need only the table name. Concurrent
writers are not supported. Nothing is deleted: old files stay in the table's folder for a retention
job to clean up.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from stagewright.functions.rendering import named_column
from stagewright.operators.buckets import BUCKETED_JOIN_CONF, Buckets
from stagewright.operators.filters import all_of
from stagewright.operators.shaping import conform_to_schema
from stagewright.operators.tally import PartitionRowCounter
from stagewright.schemas import STRING
from stagewright.session import WRITE_SETTINGS, defaults
from stagewright.sources.catalog import CHANGES_SUFFIX, describe_table
from stagewright.sources.storage import Storage, join_path
from stagewright.sources.tables import MissingTableError, RunId

# Table property keys and key prefixes.
_PENDING = "stagewright.pending"
_VERSION = "stagewright.version"
_RUN = "stagewright.run."
_STATE = "stagewright.state."
_DERIVED = "stagewright.derived."
_APPEND, _REPLACE = "append", "replace"
_TABLE_IDENTIFIER_SQL = "IDENTIFIER(:this)"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableMetadata:
    """A snapshot of a table's catalog metadata."""

    schema: StructType
    # Both are quoted because CREATE TABLE LIKE does not accept parameterised identifiers.
    namespace: str
    table: str
    location: str
    partition_columns: list[str]
    buckets: Buckets | None
    properties: dict[str, str]

    def entries(self, prefix: str) -> dict[str, str]:
        items = self.properties.items()
        return {
            key.removeprefix(prefix): value
            for key, value in items
            if key.startswith(prefix)
        }

    def holds(self, run_id: RunId | None) -> bool:
        last_batch = self.properties.get(_run_property(run_id)) if run_id else None
        return last_batch is not None and int(last_batch) >= (run_id.batch or 0)

    def version(self) -> int:
        return int(self.properties.get(_VERSION, 0))

    def folder(self, name: str) -> str:
        return join_path(
            self.location.partition(f"/{CHANGES_SUFFIX}/")[0], CHANGES_SUFFIX, name
        )

    def partition_values(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return expressions for the partition columns derivable from, or else in, `columns`."""
        missing_columns = {name.lower() for name in self.schema.names} - {
            name.lower() for name in columns
        }
        derived_exprs = self.entries(_DERIVED)
        partition_exprs = {}
        for name in self.partition_columns:
            for expr in (derived_exprs.get(name), f"`{name}`"):
                if (
                    expr
                    and columns
                    and missing_columns.isdisjoint(re.findall(r"\w+", expr.lower()))
                ):
                    partition_exprs.setdefault(name, F.expr(expr))
        return partition_exprs

    def partitions_of(self, df: DataFrame | None) -> Column:
        """Build a partition filter that covers every row in `df`.

        It only restricts partition columns that are present in `df` or derivable from its columns.
        """
        partition_exprs = self.partition_values(df.columns) if df is not None else {}
        string_exprs = [
            expr.cast(STRING).alias(name) for name, expr in partition_exprs.items()
        ]
        values_by_column = (
            df.select(string_exprs).distinct().toArrow().to_pydict()
            if string_exprs
            else {}
        )

        def null_safe_isin(name: str, values: set[str | None]) -> Column:
            literals = [
                lit(value).cast(self.schema[name].dataType) for value in values - {None}
            ]
            return named_column(name).isin(literals) | (
                named_column(name).isNull() & (None in values)
            )

        return all_of(
            null_safe_isin(name, set(values))
            for name, values in values_by_column.items()
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema and distribute it to write few files per partition."""
        derived_exprs = {
            name: F.expr(expr) for name, expr in self.entries(_DERIVED).items()
        }
        df = conform_to_schema(df, self.schema).withColumns(derived_exprs)
        for name in self.partition_columns:
            if self.schema[name].dataType == STRING and name not in derived_exprs:
                empty_value_error = raise_error(
                    f"an empty {name} would be read back as null"
                )
                column = named_column(name)
                df = df.withColumn(
                    name, when(column == "", empty_value_error).otherwise(column)
                )
        needs_rebalance = self.partition_columns and not self.buckets
        return df.hint("rebalance", *self.partition_columns) if needs_rebalance else df


class NamedTable:
    """An existing catalog table with the same interface as a published `Table`."""

    def __init__(self, spark: SparkSession, name: str):
        if not spark.catalog.tableExists(name):
            raise MissingTableError(f"the catalog has no table {name}")
        self.spark = spark
        self.name = name

    @classmethod
    def create(
        cls,
        name: str,
        df: DataFrame,
        partition_by: Mapping[str, str] | None = None,
        buckets: Buckets | None = None,
    ) -> "NamedTable":
        """Create a Parquet table from `df`, bucketed and sorted by `buckets` if given.

        `partition_by` maps additional partition columns to the SQL expressions that derive them.
        These are stored as table properties, so jobs neither see nor supply those columns.
        """
        derived_exprs = dict(partition_by or {})
        df = df.withColumns(
            {column: F.expr(expr) for column, expr in derived_exprs.items()}
        )
        if buckets:
            writer = buckets.align(df).write.bucketBy(buckets.count, [*buckets.columns])
            writer = writer.sortBy([*buckets.columns])
        else:
            writer = df.hint("rebalance", *derived_exprs).write
        writer.saveAsTable(name, "parquet", partitionBy=[*derived_exprs] or None)
        table = cls(df.sparkSession, name)
        for column, expr in derived_exprs.items():
            table.derive(column, expr)
        return table

    def derive(self, column: str, expr: str) -> None:
        """Declare a partition column as derived from a SQL expression over the other columns."""
        self._set({_DERIVED + column: expr})

    def supplied_partitions(self) -> list[str]:
        """Return the non-derived partition columns, which the input rows must include."""
        metadata = self._layout()
        return [
            name
            for name in metadata.partition_columns
            if name not in metadata.entries(_DERIVED)
        ]

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, including those written by other sessions.

        If `touching` is given, only the partitions that its rows belong to are read.
        """
        metadata = self._layout()
        return self._rows(metadata, metadata.partitions_of(touching))

    def in_place(self, touching: DataFrame) -> AbstractContextManager[DataFrame]:
        """Provide the rows that `rewrite` would read. Joins in the block preserve their bucketing."""
        metadata = self._settled_layout()
        return self._in_place(metadata, metadata.partitions_of(touching))

    def partitions_by(self, df: DataFrame, group: Column) -> DataFrame:
        """Find the partitions of each `group` in one pass. The result can be used as `touching`."""
        partition_exprs = self._layout().partition_values(df.columns)
        partitions_df = df.select(
            group, *[expr.alias(name) for name, expr in partition_exprs.items()]
        )
        # Coalesce this small result to one partition to avoid downstream shuffles.
        return self.spark.createDataFrame(
            partitions_df.distinct().toArrow(), partitions_df.schema
        ).coalesce(1)

    def version(self) -> int:
        """Return the table version, which each data change through this class increments by one."""
        return self._layout().version()

    def state(self) -> dict[str, str]:
        """Return the state values that jobs have committed with the data."""
        return self._layout().entries(_STATE)

    def remember(self, state: Mapping[str, str]) -> None:
        """Save `state` values without changing any rows."""
        self._set({_STATE + name: value for name, value in state.items()})

    def has_applied(self, run_id: RunId) -> bool:
        """Return whether this run's change has been committed."""
        return self._layout().holds(run_id)

    def append(
        self,
        df: DataFrame,
        run_id: RunId | None = None,
        state: Mapping[str, str] | None = None,
    ) -> None:
        """Append `df` as new files and save `state` in one commit. Existing files are unchanged."""
        metadata = self._settled_layout()
        if not metadata.holds(run_id):
            aligned_df = metadata.buckets.align(df) if metadata.buckets else df
            self._commit(
                metadata,
                _APPEND,
                self._write(metadata, aligned_df, run_id),
                run_id,
                state,
            )

    def appended_by(self, run_id: RunId) -> DataFrame:
        """Return the rows appended by a run, unless their partitions have since been rewritten."""
        is_run_file = col("_metadata.file_name").startswith(_file_prefix(run_id))
        return self._rows(self._layout(), is_run_file)

    def overwrite(
        self,
        df: DataFrame,
        run_id: RunId | None = None,
        state: Mapping[str, str] | None = None,
    ) -> None:
        """Replace all rows."""
        buckets = self._layout().buckets
        self.rewrite(
            lambda _: buckets.align(df) if buckets else df, run_id, state=state
        )

    def truncate(self) -> None:
        """Remove all rows, keeping the schema and the layout."""
        self.rewrite(lambda df: df.limit(0))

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
        """Replace the current rows with the result of `transform` and save `state` in one commit.

        `touching` holds the keys of the rows that may change. If given, `transform` receives only
        their partitions, and the others are neither read nor written. Rows from a bucketed table
        are marked as bucketed, so merging into them needs no shuffle. The catalog determines the
        physical layout, so the keyword-only arguments are ignored.
        """
        metadata = self._settled_layout()
        if metadata.holds(run_id):
            return
        partition_filter = metadata.partitions_of(touching)
        with self._in_place(metadata, partition_filter) as current_df:
            staging_name = self._write(metadata, transform(current_df), run_id)
        if metadata.partition_columns:
            self._cover_partitions(
                metadata, metadata.folder(staging_name), partition_filter
            )
        self._commit(metadata, _REPLACE, staging_name, run_id, state)

    def recover(self) -> "NamedTable":
        """Complete any interrupted commit. Writers call this before reading the table."""
        self._settled_layout()
        return self

    def side_folder(self, name: str) -> str:
        """Return a folder path for data that belongs to the table's `state` and shares its lifetime."""
        return self._layout().folder(f"side-{name}")

    def _layout(self) -> _TableMetadata:
        # The cached file listing may be stale if another session changed the table.
        self.spark.catalog.refreshTable(self.name)
        details = describe_table(self.spark, self.name)
        bucket_columns = details.get("bucket_columns")
        return _TableMetadata(
            self.spark.table(self.name).schema,
            ".".join(f"`{part}`" for part in details["namespace"]),
            f"`{details['table_name']}`",
            details["location"].rstrip("/"),
            details.get("partition_columns", []),
            (
                Buckets(int(details["num_buckets"]), bucket_columns)
                if bucket_columns
                else None
            ),
            details.get("table_properties", {}),
        )

    def _settled_layout(self) -> _TableMetadata:
        metadata = self._layout()
        if _PENDING not in metadata.properties:
            return metadata
        self._complete(metadata)
        return self._layout()

    def _rows(self, metadata: _TableMetadata, condition: Column) -> DataFrame:
        return (
            self.spark.table(self.name)
            .filter(condition)
            .drop(*metadata.entries(_DERIVED))
        )

    @contextmanager
    def _in_place(
        self, metadata: _TableMetadata, condition: Column
    ) -> Iterator[DataFrame]:
        df = self._rows(metadata, condition)
        with defaults(self.spark, BUCKETED_JOIN_CONF if metadata.buckets else {}):
            yield metadata.buckets.mark(df) if metadata.buckets else df

    def _write(
        self, metadata: _TableMetadata, df: DataFrame, run_id: RunId | None
    ) -> str:
        """Write `df` to a staging folder and return the folder's name.

        Spark can only write bucketed data to a table, so this creates one temporarily.
        """
        staging_name = _file_prefix(run_id) + uuid.uuid4().hex
        staging_table = f"{metadata.namespace}.draft_{uuid.uuid4().hex}"
        create_sql = f"CREATE TABLE {staging_table} LIKE {metadata.namespace}.{metadata.table} LOCATION ?"
        self.spark.sql(create_sql, [metadata.folder(staging_name)])
        try:
            with defaults(df.sparkSession, WRITE_SETTINGS):
                metadata.as_stored(df).write.insertInto(staging_table)
        finally:
            # A table with an explicit location is external, so dropping it keeps the files.
            self.spark.sql(f"DROP TABLE {staging_table}")
        return staging_name

    def _cover_partitions(
        self, metadata: _TableMetadata, staging_folder: str, partition_filter: Column
    ) -> None:
        """Create a staging subfolder for each affected partition, even if it has no rows left."""
        existing_partitions = self._partition_names(metadata)
        records = [
            _parse_partition_values(name) | {"_name": name}
            for name in existing_partitions
        ]
        string_schema = pa.schema(
            [(name, pa.string()) for name in ["_name", *metadata.partition_columns]]
        )
        partition_schema = StructType(
            [metadata.schema[name] for name in metadata.partition_columns]
        )
        partitions_df = self.spark.createDataFrame(
            pa.Table.from_pylist(records, string_schema)
        )
        partitions_df = conform_to_schema(
            partitions_df, partition_schema.add("_name", STRING)
        )
        affected_partitions = {
            row["_name"] for row in partitions_df.filter(partition_filter).collect()
        }

        storage = Storage(self.spark, staging_folder)
        written_partitions = _list_partition_folders(
            storage, staging_folder, metadata.partition_columns
        )
        if unexpected := sorted(
            existing_partitions.intersection(written_partitions) - affected_partitions
        ):
            raise ValueError(
                f"the change put rows into {unexpected[0]}, which it was not given"
            )
        for name in affected_partitions:
            storage.make_folder(join_path(staging_folder, name))

    def _commit(
        self,
        metadata: _TableMetadata,
        action: str,
        staging_name: str,
        run_id: RunId | None,
        state: Mapping[str, str] | None,
    ) -> None:
        properties = {_STATE + name: value for name, value in (state or {}).items()}
        properties[_VERSION] = str(metadata.version() + 1)
        if run_id:
            properties[_run_property(run_id)] = str(run_id.batch or 0)
        self._set(properties | {_PENDING: json.dumps([action, staging_name])})
        self._complete(self._layout())

    def _complete(self, metadata: _TableMetadata) -> None:
        action, staging_name = json.loads(metadata.properties[_PENDING])
        storage = Storage(self.spark, metadata.location)
        existing_partitions = self._partition_names(metadata)
        for name in _list_partition_folders(
            storage, metadata.folder(staging_name), metadata.partition_columns
        ):
            source_folder = join_path(metadata.folder(staging_name), name)
            is_new = name not in existing_partitions
            if action == _REPLACE:
                self._point(name, is_new, source_folder.rstrip("/"))
                continue
            target_folder = self._location(name, is_new)
            storage.make_folder(target_folder)
            for file in storage.data_files(source_folder):
                storage.rename(
                    join_path(source_folder, file),
                    join_path(target_folder, f"{staging_name}-{file}"),
                )
        self._sql(
            f"ALTER TABLE {_TABLE_IDENTIFIER_SQL} UNSET TBLPROPERTIES ('{_PENDING}')"
        )
        self.spark.catalog.refreshTable(self.name)

    def _partition_names(self, metadata: _TableMetadata) -> set[str]:
        """Return the partitions as relative paths, or one empty path for an unpartitioned table."""
        if not metadata.partition_columns:
            return {""}
        return {
            name
            for (name,) in self._sql(
                f"SHOW PARTITIONS {_TABLE_IDENTIFIER_SQL}"
            ).collect()
        }

    def _point(self, partition: str, is_new: bool, folder: str) -> None:
        clause, params = _build_partition_clause(partition)
        alter_clause = f"ADD {clause}" if is_new else f"{clause} SET"
        self._sql(
            f"ALTER TABLE {_TABLE_IDENTIFIER_SQL} {alter_clause} LOCATION :folder",
            folder=folder,
            **params,
        )

    def _location(self, partition: str, is_new: bool) -> str:
        clause, params = _build_partition_clause(partition)
        if is_new:
            self._sql(f"ALTER TABLE {_TABLE_IDENTIFIER_SQL} ADD {clause}", **params)
        details_df = self._sql(
            f"DESCRIBE EXTENDED {_TABLE_IDENTIFIER_SQL} {clause} AS JSON", **params
        )
        return json.loads(details_df.collect()[0][0])["location"]

    def _set(self, properties: Mapping[str, str]) -> None:
        # Inline the property keys, as a parameterised key would be parsed as a dotted identifier.
        assignments = [
            f"`{name.replace('`', '``')}` = :v{i}" for i, name in enumerate(properties)
        ]
        params = {f"v{i}": value for i, value in enumerate(properties.values())}
        self._sql(
            f"ALTER TABLE {_TABLE_IDENTIFIER_SQL} SET TBLPROPERTIES ({', '.join(assignments)})",
            **params,
        )

    def _sql(self, statement: str, **params: str | None) -> DataFrame:
        return self.spark.sql(statement, {"this": self.name, **params})


def _run_property(run_id: RunId) -> str:
    return f"{_RUN}{run_id.job}.{run_id.key}"


def _file_prefix(run_id: RunId | None) -> str:
    return hashlib.sha256(json.dumps(run_id).encode()).hexdigest()[:16]


def _list_partition_folders(
    storage: Storage, folder: str, partition_columns: Collection[str]
) -> list[str]:
    """List the relative partition paths under `folder`, or one empty path if it is unpartitioned."""
    paths = [[]]
    for _ in partition_columns:
        listings = ((path, storage.names(join_path(folder, *path))) for path in paths)
        paths = [
            [*path, name] for path, names in listings for name in names if "=" in name
        ]
    return ["/".join(path) for path in paths]


def _parse_partition_values(path: str) -> dict[str, str | None]:
    pairs = (
        map(unquote, segment.split("=", 1)) for segment in path.split("/") if segment
    )
    return {name: None if value == _NULL_PARTITION else value for name, value in pairs}


def _build_partition_clause(path: str) -> tuple[str, dict[str, str | None]]:
    """Return the PARTITION clause and its named parameters for a partition path."""
    partition_spec = _parse_partition_values(path)
    assignments = ", ".join(
        f"`{name}` = :p{i}" for i, name in enumerate(partition_spec)
    )
    params = {f"p{i}": value for i, value in enumerate(partition_spec.values())}
    return f"PARTITION ({assignments})" if partition_spec else "", params

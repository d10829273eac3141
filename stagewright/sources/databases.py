"""Relational database reads and writes, run on executors over a bounded number of connections.

`Database` works with any Python DB-API driver; `JdbcDatabase` provides the same methods for Spark's
JDBC source. Connection details and credentials are always supplied by the caller.
"""

import itertools
import sqlite3
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewright.operators.shaping import conform_to_schema
from stagewright.schemas import BINARY, STRING, build_schema
from stagewright.sources.key_ranges import (
    RANGE_COLUMN,
    ROWS_PER_RANGE,
    assign_key_ranges,
    build_partition_predicates,
    build_ntile_bounds_query,
)
from stagewright.sources.scratch import Workspace

MAX_CONNECTIONS = 10
BATCH_SIZE = 1000


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax for identifiers, bind parameters and upsert conflict clauses."""

    quote: str
    placeholder: str
    on_conflict: str
    assignment: str

    def name(self, identifier: str) -> str:
        """Quote an identifier, which may be schema-qualified."""
        parts = identifier.replace(self.quote, self.quote * 2).split(".")
        return ".".join(f"{self.quote}{part}{self.quote}" for part in parts)

    def names(self, identifiers: Sequence[str]) -> str:
        """Return a comma-separated list of quoted identifiers."""
        return ", ".join(map(self.name, identifiers))

    def insert(self, table: str, columns: Sequence[str]) -> str:
        """Build a parameterised single-row INSERT statement."""
        placeholders = ", ".join([self.placeholder] * len(columns))
        return f"INSERT INTO {self.name(table)} ({self.names(columns)}) VALUES ({placeholders})"

    def upsert(
        self,
        table: str,
        columns: Sequence[str],
        keys: Sequence[str],
        update_columns: Sequence[str],
    ) -> str:
        """Build a statement that inserts one row, or updates `update_columns` if its key exists."""
        return f"{self.insert(table, columns)} {self.or_update(keys, update_columns)}"

    def or_update(self, keys: Sequence[str], update_columns: Sequence[str]) -> str:
        """Build the conflict clause that updates `update_columns` when the key already exists."""
        assignments = ", ".join(
            self.assignment.format(self.name(name)) for name in update_columns
        )
        return f"{self.on_conflict.format(keys=self.names(keys))} {assignments}"


MYSQL = Dialect("`", "%s", "ON DUPLICATE KEY UPDATE", "{0} = VALUES({0})")
POSTGRESQL = Dialect(
    '"', "%s", "ON CONFLICT ({keys}) DO UPDATE SET", "{0} = excluded.{0}"
)
SQLITE = Dialect('"', "?", "ON CONFLICT ({keys}) DO UPDATE SET", "{0} = excluded.{0}")


@dataclass(frozen=True)
class Database:
    """A database accessed via `connect`, a picklable function that opens a DB-API connection."""

    connect: Callable[[], Any] = field(repr=False)
    dialect: Dialect
    max_connections: int = MAX_CONNECTIONS
    batch_size: int = BATCH_SIZE
    range_rows: int = ROWS_PER_RANGE

    @classmethod
    def sqlite(cls, path: str) -> "Database":
        """Use a SQLite file mounted on every executor. Concurrent writers wait for its lock."""

        def connect() -> sqlite3.Connection:
            # SQLite has no native types for these; storing them as text is lossless.
            for python_type in (Decimal, date, datetime):
                sqlite3.register_adapter(python_type, str)
            return sqlite3.connect(path, timeout=600)

        return cls(connect, SQLITE)

    def execute(self, statement: str) -> tuple | None:
        """Execute and commit one statement; return the first result row, if any."""
        return next(iter(self._all_rows(statement)), None)

    def upsert(
        self,
        rows: DataFrame,
        table: str,
        keys: Sequence[str],
        update_columns: Sequence[str],
    ) -> int:
        """Insert new rows, and update only `update_columns` for existing keys.

        With one row per key, batch order does not matter and task retries are idempotent. Returns
        the number of rows sent.
        """
        return self.send(
            rows, self.dialect.upsert(table, rows.columns, keys, update_columns)
        )

    def merge(
        self,
        rows: DataFrame,
        table: str,
        keys: Sequence[str],
        update_columns: Sequence[str],
    ) -> int:
        """Upsert via a staging table, so executors do not contend for locks on the target.

        The database merges the staged rows in key order, with one statement and one transaction per
        `range_rows` rows. Rerunning an interrupted merge produces the same result.
        """
        staging_table = f"staged_{uuid.uuid4().hex[:20]}"
        target_table = self.dialect.name(table)
        columns = self.dialect.names(rows.columns)
        with Workspace(rows.sparkSession) as workspace:
            ranged_df, range_counts = assign_key_ranges(
                rows, keys, self.range_rows, workspace
            )
            if not range_counts:
                return 0
            self.execute(
                f"CREATE TABLE {staging_table} AS SELECT {columns} FROM {target_table} WHERE 1 = 0"
            )
            try:
                self.execute(f"ALTER TABLE {staging_table} ADD {RANGE_COLUMN} BIGINT")
                self.send(
                    ranged_df, self.dialect.insert(staging_table, ranged_df.columns)
                )
                self.execute(
                    f"CREATE INDEX {staging_table}_r ON {staging_table} ({RANGE_COLUMN})"
                )
                for range_id in range_counts:
                    # DISTINCT removes duplicate rows staged by task retries.
                    self.execute(
                        f"INSERT INTO {target_table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table} "
                        f"WHERE {RANGE_COLUMN} = {range_id} {self.dialect.or_update(keys, update_columns)}"
                    )
            finally:
                self.execute(f"DROP TABLE {staging_table}")
        return sum(range_counts.values())

    def send(self, rows: DataFrame, statement: str) -> int:
        """Execute a parameterised statement for each row, with one transaction per batch."""
        connect = self.connect
        batch_size = self.batch_size

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            sent_count = 0
            with closing(connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                while batch := list(itertools.islice(records, batch_size)):
                    cursor.executemany(statement, batch)
                    connection.commit()
                    sent_count += len(batch)
            yield pa.RecordBatch.from_pydict({"sent": [sent_count]})

        counts_df = rows.repartition(self.max_connections).mapInArrow(
            write_partition, "sent BIGINT"
        )
        return counts_df.agg(F.sum("sent")).first()[0] or 0

    def read(
        self, spark: SparkSession, table: str, schema: StructType, slice_by: str
    ) -> DataFrame:
        """Read a full table in parallel, in roughly equal range partitions of an indexed column."""
        select_sql = (
            f"SELECT {self.dialect.names(schema.names)} FROM {self.dialect.name(table)}"
        )
        queries = [
            (select_sql + where_clause, bounds)
            for where_clause, bounds in self._slices(table, slice_by)
        ]
        # DB-API drivers return different Python types, so pass strings and let Spark cast them.
        raw_schema = build_schema(
            **{f.name: BINARY if f.dataType == BINARY else STRING for f in schema}
        )
        connect = self.connect
        batch_size = self.batch_size
        arrow_schema = to_arrow_schema(raw_schema)

        def to_str_or_bytes(value: Any) -> str | bytes | None:
            return value if isinstance(value, bytes | memoryview | None) else str(value)

        def read_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_id in (
                query_id for batch in batches for query_id in batch["id"].to_pylist()
            ):
                with closing(connect()) as connection, closing(
                    connection.cursor()
                ) as cursor:
                    cursor.execute(*queries[query_id])
                    while rows := cursor.fetchmany(batch_size):
                        columns = [
                            list(map(to_str_or_bytes, values)) for values in zip(*rows)
                        ]
                        yield pa.record_batch(columns, schema=arrow_schema)

        query_ids_df = spark.range(len(queries), numPartitions=len(queries))
        return conform_to_schema(
            query_ids_df.mapInArrow(read_partitions, raw_schema), schema
        )

    def _slices(self, table: str, slice_by: str) -> list[tuple[str, tuple]]:
        """Return WHERE clauses and their bind parameters. Each row matches exactly one clause."""
        if self.max_connections == 1:
            return [("", ())]
        column = self.dialect.name(slice_by)
        query = build_ntile_bounds_query(
            self.dialect.name(table), column, self.max_connections - 1
        )
        lower_bounds = [bound for (bound,) in self._all_rows(query)]
        predicates = build_partition_predicates(
            column, lower_bounds, self.dialect.placeholder
        )
        return [(f" WHERE {predicate}", bounds) for predicate, bounds in predicates]

    def _all_rows(self, statement: str) -> Sequence[tuple]:
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.execute(statement)
            rows = cursor.fetchall() if cursor.description else []
            connection.commit()
            return rows

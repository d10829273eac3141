"""Partitioned reads and key-range upserts for relational databases, using Spark's JDBC source."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    count,
    isnotnull,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from stagewright.operators.shaping import conform_to_schema
from stagewright.schemas import STRING, TIMESTAMP_NTZ
from stagewright.sources.databases import BATCH_SIZE, MAX_CONNECTIONS
from stagewright.sources.key_ranges import (
    RANGE_COLUMN,
    ROWS_PER_RANGE,
    assign_key_ranges,
    build_partition_predicates,
    build_ntile_bounds_query,
)
from stagewright.sources.scratch import Workspace


@dataclass(frozen=True)
class MergeStatement:
    """A SQL statement that merges part of the `staging` table, aliased as `s`, into `table`.

    `values` maps each quoted target column to the SQL expression that reads it from `s`. `keys` and
    `update_columns` are subsets of those columns.
    """

    table: str
    staging: str
    values: Mapping[str, str]
    keys: Sequence[str]
    update_columns: Sequence[str]

    def render(self, dialect: str, range_predicate: str) -> str:
        """Render the upsert in the given SQL dialect for staged rows matching `range_predicate`."""
        columns = ", ".join(self.values)
        values = ", ".join(self.values.values())
        if dialect in ("mysql", "mariadb"):
            update_columns = self.update_columns or self.keys
            assignments = ", ".join(
                f"{self.table}.{name} = {self.values[name]}" for name in update_columns
            )
            return (
                f"INSERT INTO {self.table} ({columns}) SELECT {values} FROM {self.staging} s "
                f"WHERE {range_predicate} ON DUPLICATE KEY UPDATE {assignments}"
            )
        source = f"(SELECT * FROM {self.staging} s WHERE {range_predicate})"
        when_filter = ""
        if dialect == "derby":
            # Derby requires the MERGE source to be a table, not a subquery.
            source = self.staging
            when_filter = f" AND {range_predicate}"
        merge_condition = " AND ".join(
            f"t.{name} = {self.values[name]}" for name in self.keys
        )
        assignments = ", ".join(
            f"{name} = {self.values[name]}" for name in self.update_columns
        )
        return (
            f"MERGE INTO {self.table} t USING {source} s ON ({merge_condition}) "
            + (
                f"WHEN MATCHED{when_filter} THEN UPDATE SET {assignments} "
                if assignments
                else ""
            )
            + f"WHEN NOT MATCHED{when_filter} THEN INSERT ({columns}) VALUES ({values})"
            + (";" if dialect == "sqlserver" else "")
        )


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database. `properties` holds connection properties such as `user` and `password`."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = MAX_CONNECTIONS
    range_rows: int = ROWS_PER_RANGE

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        slice_by: str,
        bounds: tuple[Any, Any] | None = None,
    ) -> DataFrame:
        """Read a full table in parallel, partitioned by the indexed column `slice_by`.

        Every row is read exactly once. Numeric and date columns are split into equal-width ranges;
        `bounds` sets the partition boundaries and does not filter rows. String columns are split
        into partitions of equal row count, with a separate partition for nulls. The database
        computes those boundaries, so they follow its collation.
        """
        # Read timestamps as strings to preserve the database's values in any JVM time zone.
        custom_schema = ", ".join(
            f"{column.name} STRING"
            for column in schema
            if column.dataType == TIMESTAMP_NTZ
        )
        options = {
            "fetchsize": str(BATCH_SIZE),
            "customSchema": custom_schema,
            **self.properties,
        }
        source_fields = {
            column.name.lower(): column
            for column in self._load(spark, dbtable=table).schema
        }
        partition_field = source_fields[slice_by.lower()]
        column = self._dialect(spark).quoteIdentifier(partition_field.name)
        if partition_field.dataType == STRING:
            predicates = self._text_slices(spark, table, column)
            df = spark.read.jdbc(
                self.url, table, predicates=predicates, properties=options
            )
            return conform_to_schema(df, schema)
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = (
            bounds or self._load(spark, query=bounds_query).first()
        )
        if lower_bound is not None:
            options |= {
                "partitionColumn": slice_by,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": self.max_connections,
            }
        return conform_to_schema(self._load(spark, dbtable=table, **options), schema)

    def merge(
        self,
        rows: DataFrame,
        table: str,
        keys: Sequence[str],
        update_columns: Sequence[str],
    ) -> int:
        """Upsert `rows`, which must be unique by key, and return the number of rows sent.

        New keys are inserted as full rows; for existing keys, only `update_columns` are updated.

        Executors write to a new staging table in batches. The database then merges it in key order,
        with one statement and transaction per `range_rows` rows to keep locks and logs small. The
        merge is idempotent, so it can be rerun after an interruption.
        """
        spark = rows.sparkSession
        with Workspace(spark) as workspace, ExitStack() as cleanup:
            ranged_df, range_counts = assign_key_ranges(
                rows, keys, self.range_rows, workspace
            )
            if not range_counts:
                return 0
            quote = self._dialect(spark).quoteIdentifier
            target_columns = {
                c.lower(): quote(c) for c in self._load(spark, dbtable=table).columns
            }
            staging_table, source_exprs = self._stage(
                ranged_df, sum(range_counts.values()), cleanup
            )
            statement = MergeStatement(
                table,
                staging_table,
                {
                    target_columns[name.lower()]: source_exprs[name]
                    for name in rows.columns
                },
                [target_columns[name.lower()] for name in keys],
                [target_columns[name.lower()] for name in update_columns],
            )
            self._execute(
                spark,
                f"CREATE INDEX {staging_table}_r ON {staging_table} ({quote(RANGE_COLUMN)})",
            )
            for range_no in range_counts:
                self._execute(
                    spark,
                    statement.render(
                        self._product, f"{source_exprs[RANGE_COLUMN]} = {range_no}"
                    ),
                )
        return sum(range_counts.values())

    # Spark's JDBC writer only supports inserts, so upserts must use a staged merge.
    upsert = merge

    @property
    def _product(self) -> str:
        return self.url.split(":")[1].lower()

    def _text_slices(
        self, spark: SparkSession, table: str, column: str
    ) -> list[str] | None:
        num_tiles = self.max_connections - 1
        if not num_tiles:
            return None
        query = build_ntile_bounds_query(table, column, num_tiles)
        if self._product == "derby":
            # Derby's only window function is ROW_NUMBER, which numbers rows in input order.
            from_clause = f"FROM {table} WHERE {column} IS NOT NULL"
            stride = (
                int(self._execute(spark, f"SELECT COUNT(*) {from_clause}")[0])
                // num_tiles
                + 1
            )
            query = (
                f"SELECT v FROM (SELECT v, ROW_NUMBER() OVER () AS n FROM (SELECT {column} AS v "
                f"{from_clause} ORDER BY 1) sorted) numbered WHERE MOD(n - 1, {stride}) = 0 ORDER BY v"
            )
        # Skip values with a backslash or NUL, which databases parse differently. Any bounds are valid.
        lower_bounds = [
            value
            for value in self._execute(spark, query)
            if not {"\\", "\0"} & set(value)
        ]
        literals = ["'" + value.replace("'", "''") + "'" for value in lower_bounds]
        predicates = build_partition_predicates(
            column.replace("%", "%%"), literals, "%s"
        )
        return [predicate % params for predicate, params in predicates]

    def _stage(
        self, rows: DataFrame, row_count: int, cleanup: ExitStack
    ) -> tuple[str, dict[str, str]]:
        """Write `rows` to a new staging table; return its name and each column's SQL over alias `s`.

        Spark binds null strings as CLOBs, which some databases reject for VARCHAR. Null strings are
        therefore staged as empty strings, with a flag column to restore them.
        """
        spark = rows.sparkSession
        quote = self._dialect(spark).quoteIdentifier
        source_exprs = {name: f"s.{quote(name)}" for name in rows.columns}
        string_columns = [
            column.name for column in rows.schema if column.dataType == STRING
        ]
        stats_exprs = [
            struct(F.max(octet_length(name)), count(name)) for name in string_columns
        ]
        column_types = []
        for name, (max_length, non_null_count) in zip(
            string_columns, rows.select(stats_exprs).first()
        ):
            column_types.append(f"`{name}` VARCHAR({max_length or 1})")
            if non_null_count < row_count:
                flag_column = f"has_{name}"
                rows = rows.withColumn(flag_column, isnotnull(name).cast("int")).fillna(
                    {name: ""}
                )
                source_exprs[name] = (
                    f"CASE WHEN s.{quote(flag_column)} = 1 THEN {source_exprs[name]} END"
                )
        # Spark's writer shifts TIMESTAMP_NTZ values to the JVM time zone, so apply the inverse first.
        jvm_timezone = lit(spark._jvm.java.time.ZoneId.systemDefault().getId())
        ntz_columns = [
            column.name for column in rows.schema if column.dataType == TIMESTAMP_NTZ
        ]
        rows = rows.withColumns(
            {c: convert_timezone(jvm_timezone, lit("UTC"), c) for c in ntz_columns}
        )
        options = {"batchsize": BATCH_SIZE, "numPartitions": self.max_connections}
        options |= (
            {"createTableColumnTypes": ", ".join(column_types)} if column_types else {}
        )

        def append_to_table(df: DataFrame, name: str) -> None:
            df.write.options(**options).jdbc(
                self.url, name, "append", dict(self.properties)
            )

        def create_staging_table() -> str:
            name = f"staged_{uuid.uuid4().hex[:20]}"
            append_to_table(rows.limit(0), name)
            cleanup.callback(self._execute, spark, f"DROP TABLE {name}")
            return name

        staging_table = create_staging_table()
        append_to_table(rows, staging_table)
        # Deduplicate: a task retried after its commit writes its rows twice, which MERGE rejects.
        if (
            int(self._execute(spark, f"SELECT COUNT(*) FROM {staging_table}")[0])
            > row_count
        ):
            raw_table = staging_table
            staging_table = create_staging_table()
            self._execute(
                spark, f"INSERT INTO {staging_table} SELECT DISTINCT * FROM {raw_table}"
            )
        return staging_table, source_exprs

    def _execute(self, spark: SparkSession, sql: str) -> list[str]:
        """Execute a statement in its own transaction and return the first result column, if any."""
        with self._statement(spark) as statement:
            result_set = statement.execute(sql) and statement.getResultSet()
            values = []
            while result_set and result_set.next():
                values.append(result_set.getString(1))
            return values

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator[Any]:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        driver_manager = spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            yield connection.createStatement()

    def _dialect(self, spark: SparkSession) -> Any:
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _load(self, spark: SparkSession, **options: Any) -> DataFrame:
        return spark.read.load(
            format="jdbc", url=self.url, **{**options, **self.properties}
        )

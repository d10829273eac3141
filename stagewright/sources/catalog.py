"""Sources and sinks for tables in the session catalog, such as a Hive metastore."""

import json

from pyspark.sql import DataFrame, SparkSession

from stagewright.operators.shaping import conform_to_schema
from stagewright.schemas import INPUT_SCHEMAS
from stagewright.sources.storage import Storage, join_path
from stagewright.sources.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"
# Subdirectory of a named target that the locations of its rewritten partitions point to.
CHANGES_SUFFIX = "_changes"


class CatalogWarehouse(Warehouse):
    """A warehouse backed by a catalog namespace, with the location `catalog:NAMESPACE`."""

    @property
    def namespace(self) -> str:
        """The namespace that holds the tables."""
        return self.location.removeprefix(CATALOG_PREFIX)

    def path(self, name: str) -> str:
        """Return the table's directory, used to seed targets and as a streaming source."""
        if not self.is_in_place(name):
            raise ValueError(
                f"{self._full_name(name)} is not stored as plain Parquet in a folder"
            )
        return describe_table(self.spark, self._full_name(name))["location"]

    def is_in_place(self, name: str) -> bool:
        """Return whether the table can be read as Parquet directly from its location.

        This is false once jobs have rewritten any partitions, because the stale files remain.
        """
        metadata = describe_table(self.spark, self._full_name(name))
        if not _is_parquet(metadata) or not metadata.get("partition_columns"):
            return _is_parquet(metadata)
        changes_dir = join_path(metadata["location"], CHANGES_SUFFIX)
        return not Storage(self.spark, changes_dir).exists(changes_dir)

    def plain_path(self, name: str) -> str | None:
        """Return the directory of an unpartitioned Parquet table, or None for any other table."""
        metadata = describe_table(self.spark, self._full_name(name))
        is_unpartitioned_parquet = _is_parquet(metadata) and not metadata.get(
            "partition_columns"
        )
        return metadata["location"] if is_unpartitioned_parquet else None

    def read_table(self, name: str) -> DataFrame:
        """Read a full table, conformed to its declared schema if it has one."""
        df = self.read_as_stored(name)
        return (
            conform_to_schema(df, INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else df
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a full table with its stored schema, including undeclared columns."""
        # The cached file listing may be stale if another session has modified the table.
        self.spark.catalog.refreshTable(self._full_name(name))
        return self.spark.table(self._full_name(name))

    def _all_names(self) -> list[str]:
        tables = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(?)", [self.namespace]
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def _full_name(self, name: str) -> str:
        return f"{self.namespace}.{name}"


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at a directory path or at `catalog:NAMESPACE`."""
    warehouse_cls = (
        CatalogWarehouse if str(location).startswith(CATALOG_PREFIX) else Warehouse
    )
    return warehouse_cls(spark, location)


def append_to_catalog(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name; fail if it does not exist."""
    conform_to_schema(df, df.sparkSession.table(table).schema).write.insertInto(table)


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return a table's catalog metadata, such as its location, layout and properties."""
    metadata_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?) AS JSON", [table])
    return json.loads(metadata_df.collect()[0][0])


def _is_parquet(metadata: dict) -> bool:
    return metadata.get("provider", "").lower() == "parquet"

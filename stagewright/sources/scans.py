"""Read thousands of tables with one scan per schema instead of one per table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, regexp_extract
from pyspark.sql.types import StructType

from stagewright.operators.shaping import union_all
from stagewright.sources.storage import Storage
from stagewright.sources.warehouse import Warehouse

TABLE_COLUMN = "_table"
# Capture the file path or its parent folder from a URI, without the scheme and authority.
_FILE_PATH_PATTERN = r"^[^/]*(?://[^/]*)?(.*)"
_FOLDER_PATH_PATTERN = _FILE_PATH_PATTERN + "/"


@dataclass(frozen=True)
class TableGroup:
    """Tables that share a `schema`. `rows` is their union, with table names in `TABLE_COLUMN`."""

    names: Sequence[str]
    schema: StructType
    rows: DataFrame


def scan_table_groups(
    warehouse: Warehouse, prefixes: str | Sequence[str]
) -> list[TableGroup]:
    """Scan all tables whose names start with one of `prefixes`, grouped by their actual schema.

    Plain Parquet tables in a group share a scan. Partitioned tables and views are scanned separately.
    """
    tables_by_schema = defaultdict(dict)
    for name, df in warehouse.scan_tables(prefixes).items():
        tables_by_schema[df.schema.simpleString()][name] = df
    return [
        _build_table_group(warehouse, tables) for tables in tables_by_schema.values()
    ]


def _build_table_group(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> TableGroup:
    schema = next(iter(tables.values())).schema
    scans = []
    scan_groups = defaultdict(list)
    for name, df in tables.items():
        path = warehouse.plain_path(name) if len(tables) > 1 else None
        if path is None:
            scans.append(df.withColumn(TABLE_COLUMN, lit(name)))
            continue
        storage = Storage(warehouse.spark, path)
        filesystem, uri_path = storage.uri_parts(path)
        scan_groups[
            filesystem,
            _FOLDER_PATH_PATTERN if storage.is_folder(path) else _FILE_PATH_PATTERN,
        ].append((name, path, uri_path))
    scans += [
        _scan_tables(warehouse.spark, schema, pattern, group)
        for (_, pattern), group in scan_groups.items()
    ]
    return TableGroup(list(tables), schema, union_all(scans))


def _scan_tables(
    spark: SparkSession,
    schema: StructType,
    pattern: str,
    tables: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Read several tables in one scan and tag each row with its table name.

    `tables` holds (name, path, URI path) tuples. The URI path is the join key, which `pattern`
    extracts from each row's source file path.
    """
    names, paths, uri_paths = zip(*tables)
    uri_path = regexp_extract("_metadata.file_path", pattern, 1)
    df = (
        spark.read.schema(schema)
        .parquet(*sorted(set(paths)))
        .withColumn("_place", uri_path)
    )
    # Safe to broadcast: one small row per table, all already in driver memory.
    table_lookup_df = broadcast(
        spark.createDataFrame(pa.table({"_place": uri_paths, TABLE_COLUMN: names}))
    )
    return df.join(table_lookup_df, "_place", "left").drop("_place")

"""Column profiling for warehouse tables, to inspect the data before jobs depend on it."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    map_entries,
    posexplode,
    sort_array,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stagewright.functions.rendering import LOSSLESS_JSON_OPTIONS, named_column
from stagewright.functions.totals import count_or_zero
from stagewright.operators.shaping import create_empty_df, union_all
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import BOOLEAN, STRING, LONG, build_schema
from stagewright.sources.scans import TABLE_COLUMN, TableGroup, scan_table_groups

_COLUMN_SCHEMA = build_schema(
    table_name=STRING, position=LONG, column_name=STRING, is_text=BOOLEAN
)
_CELL_SCHEMA = build_schema(table_name=STRING, position=LONG, value=STRING)


def warehouse_column_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    prefixes: Sequence[str] = ("raw_", "stage_"),
) -> DataFrame:
    """Write `column_profile` with exact column statistics for tables matching `prefixes`.

    Reports row, null and distinct counts, and the count of the most frequent non-null value.
    String columns also get counts of empty values and of values with leading or trailing spaces,
    which break equality joins. All columns are profiled in a single pass and grouped by value,
    so a skewed value shuffles only one row per task.
    """
    run = Run(spark, data_dir, settings)
    groups = scan_table_groups(run.inputs, prefixes)
    cells_df = union_all(
        [create_empty_df(spark, _CELL_SCHEMA), *map(_unpivot_cells, groups)]
    )
    value = col("value")
    value_count = col("count")
    metrics = {
        "row_count": F.sum(value_count),
        "null_rows": F.sum(when(value.isNull(), value_count)),
        "distinct_values": count(value),
        "top_value_rows": F.max(when(value.isNotNull(), value_count)),
    }
    string_metrics = {
        "empty_rows": F.sum(when(value == "", value_count)),
        "padded_rows": F.sum(
            when(value.startswith(" ") | value.endswith(" "), value_count)
        ),
    }
    key_columns = ["table_name", "position"]
    stats = cells_df.groupBy(*key_columns, "value").count().groupBy(key_columns)
    stats = stats.agg(
        *[expr.alias(name) for name, expr in (metrics | string_metrics).items()]
    )
    profile_df = _list_columns(spark, groups).join(stats, key_columns, "left")
    profile_df = profile_df.select(
        "table_name",
        "column_name",
        *[count_or_zero(name).alias(name) for name in metrics],
        *[
            when(col("is_text"), count_or_zero(name)).alias(name)
            for name in string_metrics
        ],
    )
    return run.save("column_profile", profile_df)


def _list_columns(spark: SparkSession, groups: Sequence[TableGroup]) -> DataFrame:
    """Return one row per column of each table, including empty tables."""
    columns = [
        dict(
            zip(
                _COLUMN_SCHEMA.names,
                (table, i, field.name, isinstance(field.dataType, StringType)),
            )
        )
        for group in groups
        for table in group.names
        for i, field in enumerate(group.schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(columns, to_arrow_schema(_COLUMN_SCHEMA))
    )


def _unpivot_cells(tables: TableGroup) -> DataFrame:
    values = posexplode(array([_to_canonical_string(field) for field in tables.schema]))
    return tables.rows.select(TABLE_COLUMN, values).toDF(*_CELL_SCHEMA.names)


def _to_canonical_string(field: StructField) -> Column:
    """Convert a column to strings that are equal if and only if the original values are equal."""
    value = named_column(field.name)
    data_type = field.dataType
    if isinstance(data_type, TimestampType):
        # Distinct instants can format to the same string in the session time zone.
        value = unix_micros(value)
    elif isinstance(data_type, FloatType | DoubleType):
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0
    elif isinstance(data_type, MapType):
        value = to_json(sort_array(map_entries(value)), LOSSLESS_JSON_OPTIONS)
    elif isinstance(data_type, ArrayType | StructType):
        value = to_json(value, LOSSLESS_JSON_OPTIONS)
    return value.cast(STRING)

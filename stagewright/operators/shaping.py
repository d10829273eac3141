"""Helpers for conforming DataFrames to a target schema and unioning them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from stagewright.functions.rendering import named_column


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match the names and types in `schema`.

    `renames` maps source names to target names. Names are matched case-insensitively. Missing
    columns are filled with nulls, and columns not in `schema` are dropped.
    """
    source_cols = {name.lower(): name for name in df.columns}
    lowercase_renames = {
        old.lower(): new.lower() for old, new in (renames or {}).items()
    }
    target_to_source = {
        key: name for key, name in source_cols.items() if key not in lowercase_renames
    }
    target_to_source |= {
        new: source_cols[old]
        for old, new in lowercase_renames.items()
        if old in source_cols
    }
    columns = []
    for field in schema:
        source_col = target_to_source.get(field.name.lower())
        value = named_column(source_col) if source_col else lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def column_or_null(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Return column `name` (case-insensitive) cast to `data_type`, or a typed null if missing."""
    is_present = name.lower() in (column.lower() for column in df.columns)
    return (named_column(name) if is_present else lit(None)).cast(data_type).alias(name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).filter(lit(False)).select(*null_cols)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, keeping duplicates and null-filling missing columns."""
    combined_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str = "table_name"
) -> DataFrame:
    """Apply `union_all`, prepending a `tag_col` column that names each row's source DataFrame."""
    return union_all(
        [df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()]
    )

"""Row-level business rules for deriving column values."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when


def classify(
    df: DataFrame,
    rules: Iterable[tuple[Column, Any]],
    output_col: str,
    default: Any = None,
) -> DataFrame:
    """Set `output_col` from the first matching `(condition, label)` rule, or to `default`."""
    case_expr = when(lit(False), lit(default))
    for condition, label in rules:
        case_expr = case_expr.when(condition, lit(label))
    return df.withColumn(output_col, case_expr.otherwise(lit(default)))


def map_codes(
    df: DataFrame,
    code_col: str,
    mapping: Mapping[Any, Sequence[str]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Populate `output_cols` from a small code mapping. Unknown or null codes produce nulls."""
    case_expr = when(lit(False), lit(None).cast("array<string>"))
    for code, labels in mapping.items():
        case_expr = case_expr.when(col(code_col) == code, lit(list(labels)))
    return df.withColumns(
        {name: case_expr[position] for position, name in enumerate(output_cols)}
    )


def flag_prefix(
    df: DataFrame, column: str, prefixes: Iterable[str], output_col: str
) -> DataFrame:
    """Set `output_col` to whether `column` starts with any of `prefixes`; false for nulls."""
    rules = [(col(column).startswith(prefix), True) for prefix in prefixes]
    return classify(df, rules, output_col, default=False)

"""Key-range partitioning for relational tables, independent of the connection type."""

import itertools
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from stagewright.operators.batching import batch_number
from stagewright.sources.scratch import Workspace

RANGE_COLUMN = "range_no"
ROWS_PER_RANGE = 50_000


def build_ntile_bounds_query(table: str, column: str, num_tiles: int) -> str:
    """Build a query for the lower bound of each NTILE of `column`, in the database's sort order."""
    return (
        "SELECT MIN(v) FROM ("
        f"SELECT {column} AS v, NTILE({num_tiles}) OVER (ORDER BY {column}) AS tile "
        f"FROM {table} WHERE {column} IS NOT NULL) tiles GROUP BY tile ORDER BY tile"
    )


def build_partition_predicates(
    column: str, lower_bounds: Sequence[Any], placeholder: str
) -> list[tuple[str, tuple]]:
    """Build disjoint predicates that cover all rows: one per distinct lower bound and one for nulls.

    Returns (predicate, parameters) pairs, with `placeholder` as the parameter marker. The first and
    last ranges are open-ended, so rows inserted after the bounds were computed are not missed.
    """
    boundaries = list(dict.fromkeys(lower_bounds))[1:]
    is_null = f"{column} IS NULL"
    less_than = f"{column} < {placeholder}"
    at_least = f"{column} >= {placeholder}"
    if not boundaries:
        return [(is_null, ()), (f"{column} IS NOT NULL", ())]
    inner_ranges = [
        (f"{at_least} AND {less_than}", pair) for pair in itertools.pairwise(boundaries)
    ]
    return [
        (is_null, ()),
        (less_than, (boundaries[0],)),
        *inner_ranges,
        (at_least, (boundaries[-1],)),
    ]


def assign_key_ranges(
    df: DataFrame, keys: Sequence[str], rows_per_range: int, workspace: Workspace
) -> tuple[DataFrame, dict[int, int]]:
    """Assign `RANGE_COLUMN` in key order; return the materialised rows and each range's row count."""
    ranged_df = workspace.store(
        df.orderBy(*keys).withColumn(RANGE_COLUMN, batch_number(rows_per_range))
    )
    return ranged_df, dict(sorted(ranged_df.groupBy(RANGE_COLUMN).count().collect()))

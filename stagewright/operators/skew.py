"""Skew-aware joins that prevent a hot key from overloading a single task.

Each returns the same rows as a regular inner, left, semi or anti join on identically named keys.
Prefer a regular join when both sides have one row per key, or one side is a small dimension.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from stagewright.functions.rendering import named_column
from stagewright.operators.buckets import Buckets, bucket_aware_join
from stagewright.operators.filters import all_of, drop_null_keys
from stagewright.session import get_shuffle_partitions

ROWS_PER_SPLIT = 50_000
SPLITS_PER_PARTITION = 8
_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
_MATCH_ONLY_JOIN_TYPES = ("inner", "semi", "left_semi")
_PIECES, _SALT = "_pieces", "_salt"


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions, with no extra pass.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was
    just aggregated by the same keys would reuse its partitioning instead, silently disabling skew
    handling. To force a shuffle, each key is wrapped in a no-op expression that Spark does not
    recognise as the existing partitioning. This also stops Spark from inferring not-null filters on
    the keys, so null keys are dropped explicitly, where the filter can still be pushed down.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        least(key, key) == greatest(alias, alias) for key, alias in aliases.items()
    )
    left = drop_null_keys(left, keys) if how in _MATCH_ONLY_JOIN_TYPES else left
    right = drop_null_keys(right, keys).withColumnsRenamed(aliases)
    return left.join(right, join_condition, how).drop(*aliases.values())


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with salting, counting the left rows per key first to detect hot keys.

    Only right rows with a hot key are replicated, once per split. The split size is at least a
    fixed fraction of all rows, so at most `SPLITS_PER_PARTITION` keys per partition are broadcast.
    """
    max_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    split_size = left.select(
        greatest(count("*") / max_splits, lit(ROWS_PER_SPLIT))
    ).scalar()
    key_counts_df = left.groupBy(*keys).agg(count("*").alias(_PIECES))
    hot_keys_df = key_counts_df.withColumn(
        _PIECES, ceil(col(_PIECES) / split_size)
    ).filter(col(_PIECES) > 1)

    def add_split_count(df: DataFrame) -> DataFrame:
        return splittable_join(df, broadcast(hot_keys_df), keys, "left").fillna(
            {_PIECES: 1}
        )

    # The salt does not depend on row order, so a retried task assigns the same salt values.
    hashable_cols = [
        named_column(name) for name, dtype in left.dtypes if "map<" not in dtype
    ]
    left_salt = pmod(F.hash(spark_partition_id(), *hashable_cols), _PIECES)
    right_salts = explode(sequence(lit(0), col(_PIECES) - 1))
    salted_left_df = add_split_count(left).withColumn(_SALT, left_salt).drop(_PIECES)
    replicated_right_df = (
        add_split_count(right).withColumn(_SALT, right_salts).drop(_PIECES)
    )
    return splittable_join(
        salted_left_df, replicated_right_df, [*keys, _SALT], how
    ).drop(_SALT)


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using `splittable_join`, or `salted_join` if AQE skew join handling is disabled.

    Salting reads `left` several times, so pass a materialised table. A bucketed side is not
    shuffled.
    """
    if Buckets.of(left, keys) or Buckets.of(right, keys):
        joined_df = bucket_aware_join(left, drop_null_keys(right, keys), keys, how)
        return joined_df.select(
            *map(named_column, dict.fromkeys([*left.columns, *joined_df.columns]))
        )
    skew_join_enabled = all(
        left.sparkSession.conf.get(name).lower() == "true"
        for name in _SKEW_JOIN_SETTINGS
    )
    return (splittable_join if skew_join_enabled else salted_join)(
        left, right, keys, how
    )

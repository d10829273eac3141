"""Joins that avoid shuffling a bucketed table.

A catalog table bucketed by a subset of the join keys already has the required partitioning. Only
the other side is shuffled to match, and each task joins one bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from stagewright.session import estimate_num_tasks

# By default, Spark skips the shuffle only if the table is bucketed on all join keys, and uses a
# bucketed scan only when the planner expects a benefit.
BUCKETED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}
_BUCKET_METADATA_KEY = "stagewright.buckets"


@dataclass(frozen=True)
class Buckets:
    """Bucket spec that hash-partitions rows by `columns` into `count` buckets.

    One task processes an entire bucket. If a column may be skewed, add another bucket column.
    """

    count: int
    columns: Sequence[str]

    @classmethod
    def sized_for(cls, df: DataFrame, columns: Sequence[str]) -> "Buckets":
        """Choose a bucket count that bounds the data per task, with at least one per core."""
        return cls(estimate_num_tasks(df), columns)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Buckets | None":
        """Return the bucket spec from column metadata if its columns are a subset of `keys`."""
        specs = (
            field.metadata.get(_BUCKET_METADATA_KEY)
            for field in df.schema
            if field.name in keys
        )
        return next(
            (cls(**spec) for spec in specs if spec and {*spec["columns"]} <= {*keys}),
            None,
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Record this spec in column metadata for joins to use. Filters preserve the metadata."""
        spec = {"count": self.count, "columns": [name.lower() for name in self.columns]}
        return df.withMetadata(spec["columns"][0], {_BUCKET_METADATA_KEY: spec})

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket."""
        return df.repartition(self.count, *self.columns)


def bucket_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys`. If one side has bucket metadata, repartition the other side to match."""
    if buckets := Buckets.of(left, keys):
        return left.join(buckets.align(right), [*keys], how)
    if not (buckets := Buckets.of(right, keys)):
        return left.join(right, [*keys], how)
    if not how.endswith(("semi", "anti")):
        return buckets.align(left).join(right, [*keys], how)
    # Use an outer join because Spark would push a semi or anti join below the repartition.
    right_keys_df = right.select(*keys).distinct().withColumn("_present", lit(True))
    joined_df = buckets.align(left).join(right_keys_df, [*keys], "left")
    return joined_df.filter(isnull("_present") == how.endswith("anti")).drop("_present")

"""Spark settings tuned for the jobs. They affect performance only, never the results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Sorting or aggregating this many rows of a warehouse table takes a few hundred megabytes.
ROWS_PER_TASK = 500_000

# Defaults for the library's own writes; values already set on the session take precedence.
WRITE_SETTINGS = {
    # One account can hold a third of a table, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Decoded rows are several times larger than Parquet files; this estimate drives broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Prefer a shuffled hash join to a sort-merge join when one side's partitions are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Shuffle files are never reused once a table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, Spark averages block sizes above 2,000 partitions, which hides a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The jobs run many short queries. These three settings reduce per-query overhead: skip Python
    # call site capture, cache more generated code, and avoid per-session class loaders in tasks.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one given to spark-submit applies."""
    settings = {**STARTUP_SETTINGS, **WRITE_SETTINGS, **(overrides or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(rows: DataFrame) -> int:
    """Return a task count that uses every core, with at most about `ROWS_PER_TASK` rows each."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(rows.count() / ROWS_PER_TASK))

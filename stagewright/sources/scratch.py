"""Materialise intermediate tables in the cluster's shared checkpoint folder.

A materialised table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimiser actual sizes instead of estimates.
"""

import re
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from stagewright.session import WRITE_SETTINGS, defaults
from stagewright.sources.storage import Storage, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return folder or tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    parent = get_shared_folder(spark)
    return Storage(spark, parent).create_temporary_folder(parent, "stagewright-")


class Workspace:
    """Manages scratch tables, deleting them when the `with` block ends or the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = get_shared_folder(spark)
        self._storage = Storage(spark, self._parent)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard(*self._folders)

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialise `rows` in a scratch table and return a DataFrame that reads from it.

        The `partition_by` column comes last in the result, and filters on it prune partitions.
        """
        folder = self._storage.create_temporary_folder(self._parent, "stagewright-")
        path = join_path(folder, "rows")
        with defaults(self._spark, WRITE_SETTINGS):
            rows.write.parquet(path, partitionBy=partition_by)
        stored_df = self._spark.read.schema(rows.schema).parquet(path)
        self._folders[stored_df] = folder
        return stored_df

    def store_counting(
        self, rows: DataFrame, /, **conditions: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Store `rows` and count the matches for each named condition in the same pass."""
        observation = Observation()
        count_exprs = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        return self.store(rows.observe(observation, *count_exprs)), observation.get

    def discard(self, *tables: DataFrame) -> None:
        """Delete any of `tables` that this workspace stored. They must not be read afterwards."""
        for table in tables:
            if table in self._folders:
                self._storage.remove_temporary_folder(self._folders.pop(table))


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in a scratch table that is deleted when the application exits."""
    return Workspace(rows.sparkSession).store(rows)


def materialise_with_counts(
    rows: DataFrame, /, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialise `rows` and count the matches for each named condition in the same pass."""
    return Workspace(rows.sparkSession).store_counting(rows, **conditions)

"""Raw table history partitioned by load date, so daily jobs touch only the dates they need."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stagewright.schemas import DATE, LOAD_DATE
from stagewright.sources.storage import Storage, join_path


class Archive:
    """A plain Parquet directory partitioned by `load_date`, which is null if `load_ts` is null.

    Any Spark session can read it with partition pruning.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self._schema = StructType([*schema]).add(LOAD_DATE, DATE)

    def store(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`. Duplicate rows are preserved.

        This is a non-destructive dynamic partition overwrite: a replaced partition may be the only
        copy of a delivery, so it is moved to `_replaced`. If interrupted, retry with the same data.
        """
        storage = Storage(self.spark, self.path)
        write_id = uuid.uuid4().hex
        staging_dir, backup_dir = (
            join_path(self.path, name, write_id) for name in ("_drafts", "_replaced")
        )
        dated_df = df.withColumn(LOAD_DATE, col("load_ts").cast(DATE))
        dated_df.hint("rebalance", LOAD_DATE).write.partitionBy(LOAD_DATE).parquet(
            staging_dir
        )
        for partition in storage.data_files(staging_dir):
            if storage.exists(join_path(self.path, partition)):
                storage.make_folder(backup_dir)
                storage.rename(
                    join_path(self.path, partition), join_path(backup_dir, partition)
                )
            storage.rename(
                join_path(staging_dir, partition), join_path(self.path, partition)
            )

    def read(self) -> DataFrame:
        """Read all rows, including the `load_date` column."""
        return self.spark.read.schema(self._schema).parquet(self.path)

    def read_recent(self, start_date: date | None = None) -> DataFrame:
        """Read raw rows loaded on or after `start_date`, which defaults to the latest load date."""
        df = self.read()
        # Partition pruning needs a literal; Spark finds the latest date without decoding any rows.
        start_date = start_date or df.select(F.max(LOAD_DATE)).first()[0]
        return df.filter(col(LOAD_DATE) >= lit(start_date)).drop(LOAD_DATE)

"""Archive the raw fee history by load date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from stagewright.functions.totals import total
from stagewright.operators.filters import is_complete, max_load_day
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY, LOAD_DATE
from stagewright.sources.archive import Archive
from stagewright.sources.scratch import materialise


def fee_load_archive(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Write the raw fees to `raw_fees_archive`, overwriting the load dates present in the input.

    Other dates are unchanged, so `raw_fees` may contain the full history or a single delivery. With
    `Settings.from_archive`, the fee loads then read only the dates that they merge.
    """
    run = Run(spark, data_dir, settings)
    archive = run.archive("raw_fees")
    archive.store(run.read("raw_fees"))
    return summarise_archive(archive)


def summarise_archive(archive: Archive) -> DataFrame:
    """Return the row count, count of rows with a complete key, and fee total per load date."""
    daily_stats = materialise(
        archive.read()
        .groupBy(LOAD_DATE)
        .agg(
            count("*").alias("row_count"),
            count_if(is_complete(FEE_KEY)).alias("keyed_rows"),
            total("fee_value").alias("fee_total"),
        )
    )
    is_latest = col(LOAD_DATE) == max_load_day(daily_stats, LOAD_DATE)
    return daily_stats.withColumn("is_latest", coalesce(is_latest, lit(False)))

"""Streaming deduplication of redelivered fee lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY
from stagewright.streaming.feed import StreamContext

LINE_DEDUP_KEY = (*FEE_KEY, "fee_value", "file_name")


def stream_fee_deduplicate(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Append each fee line to `distinct_fees` when first seen; corrections count as new lines.

    A streaming `dropDuplicates` would shuffle every duplicate of a line to one task, whereas
    partial aggregation combines duplicates before the shuffle. The job therefore tracks each
    line's first and last batch timestamps, and emits it only in the batch where they are equal.
    """
    run = Run(spark, data_dir, settings)
    stream_ctx = StreamContext(run, "stream_fee_deduplicate")
    lines_df = stream_ctx.stream("raw_fees").select(*LINE_DEDUP_KEY)
    target_table = run.table("distinct_fees").create_if_missing(lines_df.schema)
    # In a stream, `current_timestamp` is the checkpointed batch time, so it is stable on retry.
    flagged_df = (
        lines_df.withColumn("seen", current_timestamp())
        .groupBy(*LINE_DEDUP_KEY)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )
    stream_ctx.consume_updates(flagged_df.filter("is_new"), target_table.append)
    return target_table.read()

"""Streaming monitors for feed ingestion: hourly error rates and load sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from stagewright.functions.calendar import to_epoch_seconds_ntz, hour_start
from stagewright.functions.totals import total
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.joins import enrich
from stagewright.operators.merge import upsert
from stagewright.operators.shaping import union_tagged
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import MONEY_TOTAL, STRING, TIMESTAMP_NTZ, LONG, build_schema
from stagewright.sources.scratch import Workspace
from stagewright.sources.tables import RunId
from stagewright.streaming.feed import StreamContext

MONITORED_TABLES = ("raw_fees", "raw_pnl")
LOAD_SESSIONS_SCHEMA = build_schema(
    file_name=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    row_count=LONG,
    fee_total=MONEY_TOTAL,
)
START_MONTH_PARTITION_EXPR = "LEFT(CAST(session_start AS STRING), 7)"


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    min_rows: int = 20,
    one_in: int = 20,
) -> DataFrame:
    """Upsert hourly validation error metrics for the fee and P&L feeds into `hourly_errors`.

    Late-arriving rows count towards the hour of their `load_ts`. An hour is flagged with an alert
    if it has at least `min_rows` rows and its error rate exceeds 1 / `one_in`.
    """
    run = Run(spark, data_dir, settings)
    stream_ctx = StreamContext(run, "stream_error_monitor")
    columns = ["load_ts", "validation_errors"]
    loads_df = union_tagged(
        {name: stream_ctx.stream(name).select(columns) for name in MONITORED_TABLES}
    )
    row_count = count("*")
    error_count = count("validation_errors")
    metrics = {
        "row_count": row_count,
        "error_rows": error_count,
        "error_rate": error_count / row_count,
        "alert": (row_count >= min_rows) & (error_count * one_in > row_count),
    }
    hourly_df = (
        drop_null_keys(loads_df, ["load_ts"])
        .groupBy("table_name", hour_start(col("load_ts")).alias("hour_start"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    table = run.table("hourly_errors").create_if_missing(hourly_df.schema)

    def upsert_hourly_metrics(updates_df: DataFrame, batch_id: RunId) -> None:
        merge_keys = ["table_name", "hour_start"]
        table.rewrite(
            lambda existing_df: upsert(
                existing_df, updates_df, merge_keys, list(metrics)
            ),
            batch_id,
        )

    stream_ctx.consume_updates(hourly_df, upsert_hourly_metrics)
    return table.read()


def stream_load_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionise each fee file's rows into `load_sessions` to detect reloads and split loads.

    Inactivity longer than `gap` starts a new session. A late row may extend a session or merge two,
    which Spark's session windows allow only within a watermark. The table is partitioned by session
    start month, and a micro-batch rewrites only the partitions where it adds or changes a session.
    """
    run = Run(spark, data_dir, settings)
    sessions_table = run.table("load_sessions").create_if_missing(
        LOAD_SESSIONS_SCHEMA, START_MONTH_PARTITION_EXPR
    )

    def merge_batch(batch_df: DataFrame, batch_id: RunId) -> None:
        with Workspace(batch_df.sparkSession) as workspace:
            incoming_df = workspace.store(merge_sessions(batch_df, gap))
            sessions_table.rewrite(
                lambda existing_df: merge_sessions(
                    existing_df.unionByName(incoming_df), gap
                ),
                batch_id,
                touching=incoming_df.unionByName(
                    _find_sessions_within_gap(sessions_table.read(), incoming_df, gap)
                ),
            )

    stream_ctx = StreamContext(run, "stream_load_sessions")
    single_row_sessions_df = drop_null_keys(
        stream_ctx.stream("raw_fees"), ["file_name", "load_ts"]
    ).select(
        "file_name",
        col("load_ts").alias("session_start"),
        col("load_ts").alias("session_end"),
        lit(1).alias("row_count"),
        col("fee_value").alias("fee_total"),
    )
    stream_ctx.consume(single_row_sessions_df, merge_batch)
    return sessions_table.read()


def merge_sessions(sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each file's sessions that overlap or are at most `gap` apart.

    Sessions that start in the same time bucket of width `gap` always merge, so they are aggregated
    before the shuffle. The window then processes one row per bucket, regardless of file size.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("row_count").alias("row_count"),
        total("fee_total").alias("fee_total"),
    ]
    start_seconds = to_epoch_seconds_ntz(col("session_start"))
    buckets_df = sessions_df.groupBy(
        "file_name", floor(start_seconds / gap.total_seconds())
    ).agg(*agg_exprs)

    file_window = Window.partitionBy("file_name").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "opens", col("session_start") > max_previous_end + lit(gap)
    )
    numbered_df = flagged_df.withColumn(
        "session_no", count_if("opens").over(file_window)
    )
    return (
        numbered_df.groupBy("file_name", "session_no")
        .agg(*agg_exprs)
        .drop("session_no")
    )


def _find_sessions_within_gap(
    existing_df: DataFrame, incoming_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return existing sessions within `gap` of the time range of their file's incoming rows."""
    time_ranges_df = incoming_df.groupBy("file_name").agg(
        (F.min("session_start") - lit(gap)).alias("earliest"),
        (F.max("session_end") + lit(gap)).alias("latest"),
    )
    joined_df = enrich(existing_df, time_ranges_df, ["file_name"])
    within_gap_df = joined_df.filter(
        "session_end >= earliest AND session_start <= latest"
    )
    return within_gap_df.select(existing_df.columns)

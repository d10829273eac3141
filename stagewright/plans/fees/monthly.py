"""Maintenance jobs for a large fee staging table partitioned by month in the catalog.

Both jobs write to two tables. The first write records what the second must do, so after an
interruption the next run, from any session and for any date, completes it before continuing.
"""

import json
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
)

from stagewright.functions.calendar import period_month
from stagewright.functions.totals import count_or_zero, money_or_zero, total
from stagewright.operators.buckets import Buckets
from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.joins import matched
from stagewright.operators.merge import (
    DuplicateKeyPolicy,
    is_inserted_as_of,
    upsert_audited,
)
from stagewright.operators.shaping import create_empty_df, union_all, union_tagged
from stagewright.plans.fees.loads import (
    FEE_VALUE_COLUMNS,
    LAST_MERGED_DAY_KEY,
    LATEST_FEE_ORDER,
    categorise_fees,
    last_merged_day,
    read_fees_loaded_after,
)
from stagewright.plans.run import Run, Settings
from stagewright.plans.targets import MONTH_PARTITION_EXPR, with_month_column
from stagewright.schemas import (
    DATE,
    FEE_KEY,
    LOAD_DATE,
    MONEY_TOTAL,
    STRING,
    LONG,
    build_schema,
)
from stagewright.sources.named_tables import NamedTable
from stagewright.sources.scratch import Workspace
from stagewright.sources.tables import RunId

MERGE_LOG_SCHEMA = build_schema(
    load_date=DATE,
    period=STRING,
    inserted_rows=LONG,
    updated_rows=LONG,
    row_count=LONG,
    fee_total=MONEY_TOTAL,
)
_LAST_MERGE = "last_merge"
_OPEN_MOVE = "open_move"


def create_monthly_table(
    name: str, df: DataFrame, buckets: Buckets | None = None
) -> NamedTable:
    """Create a catalog table from `df`, partitioned by `period_month`.

    The partition value is the period if valid, otherwise 'other'. The original period is stored in
    the data files, so null, empty and malformed values are read back unchanged.
    """
    return NamedTable.create(name, df, {"period_month": MONTH_PARTITION_EXPR}, buckets)


def create_merge_log(spark: SparkSession, name: str) -> NamedTable:
    """Create an empty log table for `partitioned_fee_merge`."""
    return NamedTable.create(name, create_empty_df(spark, MERGE_LOG_SCHEMA))


def partitioned_fee_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    namespace: str,
    fees_table: str = "fees",
    log_table: str = "merge_log",
    merged_through: date | None = None,
) -> DataFrame:
    """Upsert each load day after the last merged day into a catalog table and log merge metrics.

    Days are merged oldest first. Each uses its own latest record per key and rewrites only the
    affected month partitions. `log_table` gets one row per day and period, with the inserted and
    matched row counts and the period's post-merge count and total; the full log is returned. A day
    that has not ended by the run time is merged again by later runs. The first run requires
    `merged_through`.
    """
    run = Run(
        spark, data_dir, settings.with_targets(stage_fees=f"{namespace}.{fees_table}")
    )
    merge_log = NamedTable(spark, f"{namespace}.{log_table}").recover()
    stage = run.target("stage_fees")
    _log_last_merge(stage, merge_log)
    with Workspace(spark) as workspace:
        updates = _get_latest_fees_by_day(
            run, last_merged_day(run, merged_through), workspace
        )
        partitions = stage.partitions_by(
            updates.select(*FEE_KEY, LOAD_DATE), col(LOAD_DATE)
        )
        load_days = sorted(partitions.select(LOAD_DATE).distinct().collect())
        pending_days = [
            day for (day,) in load_days if not stage.has_applied(_day_run_id(run, day))
        ]
        expected_version = None
        for index, day in enumerate(pending_days):
            # Count matches for all days at once; recount only after a concurrent write.
            if (version := stage.version()) != expected_version:
                is_pending = col(LOAD_DATE).isin(pending_days[index:])
                pending, affected = updates.filter(is_pending), partitions.filter(
                    is_pending
                )
                match_counts = _count_matches_by_day(
                    run, stage, pending, affected.drop(LOAD_DATE), workspace
                )
            _merge_day(run, stage, day, updates, match_counts, partitions)
            _log_last_merge(stage, merge_log)
            expected_version = version + 1
    return merge_log.read()


def fee_retention_move(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    namespace: str,
    recent_table: str = "recent",
    history_table: str = "history",
    retention_months: int = 12,
) -> DataFrame:
    """Archive months outside the retention window from `recent_table` to `history_table`.

    The `retention_months` months before the run month are retained, along with later months and
    rows without a valid period. Writes to `history_table` are append-only. An expired partition of
    `recent_table` is cleared only after its rows are archived; other partitions are untouched.
    Returns each table's row count, account count and fee total per period.
    """
    source, sink = (
        NamedTable(spark, f"{namespace}.{name}")
        for name in (recent_table, history_table)
    )
    _resume_pending_move(
        with_month_column(source.recover()), with_month_column(sink.recover())
    )

    cutoff_month = (
        settings.run_time.year * 12 + settings.run_time.month - 1 - retention_months
    )
    is_expired = coalesce(period_month() < cutoff_month, lit(False))
    with Workspace(spark) as workspace:
        expired_periods = source.read().select("period").distinct().filter(is_expired)
        partitions, counts = workspace.store_counting(expired_periods, months=lit(True))
        if counts["months"]:
            _move_expired_rows(source, sink, partitions, is_expired)

    def summarise_by_period(table: NamedTable) -> DataFrame:
        return (
            table.read()
            .groupBy("period")
            .agg(
                count("*").alias("row_count"),
                count_distinct("internal_mid").alias("accounts"),
                total("fee_value").alias("fee_total"),
            )
        )

    return union_tagged(
        {
            recent_table: summarise_by_period(source),
            history_table: summarise_by_period(sink),
        }
    )


def _get_latest_fees_by_day(
    run: Run, merged_through: date, workspace: Workspace
) -> DataFrame:
    """Return the latest categorised fee per key and load day after `merged_through`, in one scan."""
    fees = drop_null_keys(read_fees_loaded_after(run, merged_through), FEE_KEY).select(
        *FEE_KEY, *LATEST_FEE_ORDER
    )
    dated_fees = fees.withColumn(LOAD_DATE, col("load_ts").cast(DATE))
    latest_fees = latest_per_key(
        dated_fees, [LOAD_DATE, *FEE_KEY], LATEST_FEE_ORDER
    ).drop("load_ts")
    return workspace.store(
        categorise_fees(latest_fees, run.read("fee_dimension")), partition_by=LOAD_DATE
    )


def _count_matches_by_day(
    run: Run,
    stage: NamedTable,
    updates: DataFrame,
    partitions: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Count the target rows each day's updates will match, in one scan of the affected partitions.

    Updated and inserted rows can both be matched by later merges. An existing key therefore always
    matches its current rows; a new key matches none on its first day and one on each later day.
    """
    key_window = Window.partitionBy(*FEE_KEY)
    previously_inserted = (col(LOAD_DATE) > F.min(LOAD_DATE).over(key_window)).cast(
        LONG
    )
    match_count = coalesce(F.max("held").over(key_window), previously_inserted).alias(
        "matches"
    )
    with stage.in_place(partitions) as staged:
        matched_rows = matched(
            staged.filter(is_inserted_as_of(run.time)).select(*FEE_KEY),
            updates,
            FEE_KEY,
        )
        existing_counts = matched_rows.groupBy(*FEE_KEY).agg(count("*").alias("held"))
        combined = union_all([updates.select(*FEE_KEY, LOAD_DATE), existing_counts])
        daily_counts = combined.select(*FEE_KEY, match_count, LOAD_DATE).filter(
            isnotnull(LOAD_DATE)
        )
        return workspace.store(daily_counts, partition_by=LOAD_DATE)


def _day_run_id(run: Run, day: date) -> RunId:
    return run.id(f"partitioned_fee_merge.{day}")


def _merge_day(
    run: Run,
    stage: NamedTable,
    day: date,
    updates: DataFrame,
    match_counts: DataFrame,
    partitions: DataFrame,
) -> None:
    """Merge one load day. Its counts cannot be derived later, so they are committed with the data."""
    merge_id = uuid.uuid4().hex
    is_day_complete = day < run.settings.run_time.date()
    state = {_LAST_MERGE: merge_id} | (
        {LAST_MERGED_DAY_KEY: day.isoformat()} if is_day_complete else {}
    )
    day_filter = col(LOAD_DATE) == day
    updates, match_counts = updates.filter(day_filter).drop(
        LOAD_DATE
    ), match_counts.filter(day_filter)

    def count_and_merge(staged: DataFrame) -> DataFrame:
        match_counts.groupBy(LOAD_DATE, "period").agg(
            count_if(col("matches") == 0).alias("inserted_rows"),
            count_or_zero(F.sum("matches")).alias("updated_rows"),
        ).write.parquet(stage.side_folder(merge_id))
        matched_keys = match_counts.filter(col("matches") > 0)
        return upsert_audited(
            staged,
            updates,
            FEE_KEY,
            FEE_VALUE_COLUMNS,
            run.time,
            DuplicateKeyPolicy.NEVER,
            matched_keys,
        )

    stage.rewrite(
        count_and_merge,
        _day_run_id(run, day),
        partitions.filter(day_filter).drop(LOAD_DATE),
        state,
    )


def _log_last_merge(stage: NamedTable, merge_log: NamedTable) -> None:
    merge_id = stage.state().get(_LAST_MERGE)
    run_id = RunId("partitioned_fee_merge", merge_id)
    if merge_id is None or merge_log.has_applied(run_id):
        return
    counts = stage.spark.read.schema(MERGE_LOG_SCHEMA).parquet(
        stage.side_folder(merge_id)
    )
    by_period = stage.read(touching=counts.select("period")).groupBy("period")
    totals = by_period.agg(count("*").alias("rows"), F.sum("fee_value").alias("amount"))
    metrics = {"row_count": count_or_zero("rows"), "fee_total": money_or_zero("amount")}
    merge_log.append(counts.join(totals, "period", "left").withColumns(metrics), run_id)


def _move_expired_rows(
    source: NamedTable, sink: NamedTable, partitions: DataFrame, is_expired: Column
) -> None:
    move_id = RunId("fee_retention_move", uuid.uuid4().hex)
    source.remember({_OPEN_MOVE: json.dumps(move_id)})
    sink.append(source.read(touching=partitions).filter(is_expired), move_id)
    source.rewrite(lambda df: df.filter(~is_expired), move_id, partitions)


def _resume_pending_move(source: NamedTable, sink: NamedTable) -> None:
    """Complete an interrupted move.

    Only rows already copied are deleted, as other jobs may have since added to the same partitions.
    """
    move_json = source.state().get(_OPEN_MOVE)
    move_id = RunId(*json.loads(move_json)) if move_json else None
    if move_id is None or source.has_applied(move_id) or not sink.has_applied(move_id):
        return
    copied = sink.appended_by(move_id)
    if copied.isEmpty():
        raise ValueError(
            f"{sink.name} was rewritten in the middle of a move from {source.name}"
        )
    source.rewrite(
        lambda df: df.exceptAll(copied.select(df.columns)),
        move_id,
        copied.select("period"),
    )

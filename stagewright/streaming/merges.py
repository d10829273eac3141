"""Streaming jobs that merge each micro-batch into a target table.

The target already stores the latest record per key, so these jobs need no streaming state or
watermark: each incoming row is compared with the stored record, however late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stagewright.operators.filters import is_complete, drop_null_keys
from stagewright.operators.merge import upsert_if_newer
from stagewright.operators.tally import PartitionRowCounter
from stagewright.plans.fees.loads import (
    LATEST_FEE_ORDER,
    categorise_fees,
    get_latest_fees,
)
from stagewright.plans.merchants.rate_changes import update_rate_change_dates
from stagewright.plans.profit.history import LATEST_PNL_ORDER
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.plans.targets import MONTH_PARTITION_EXPR
from stagewright.schemas import FEE_KEY, PNL_KEY
from stagewright.sources.tables import RunId
from stagewright.streaming.feed import StreamContext


def stream_fee_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Upsert the latest raw fee per key, with its categories, into `current_fees`.

    Rows with an incomplete key or no load timestamp go to `rejected_fees`.
    """
    run = Run(spark, data_dir, settings)
    target_table = run.target("current_fees")
    dimension_df = run.read("fee_dimension")
    is_valid = is_complete([*FEE_KEY, "load_ts"])

    def merge_batch(batch_df: DataFrame, batch_id: RunId) -> None:
        # Writing the rejects also counts the valid rows, unless a replayed batch skips that write.
        rejected_table = run.table("rejected_fees")
        row_counter = PartitionRowCounter(batch_df, MONTH_PARTITION_EXPR, is_valid)
        is_replay = rejected_table.exists() and rejected_table.has_applied(batch_id)
        run.append("rejected_fees", row_counter.rows.filter(~is_valid), batch_id)
        valid_df = batch_df.filter(is_valid)
        latest_df = categorise_fees(get_latest_fees(valid_df), dimension_df)
        target_table.rewrite(
            lambda target_df: upsert_if_newer(
                target_df, latest_df, FEE_KEY, LATEST_FEE_ORDER
            ),
            batch_id,
            touching=valid_df.select(*FEE_KEY),
            merge_keys=FEE_KEY,
            unique_keys=True,
            tally=None if is_replay else row_counter,
        )

    stream_ctx = StreamContext(run, "stream_fee_merge")
    stream_ctx.consume(stream_ctx.stream("raw_fees"), merge_batch)
    return target_table.read()


def stream_pnl_history(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Upsert streamed P&L records into `current_pnl`, which is seeded from the staged history.

    A streamed record always replaces a staged one, even if it has no timestamp. Among streamed
    records, the latest is kept.
    """
    run = Run(spark, data_dir, settings)
    target_table = run.target("current_pnl")
    order_by = ["streamed", *LATEST_PNL_ORDER]

    def merge_batch(batch_df: DataFrame, batch_id: RunId) -> None:
        target_table.rewrite(
            lambda target_df: upsert_if_newer(target_df, batch_df, PNL_KEY, order_by),
            batch_id,
            touching=batch_df,
            merge_keys=PNL_KEY,
        )

    stream_ctx = StreamContext(run, "stream_pnl_history")
    pnl_df = drop_null_keys(stream_ctx.stream("raw_pnl"), PNL_KEY).withColumn(
        "streamed", lit(True)
    )
    stream_ctx.consume(pnl_df.select(*PNL_KEY, *order_by), merge_batch)
    return target_table.read().drop("streamed")


def stream_rate_change(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Advance the rate-change dates in `stage_merchant_status` as account rows arrive."""
    run = Run(spark, data_dir, settings)
    target_table = run.target("stage_merchant_status")

    def merge_batch(batch_df: DataFrame, batch_id: RunId) -> None:
        target_table.rewrite(
            lambda target_df: update_rate_change_dates(target_df, batch_df, run.time),
            batch_id,
        )

    stream_ctx = StreamContext(run, "stream_rate_change")
    required_columns = ["merchant_mid", "open_closed", "test_account", "rate_change_ts"]
    stream_ctx.consume(
        stream_ctx.stream("raw_accounts").select(*required_columns), merge_batch
    )
    return target_table.read()

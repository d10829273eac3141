"""Merge loaded fee lines into `stage_fees`."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.joins import (
    MATCH_COL,
    join_small_dimension,
    lookup_first_match,
    matched_value,
    find_common_keys,
)
from stagewright.operators.merge import (
    DuplicateKeyPolicy,
    find_conflicting_rows,
    is_inserted_as_of,
    upsert_audited,
)
from stagewright.operators.slices import Slices
from stagewright.plans.fees.categories import fee_definitions
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings, StrictModeError
from stagewright.schemas import ACCOUNT_KEY, CATEGORY_COLUMNS, FEE_KEY, LINEAGE_COLUMNS
from stagewright.sources.scratch import materialise

FEE_VALUE_COLUMNS = ("fee_value", *CATEGORY_COLUMNS)
LATEST_FEE_ORDER = ("load_ts", "fee_value")
# The watermark (last merged load date) of the staging table in the sample warehouses.
DRY_RUN_MERGED_THROUGH = date(2024, 1, 26)
# The table state key that stores the watermark.
LAST_MERGED_DAY_KEY = "last_merged_day"


def get_latest_fees(raw_fees: DataFrame) -> DataFrame:
    """Return the key, `fee_value` and `load_ts` of the latest row for each non-null key."""
    fees = drop_null_keys(raw_fees, FEE_KEY).select(*FEE_KEY, "fee_value", "load_ts")
    return latest_per_key(fees, FEE_KEY, LATEST_FEE_ORDER)


def categorise_fees(fees: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join categories by fee id without duplicating rows. Unmatched fees get null categories."""
    return join_small_dimension(fees, fee_definitions(dimension), ["fee_id"])


def merge_fees(
    staged: DataFrame,
    latest_fees: DataFrame,
    as_of: Column,
    columns: Sequence[str] = FEE_VALUE_COLUMNS,
) -> DataFrame:
    """Return `staged` after an audited upsert of `latest_fees`, which must have one row per key."""
    source = latest_fees.select(*FEE_KEY, *columns)
    return upsert_audited(
        staged, source, FEE_KEY, columns, as_of, DuplicateKeyPolicy.NEVER
    )


def last_merged_day(run: Run, merged_through: date | None) -> date:
    """Return the `stage_fees` watermark, or else `merged_through`. Only a dry run may lack both."""
    stage_table = run.published("stage_fees")
    if stage_table and (watermark := stage_table.state().get(LAST_MERGED_DAY_KEY)):
        return date.fromisoformat(watermark)
    if merged_through is None and (stage_table or run.settings.output_dir):
        raise ValueError(
            "stage_fees has not stored its last merged day yet; give merged_through"
        )
    return merged_through or DRY_RUN_MERGED_THROUGH


def read_fees_loaded_after(run: Run, day: date) -> DataFrame:
    """Read the raw fees with a load date after `day`."""
    return run.read_recent("raw_fees", day + timedelta(days=1))


def pending_fees(run: Run, merged_through: date) -> DataFrame:
    """Return the latest categorised row per key among fees loaded after `merged_through`."""
    return categorise_fees(
        get_latest_fees(read_fees_loaded_after(run, merged_through)),
        run.read("fee_dimension"),
    )


def fee_incremental_load(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Categorise the fees from the latest load date and merge them into `stage_fees`.

    The input is not deduplicated, so duplicate fee lines or dimension entries produce multiple
    source rows. For a new key, all are inserted. For an existing key they conflict: they are
    written to `fee_load_conflicts` and skipped, or in strict mode fail the run before any write.
    """
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_fees")
    run_id = run.id("fee_incremental_load")
    if not stage_table.has_applied(run_id):
        daily_fees = drop_null_keys(run.read_recent("raw_fees"), FEE_KEY).drop(
            *LINEAGE_COLUMNS
        )
        source = materialise(
            join_small_dimension(daily_fees, run.read("fee_dimension"), ["fee_id"])
        )

        def report_conflicts_and_merge(staged: DataFrame) -> DataFrame:
            match_candidates = staged.filter(is_inserted_as_of(run.time))
            existing_keys = None
            if settings.strict or not Slices.of(staged, FEE_KEY):
                # Only the strict check and a join-based merge reuse the staged keys.
                match_candidates = existing_keys = materialise(
                    find_common_keys(match_candidates, source, FEE_KEY)
                )
            conflicts = find_conflicting_rows(match_candidates, source, FEE_KEY)
            if settings.strict and (example := conflicts.select(*FEE_KEY).first()):
                raise StrictModeError(
                    f"source rows conflict, for example on {example.asDict()}"
                )
            run.save("fee_load_conflicts", conflicts)
            return upsert_audited(
                staged,
                source,
                FEE_KEY,
                FEE_VALUE_COLUMNS,
                run.time,
                DuplicateKeyPolicy.SKIP,
                existing_keys,
            )

        stage_table.rewrite(
            report_conflicts_and_merge,
            run_id,
            source.select(*FEE_KEY),
            merge_keys=FEE_KEY,
        )
    return stage_table.read().drop(*LINEAGE_COLUMNS)


def fee_catch_up_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    merged_through: date | None = None,
) -> DataFrame:
    """Recover from missed runs by merging all load dates after the watermark in one pass.

    The new watermark is committed atomically with the rows, so the two stay in sync. It advances to
    the latest load date before the run date, which is still incomplete. Future-dated rows are
    therefore merged without causing later loads to be skipped. The first run requires
    `merged_through`.
    """
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_fees")
    merged_through = last_merged_day(run, merged_through)
    load_date = col("load_ts").cast("date")
    is_before_run_date = load_date < settings.run_time.date()
    new_fees = read_fees_loaded_after(run, merged_through)
    row_count, new_watermark = new_fees.agg(
        count("*"), F.max(when(is_before_run_date, load_date))
    ).first()
    if row_count:
        pending = materialise(pending_fees(run, merged_through))
        stage_table.rewrite(
            lambda staged: merge_fees(staged, pending, run.time),
            touching=pending.select(*FEE_KEY),
            state={LAST_MERGED_DAY_KEY: (new_watermark or merged_through).isoformat()},
            merge_keys=FEE_KEY,
        )
    return stage_table.read().drop(*LINEAGE_COLUMNS)


def first_staged_match(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Join each raw fee to its account's first staged fee and route it by whether a match exists.

    The `new` and `existing` partitions of `routed_fees` are written in one pass.
    """
    run = Run(spark, data_dir, settings)
    detail_columns = ["period", "fee_id", "fee_value"]
    staged = run.read("stage_fees").select(*ACCOUNT_KEY, "insert_ts", *detail_columns)
    incoming = run.read("raw_fees").select(*ACCOUNT_KEY, *detail_columns)
    joined = lookup_first_match(
        incoming, staged, ACCOUNT_KEY, ["insert_ts", *detail_columns]
    )
    routed = joined.select(
        *ACCOUNT_KEY,
        *detail_columns,
        when(isnull(MATCH_COL), "new").otherwise("existing").alias("route"),
        *[matched_value(name).alias(f"staged_{name}") for name in detail_columns],
    )
    output_table = run.table("routed_fees").create_if_missing(
        routed.schema, partition_by="route"
    )
    output_table.overwrite(routed)
    return output_table.read()

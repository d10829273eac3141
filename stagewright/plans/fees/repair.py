"""Deduplicate and repair `stage_fees` so that it remains a valid merge target."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import is_complete, drop_null_keys
from stagewright.operators.joins import enrich, matched, anti_join
from stagewright.operators.merge import is_inserted_as_of
from stagewright.operators.shaping import union_all, union_tagged
from stagewright.plans.fees.loads import FEE_VALUE_COLUMNS
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY, LINEAGE_COLUMNS
from stagewright.sources.scratch import materialise

_DEDUP_ORDER = ("update_ts", *FEE_VALUE_COLUMNS)


def repair_fees(staged: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Return the repaired rows and the distinct removed rows with their `reason` and `copies`.

    Keeps the most recently updated row per key, with the key's earliest valid insert timestamp.
    Only rows with duplicate keys are compared; all others skip deduplication.
    """
    valid_key_rows = drop_null_keys(staged, FEE_KEY)
    duplicate_keys = materialise(
        valid_key_rows.groupBy(*FEE_KEY).count().filter(col("count") > 1)
    )
    copy_count = count("*").alias("copies")
    duplicate_rows = materialise(
        matched(staged, duplicate_keys, FEE_KEY).groupBy(staged.columns).agg(copy_count)
    )

    valid_insert_ts = when(is_inserted_as_of(as_of), col("insert_ts"))
    deduplicated = latest_per_key(
        duplicate_rows.drop("copies"),
        FEE_KEY,
        _DEDUP_ORDER,
        usable=F.min(valid_insert_ts),
    )
    unique_rows = anti_join(valid_key_rows, duplicate_keys, FEE_KEY).withColumn(
        "usable", valid_insert_ts
    )
    repaired = union_all([unique_rows, deduplicated]).withColumn(
        "insert_ts", coalesce("usable", as_of)
    )

    dropped_duplicates = (
        union_all([duplicate_rows, deduplicated.withColumn("copies", lit(-1))])
        .groupBy(staged.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    null_key_rows = (
        staged.filter(~is_complete(FEE_KEY)).groupBy(staged.columns).agg(copy_count)
    )
    removed = union_tagged(
        {"incomplete_key": null_key_rows, "repeated_key": dropped_duplicates}, "reason"
    )
    return repaired.drop("usable"), removed


def fee_stage_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Deduplicate `stage_fees` by key and set insert timestamps that later merges can match.

    Removed rows are quarantined in `removed_fees`, where `copies` counts identical rows. Returns
    the repaired table with each key's original row count.
    """
    run = Run(spark, data_dir, settings)
    stage = run.target("stage_fees")
    run_id = run.id("fee_stage_repair")
    if not stage.has_applied(run_id):
        repaired, removed = repair_fees(stage.read(), run.time)
        # Quarantine first, so a failure between the writes leaves the stage intact for a retry.
        run.append("removed_fees", removed.withColumn("removed_ts", run.time), run_id)
        stage.overwrite(repaired, run_id)
    quarantined = run.table("removed_fees").read().filter(col("removed_ts") == run.time)
    original_counts = quarantined.groupBy(*FEE_KEY).agg(
        (F.sum("copies") + 1).alias("copies")
    )
    return enrich(stage.read().drop(*LINEAGE_COLUMNS), original_counts, FEE_KEY).fillna(
        {"copies": 1}
    )

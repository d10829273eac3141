"""Roll back a faulty daily load from `stage_fees`."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from stagewright.operators.filters import drop_null_keys
from stagewright.operators.joins import MATCH_COL, lookup, matched, matched_value
from stagewright.plans.fees.loads import last_merged_day, get_latest_fees
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY, LINEAGE_COLUMNS, TIMESTAMP_NTZ
from stagewright.sources.scratch import Workspace

# The load day that a dry run rolls back in the sample warehouses.
DRY_RUN_ROLLBACK_DAY = date(2023, 12, 30)


def fee_load_rollback(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    withdrawn_day: date | None = None,
    merged_through: date | None = None,
) -> DataFrame:
    """Roll back one load day in `stage_fees`, restoring the affected keys from other loads.

    Each key reverts to the amount in its latest record from any other day up to `merged_through`,
    which defaults to the table's last merged day. Keys with no such record are deleted. No rows
    are inserted and the raw table is unchanged. The original version of each deleted or updated row
    is first appended to `rolled_back_fees` with its `action`; the stage is then updated atomically.
    """
    run = Run(spark, data_dir, settings)
    if withdrawn_day is None and (settings.output_dir or settings.named_targets):
        raise ValueError("say which load day to back out: give withdrawn_day")
    withdrawn_day, stage = withdrawn_day or DRY_RUN_ROLLBACK_DAY, run.target(
        "stage_fees"
    )
    run_id = run.id(f"fee_load_rollback.{withdrawn_day}")
    restored_value = matched_value("fee_value")
    action = (
        when(isnull(MATCH_COL), lit(None))
        .when(isnull(matched_value("load_ts")), "removed")
        .when(~restored_value.eqNullSafe(col("fee_value")), "changed")
    )

    def audit_and_restore(staged: DataFrame) -> DataFrame:
        joined = lookup(staged, replacements, FEE_KEY)
        audit_columns = {
            "action": action,
            "withdrawn_day": lit(withdrawn_day),
            "run_ts": run.time,
        }
        affected = (
            lookup(staged, replacements, FEE_KEY, "inner")
            .withColumns(audit_columns)
            .drop(MATCH_COL)
        )
        run.append("rolled_back_fees", affected.filter(isnotnull("action")), run_id)
        updates = {"fee_value": restored_value, "update_ts": run.time}
        return joined.filter(~action.eqNullSafe("removed")).withColumns(
            {
                c: when(action == "changed", value).otherwise(col(c))
                for c, value in updates.items()
            }
        )

    if not stage.has_applied(run_id):
        last_day = merged_through or last_merged_day(run, None)
        with Workspace(spark) as workspace:
            replacements = _find_replacements(
                run.read("raw_fees"), withdrawn_day, last_day, workspace
            )
            stage.rewrite(
                audit_and_restore, run_id, touching=replacements.select(*FEE_KEY)
            )
    return stage.read().drop(*LINEAGE_COLUMNS)


def _find_replacements(
    raw_fees: DataFrame, withdrawn_day: date, last_day: date, workspace: Workspace
) -> DataFrame:
    """Return each key loaded on `withdrawn_day` with its replacement `fee_value` and `load_ts`.

    Both are null if the key has no replacement.
    """
    is_withdrawn = _is_loaded_by(withdrawn_day) & ~_is_loaded_by(
        withdrawn_day - timedelta(days=1)
    )
    withdrawn_rows = drop_null_keys(raw_fees, FEE_KEY).filter(is_withdrawn)
    affected_keys = workspace.store(withdrawn_rows.select(*FEE_KEY).distinct())
    candidates = matched(
        raw_fees.filter(_is_loaded_by(last_day) & ~is_withdrawn), affected_keys, FEE_KEY
    )
    return workspace.store(
        affected_keys.join(get_latest_fees(candidates), [*FEE_KEY], "left")
    )


def _is_loaded_by(day: date) -> Column:
    """Return a predicate for rows loaded on or before `day`.

    Compares the timestamp without casting it to a date, so that the scan can skip row groups.
    """
    return col("load_ts") < lit(day + timedelta(days=1)).cast(TIMESTAMP_NTZ)

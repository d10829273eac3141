"""Sequential job runner that checkpoints progress in a run log so interrupted runs can resume."""

import dataclasses
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import IntegerType

from stagewright.plans.run import Run, Settings
from stagewright.plans.targets import TARGETS
from stagewright.schemas import STRING, TIMESTAMP_NTZ, LONG, build_schema
from stagewright.sources.footers import footer_count, count_from_footers
from stagewright.sources.named_tables import NamedTable
from stagewright.sources.tables import RunId, Table

RUN_LOG_SCHEMA = build_schema(
    run=STRING,
    run_ts=TIMESTAMP_NTZ,
    job=STRING,
    step=IntegerType(),
    row_count=LONG,
    marked_rows=LONG,
)

_logger = logging.getLogger(__name__)


class Step(NamedTuple):
    """A job, its output table, and a criterion for the rows that show the job took effect.

    `marked` is either a condition or the name of a column that is non-null in those rows. A column
    name is cheaper, because non-null counts are available from the Parquet footers.
    """

    job: Callable[[SparkSession, str, Settings], DataFrame]
    table: str
    marked: Column | str


def run_steps(
    run: Run, run_name: str, input_tables: Sequence[str], steps: Sequence[Step]
) -> DataFrame:
    """Validate the inputs, run the steps not yet in `run_log`, and return this run's log entries.

    A failure aborts the remaining steps. If it occurs after a job commits but before its log entry
    is written, the job reruns on restart as a no-op, since its run is already applied to its table.
    """
    run.inputs.check_columns(input_tables)
    settings = dataclasses.replace(
        run.settings, output_dir=run.output_dir, check_inputs=False
    )
    run_log = run.table("run_log").create_if_missing(RUN_LOG_SCHEMA)
    for step_number, step in enumerate(steps, start=1):
        job_name = step.job.__name__
        entry_id = run.id(f"{run_name}/{job_name}")
        if run_log.has_applied(entry_id):
            _logger.info(
                "%s: step %d, %s, has finished before", run_name, step_number, job_name
            )
            continue
        _logger.info("%s: starting step %d, %s", run_name, step_number, job_name)
        table = (
            run.create_target(step.table)
            if step.table in TARGETS
            else run.table(step.table)
        )
        step.job(run.spark, run.inputs.location, settings)
        labels = {
            "run": lit(run_name),
            "run_ts": run.time,
            "job": lit(job_name),
            "step": lit(step_number),
        }
        _log_counts(run_log, entry_id, labels, table, step.marked)
    is_current_run = (col("run") == run_name) & (col("run_ts") == run.time)
    return run_log.read().filter(is_current_run).drop("run", "run_ts").orderBy("step")


def _log_counts(
    run_log: Table,
    entry_id: RunId,
    labels: Mapping[str, Column],
    table: Table | NamedTable,
    marked: Column | str,
) -> None:
    is_column_name = isinstance(marked, str)
    marked_count = footer_count(marked) if is_column_name else count_if(marked)

    def count_and_append() -> None:
        counts_df = (
            table.read()
            .agg(footer_count(), marked_count)
            .toDF("row_count", "marked_rows")
        )
        run_log.append(counts_df.withColumns(labels), entry_id)

    if is_column_name and isinstance(table, Table) and table.has_plain_footers():
        count_from_footers(table.spark, count_and_append)
    else:
        count_and_append()

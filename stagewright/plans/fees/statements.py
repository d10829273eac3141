"""Build one fee statement per account and period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from stagewright.functions.totals import money_or_zero, total
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.groups import BLOCK_ROWS, OrderedGroups, collect_by_key
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings

_STATEMENT_KEY = ("internal_mid", "period")
_SEPARATOR = " | "


def account_fee_statements(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    sheet_lines: int = BLOCK_ROWS,
) -> DataFrame:
    """Write `fee_statements` with sorted line items in a nested array, and return them as text.

    Statements with more than `sheet_lines` lines are split across rows with increasing `part_no`,
    so the table can be written and read regardless of account size. The parts are concatenated
    only in the returned text.
    """
    run = Run(spark, data_dir, settings)
    fees = drop_null_keys(run.read("stage_fees"), _STATEMENT_KEY).select(
        *_STATEMENT_KEY,
        isnull("fee_id").alias("no_id"),
        "fee_id",
        isnull("fee_value").alias("no_value"),
        "fee_value",
    )
    nulls_last_order = ["no_id", "fee_id", "no_value", "fee_value"]
    statement_groups = OrderedGroups(_STATEMENT_KEY, nulls_last_order, sheet_lines)
    statement_parts = collect_by_key(
        fees, statement_groups, struct("fee_id", "fee_value"), "lines"
    )
    return _render_statements(run.save("fee_statements", statement_parts))


def _render_statements(statement_parts: DataFrame) -> DataFrame:
    def add_fee(acc: Column, line: Column) -> Column:
        return money_or_zero(acc + money_or_zero(line["fee_value"]))

    def render_line(line: Column) -> Column:
        fields = [
            coalesce(line[c].cast("string"), lit("NULL"))
            for c in ("fee_id", "fee_value")
        ]
        return concat_ws("=", *fields)

    rendered = statement_parts.select(
        *_STATEMENT_KEY,
        "part_no",
        size("lines").cast("long").alias("line_count"),
        aggregate("lines", money_or_zero(lit(0)), add_fee).alias("fee_total"),
        array_join(transform("lines", render_line), _SEPARATOR).alias("lines"),
    )
    is_single_part = col("part_no") == 0
    part_texts = sort_array(collect_list(struct("part_no", "lines")))["lines"]
    concatenated = (
        rendered.filter(~is_single_part)
        .groupBy(*_STATEMENT_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            total("fee_total").alias("fee_total"),
            array_join(part_texts, _SEPARATOR).alias("lines"),
        )
    )
    return rendered.filter(is_single_part).drop("part_no").unionByName(concatenated)

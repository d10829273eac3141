"""Definitions of the persistent target tables that jobs merge into, and how each is seeded."""

from dataclasses import dataclass

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stagewright import schemas
from stagewright.functions.calendar import PERIOD_PATTERN, is_valid_period
from stagewright.schemas import INPUT_SCHEMAS
from stagewright.sources.named_tables import NamedTable

# The period is part of every fee and P&L key, so a merge touches only the months in its source.
MONTH_PARTITION_EXPR = f"IF(period RLIKE r'{PERIOD_PATTERN}', period, 'other')"


def with_month_column(table: NamedTable) -> NamedTable:
    """Infer the expression for each externally defined partition column with 'month' in its name.

    Existing rows are validated once: the column must equal `period` where the period is valid, and
    hold a single fallback value everywhere else.
    """
    for name in (
        name for name in table.supplied_partitions() if "month" in name.lower()
    ):
        is_valid = is_valid_period().eqNullSafe(True)
        month = col(name).cast("string")
        df = table.read()
        mismatched_df = df.filter(is_valid & ~month.eqNullSafe(col("period")))
        fallback_rows = df.filter(~is_valid).select(month).distinct().take(2) or [
            ("other",)
        ]
        if (
            len(fallback_rows) > 1
            or df.schema[name].dataType != schemas.STRING
            or not mismatched_df.isEmpty()
        ):
            raise ValueError(
                f"say with NamedTable.derive how {table.name} gets its {name}"
            )
        fallback_sql = (
            "NULL" if fallback_rows[0][0] is None else repr(fallback_rows[0][0])
        )
        table.derive(name, MONTH_PARTITION_EXPR.replace("'other'", fallback_sql))
    return table


@dataclass(frozen=True)
class TargetSpec:
    """A target's schema, the input table it is seeded from, and its partitioning."""

    schema: StructType
    seed: str | None = None
    partition_by: str | None = None
    # Whether undeclared columns of the seed table are preserved, except in dry runs.
    keeps_other_columns: bool = False


def _seeded_target(name: str, partition_by: str | None = None) -> TargetSpec:
    return TargetSpec(INPUT_SCHEMAS[name], name, partition_by, keeps_other_columns=True)


TARGETS = {
    "account_roles": TargetSpec(schemas.ACCOUNT_ROLES_SCHEMA, seed="stage_accounts"),
    "stage_accounts": _seeded_target("stage_accounts"),
    "stage_fees": _seeded_target("stage_fees", MONTH_PARTITION_EXPR),
    "categorised_fees": _seeded_target("stage_fees", MONTH_PARTITION_EXPR),
    "current_fees": TargetSpec(
        schemas.CURRENT_FEES_SCHEMA, partition_by=MONTH_PARTITION_EXPR
    ),
    "stage_pnl": _seeded_target("stage_pnl", MONTH_PARTITION_EXPR),
    "current_pnl": TargetSpec(
        schemas.CURRENT_PNL_SCHEMA, seed="stage_pnl", partition_by=MONTH_PARTITION_EXPR
    ),
    "stage_merchant_status": _seeded_target("stage_merchant_status"),
    "stage_tariffs": _seeded_target("stage_tariffs"),
    "stage_managers": TargetSpec(schemas.MANAGERS_SCHEMA),
    "error_report": TargetSpec(schemas.ERROR_REPORT_SCHEMA),
    "merchant_performance": TargetSpec(schemas.MERCHANT_PERFORMANCE_SCHEMA),
    "outlet_rates": TargetSpec(schemas.OUTLET_RATES_SCHEMA),
}

"""Extracts for downstream teams: query results in an agreed schema, and JSON table dumps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagewright.functions.rendering import deserialize_row, serialize_row
from stagewright.operators.shaping import conform_to_schema
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import DATE, STRING, build_schema
from stagewright.sources.warehouse import read_query


@dataclass(frozen=True)
class Extract:
    """A query over `tables` (as `{name}`) with `parameters` (as `:name`), and its target schema."""

    query: str
    tables: Sequence[str]
    schema: StructType
    parameters: Mapping[str, Any] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)


REPRICED_ACCOUNTS = Extract(
    query="""
        SELECT internal_mid, merchant_mid, coalesce(industry_code, 'NULL') AS industry_code,
               CAST(rate_change_ts AS DATE) AS rate_change_date
        FROM {raw_accounts}
        WHERE open_closed = :status AND rate_change_ts >= CAST(:since AS TIMESTAMP_NTZ)
    """,
    tables=["raw_accounts"],
    schema=build_schema(
        internal_mid=STRING,
        merchant_mid=STRING,
        industry_value=STRING,
        rate_change_date=DATE,
        previous_mid_type=STRING,
    ),
    parameters={"status": "Open", "since": date(2023, 7, 1)},
    renames={"industry_code": "industry_value"},
)


def query_source_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    extract: Extract = REPRICED_ACCOUNTS,
) -> DataFrame:
    """Run a parameterised query and conform its result to a target schema.

    The default extract lists open accounts whose rate has changed since a given date.
    """
    run = Run(spark, data_dir, settings)
    tables = {name: run.read(name) for name in extract.tables}
    result = read_query(spark, extract.query, extract.parameters, tables)
    return conform_to_schema(result, extract.schema, extract.renames)


def row_json_dump(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    table: str = "raw_managers",
    indented: bool = False,
) -> DataFrame:
    """Dump a table as JSON Lines to the `TABLE_json` directory, and read it back.

    With `indented`, also write a pretty-printed copy to `TABLE_json_indented`.
    """
    run = Run(spark, data_dir, settings)
    df = run.read(table)
    if indented:
        pretty_json = df.select(
            serialize_row(df.columns, indented=True).alias("row_json")
        )
        run.save(f"{table}_json_indented", pretty_json, "text")
    compact_json = df.select(serialize_row(df.columns).alias("row_json"))
    lines = run.save(f"{table}_json", compact_json, "text")
    parsed = lines.select(
        deserialize_row("row_json", df.schema).alias("row"), "row_json"
    )
    return parsed.select("row.*", "row_json")

"""Tests for plain SQL script exports and atomic export replacement."""

import math
import sqlite3
from collections import defaultdict
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stagewright.operators.packets import batch_by_weight
from stagewright.plans.exchange.scripts import sql_script_export
from stagewright.plans.exchange.statements import batched_export
from stagewright.sources.exports import ExportFolder
from stagewright.sources.storage import Storage
from tests.plans.test_exchange import format_sql_tuple
from tests.support import (
    assert_rows,
    to_multiset,
    query_duckdb,
    records,
    stop_at_call,
    collect_tuples,
)

HEAD = "INSERT INTO my_table (internal_mid, period, fee_id, fee_value, validation_errors) VALUES "
UPSERT_SUFFIX = (
    " ON DUPLICATE KEY UPDATE fee_value = VALUES(fee_value),"
    " validation_errors = VALUES(validation_errors);"
)
LATEST_FEES_QUERY = """
    SELECT internal_mid, period, fee_id, fee_value, validation_errors FROM stage_fees
    WHERE internal_mid || period || fee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY internal_mid, period, fee_id ORDER BY
        update_ts DESC NULLS LAST, fee_value DESC NULLS LAST, validation_errors DESC NULLS LAST) = 1
"""


def read_latest_complete_export(export_dir):
    """Concatenate the scripts in the highest-numbered folder that has a `_SUCCESS` marker."""
    latest_dir = max(Path(export_dir).glob("*/_SUCCESS")).parent
    return "".join(
        path.read_bytes().decode() for path in sorted(latest_dir.glob("*.sql"))
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_exports_each_row_once_within_size_limit(
    request, spark, data, publishing, output_dir
):
    data = request.getfixturevalue(data)
    exported_rows = sql_script_export(spark, data, publishing(data)).collect()
    sql_tuples = {
        row[:3]: format_sql_tuple(row)
        for row in collect_tuples(query_duckdb(data, LATEST_FEES_QUERY))
    }
    expected = [
        (*key, t, len(f"{HEAD}{t}{UPSERT_SUFFIX}".encode()) > 4096)
        for key, t in sql_tuples.items()
    ]
    assert to_multiset([row[:5] for row in exported_rows]) == to_multiset(expected)

    batches = defaultdict(list)
    for row in sorted(row for row in exported_rows if not row.oversized):
        batches[row.statement_id, row.statement_bytes].append(row.sql_tuple)
    statements = {
        key: HEAD + ",".join(batch) + UPSERT_SUFFIX for key, batch in batches.items()
    }
    assert all(
        size == len(text.encode()) <= 4096 for (_, size), text in statements.items()
    )
    payload_bytes = sum(
        len(text.encode()) for batch in batches.values() for text in batch
    )
    assert len(statements) <= math.ceil(payload_bytes / 3000)
    written = read_latest_complete_export(f"{output_dir}/fee_scripts").split(
        f"{UPSERT_SUFFIX}\n"
    )
    assert sorted(text + UPSERT_SUFFIX for text in written[:-1]) == sorted(
        statements.values()
    )


def test_row_one_byte_over_limit_is_reported_and_remaining_rows_load(
    spark, warehouse, publishing, published, output_dir
):
    free_bytes = 300 - len(f"{HEAD}('A','p','8',NULL,''){UPSERT_SUFFIX}")
    messages = {
        "A": "é" + "x" * (free_bytes - 2),
        "B": "é" + "x" * (free_bytes - 1),
        "C": "it's;\nover",
    }
    staged = records(
        "internal_mid validation_errors", *messages.items(), period="p", fee_id=8
    )
    data_dir = warehouse(stage_fees=staged)
    exported_df = sql_script_export(
        spark, data_dir, publishing(data_dir), max_bytes=300
    )
    assert_rows(
        exported_df.filter("statement_bytes = 300").select("internal_mid"), ("A",)
    )
    oversized_df = published("oversized_fees").read()
    assert_rows(oversized_df.select("internal_mid", "needed_bytes"), ("B", 301))

    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(
            HEAD.replace("INSERT INTO", "CREATE TABLE").removesuffix("VALUES ")
        )
        connection.executescript(
            read_latest_complete_export(f"{output_dir}/fee_scripts").replace(
                UPSERT_SUFFIX, ";"
            )
        )
        loaded = dict(
            connection.execute("SELECT internal_mid, validation_errors FROM my_table")
        )
    assert loaded == {key: messages[key] for key in "AC"}


@pytest.mark.parametrize(
    "weight, most_batches", [("0", 130), ("id % 100 + 1", 2100), ("51", 3000)]
)
def test_batches_respect_weight_and_row_limits_and_preserve_rows(
    spark, weight, most_batches
):
    df = spark.range(3000).selectExpr("id % 2000 AS id", f"{weight} AS weight")
    batches = batch_by_weight(df, col("weight"), capacity=100, max_rows=25).collect()
    assert to_multiset([row for batch in batches for row in batch.rows]) == to_multiset(
        df
    )
    assert all(
        len(b.rows) <= 25 and sum(row.weight for row in b.rows) <= 100 for b in batches
    )
    assert len({batch.batch_id for batch in batches}) == len(batches) <= most_batches


def test_row_exceeding_batch_capacity_is_rejected(spark):
    with pytest.raises(ValueError, match="weighs 11"):
        batch_by_weight(spark.range(12), col("id"), capacity=10, max_rows=5)


@pytest.mark.parametrize(
    "step, number, found",
    [("rename", 1, "old"), ("create_text", 1, "old"), ("make_folder", 1, "new")],
)
def test_export_replacement_is_atomic_when_interrupted(
    spark, frame, tmp_path, step, number, found
):
    def make_statements(text):
        return frame("statement STRING", *[(text,)] * 4).repartition(2)

    export = ExportFolder(spark, str(tmp_path), "scripts")
    assert export.current() is None
    export.write_scripts(make_statements("old"))
    with stop_at_call(Storage, step, number):
        export.write_scripts(make_statements("new"))
    assert read_latest_complete_export(export.path) == f"{found}\n" * 4
    assert_rows(spark.read.text(export.current()), *[(found,)] * 4)

    export.write_scripts(make_statements("last"))
    assert (
        "".join(path.read_text() for path in Path(export.path).rglob("*.sql"))
        == "last\n" * 4
    )


def test_batched_export_can_write_sql_scripts(
    spark, awkward_dir, publishing, output_dir
):
    exported_df = batched_export(
        spark, awkward_dir, publishing(awkward_dir), as_scripts=True
    )
    statements = [
        f"{text}\n" for text in dict(row[2:] for row in exported_df.collect()).values()
    ]
    script = read_latest_complete_export(f"{output_dir}/manager_upserts")
    assert len(script) == sum(map(len, statements))
    assert all(statement in script for statement in statements)

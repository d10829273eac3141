import dataclasses
import json
import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.plans.exchange.extracts import (
    REPRICED_ACCOUNTS,
    query_source_extract,
    row_json_dump,
)
from stagewright.plans.exchange.relational import database_upsert_export, import_table
from stagewright.plans.exchange.statements import (
    FEE_UPSERT,
    batched_export,
    dimension_refresh,
    fee_change_export,
)
from stagewright.plans.run import DRY_RUN_SETTINGS, Run
from stagewright.schemas import INPUT_SCHEMAS, MANAGERS_SCHEMA
from stagewright.sources.databases import Database
from tests.support import assert_rows, to_multiset, query_duckdb, collect_tuples

HEAD = "INSERT INTO my_table (relationship_manager_id, name, team) VALUES "
UPSERT_SUFFIX = " ON DUPLICATE KEY UPDATE name = VALUES(name), team = VALUES(team);"


def literal(value):
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "''") + "'"
    )


def format_sql_tuple(row):
    return f"({','.join(map(literal, row))})"


def assert_statement(statement, prefix, expected_tuples, suffix):
    """Assert that the statement is the prefix, the expected tuples in any order, and the suffix."""
    assert statement.startswith(prefix) and statement.endswith(suffix)
    unparsed, remaining = statement[len(prefix) : -len(suffix)] + ",", list(
        expected_tuples
    )
    while unparsed:
        matched = next(text for text in remaining if unparsed.startswith(text + ","))
        remaining.remove(matched)
        unparsed = unparsed[len(matched) + 1 :]
    assert not remaining


def read_statements(directory):
    """Return (batch_id, statement) pairs from all JSON files under the directory, recursively."""
    lines = [
        line
        for path in directory.rglob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    return [(batch["batch_id"], batch["statement"]) for batch in map(json.loads, lines)]


def assert_batches(exported_rows, statements, batch_size, prefix, suffix):
    batches = defaultdict(list)
    for row in exported_rows:
        batches[row.batch_id].append(row.sql_tuple)
    assert max(map(len, batches.values())) <= batch_size
    assert (
        len(statements)
        == len(batches)
        <= 2 * math.ceil(len(exported_rows) / batch_size)
    )
    for batch_id, statement in statements:
        assert_statement(statement, prefix, batches[batch_id], suffix)


def test_dimension_refresh_statement_contains_all_rows(
    spark, awkward_dir, publishing, published
):
    managers_df = dimension_refresh(
        spark, awkward_dir, publishing(awkward_dir), piece_rows=4
    )
    chunks = sorted(collect_tuples(published("manager_statement").read()))
    assert len(chunks) > 1
    statement = "".join(text for _, text in chunks)
    assert_statement(
        statement, HEAD, [row.sql_tuple for row in managers_df.collect()], UPSERT_SUFFIX
    )


def test_dimension_refresh_writes_no_statement_for_empty_input(
    spark, empty_dir, publishing, published
):
    dimension_refresh(spark, empty_dir, publishing(empty_dir))
    assert_rows(published("manager_statement").read())


def test_batched_export_overwrites_previous_statements(
    spark, awkward_dir, publishing, output_dir
):
    managers = collect_tuples(
        query_duckdb(awkward_dir, "SELECT manager_id, name, team FROM raw_managers")
    )
    for batch_size in (3, 10):
        exported_rows = batched_export(
            spark, awkward_dir, publishing(awkward_dir), batch_size
        ).collect()
        statements = read_statements(Path(output_dir, "manager_upserts"))
        assert to_multiset([row[:2] for row in exported_rows]) == to_multiset(
            [(row[0], format_sql_tuple(row)) for row in managers]
        )
        assert {row[2:] for row in exported_rows} == set(statements)
        assert_batches(exported_rows, statements, batch_size, HEAD, UPSERT_SUFFIX)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_exports_only_new_or_changed_fees(request, spark, data, publishing, output_dir):
    data = request.getfixturevalue(data)
    staged_by_key = defaultdict(set)
    for row in collect_tuples(
        query_duckdb(data, "FROM stage_fees WHERE insert_ts < '2024-02-02'")
    ):
        staged_by_key[row[:3]].add(row[:7])
    expected = [
        (
            *row[:4],
            "update" if staged_by_key[row[:3]] else "insert",
            format_sql_tuple(row),
        )
        for row in collect_tuples(
            query_duckdb(data, load_sql_definition("pending_fees"))
        )
        if staged_by_key[row[:3]] != {row}
    ]
    exported_rows = fee_change_export(
        spark, data, publishing(data), date(2024, 1, 26), 25
    ).collect()
    assert to_multiset([row[:-1] for row in exported_rows]) == to_multiset(expected)
    statements = read_statements(Path(output_dir, "fee_upserts"))
    assert_batches(exported_rows, statements, 25, FEE_UPSERT.head, FEE_UPSERT.tail)


def test_partial_export_completes_on_retry_and_round_trips(
    spark, awkward_dir, tmp_path
):
    database = Database.sqlite(tmp_path / "crm.db")
    database.execute(
        "CREATE TABLE managers (manager_id TEXT PRIMARY KEY, name TEXT, team TEXT)"
    )
    database.execute(
        "CREATE TRIGGER full BEFORE INSERT ON managers WHEN (SELECT COUNT(*) FROM managers) > 3 "
        "BEGIN SELECT RAISE(ABORT, 'disk full'); END"
    )
    serial_database = dataclasses.replace(database, max_connections=1, batch_size=1)
    with pytest.raises(Exception, match="disk full"):
        database_upsert_export(spark, awkward_dir, DRY_RUN_SETTINGS, serial_database)
    assert database.execute("SELECT COUNT(*) FROM managers") == (4,)

    database.execute("DROP TRIGGER full")
    expected = to_multiset(
        query_duckdb(awkward_dir, load_sql_definition("database_upsert_export"))
    )
    for _ in range(2):
        assert (
            to_multiset(
                database_upsert_export(spark, awkward_dir, DRY_RUN_SETTINGS, database)
            )
            == expected
        )
    imported_df = import_table(
        Run(spark, awkward_dir), database, "managers", MANAGERS_SCHEMA, "team"
    )
    assert to_multiset(imported_df) == expected


def test_extract_parameters_prevent_sql_injection(spark, awkward_dir):
    # Synthetic SQL injection payload.
    parameters = {**REPRICED_ACCOUNTS.parameters, "status": "Open' OR '1'='1"}
    extract = dataclasses.replace(REPRICED_ACCOUNTS, parameters=parameters)
    assert_rows(query_source_extract(spark, awkward_dir, extract=extract))


def test_json_dump_round_trips(spark, awkward_dir, publishing, published):
    dump_df = row_json_dump(spark, awkward_dir, publishing(awkward_dir), indented=True)
    assert to_multiset(dump_df.drop("row_json")) == to_multiset(
        query_duckdb(awkward_dir, "FROM raw_managers")
    )
    for (text,) in collect_tuples(dump_df.select("row_json")):
        assert list(json.loads(text)) == INPUT_SCHEMAS["raw_managers"].names
    assert published("raw_managers_json_indented").read().count() == 8 * dump_df.count()

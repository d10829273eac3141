"""Tests against two embedded databases: file-based SQLite and Derby in the Spark session's JVM."""

import dataclasses
import itertools
import os
import sqlite3
import uuid
from contextlib import closing
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from stagewright.plans.exchange.relational import database_status_sync
from stagewright.plans.run import DRY_RUN_SETTINGS
from stagewright.sources.databases import MYSQL, POSTGRESQL, SQLITE, Database
from stagewright.sources.jdbc import JdbcDatabase, MergeStatement
from tests.support import assert_rows, records, stop_at_call

PEOPLE_SCHEMA = "id STRING, name STRING, team STRING"
STATUS = "id STRING, changed DATE, seen TIMESTAMP_NTZ"
STATUS_ROWS = [
    ("007 ", "2024-01-05", "2023-03-12 02:30:00.000001"),
    ("007 ", "2024-01-05", "2023-03-12 02:30:00.000001"),
    ("", "1999-12-31", None),
    ("É", "2030-06-01", "2024-01-01 00:00:00"),
    ("mid", "2024-01-20", None),
    (None, None, None),
]


@pytest.fixture
def database(tmp_path):
    db = Database.sqlite(tmp_path / "test.db")
    db.execute("CREATE TABLE people (id TEXT PRIMARY KEY, name TEXT, team TEXT)")
    return db


def test_upsert_updates_selected_columns_and_stores_values_verbatim(
    spark, frame, database
):
    # The SQL injection string is synthetic test data.
    rows = [
        ("1", "a", "x"),
        ("1 ", "NULL", ""),
        ("2", "'); DROP TABLE people;--", "\\\n é "),
    ]
    database.upsert(frame(PEOPLE_SCHEMA, *rows), "people", ["id"], ["name"])
    updates_df = frame(PEOPLE_SCHEMA, ("1", None, "y"), ("3", "c", None))
    for _ in range(2):
        assert database.upsert(updates_df, "people", ["id"], ["name"]) == 2
    stored_df = database.read(spark, "people", updates_df.schema, slice_by="id")
    assert_rows(stored_df, ("1", None, "x"), *rows[1:], ("3", "c", None))


def test_decimals_and_timestamps_round_trip_exactly(spark, frame, database):
    row = (1, "9999999999999999.99", "2023-03-12 02:30:00.000001")
    fees_df = frame("id BIGINT, amount DECIMAL(18,2), seen TIMESTAMP_NTZ", row)
    database.execute(
        "CREATE TABLE fees (id INTEGER PRIMARY KEY, amount TEXT, seen TEXT)"
    )
    database.upsert(fees_df, "fees", ["id"], ["amount"])
    assert_rows(database.read(spark, "fees", fees_df.schema, slice_by="id"), row)


def test_database_errors_fail_the_job(frame, database):
    with pytest.raises(Exception, match="no such table"):
        database.upsert(
            frame(PEOPLE_SCHEMA, ("1", "a", "x")), "nobody", ["id"], ["name"]
        )


def test_upsert_respects_batch_size_and_connection_limits(spark, database, tmp_path):
    db_path = str(tmp_path / "test.db")
    log_path = str(tmp_path / "events")

    def log_event(event):
        fd = os.open(log_path, os.O_WRONLY | os.O_APPEND | os.O_CREAT)
        os.write(fd, f"{event}\n".encode())
        os.close(fd)

    class LoggingCursor(sqlite3.Cursor):
        def executemany(self, statement, rows):
            log_event(len(rows))
            return super().executemany(statement, rows)

    class LoggingConnection(sqlite3.Connection):
        def cursor(self):
            return super().cursor(LoggingCursor)

        def close(self):
            log_event("close")
            super().close()

    def connect():
        log_event("open")
        return sqlite3.connect(db_path, timeout=60, factory=LoggingConnection)

    df = spark.range(500, numPartitions=8).selectExpr(
        "CAST(id AS STRING)", "'n' AS name"
    )
    Database(connect, SQLITE, max_connections=3, batch_size=40).upsert(
        df, "people", ["id"], ["name"]
    )

    events = (tmp_path / "events").read_text().split()
    batch_sizes = [int(event) for event in events if event.isdigit()]
    open_counts = list(
        itertools.accumulate({"open": 1, "close": -1}.get(event, 0) for event in events)
    )
    assert (max(batch_sizes), sum(batch_sizes)) == (40, 500)
    assert max(open_counts) <= 3
    assert open_counts[-1] == 0


def test_dialects_bind_values_and_quote_identifiers():
    assert MYSQL.upsert("db.t`x", ["a", "b"], ["a"], ["b"]) == (
        "INSERT INTO `db`.`t``x` (`a`, `b`) VALUES (%s, %s) "
        "ON DUPLICATE KEY UPDATE `b` = VALUES(`b`)"
    )
    assert POSTGRESQL.upsert("t", ["a", "b"], ["a"], ["b"]).endswith(
        'ON CONFLICT ("a") DO UPDATE SET "b" = excluded."b"'
    )


def test_partitioned_read_preserves_nulls_and_duplicates(spark, frame, database):
    database.execute("CREATE TABLE status (id TEXT, changed TEXT, seen TEXT)")
    string_df = frame("id STRING, changed STRING, seen STRING", *STATUS_ROWS)
    database.send(string_df, SQLITE.insert("status", string_df.columns))
    stored_df = database.read(spark, "status", frame(STATUS).schema, slice_by="changed")
    assert stored_df.rdd.getNumPartitions() > 1
    assert_rows(stored_df, *STATUS_ROWS)


@pytest.fixture
def derby_url(spark):
    """Return the URL of a Derby database with `status` seeded by plain SQL, bypassing Spark."""
    jvm = spark._jvm
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with closing(
        jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        statement = connection.createStatement()
        statement.execute(
            "CREATE TABLE status (id VARCHAR(9), changed DATE, seen TIMESTAMP)"
        )
        for row in STATUS_ROWS:
            values = ", ".join(
                "NULL" if value is None else f"'{value}'" for value in row
            )
            statement.execute(f"INSERT INTO status VALUES ({values})")
    return url


@pytest.mark.parametrize("bounds", [None, (date(2024, 1, 1), date(2024, 1, 31))])
def test_jdbc_partitioned_read_includes_rows_outside_bounds(
    spark, frame, derby_url, bounds
):
    database = JdbcDatabase(derby_url, max_connections=4)
    stored_df = database.read(spark, "status", frame(STATUS).schema, "changed", bounds)
    assert stored_df.rdd.getNumPartitions() == 4
    assert_rows(stored_df, *STATUS_ROWS)


def test_jdbc_reads_only_requested_columns(spark, frame, derby_url):
    ids_df = JdbcDatabase(derby_url).read(
        spark, "status", frame("id STRING").schema, "changed"
    )
    assert_rows(ids_df, *[row[:1] for row in STATUS_ROWS])


def test_jdbc_upsert_inserts_full_rows_and_updates_only_selected_columns(
    spark, frame, derby_url
):
    database = JdbcDatabase(derby_url)
    new_row = ("O'N\\é", None, "2024-06-30 23:59:59.000001")
    df = frame(STATUS, ("mid", None, "2024-02-01 00:00:00"), new_row)
    for _ in range(2):
        assert database.upsert(df, "status", ["id"], ["changed"]) == 2
    # The second id is too long for its column, so the first row must not be updated either.
    invalid_df = frame(STATUS, ("mid", "2000-01-01", None), ("x" * 10, None, None))
    with pytest.raises(Exception, match="truncation"):
        database.upsert(invalid_df, "status", ["id"], ["changed"])
    database.upsert(
        frame(STATUS, (None, "2030-06-01", None)), "status", ["changed"], ["id"]
    )

    changed_rows = [("mid", None, None), (None, *STATUS_ROWS[3][1:]), new_row]
    unchanged_rows = [row for row in STATUS_ROWS if row[0] not in ("mid", "É")]
    assert_rows(
        database.read(spark, "status", df.schema, "id"), *unchanged_rows, *changed_rows
    )


def test_status_sync_runs_end_to_end_with_single_jdbc_url(spark, warehouse, derby_url):
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(derby_url)
    ) as connection:
        connection.createStatement().execute(
            "CREATE TABLE merchant_status "
            "(merchant_mid VARCHAR(9) PRIMARY KEY, rate_change_date DATE, update_ts TIMESTAMP)"
        )
        connection.createStatement().execute(
            "INSERT INTO merchant_status VALUES ('01', NULL, NULL), ('02', '2024-01-05', NULL)"
        )
    defaults = {
        "open_closed": "Open",
        "test_account": False,
        "rate_change_ts": "2024-01-05 10:00:00",
    }
    data_dir = warehouse(
        raw_accounts=records("merchant_mid", *zip(["01", "02", "03", None]), **defaults)
    )
    assert_rows(
        database_status_sync(
            spark, data_dir, DRY_RUN_SETTINGS, JdbcDatabase(derby_url)
        ),
        ("01", "2024-01-05", "2024-02-01 00:00:00", "update"),
        ("02", "2024-01-05", None, "keep"),
        ("03", "2024-01-05", "2024-02-01 00:00:00", "insert"),
    )
    rerun_df = database_status_sync(
        spark, data_dir, DRY_RUN_SETTINGS, JdbcDatabase(derby_url)
    )
    assert_rows(rerun_df.select("action"), *[("keep",)] * 3)


@pytest.fixture(params=["jdbc", "db_api"])
def either(request, spark):
    """Return a JDBC or DB-API database, its execute method name and its merge statement prefix.

    The database contains an empty `people` table.
    """
    if request.param == "db_api":
        return request.getfixturevalue("database"), "execute", "INSERT INTO"
    database = JdbcDatabase(request.getfixturevalue("derby_url"))
    columns = "id VARCHAR(20), name VARCHAR(20), team VARCHAR(20)"
    database._execute(spark, f"CREATE TABLE people ({columns})")
    return database, "_execute", "MERGE INTO"


def test_string_key_gives_balanced_partitions_and_nulls_are_read_once(
    spark, frame, either
):
    database = dataclasses.replace(either[0], max_connections=6)
    ids = [
        f"{prefix}{n:03d}"
        for prefix in ("", "O'N ", "a%s", "Z", "é")
        for n in range(60)
    ]
    rows = [(key, "n", "t") for key in [*ids, "", "back\\slash"]]
    rows += [(None, "first", None), (None, "second", None)]
    database.upsert(frame(PEOPLE_SCHEMA, *rows), "people", ["id"], ["name"])

    stored_df = database.read(
        spark, "people", frame(PEOPLE_SCHEMA).schema, slice_by="id"
    )
    assert_rows(stored_df, *rows)
    sizes = sorted(
        row["count"]
        for row in stored_df.groupBy(spark_partition_id()).count().collect()
    )
    assert sizes == pytest.approx([2, 60, 60, 60, 60, 60], abs=2)
    single_connection_db = dataclasses.replace(database, max_connections=1)
    assert_rows(
        single_connection_db.read(spark, "people", stored_df.schema, slice_by="id"),
        *rows,
    )


def test_merge_commits_per_key_range_and_recovers_on_restart(spark, frame, either):
    database, method_name, merge_prefix = either
    database = dataclasses.replace(database, range_rows=10)
    merge_statements = []
    existing = [(f"{n:02d}", "old", "kept") for n in range(0, 40, 2)]
    database.merge(frame(PEOPLE_SCHEMA, *existing), "people", ["id"], ["name"])
    df = frame(PEOPLE_SCHEMA, *[(f"{n:02d}", None, "new") for n in reversed(range(35))])
    merged = [(f"{n:02d}", None, "new" if n % 2 else "kept") for n in range(35)]

    def is_merge(*args):
        merge_statements.extend([args[-1]] * args[-1].startswith(merge_prefix))
        return args[-1].startswith(merge_prefix)

    with stop_at_call(type(database), method_name, 3, is_merge):
        database.merge(df, "people", ["id"], ["name"])
    assert len(set(merge_statements)) == 3
    assert_rows(
        database.read(spark, "people", df.schema, "id"), *merged[:20], *existing[10:]
    )
    assert database.merge(df, "people", ["id"], ["name"]) == 35
    assert_rows(
        database.read(spark, "people", df.schema, "id"), *merged, *existing[18:]
    )


def test_merge_deduplicates_rows_staged_twice_by_retry(
    spark, frame, derby_url, monkeypatch
):
    write = DataFrameWriter.jdbc
    database = JdbcDatabase(derby_url)
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: [write(*args), write(*args)]
    )
    rows = [("mid", "2000-01-01", None), ("new", None, None)]
    database.merge(frame(STATUS, *rows), "status", ["id"], ["changed"])
    stored_df = database.read(spark, "status", frame(STATUS).schema, "id")
    assert_rows(stored_df, *rows, *[row for row in STATUS_ROWS if row[0] != "mid"])
    user_tables_query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    assert database._execute(spark, user_tables_query) == ["STATUS"]


def test_merge_statement_renders_dialect_specific_sql():
    statement = MergeStatement("fees", "staged", {"k": "s.k", "v": "s.v"}, ["k"], ["v"])
    assert statement.render("postgresql", "s.r = 1") == (
        "MERGE INTO fees t USING (SELECT * FROM staged s WHERE s.r = 1) s ON (t.k = s.k) "
        "WHEN MATCHED THEN UPDATE SET v = s.v WHEN NOT MATCHED THEN INSERT (k, v) VALUES (s.k, s.v)"
    )
    assert statement.render("mysql", "s.r = 1") == (
        "INSERT INTO fees (k, v) SELECT s.k, s.v FROM staged s WHERE s.r = 1 "
        "ON DUPLICATE KEY UPDATE fees.v = s.v"
    )


def test_repr_hides_credentials():
    # This is a dummy password used only for this test.
    assert "letmein" not in repr(
        JdbcDatabase("jdbc:x://?password=letmein", {"password": "letmein"})
    )

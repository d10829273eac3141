import pytest

from stagewright.plans.targets import MONTH_PARTITION_EXPR
from stagewright.schemas import STRING, LONG, build_schema
from stagewright.sources.tables import MissingTableError, RunId, Table
from tests.support import assert_rows, session_settings, stop_before_change

SCHEMA = build_schema(period=STRING, value=LONG)
SCHEMA_DDL = "period STRING, value BIGINT"


@pytest.fixture
def absent(spark, tmp_path):
    return Table(spark, tmp_path / "table")


def _increment(rows):
    return rows.selectExpr("period", "value + 1 AS value")


def test_missing_table_raises_and_is_not_created_by_writes(absent, frame):
    df = frame(SCHEMA_DDL, ("a", 1))
    for operation in (
        absent.read,
        absent.truncate,
        lambda: absent.append(df),
        lambda: absent.overwrite(df),
    ):
        with pytest.raises(MissingTableError):
            operation()
    assert not absent.exists()


def test_rejects_missing_seed(absent, tmp_path):
    with pytest.raises(MissingTableError):
        absent.create_if_missing(SCHEMA, seed=str(tmp_path / "nowhere"))


def test_append_matches_columns_by_name_and_preserves_existing_files(
    absent, frame, tmp_path
):
    frame(SCHEMA_DDL, ("a", 1)).write.parquet(str(tmp_path / "seed"))
    table = absent.create_if_missing(SCHEMA, seed=str(tmp_path / "seed"))
    seed_files = set(table.read().inputFiles())
    table.append(frame("other INT, VALUE INT", (0, 2)))
    assert_rows(table.read(), ("a", 1), (None, 2))
    assert seed_files < set(table.read().inputFiles())


def test_truncate_preserves_schema_and_earlier_snapshots(absent, frame):
    table = absent.create_if_missing(SCHEMA)
    table.append(frame(SCHEMA_DDL, ("a", 1)))
    snapshot_df = table.read()
    table.truncate()
    assert table.read().schema == SCHEMA
    assert_rows(table.read())
    assert_rows(snapshot_df, ("a", 1))


def test_run_is_idempotent_even_after_later_runs(absent, frame):
    table = absent.create_if_missing(SCHEMA)
    table.append(frame(SCHEMA_DDL, ("a", 0)))
    for job, run_key in [("x", "1"), ("x", "1"), ("x", "2"), ("y", "1"), ("x", "1")]:
        table.rewrite(_increment, RunId(job, run_key))
    assert_rows(table.read(), ("a", 3))


def test_failure_before_commit_leaves_rows_and_state_unchanged(absent, frame):
    table = absent.create_if_missing(SCHEMA)
    table.overwrite(frame(SCHEMA_DDL, ("a", 0)), state={"day": "1"})
    with stop_before_change(1):
        table.rewrite(_increment, RunId("x", "1"), state={"day": "2"})
    assert_rows(table.read(), ("a", 0))
    assert table.state() == {"day": "1"}

    table.rewrite(_increment, RunId("x", "1"), state={"day": "2"})
    assert_rows(table.read(), ("a", 1))
    assert table.state() == {"day": "2"}
    assert len(table.superseded_folders()) == 2


def test_rewrite_fails_on_concurrent_write_conflict(absent, frame):
    table = absent.create_if_missing(SCHEMA)

    def simulate_concurrent_append(rows):
        table.append(frame(SCHEMA_DDL, ("other writer", 1)))
        return rows

    with pytest.raises(FileExistsError):
        table.rewrite(simulate_concurrent_append)
    assert_rows(table.read(), ("other writer", 1))


def test_rewrites_only_affected_partitions(absent, frame):
    table = absent.create_if_missing(SCHEMA, partition_by=MONTH_PARTITION_EXPR)
    table.append(
        frame(
            SCHEMA_DDL,
            ("2023-01", 0),
            ("2023-02", 0),
            ("", 0),
            (None, 0),
            ("01/2023", 0),
        )
    )
    folders_before = set(table.folders())
    table.rewrite(
        _increment, touching=frame("period STRING", ("2023-02",), (None,), ("2023-03",))
    )
    assert_rows(
        table.read(), ("2023-01", 0), ("2023-02", 1), ("", 1), (None, 1), ("01/2023", 1)
    )
    assert_rows(table.read(["2023-02"]), ("2023-02", 1))
    assert [folder[-7:] for folder in folders_before & set(table.folders())] == [
        "2023-01"
    ]
    assert set(table.superseded_folders()) == folders_before - set(table.folders())


def test_compaction_preserves_rows_and_applied_runs(absent, frame):
    table = absent.create_if_missing(SCHEMA, partition_by=MONTH_PARTITION_EXPR)
    for run_key in "123":
        table.append(frame(SCHEMA_DDL, ("2023-01", 1), (None, 2)), RunId("x", run_key))
    table.compact()
    assert len(table.read().inputFiles()) == 2
    assert_rows(table.read(), *[("2023-01", 1), (None, 2)] * 3)
    assert table.has_applied(RunId("x", "1"))


def test_redefine_replaces_schema(absent, frame):
    table = absent.create_if_missing(SCHEMA, file_format="json")
    table.redefine(
        frame("text STRING, at TIMESTAMP_NTZ", ("a\nb", "2024-01-01 00:00:00.000001"))
    )
    assert_rows(table.read(), ("a\nb", "2024-01-01 00:00:00.000001"))


def test_very_long_string_round_trips_through_json(spark, absent):
    table = absent.create_if_missing(SCHEMA, file_format="json")
    table.append(
        spark.range(1, 2).selectExpr("repeat(CAST(id AS STRING), 25000000) AS period")
    )
    assert_rows(table.read().selectExpr("length(period)"), (25_000_000,))


def test_run_history_retains_all_runs_and_only_latest_stream_batch():
    applied_runs = {}
    for i in range(1002):
        applied_runs = RunId("job", str(i)).added_to(applied_runs)
        applied_runs = RunId("stream", "query", i).added_to(applied_runs)
    assert RunId("job", "0").is_in(applied_runs)
    assert RunId("stream", "query", 0).is_in(applied_runs)
    assert not RunId("stream", "query", 1002).is_in(applied_runs)
    assert not RunId("stream", "new query", 0).is_in(applied_runs)
    assert applied_runs["stream"] == ["query/1001"]


def test_file_count_depends_on_data_size_not_task_count(spark, absent):
    table = absent.create_if_missing(SCHEMA, MONTH_PARTITION_EXPR)
    skewed_df = spark.range(64_000, numPartitions=32).selectExpr(
        "IF(id % 500 = 0, '2023-01', '2023-02') AS period", "xxhash64(id) AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        table.overwrite(skewed_df)
    assert len(table.read(["2023-01"]).inputFiles()) == 1
    assert 2 <= len(table.read(["2023-02"]).inputFiles()) <= 8

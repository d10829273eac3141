"""Test that runs avoid scanning rows for metrics that are available without a scan."""

import pyarrow.parquet as pq
import pytest

from stagewright.definitions import load_sql_definition
from stagewright.operators.slices import Slices
from stagewright.plans.fees import loads
from stagewright.plans.run import Run
from stagewright.plans.runs.steps import Step, run_steps
from tests.support import assert_rows, to_multiset, query_duckdb, count_rows_read

TEAM_SCHEMA = "id INT, team STRING"


def idle(spark, data_dir, settings):
    """No-op job that leaves its table unchanged."""


@pytest.fixture
def run(spark, empty_dir):
    return Run(spark, empty_dir)


def get_logged_counts(run):
    return run_steps(run, "test", [], [Step(idle, "teams", "team")]).drop("job", "step")


def test_run_log_counts_published_rows_without_table_scan(spark, run):
    run.save(
        "teams",
        spark.range(9000, numPartitions=3).selectExpr("nullif(id % 3, 0) AS team"),
    )
    assert 0 < count_rows_read(spark, lambda: get_logged_counts(run)) < 100
    assert_rows(get_logged_counts(run), (9000, 6000))


@pytest.mark.parametrize(
    ("teams", "marked"),
    [([], 0), ([None, None], 0), (["", "a", "a", None], 3), (["x" * 10_000, None], 1)],
    ids=["empty", "null", "repeated", "too long for statistics"],
)
def test_counts_are_exact_for_edge_cases(run, frame, teams, marked):
    run.save("teams", frame(TEAM_SCHEMA, *[(1, team) for team in teams]))
    assert_rows(get_logged_counts(run), (len(teams), marked))


def test_counts_resolve_reordered_columns_by_name(run, frame, tmp_path):
    df = frame(TEAM_SCHEMA, (1, None), (2, "a"))
    seed_path = str(tmp_path / "seed.parquet")
    pq.write_table(df.select("team", "id").toArrow(), seed_path)
    run.table("teams").create_if_missing(df.schema, seed=seed_path)
    assert_rows(get_logged_counts(run), (2, 1))


def test_nested_column_does_not_affect_counts(run, frame):
    df = frame(TEAM_SCHEMA, (1, None), (2, "a"))
    run.save("teams", df.selectExpr("struct(id AS a, id AS b) AS ids", "team"))
    assert_rows(get_logged_counts(run), (2, 1))


def test_sliced_load_materialises_only_its_source(
    spark, awkward_dir, publishing, published, monkeypatch
):
    calls = []
    materialise = loads.materialise
    conflicts = []
    monkeypatch.setattr(
        loads, "materialise", lambda df: calls.append(df) or materialise(df)
    )
    merged_df = loads.fee_incremental_load(spark, awkward_dir, publishing(awkward_dir))
    assert len(calls) == 1
    assert to_multiset(merged_df) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition("fee_incremental_load"))
    )

    monkeypatch.setattr(Slices, "measure", lambda *_: None)
    monkeypatch.setattr(
        Run, "save", lambda _, name, df: conflicts.append(to_multiset(df))
    )
    assert to_multiset(loads.fee_incremental_load(spark, awkward_dir)) == to_multiset(
        merged_df
    )
    assert conflicts[0]
    assert conflicts == [to_multiset(published("fee_load_conflicts").read())]

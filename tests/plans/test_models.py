"""Evaluate the models on held-out records and check for target leakage."""

import numpy as np
import pytest

from stagewright.definitions import load_sql_definition
from stagewright.plans.models.closure_risk import account_closure_risk
from stagewright.plans.models.fee_families import fee_category_suggest
from stagewright.plans.models.profit_forecast import pnl_forecast
from stagewright.plans.models.segments import PROFILE_FAMILIES, merchant_segments
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    to_multiset,
    query_duckdb,
    records,
    session_settings,
    collect_tuples,
)


def compute_auc(accounts_pdf):
    ranks = accounts_pdf.risk.rank()
    closed = accounts_pdf.closed
    return (ranks[closed].mean() - (closed.sum() + 1) / 2) / (~closed).sum()


@pytest.mark.parametrize(
    ("data", "least_area"), [("medium_dir", 0.55), ("large_dir", 0.65)]
)
def test_closure_risk_meets_minimum_auc_on_test_split(request, spark, data, least_area):
    accounts_pdf = (
        account_closure_risk(spark, request.getfixturevalue(data)).toArrow().to_pandas()
    )
    assert accounts_pdf.risk.between(0, 1).all()
    assert compute_auc(accounts_pdf[accounts_pdf.split == "test"]) >= least_area


def test_closure_risk_ignores_later_periods_and_test_labels(
    spark, awkward_dir, warehouse
):
    scores_df = account_closure_risk(spark, awkward_dir)
    query = """SELECT internal_mid, bool_or(open_closed = 'Closed'),
                      if(internal_mid[-1] IN ('0', '1'), 'test', 'train')
               FROM raw_accounts WHERE open_closed IN ('Open', 'Closed') AND internal_mid IN (
                   SELECT internal_mid FROM raw_fees WHERE period <= '2023-09'
                   AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])'))
               GROUP BY 1"""
    assert to_multiset(scores_df.drop("risk")) == to_multiset(
        query_duckdb(awkward_dir, query)
    )

    tables = generate_edge_case_tables(seed=1)
    for name in ("raw_fees", "raw_pnl"):
        tables[name] = [
            row for row in tables[name] if row["period"] not in ("2023-12", "2024-01")
        ]
    flipped_labels = {"Open": "Closed", "Closed": "Open"}
    tables["raw_accounts"] = [
        (
            row | {"open_closed": flipped_labels.get(row["open_closed"])}
            if str(row["internal_mid"]).endswith(("0", "1"))
            else row
        )
        for row in tables["raw_accounts"]
    ]
    rescored_df = account_closure_risk(spark, warehouse(**tables))
    assert to_multiset(rescored_df.drop("closed")) == to_multiset(
        scores_df.drop("closed")
    )


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_category_suggestions_meet_minimum_accuracy_on_test_split(request, spark, data):
    fees_pdf = (
        fee_category_suggest(spark, request.getfixturevalue(data)).toArrow().to_pandas()
    )
    test_pdf = fees_pdf[fees_pdf.split == "test"]
    assert (test_pdf.suggested_l2 == test_pdf.known_l2).mean() >= 0.6
    assert fees_pdf.suggested_l2.isin(
        fees_pdf[fees_pdf.split == "train"].known_l2
    ).all()
    assert fees_pdf.confidence.between(0, 1).all()


def test_category_suggestions_require_training_data(spark, warehouse):
    fees = records("fee_id", (5,), (6,), (None,))
    data = warehouse(
        raw_fees=fees, fee_dimension=records("fee_id category_l2", (5, "Held out"))
    )
    assert_rows(
        fee_category_suggest(spark, data),
        (5, "Held out", "test", None, None),
        (6, None, "unknown", None, None),
    )
    warehouse(raw_fees=fees, fee_dimension=records("fee_id category_l2", (6, "Only")))
    assert_rows(
        fee_category_suggest(spark, data).select("suggested_l2", "confidence"),
        *[("Only", 1.0)] * 2,
    )


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_forecast_outperforms_naive_baseline(request, spark, data):
    forecasts_df = pnl_forecast(spark, request.getfixturevalue(data))
    forecast_mae, baseline_mae = forecasts_df.selectExpr(
        "avg(abs(forecast - actual))", "avg(abs(last_figure - actual))"
    ).first()
    assert forecast_mae < baseline_mae


def test_forecast_ignores_target_month_data(spark, awkward_dir, warehouse):
    forecasts_df = pnl_forecast(spark, awkward_dir)
    query = f"""SELECT internal_mid, count(*) FILTER (period < '2024-01') AS n,
                       arg_max(value, period) FILTER (period < '2024-01'),
                       max(value) FILTER (period = '2024-01')
                FROM ({load_sql_definition("newest_figures")})
                WHERE internal_mid IS NOT NULL AND value IS NOT NULL
                  AND regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
                GROUP BY 1 HAVING n >= 3"""
    assert to_multiset(forecasts_df.drop("forecast")) == to_multiset(
        query_duckdb(awkward_dir, query)
    )
    assert np.isfinite(collect_tuples(forecasts_df.select("forecast"))).all()

    history_rows = [
        row
        for row in generate_edge_case_tables(seed=1)["raw_pnl"]
        if row["period"] != "2024-01"
    ]
    without_target_df = pnl_forecast(spark, warehouse(raw_pnl=history_rows))
    assert to_multiset(without_target_df.drop("actual")) == to_multiset(
        forecasts_df.drop("actual")
    )


@pytest.mark.parametrize("data", ["small_dir", "large_dir", "awkward_dir"])
def test_merchants_are_assigned_to_nearest_centroid(
    request, spark, data, publishing, published
):
    data = request.getfixturevalue(data)
    share_exprs = ", ".join(
        f"count(*) FILTER (d.category_l2 = '{name}') / count(*)"
        for name in PROFILE_FAMILIES
    )
    query = f"""SELECT merchant_mid, count(*), {share_exprs} FROM stage_fees
                JOIN ({load_sql_definition("account_merchants")}) USING (internal_mid)
                LEFT JOIN ({load_sql_definition("fee_definitions")}) d USING (fee_id) GROUP BY 1"""
    expected = sorted(collect_tuples(query_duckdb(data, query)))
    merchants = sorted(collect_tuples(merchant_segments(spark, data, publishing(data))))
    assert [row[:2] for row in merchants] == [row[:2] for row in expected]

    profiles = np.array([row[2:] for row in expected])
    centroids = np.array(
        [row[1:] for row in sorted(collect_tuples(published("segment_centres").read()))]
    )
    assert len(centroids) == min(5, len(np.unique(profiles, axis=0)))
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    for (*_, segment, distance), centroid_distances in zip(merchants, distances):
        assert (
            distance
            == pytest.approx(centroid_distances[segment])
            == centroid_distances.min()
        )
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (distances.min(axis=1) ** 2).sum() <= 0.6 * total_sum_of_squares


@pytest.mark.parametrize(
    "job", [account_closure_risk, fee_category_suggest, merchant_segments]
)
def test_results_are_deterministic_regardless_of_partitioning(spark, medium_dir, job):
    expected = set(collect_tuples(job(spark, medium_dir)))
    conf_overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf_overrides):
        assert set(collect_tuples(job(spark, medium_dir))) == expected

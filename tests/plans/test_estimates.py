"""Test sketch-based estimates and samples against exact results."""

import bisect
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.plans.fees.estimates import (
    QUANTILES,
    estimate_active_accounts,
    approx_active_accounts,
    approx_fee_quantiles,
    approx_heavy_accounts,
    approx_staged_key_screen,
    fee_audit_sample,
)
from tests.support import to_multiset, query_duckdb, records, collect_tuples

KEY_NOT_NULL_FILTER = (
    "internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL"
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_active_account_estimates_are_within_tolerance_for_days_and_date_ranges(
    spark, data, publishing, published
):
    query = """SELECT load_ts::DATE, list(internal_mid) FROM raw_fees
               WHERE internal_mid IS NOT NULL AND load_ts IS NOT NULL GROUP BY 1"""
    accounts_by_day = dict(collect_tuples(query_duckdb(data, query)))

    def get_expected_count(start_date, end_date):
        exact_count = len(
            set().union(
                *(
                    ids
                    for day, ids in accounts_by_day.items()
                    if start_date <= day <= end_date
                )
            )
        )
        return pytest.approx(exact_count, rel=0.05, abs=2)

    estimates = collect_tuples(approx_active_accounts(spark, data, publishing(data)))
    assert sorted(estimates) == [
        (
            day,
            len(accounts_by_day[day]),
            get_expected_count(day, day),
            get_expected_count(day - timedelta(days=29), day),
        )
        for day in sorted(accounts_by_day)
    ]
    date_range = date(2023, 3, 1), date(2023, 11, 5)
    sketches_df = published("daily_account_sketches").read()
    assert estimate_active_accounts(
        sketches_df, *date_range
    ).first().accounts == get_expected_count(*date_range)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    query = """SELECT fee_id, list(fee_value ORDER BY fee_value) FROM raw_fees
               WHERE fee_id IS NOT NULL AND fee_value IS NOT NULL GROUP BY 1"""
    amounts_by_fee = dict(collect_tuples(query_duckdb(data, query)))
    rows = approx_fee_quantiles(spark, data).collect()
    assert sorted(row.fee_id for row in rows) == sorted(amounts_by_fee)
    for row in rows:
        amounts = amounts_by_fee[row.fee_id]
        assert (row.row_count, row.min_value, row.max_value) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in QUANTILES.items():
            lower_rank = bisect.bisect_left(amounts, row[name])
            upper_rank = bisect.bisect(amounts, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(amounts) <= quantile + 0.005
                and upper_rank / len(amounts) >= quantile - 0.005
            )


def test_heavy_hitter_accounts_match_exact_threshold_query(spark, data):
    query = """SELECT internal_mid, count(*) AS n, sum(n) OVER ()::BIGINT AS total FROM raw_fees
               WHERE internal_mid IS NOT NULL GROUP BY 1 QUALIFY n * 500 >= total"""
    assert to_multiset(approx_heavy_accounts(spark, data)) == to_multiset(
        query_duckdb(data, query)
    )


def test_staged_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, data, publishing, published
):
    select_keys_sql = "SELECT DISTINCT internal_mid, period, fee_id FROM"
    staged_keys = set(
        collect_tuples(
            query_duckdb(
                data, f"{select_keys_sql} stage_fees WHERE {KEY_NOT_NULL_FILTER}"
            )
        )
    )
    incoming_keys = collect_tuples(
        query_duckdb(
            data, f"{select_keys_sql} ({load_sql_definition('latest_day_fees')})"
        )
    )
    screened_rows = collect_tuples(
        approx_staged_key_screen(spark, data, publishing(data))
    )
    assert sorted(row[:3] for row in screened_rows) == sorted(incoming_keys)

    confusion_matrix = Counter(
        (row[:3] in staged_keys, row[3]) for row in screened_rows
    )
    assert confusion_matrix[True, False] == 0 < confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False]
    assert published("staged_key_filter").read().count() * 40 <= 4 * len(staged_keys)


def test_sample_selects_up_to_fifty_keys_per_stratum(spark, data):
    query = f"""SELECT internal_mid, period, fee_id, min(category_l2) FROM stage_fees
                WHERE {KEY_NOT_NULL_FILTER} GROUP BY ALL"""
    keys_by_stratum = defaultdict(set)
    samples_by_stratum = defaultdict(list)
    for key in collect_tuples(query_duckdb(data, query)):
        keys_by_stratum[key[3]].add(key)
    for row in collect_tuples(fee_audit_sample(spark, data)):
        samples_by_stratum[row[3]].append(row)
    for stratum, keys in keys_by_stratum.items():
        sample_size = min(50, len(keys))
        assert (
            len(samples_by_stratum[stratum])
            == len({row[:4] for row in samples_by_stratum[stratum]} & keys)
            == sample_size
        )
        assert {row[4:] for row in samples_by_stratum[stratum]} == {
            (len(keys), len(keys) / sample_size)
        }


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, warehouse):
    fees = records("fee_id", *[(n,) for n in range(400)], internal_mid="A", period="p")
    sample = to_multiset(fee_audit_sample(spark, warehouse(stage_fees=fees)))
    data_dir = warehouse(stage_fees=fees[::-1] + fees[:10] * 50)
    assert to_multiset(fee_audit_sample(spark, data_dir)) == sample
    assert to_multiset(fee_audit_sample(spark, data_dir, seed=1)) != sample
    assert 15 <= sum(row[2] < 200 for row in sample) <= 35

"""Tests that each fee micro-batch reads its merge target only once."""

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.operators import slices
from stagewright.schemas import INPUT_SCHEMAS
from stagewright.sources.tables import Table
from stagewright.streaming.merges import stream_fee_merge
from tests.support import (
    to_multiset,
    add_input_file,
    query_duckdb,
    records,
    count_rows_read,
)


@pytest.fixture
def data(tmp_path):
    for name in INPUT_SCHEMAS:
        add_input_file(tmp_path / "input", name, [])
    return str(tmp_path / "input")


@pytest.fixture
def merge_batch(spark, data, publishing):
    settings = publishing(data, backlog_batches=1)

    def merge(keys, load_ts="2024-01-30"):
        add_input_file(
            data,
            "raw_fees",
            records("internal_mid period", *keys, fee_id=8, load_ts=load_ts),
        )
        return stream_fee_merge(spark, data, settings)

    return merge


def accounts(num_accounts, period="2024-01"):
    return [(str(account_id), period) for account_id in range(num_accounts)]


def test_merge_reads_batch_twice_and_affected_partitions_once(spark, merge_batch):
    merge_batch(accounts(5000) + accounts(3000, "2023-12"))
    rows_read = count_rows_read(
        spark, lambda: merge_batch(accounts(1000), "2024-01-31")
    )
    assert round(rows_read, -2) == 2 * 1000 + 5000


def test_slice_count_accounts_for_existing_target_rows(merge_batch, monkeypatch):
    merge_batch(accounts(2500))
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 1000)
    assert len(merge_batch(accounts(1)).inputFiles()) == 3


def test_edge_case_rejected_and_skewed_batches_match_batch_query(
    data, merge_batch, published, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 100)
    merge_batch(
        [("A", "2023-12"), ("A", "2023-12"), ("", ""), ("A", "01/2024"), ("A", None)]
    )
    merge_batch([("A", "2024-01"), (None, "2024-01")], load_ts=None)
    merge_batch([("hot", "2024-01")] * 500)
    current_df = merge_batch(
        [("A", "2023-12"), ("hot", "2024-01"), ("A", "2024-01 ")], "2024-01-31"
    )
    assert to_multiset(current_df) == to_multiset(
        query_duckdb(data, load_sql_definition("stream_fee_merge"))
    )
    assert published("rejected_fees").read().count() == 3


def test_retry_merges_batch_that_failed_after_writing_rejects(
    spark, data, publishing, published, monkeypatch
):
    settings = publishing(data, backlog_batches=1)
    fee_rows = records(
        "internal_mid period", *accounts(2), (None, ""), fee_id=8, load_ts="2024-01-30"
    )
    add_input_file(data, "raw_fees", fee_rows)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "rewrite", lambda *_, **__: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            stream_fee_merge(spark, data, settings)
    assert stream_fee_merge(spark, data, settings).count() == 2
    assert published("rejected_fees").read().count() == 1

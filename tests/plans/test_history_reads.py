"""Test that the latest P&L records are counted when materialized and read only by the merge."""

import pytest
from pyspark.sql.functions import col

from stagewright.operators.tally import PartitionRowCounter
from stagewright.plans.profit.history import pnl_history
from stagewright.schemas import INPUT_SCHEMAS
from tests.support import add_input_file, records, count_rows_read


def count_rows_by_partition(df, condition=None):
    counter = PartitionRowCounter(df, "period", condition)
    counter.rows.write.save(format="noop", mode="overwrite")
    return counter.sizes()


def test_row_counter_counts_rows_matching_filter(frame):
    df = frame(
        "id INT, period STRING", (1, "a"), (1, "a"), (2, ""), (None, "b"), (3, None)
    )
    assert count_rows_by_partition(df, col("id") > 0) == {"a": 2, "": 1}
    assert count_rows_by_partition(df.limit(0)) == {}


def test_row_counter_reports_all_partitions_at_high_cardinality(spark):
    assert (
        len(
            count_rows_by_partition(
                spark.range(30_000).selectExpr("string(id) AS period")
            )
        )
        == 30_000
    )


@pytest.mark.parametrize(
    ("keys", "winners"),
    [
        ([], 0),
        ([(str(account), "2024-01") for account in range(1000)], 1000),
        (
            [
                ("A", "2024-01"),
                ("A", "2024-01"),
                (None, "2024-01"),
                ("A", None),
                ("", ""),
            ],
            4,
        ),
    ],
    ids=["empty", "plain", "repeated and null keys"],
)
def test_deduplicated_rows_are_read_once(
    spark, tmp_path, publishing, published, keys, winners
):
    data = str(tmp_path / "input")
    for name in INPUT_SCHEMAS:
        add_input_file(data, name, [])
    add_input_file(
        data, "raw_pnl", records("internal_mid period", *keys, load_ts="2024-01-30")
    )
    settings = publishing(data)
    assert (
        count_rows_read(spark, lambda: pnl_history(spark, data, settings))
        == len(keys) + winners
    )
    assert published("stage_pnl").read().count() == winners

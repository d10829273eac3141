"""Test the single-table operators: schema shaping, filters, rules and deduplication."""

from pyspark.sql.functions import col, count

from stagewright.operators.dedupe import (
    first_per_key,
    latest_per_key,
    max_date_by,
    most_complete_per_key,
)
from stagewright.operators.filters import (
    filter_valid_rows,
    filter_eligible,
    error_rows,
    filter_latest_load,
    drop_null_keys,
)
from stagewright.operators.rules import classify, flag_prefix, map_codes
from stagewright.operators.shaping import conform_to_schema, union_tagged
from stagewright.schemas import DATE, STRING, LONG, build_schema
from tests.support import assert_rows


def test_conform_to_schema_renames_casts_adds_and_drops_columns(frame):
    df = frame(
        "Fee_ID STRING, Old STRING, label STRING, extra INT",
        ("8", "new", "shadowed", 1),
    )
    target_schema = build_schema(label=STRING, fee_id=LONG, day=DATE, old=STRING)
    conformed_df = conform_to_schema(
        df, target_schema, renames={"OLD": "Label", "absent": "day"}
    )
    assert conformed_df.schema == target_schema
    assert_rows(conformed_df, ("new", 8, None, None))


def test_union_keeps_duplicates_and_fills_missing_columns(frame):
    union_df = union_tagged(
        {"x": frame("a INT", (1,), (1,)), "y": frame("b INT, a INT", (2, 3))}
    )
    assert_rows(union_df, ("x", 1, None), ("x", 1, None), ("y", 3, 2))


def test_key_and_eligibility_filters_drop_nulls(frame):
    df = frame(
        "id STRING, test BOOLEAN", ("", False), (None, False), ("b", None), ("c", True)
    )
    assert_rows(drop_null_keys(df, ["id", "test"]), ("", False), ("c", True))
    assert_rows(filter_eligible(df, ~col("test"), col("id") != "x"), ("", False))


def test_empty_validation_message_counts_as_error(frame):
    df = frame("validation_errors STRING", ("",), ("bad",), (None,))
    assert_rows(error_rows(df), ("",), ("bad",))
    assert_rows(filter_valid_rows(df), (None,))


def test_filter_latest_load_keeps_all_rows_from_latest_date(frame):
    timestamps = [
        "2024-01-29 23:59:59.999999",
        "2024-01-30 00:00:00",
        "2024-01-30 23:00:00",
        None,
    ]
    df = frame("load_ts TIMESTAMP_NTZ", *[(ts,) for ts in timestamps])
    assert_rows(filter_latest_load(df), (timestamps[1],), (timestamps[2],))
    assert_rows(filter_latest_load(df.filter("load_ts IS NULL")))


def test_classify_applies_first_matching_rule(frame):
    rules = [(col("n") > 1, "big"), (col("n") > 0, "small")]
    labelled_df = classify(frame("n INT", (2,), (1,), (0,), (None,)), rules, "size")
    assert_rows(labelled_df, (2, "big"), (1, "small"), (0, None), (None, None))


def test_unmapped_codes_overwrite_existing_values_with_null(frame):
    df = frame("code INT, a STRING", (8, "old"), (9, "old"), (None, "old"))
    mapped_df = map_codes(df, "code", {8: ("x", "y")}, ["a", "b"])
    assert_rows(mapped_df, (8, "x", "y"), (9, None, None), (None, None, None))


def test_prefix_flag_is_never_null(frame):
    expected = [
        ("30-12-34", True),
        ("77", True),
        ("3", False),
        (" 30", False),
        (None, False),
    ]
    codes_df = frame("code STRING", *[(code,) for code, _ in expected])
    assert_rows(flag_prefix(codes_df, "code", ["30", "77"], "flag"), *expected)


def test_latest_and_first_per_key_rank_nulls_last(frame):
    df = frame(
        "key STRING, at INT, value INT",
        ("a", 1, 9),
        ("a", 2, None),
        ("a", None, 3),
        (None, 1, 1),
        (None, 1, None),
        (None, 1, 2),
    )
    latest_df = latest_per_key(df, ["key"], ["at"], copies=count("*"))
    assert_rows(latest_df, ("a", 2, None, 3), (None, 1, 2, 3))
    assert_rows(first_per_key(df, ["key"], ["at"]), ("a", 1, 9), (None, 1, 1))


def test_most_complete_per_key_prefers_fewest_nulls_without_combining_rows(frame):
    df = frame(
        "key INT, a STRING, b STRING", (1, "a", None), (1, "z", "b"), (1, "y", "c")
    )
    assert_rows(most_complete_per_key(df, ["key"], ["a", "b"]), (1, "y", "c"))
    assert_rows(most_complete_per_key(df, [], ["b"]), ("b",))


def test_max_date_by(frame):
    df = frame(
        "key INT, at TIMESTAMP_NTZ", (1, "2024-01-05 23:00:00"), (1, None), (2, None)
    )
    assert_rows(max_date_by(df, ["key"], "at", "day"), (1, "2024-01-05"), (2, None))

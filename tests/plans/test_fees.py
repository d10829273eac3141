import dataclasses
from collections import Counter
import re
from datetime import date, datetime

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.plans.exchange.statements import fee_change_export
from stagewright.plans.fees.archive import fee_load_archive
from stagewright.plans.fees.categories import (
    fee_categorise,
    fee_category_backfill,
    fee_lookup_enrich,
)
from stagewright.plans.fees.checks import fee_amount_outliers
from stagewright.plans.fees.files import fee_file_ingest, fee_files_to_stage
from stagewright.plans.fees.loads import (
    fee_catch_up_load,
    fee_incremental_load,
    first_staged_match,
)
from stagewright.plans.fees.repair import fee_stage_repair
from stagewright.plans.fees.statements import account_fee_statements
from stagewright.plans.run import Run, StrictModeError
from stagewright.schemas import FEE_KEY
from tests.awkward_tables import FILES
from tests.support import (
    assert_rows,
    to_multiset,
    query_duckdb,
    get_executed_plan,
    records,
    write_tree,
)

FEE_DEFAULTS = {"period": "2024-01", "fee_id": 8}
MERGED_THROUGH = date(2024, 1, 26)
NOW = "2024-02-01 00:00:00"
EARLIER = "2024-01-10 00:00:00"


def make_raw_fees(*rows):
    return records(
        "internal_mid fee_value load_ts", *rows, **FEE_DEFAULTS, file_name="new.csv"
    )


def staged(*rows):
    return records(
        "internal_mid fee_value",
        *rows,
        **FEE_DEFAULTS,
        insert_ts=EARLIER,
        file_name="old.csv",
    )


@pytest.fixture
def contested_day(warehouse):
    latest_day_rows = [
        ("known", "10"),
        ("new", "20"),
        ("new", "21"),
        ("clash", "30"),
        ("clash", "31"),
        (None, "40"),
    ]
    return warehouse(
        raw_fees=make_raw_fees(
            *[(*row, "2024-01-30") for row in latest_day_rows],
            ("skipped", "50", "2024-01-29 23:59:00"),
        ),
        stage_fees=staged(("known", "1"), ("clash", "3"), ("skipped", "5")),
        fee_dimension=records("fee_id category_l1", (8, "Repeatable")),
    )


def test_incremental_load_reports_conflicts_and_preserves_lineage(
    spark, contested_day, publishing, published
):
    fee_incremental_load(spark, contested_day, publishing(contested_day))
    columns = [
        "internal_mid",
        "fee_value",
        "category_l1",
        "file_name",
        "insert_ts",
        "update_ts",
    ]
    assert_rows(
        published("stage_fees").read().select(columns),
        ("known", "10.00", "Repeatable", "old.csv", EARLIER, NOW),
        ("new", "20.00", "Repeatable", None, NOW, NOW),
        ("new", "21.00", "Repeatable", None, NOW, NOW),
        ("clash", "3.00", None, "old.csv", EARLIER, None),
        ("skipped", "5.00", None, "old.csv", EARLIER, None),
    )
    assert_rows(
        published("fee_load_conflicts").read().select("fee_value"),
        ("30.00",),
        ("31.00",),
    )


def test_strict_load_fails_before_any_write(
    spark, contested_day, publishing, published
):
    settings = publishing(contested_day, strict=True)
    folders_before = published("stage_fees").folders()
    with pytest.raises(StrictModeError, match="clash"):
        fee_incremental_load(spark, contested_day, settings)
    assert published("stage_fees").folders() == folders_before
    assert not published("fee_load_conflicts").exists()


def test_loads_nothing_when_latest_day_has_only_invalid_keys(spark, warehouse):
    data = warehouse(
        raw_fees=make_raw_fees(("A", "1", "2024-01-30"), (None, "2", "2024-01-31"))
    )
    assert_rows(fee_incremental_load(spark, data))


def test_catch_up_resumes_from_watermark_without_rewriting_other_partitions(
    spark, warehouse, publishing, published
):
    raw_fees = make_raw_fees(
        ("A", "1", "2024-01-26 23:00:00"),
        ("B", "2", "2024-01-27"),
        ("B", "3", "2024-01-28"),
    )
    data = warehouse(raw_fees=raw_fees)
    settings = publishing(data)
    stage_table = published("stage_fees")
    fee_catch_up_load(spark, data, settings, MERGED_THROUGH)
    assert stage_table.state() == {"last_merged_day": "2024-01-28"}
    january_folders = stage_table.folders()

    (correction,) = make_raw_fees(("C", "4", "2024-01-29"))
    warehouse(raw_fees=[*raw_fees, correction | {"period": "2023-12"}])
    next_day_settings = dataclasses.replace(
        settings, run_time=settings.run_time.replace(day=2)
    )
    assert_rows(
        fee_catch_up_load(spark, data, next_day_settings).select(
            "internal_mid", "fee_value", "update_ts"
        ),
        ("B", "3.00", NOW),
        ("C", "4.00", "2024-02-02 00:00:00"),
    )
    assert set(january_folders) < set(stage_table.folders())


def test_future_dated_row_does_not_advance_watermark_past_late_data(
    spark, warehouse, publishing, published
):
    raw_fees = make_raw_fees(("A", "1", "2030-01-01"), ("B", "2", "2024-01-27"))
    data = warehouse(raw_fees=raw_fees)
    fee_catch_up_load(spark, data, publishing(data), MERGED_THROUGH)
    assert published("stage_fees").state() == {"last_merged_day": "2024-01-27"}

    warehouse(raw_fees=raw_fees + make_raw_fees(("C", "3", "2024-01-29")))
    merged_df = fee_catch_up_load(spark, data, publishing(data))
    assert_rows(merged_df.select("internal_mid"), ("A",), ("B",), ("C",))


@pytest.mark.parametrize("job", [fee_catch_up_load, fee_change_export])
def test_publishing_run_requires_watermark(spark, empty_dir, publishing, job):
    with pytest.raises(ValueError, match="give merged_through"):
        job(spark, empty_dir, publishing(empty_dir))


def test_file_merge_does_not_overwrite_later_correction(
    spark, warehouse, publishing, published
):
    files = []
    correction = make_raw_fees(("1", "99", "2024-02-01"))

    def run_and_get_amounts(day, job, *new_files):
        for path, modified_ts, amount in new_files:
            content = (
                f"Internal_MID,Period,Fee_Id,Fee_Value\n1,2024-01,8,{amount}".encode()
            )
            files.append({"path": path, "modified_ts": modified_ts, "content": content})
        data = warehouse(landing_files=files, raw_fees=correction)
        stage_df = job(spark, data, publishing(data, run_time=datetime(2024, 2, day)))
        return [str(row.fee_value) for row in stage_df.collect()]

    assert run_and_get_amounts(1, fee_files_to_stage, ("a.csv", "2024-01-31", 10)) == [
        "10.00"
    ]
    assert run_and_get_amounts(2, fee_incremental_load) == ["99.00"]
    folders_before = published("stage_fees").folders()
    assert run_and_get_amounts(3, fee_files_to_stage) == ["99.00"]
    assert run_and_get_amounts(
        4, fee_files_to_stage, ("older.csv", "2024-01-30", 5)
    ) == ["99.00"]
    assert published("stage_fees").folders() == folders_before
    assert run_and_get_amounts(
        5, fee_files_to_stage, ("newer.csv", "2024-02-04", 7)
    ) == ["7.00"]


def test_archive_overwrites_only_incoming_partitions_and_serves_as_load_source(
    spark, warehouse, publishing, output_dir
):
    def read_archive_parquet():
        return spark.read.parquet(f"{output_dir}/raw_fees_archive")

    data = warehouse(
        raw_fees=make_raw_fees(
            ("A", "1", "2024-01-27"), ("B", "2", "2024-01-28"), ("C", "3", None)
        )
    )
    settings = publishing(data, from_archive=True)
    fee_load_archive(spark, data, settings)
    files_before = set(read_archive_parquet().inputFiles())

    warehouse(
        raw_fees=make_raw_fees(
            ("B", "4", "2024-01-28 23:59:59"), (None, "1", "2024-01-28")
        )
    )
    assert_rows(
        fee_load_archive(spark, data, settings),
        ("2024-01-27", 1, 1, "1.00", False),
        ("2024-01-28", 2, 1, "5.00", True),
        (None, 1, 1, "3.00", False),
    )
    assert len(files_before & set(read_archive_parquet().inputFiles())) == 2
    latest_df = Run(spark, data, settings).read_recent("raw_fees")
    for df in (latest_df, read_archive_parquet().filter("load_date >= '2024-01-28'")):
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 2024-01-28", get_executed_plan(df)
        )

    warehouse()
    assert_rows(
        fee_incremental_load(spark, data, settings).select("fee_value"), ("4.00",)
    )
    catch_up_df = fee_catch_up_load(spark, data, settings, MERGED_THROUGH)
    assert_rows(catch_up_df.select("fee_value"), ("1.00",), ("4.00",))


def test_categorise_accepts_custom_code_mapping(spark, contested_day):
    merged_df = fee_categorise(spark, contested_day, codes={8: ("a", "b", "c")})
    assert_rows(
        merged_df.select("category_l1", "category_l2", "category_l3").distinct(),
        ("a", "b", "c"),
    )


def test_backfill_preserves_other_columns(spark, contested_day, publishing, published):
    fee_category_backfill(spark, contested_day, publishing(contested_day))
    stage_df = (
        published("stage_fees").read().select("category_l1", "file_name", "update_ts")
    )
    assert_rows(stage_df, *[("Repeatable", "old.csv", None)] * 3)


def test_backfill_rewrites_only_partitions_with_stale_rows(
    spark, warehouse, publishing, published
):
    fees = [("2023-01", 8, "current"), ("2023-01", 9, "unlisted"), ("2023-02", 8, None)]
    data = warehouse(
        stage_fees=records("period fee_id category_l1", *fees),
        fee_dimension=records("fee_id category_l1", (8, "current")),
    )
    settings = publishing(data)
    stage_table = published("stage_fees")
    stage_table.compact()
    january_folder, february_folder = stage_table.folders()
    backfilled_df = fee_category_backfill(spark, data, settings)
    assert_rows(
        backfilled_df.select("category_l1"), ("current",), ("unlisted",), ("current",)
    )
    assert (
        january_folder in stage_table.folders()
        and february_folder not in stage_table.folders()
    )


def test_ambiguous_lookups_are_reported_or_fail_in_strict_mode(
    spark, warehouse, publishing, published
):
    dimension = records("fee_id category_l1", (8, "a"), (8, None), (9, "b"), (9, "b"))
    data = warehouse(stage_fees=staged(("A", "1")), fee_dimension=dimension)
    with pytest.raises(StrictModeError, match="fee 8"):
        fee_lookup_enrich(spark, data, publishing(data, strict=True))
    assert_rows(
        fee_lookup_enrich(spark, data, publishing(data)).select("lookup"),
        ("ambiguous",),
    )
    assert_rows(published("ambiguous_fee_ids").read(), (8, 2))


def test_repair_loses_no_rows_and_is_idempotent(
    spark, awkward_dir, publishing, published
):
    settings = publishing(awkward_dir)
    stage_table = published("stage_fees")
    original_df = stage_table.read().drop("insert_ts")
    first_run_df = fee_stage_repair(spark, awkward_dir, settings)
    removed_df = published("removed_fees").read().select(*original_df.columns, "copies")
    quarantined_counts = Counter(
        {
            row[:-1]: row[-1]
            for row in to_multiset(
                removed_df.groupBy(original_df.columns).sum("copies")
            )
        }
    )
    assert to_multiset(
        stage_table.read().drop("insert_ts")
    ) + quarantined_counts == to_multiset(original_df)

    rerun_settings = dataclasses.replace(
        settings, run_time=settings.run_time.replace(hour=1)
    )
    second_run_df = fee_stage_repair(spark, awkward_dir, rerun_settings)
    assert to_multiset(second_run_df.drop("copies")) == to_multiset(
        first_run_df.drop("copies")
    )
    assert_rows(second_run_df.select("copies").distinct(), (1,))


def test_routes_every_input_row_to_new_or_existing(
    spark, contested_day, publishing, published
):
    first_staged_match(spark, contested_day, publishing(contested_day))
    new_df, existing_df = (
        published("routed_fees").read([route]) for route in ("new", "existing")
    )
    assert_rows(new_df.select("internal_mid"), ("new",), ("new",), (None,))
    assert_rows(
        existing_df.select("internal_mid"),
        ("known",),
        ("clash",),
        ("clash",),
        ("skipped",),
    )


def test_flags_zero_and_hundredfold_amounts_unless_corrected(spark, warehouse):
    amounts = [(1, "10"), (2, "0"), (3, "11"), (4, "1100"), (5, "9")]
    raw_rows = [(f"2023-0{month}", amount, NOW) for month, amount in amounts]
    raw_rows.append(("2023-05", "900", EARLIER))
    fees = records("period fee_value load_ts", *raw_rows, internal_mid="A", fee_id=8)
    outliers_df = fee_amount_outliers(spark, warehouse(raw_fees=fees))
    assert_rows(
        outliers_df.select("period", "usual_value", "finding"),
        ("2023-02", "10.00", "zero"),
        ("2023-04", "10.00", "too_large"),
    )


def test_long_statements_are_paginated(spark, awkward_dir, publishing, published):
    statements_df = account_fee_statements(
        spark, awkward_dir, publishing(awkward_dir), sheet_lines=3
    )
    assert to_multiset(statements_df) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition("account_fee_statements"))
    )
    assert_rows(published("fee_statements").read().selectExpr("max(size(lines))"), (3,))


def test_directory_ingest_matches_table_ingest_and_loads_each_file_once(
    spark, awkward_dir, tmp_path, publishing, published
):
    initial_files = dict(list(FILES.items())[:3])
    settings = publishing(
        awkward_dir, landing_dir=write_tree(tmp_path / "landing", initial_files)
    )
    fee_file_ingest(spark, awkward_dir, settings)
    write_tree(tmp_path / "landing", FILES)
    ingested_df = fee_file_ingest(spark, awkward_dir, settings)

    expected = query_duckdb(awkward_dir, load_sql_definition("fee_file_ingest"))
    assert to_multiset(ingested_df.drop("load_ts")) == to_multiset(
        expected.drop_columns("load_ts")
    )
    assert_rows(published("undecodable_fee_files").read().select("path"), ("wide.csv",))


def test_quarantines_invalid_lines_and_keeps_last_valid_line(
    spark, warehouse, publishing, published
):
    # Synthetic input file with malformed lines.
    header = b"internal_mid,period,fee_id,fee_value\n"
    content = header + b"01,2024-01,8,9\n01,2024-01,8,2\n01,2024-01,8,x\nEND"
    data = warehouse(
        landing_files=records("path modified_ts content", ("f.csv", EARLIER, content))
    )
    merged_df = fee_files_to_stage(spark, data, publishing(data))
    assert_rows(
        merged_df.select(*FEE_KEY, "fee_value", "file_name"),
        ("01", "2024-01", 8, "2.00", "f.csv"),
    )
    assert_rows(
        published("quarantined_fee_lines")
        .read()
        .select("path", "line_no", "validation_errors"),
        ("f.csv", 4, "fee_value"),
        ("f.csv", 5, "field_count"),
    )

"""Tests for parsing files into lines and pages."""

import pytest

from stagewright.operators.delimited import parse_delimited_lines
from stagewright.operators.pages import (
    assemble_pages,
    extract_pages,
    explode_pages,
    split_print_files,
)
from tests.support import assert_rows

FILE_SCHEMA = "path STRING, modified_ts TIMESTAMP_NTZ, content BINARY"


def test_parses_each_file_using_its_own_header(frame):
    # Synthetic files with intentionally inconsistent headers, field counts and encodings.
    files_df = frame(
        FILE_SCHEMA,
        ("one", None, b"\xef\xbb\xbf _B ,a,A\r\n 1 ,,3\r\n\r\n4,5\r\n"),
        ("two", None, b"a\n\tx"),
        ("binary", None, b"a\n\xff"),
    )
    assert_rows(
        parse_delimited_lines(files_df, ["a", "b"]).drop("modified_ts"),
        ("one", 2, True, None, "1"),
        ("one", 4, False, None, None),
        ("two", 2, True, "\tx", None),
    )


def test_preserves_line_numbers_in_large_file(frame):
    content = "n\n" + "".join(f"{line_no}\n" for line_no in range(2, 50_002))
    lines_df = parse_delimited_lines(
        frame(FILE_SCHEMA, ("long", None, content.encode())), ["n"]
    )
    assert_rows(
        lines_df.selectExpr("count(*)", "count_if(n = line_no)"), (50_000, 50_000)
    )


def test_split_print_files_preserves_empty_pages(frame):
    files_df = frame(
        FILE_SCHEMA,
        ("a", None, b" x\n\f\f"),
        ("empty", None, b""),
        ("bad", None, b"\xe9"),
    )
    assert_rows(
        explode_pages(split_print_files(files_df)),
        ("a", 1, " x\n", None),
        ("a", 2, "", None),
        ("a", 3, "", None),
        ("empty", 1, "", None),
        ("bad", 0, None, "not_utf8"),
    )


def test_pages_are_assembled_in_numeric_order(frame):
    pages = [
        ("a", 10, "c", None),
        ("a", 1, "a", None),
        ("a", 2, "b", None),
        ("b", 0, None, "bad"),
    ]
    pages_df = frame("path STRING, page_no INT, text STRING, error STRING", *pages)
    assert_rows(assemble_pages(pages_df), ("a", "abc"))


def test_custom_extractor_errors_are_reported_per_file(frame):
    files_df = frame(FILE_SCHEMA, ("good", None, b"2"), ("bad", None, b"two"))
    assert_rows(
        explode_pages(extract_pages(files_df, lambda content: ["page"] * int(content))),
        ("good", 1, "page", None),
        ("good", 2, "page", None),
        ("bad", 0, None, "ValueError: invalid literal for int() with base 10: b'two'"),
    )


def test_missing_extractor_dependency_fails_the_job(frame):
    files_df = frame(FILE_SCHEMA, ("a", None, b""))
    with pytest.raises(Exception, match="no_such_pdf_library"):
        extract_pages(files_df, lambda _: __import__("no_such_pdf_library")).collect()

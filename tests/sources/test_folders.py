import os

import pytest

from stagewright.sources.folders import list_files, with_content
from tests.awkward_tables import FILES
from tests.support import assert_rows, write_tree


def test_reads_all_files_regardless_of_name_size_or_depth(spark, tmp_path):
    root = write_tree(tmp_path / "land ing", FILES)
    (tmp_path / "land ing" / "empty folder").mkdir()
    assert_rows(
        with_content(list_files(spark, root)).drop("modified_ts"), *FILES.items()
    )


def test_modification_times_are_utc(spark, tmp_path):
    root = write_tree(tmp_path, {"a": b""})
    os.utime(tmp_path / "a", ns=(0, 1_706_659_200_000_001_000))
    assert_rows(
        with_content(list_files(spark, root)), ("a", "2024-01-31 00:00:00.000001", b"")
    )


def test_missing_folder_raises_error(spark, tmp_path):
    with pytest.raises(Exception, match="nowhere"):
        list_files(spark, tmp_path / "nowhere")

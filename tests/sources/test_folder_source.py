"""Tests for the folder tree data source and the jobs that split its large files."""

import os
import random

import pytest
from pyarrow import fs
from pyspark.sql import datasource
from pyspark.sql.functions import spark_partition_id

from stagewright.operators.blocks import align_blocks
from stagewright.plans.documents.text import document_pages
from stagewright.sources.folder_source import TreeReader, TreeStreamReader
from stagewright.sources.folders import read_blocks
from stagewright.sources.scratch import Workspace
from tests.awkward_tables import FILES
from tests.support import assert_rows, get_executed_plan, collect_tuples, write_tree


def get_task_paths(partitions):
    return sorted(file.path for partition in partitions for file, _ in partition.blocks)


def test_blocks_reconstruct_all_files_including_empty_and_hidden(spark, tmp_path):
    root = write_tree(tmp_path / "land ing", FILES)
    os.utime(f"{root}/_READY", ns=(0, 1_678_588_200_000_001_000))
    blocks = (
        read_blocks(spark, root, blockBytes=400).orderBy("offset").toArrow().to_pylist()
    )
    assert {
        p: b"".join(b["content"] for b in blocks if b["path"] == p) for p in FILES
    } == FILES
    assert len(blocks) == sum(
        max(-(-len(content) // 400), 1) for content in FILES.values()
    )
    (marker,) = [block for block in blocks if block["path"] == "_READY"]
    assert str(marker["modified_ts"]) == "2023-03-12 02:30:00.000001"


def test_path_and_length_predicates_are_pushed_down(spark, tmp_path):
    predicate = "path LIKE 'print/%' AND length > 3 AND offset = 0"
    df = read_blocks(spark, write_tree(tmp_path, FILES), predicate).select("path")
    assert "StartsWith(path#" not in get_executed_plan(df)
    filtered_df = df.filter("path = 'print/one.txt'").union(
        df.filter("path LIKE '%/la%'")
    )
    assert_rows(filtered_df, ("print/one.txt",), ("print/latin.txt",))
    assert_rows(
        df.distinct(), ("print/one.txt",), ("print/letter.txt",), ("print/latin.txt",)
    )


def test_path_prefix_filter_prunes_folder_listing(tmp_path, monkeypatch):
    root = write_tree(tmp_path, {"a/b/1": b"", "a/bc": b"", "a/c/2": b"", "d/3": b""})
    listed, selector = [], fs.FileSelector
    monkeypatch.setattr(
        fs, "FileSelector", lambda path: listed.append(path) or selector(path)
    )
    reader = TreeReader({"path": root})
    unsupported_filter = datasource.IsNull(("content",))
    prefix_filter = datasource.StringStartsWith(("path",), "a/b")
    assert list(reader.pushFilters([prefix_filter, unsupported_filter])) == [
        unsupported_filter
    ]
    assert get_task_paths(reader.partitions()) == ["a/b/1", "a/bc"]
    assert listed == [f"{root}/", f"{root}/a/", f"{root}/a/b/"]


def test_stream_offsets_cover_each_path_once_and_replay_after_restart(tmp_path):
    root = write_tree(tmp_path / "landing", {"_a": b"", "x/.b": b"", "x/y/c": b"c"})
    options = {
        "path": root,
        "journal": str(tmp_path / "journal"),
        "maxFilesPerTrigger": "2",
    }
    reader = TreeStreamReader(options)
    start_offset = reader.initialOffset()
    first_offset = reader.latestOffset()
    first_batch = get_task_paths(reader.partitions(start_offset, first_offset))

    reader = TreeStreamReader(options)
    second_offset = reader.latestOffset()
    assert (
        get_task_paths(reader.partitions(start_offset, first_offset)) == first_batch
        and len(first_batch) == 2
    )
    assert get_task_paths(reader.partitions(start_offset, second_offset)) == [
        "_a",
        "x/.b",
        "x/y/c",
    ]
    assert reader.latestOffset() == second_offset
    write_tree(tmp_path / "landing", {"restored": b"old"})
    os.utime(f"{root}/restored", (1, 1))
    assert get_task_paths(reader.partitions(second_offset, reader.latestOffset())) == [
        "restored"
    ]


def test_print_file_is_split_across_tasks_and_parsed_into_pages(
    spark, empty_dir, tmp_path, publishing, published
):
    rng = random.Random(6)
    pages = [
        "".join(rng.choices("aé€😀\n", k=rng.choice([0, 1, 40, 900])))
        for _ in range(40)
    ]
    content = "\f".join(pages).encode()
    # The second file deliberately ends with an invalid UTF-8 byte.
    files = {
        "in/long.TXT": content,
        "in/bad.txt": content + b"\xff",
        "out/other.txt": b"x",
    }
    root = write_tree(tmp_path / "landing", files)
    blocks_df = read_blocks(spark, root, pathFilter="long", blockBytes=1000)
    assert blocks_df.select(spark_partition_id()).distinct().count() > 10

    settings = publishing(empty_dir, landing_dir=root, block_bytes=1000)
    assert_rows(
        document_pages(spark, empty_dir, settings, path_prefix="in/"),
        *[
            ("in/long.TXT", page_number, page, None)
            for page_number, page in enumerate(pages, 1)
        ],
        ("in/bad.txt", 0, None, "not_utf8"),
    )
    chunks = sorted(
        collect_tuples(published("print_texts").read().select("first_page", "text"))
    )
    assert len(chunks) > 10
    assert "".join(text for _, text in chunks) == "".join(pages)


@pytest.fixture
def in_blocks(frame):
    def split_into_blocks(files, block_size):
        rows = [
            (path, None, len(content), offset, content[offset : offset + block_size])
            for path, content in files.items()
            for offset in range(0, max(len(content), 1), block_size)
        ]
        schema = "path STRING, modified_ts TIMESTAMP_NTZ, length LONG, offset LONG, content BINARY"
        return frame(schema, *rows)

    return split_into_blocks


@pytest.mark.parametrize("size", [1, 2, 5])
def test_align_blocks_preserves_records_across_block_boundaries(spark, in_blocks, size):
    rng = random.Random(size)
    files = {str(n): bytes(rng.choices(b"\f\fa\xc3\xf0", k=n % 23)) for n in range(200)}
    with Workspace(spark) as workspace:
        parts = align_blocks(in_blocks(files, size), "\f", workspace).collect()
    actual = [
        (part.path, index, record)
        for part in parts
        for index, record in enumerate(
            bytes(part.content).split(b"\f"), part.records_before
        )
    ]
    expected = [
        (p, *pair) for p, data in files.items() for pair in enumerate(data.split(b"\f"))
    ]
    assert sorted(actual) == sorted(expected)
    last_indices = [
        (p.path, p.records_before + p.content.count(b"\f")) for p in parts if p.is_last
    ]
    assert sorted(last_indices) == sorted(
        (path, content.count(b"\f")) for path, content in files.items()
    )


def test_record_exceeding_max_length_is_null(spark, in_blocks):
    with Workspace(spark) as workspace:
        parts_df = align_blocks(
            in_blocks({"f": b"abcdef\fabcdefg"}, 4), "\f", workspace, longest=6
        )
        assert_rows(
            parts_df.select("records_before", "content"), (0, b"abcdef"), (1, None)
        )

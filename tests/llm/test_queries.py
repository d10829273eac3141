"""Tests for the report queries against the sample tables."""

import hashlib
import re
import shutil
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from stagewright.definitions import load_sql_definition
from stagewright.llm import queries
from tests.llm.corpora import split_words
from tests.llm.test_line_duplicates import brute_force as compare_all_lines
from tests.llm.test_quality_rules import brute_force as plain_counts
from tests.llm.test_repeated_passages import brute_force as plain_search
from tests.llm.test_warc import digest
from tests.support import assert_rows, to_multiset, collect_tuples


def stored(data_dir, table_name, *columns):
    return collect_tuples(
        pq.read_table(Path(data_dir, f"{table_name}.parquet"), columns=list(columns))
    )


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "url_verdicts",
        "benchmark_overlap",
        "embedding_clusters",
    ],
)
def test_report_matches_sql_definition(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "embeddings"):
            connection.read_parquet(
                str(Path(medium_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, medium_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def test_quality_scores_predict_held_out_labels(spark, medium_dir):
    labels = dict(stored(medium_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    shutil.copy(Path(small_dir, "documents.parquet"), tmp_path)
    labels = dict(stored(small_dir, "labels", "doc_id", "quality"))
    flipped = {
        n: label ^ (zlib.crc32(b"%d" % n) % 4 == 2) for n, label in labels.items()
    }
    table = pa.table({"doc_id": [*flipped], "quality": [*flipped.values()]})
    pq.write_table(table, tmp_path / "labels.parquet")
    assert flipped != labels
    scores = [
        to_multiset(queries.quality_scores(spark, data_dir))
        for data_dir in (small_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_source_mix_meets_targets_within_two_epochs(spark, small_dir):
    docs = stored(small_dir, "documents", "doc_id", "text", "source")
    word_counts = Counter()
    for _, text, source in docs:
        word_counts[source] += len(split_words(text))
    weights = {source: [5, 2, 1][n % 3] for n, source in enumerate(sorted(word_counts))}
    capped_sources = set()
    for _ in word_counts:
        remaining_budget = 1.5 * word_counts.total() - sum(
            2 * word_counts[source] for source in capped_sources
        )
        scale = remaining_budget / sum(
            weights[source] for source in word_counts.keys() - capped_sources
        )
        capped_sources = {
            source
            for source in word_counts
            if scale * weights[source] > 2 * word_counts[source]
        }
    targets = {
        source: min(scale * weights[source], 2 * word_counts[source])
        for source in word_counts
    }

    mixed_rows = queries.mixed_sources(spark, small_dir).collect()
    sampled_counts = Counter()
    assert to_multiset([row[:3] for row in mixed_rows]) == to_multiset(
        [
            (doc_id, len(split_words(text)), word_counts[source])
            for doc_id, text, source in docs
        ]
    )
    for row in mixed_rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 2 * row.size
        )
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_line_deduplication_matches_brute_force(spark, small_dir):
    docs = stored(small_dir, "documents", "doc_id", "text")
    assert_rows(queries.deduplicated_lines(spark, small_dir), *compare_all_lines(docs))


def test_line_deduplication_uses_no_python_workers(spark, small_dir, monkeypatch):
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    result_df = queries.deduplicated_lines(spark, small_dir)
    assert written_dfs
    for df in [*written_dfs, result_df]:
        plan = df._jdf.queryExecution().analyzed().toString()
        assert not re.search("Python|Pandas|Arrow", plan)


def test_quality_verdicts_match_reference_counts_and_labels(spark, medium_dir):
    texts = dict(stored(medium_dir, "documents", "doc_id", "text"))
    labels = dict(stored(medium_dir, "labels", "doc_id", "quality"))
    verdicts = queries.quality_verdicts(spark, medium_dir).collect()
    assert to_multiset([row[:6] for row in verdicts]) == to_multiset(
        [(doc_id, *plain_counts(text)[:5]) for doc_id, text in texts.items()]
    )
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_rows = [
        row for row in verdicts if not row.base_failed and row.doc_id in labels
    ]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_repeated_passages_match_brute_force(spark, small_dir):
    docs = stored(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in plain_search(docs, 100)
    ]
    assert_rows(queries.repeated_passages(spark, small_dir), *expected)


def test_all_pages_round_trip_through_archives(spark, small_dir, tmp_path):
    sample = pq.read_table(Path(small_dir, "pages.parquet")).drop_columns("page_id")
    resampled = sample.take(np.random.default_rng(0).integers(0, len(sample), 300))
    pq.write_table(
        resampled.append_column("page_id", [np.arange(300)]), tmp_path / "pages.parquet"
    )
    pages = stored(tmp_path, "pages", "page_id", "html")
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(pages):
        first_id = first_id_by_html.setdefault(html, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(html.encode()), digest(html.encode()), *record_fields)
        )
    assert_rows(queries.archived_pages(spark, str(tmp_path)), *expected)


def test_byte_level_vocabulary_produces_no_unknown_tokens(spark, small_dir):
    counts = queries.token_counts(spark, small_dir).collect()
    assert len(counts) == len(stored(small_dir, "documents", "doc_id"))
    assert all(row.n_unknown == 0 and row.n_tokens >= row.n_words for row in counts)


def test_packed_piece_checksums_match_document_token_ids(spark, small_dir):
    tokenizer, expected = (
        Tokenizer.from_file(queries.get_tokenizer_path(queries.TOKENIZER_FILE)),
        [],
    )
    for doc_id, text in stored(small_dir, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = {
            start: token_ids[start:][:1024] for start in range(0, len(token_ids), 1024)
        }
        expected += [
            (doc_id, n, len(p), zlib.crc32(p), len(token_ids))
            for n, p in pieces.items()
        ]
    pieces = queries.packed_pieces(spark, small_dir).toArrow()
    assert_rows(pieces.drop_columns(["sequence_id", "offset"]), *expected)
    assert sum(row[2] for row in expected) > 0.98 * 1024 * len(
        pieces["sequence_id"].unique()
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        queries.get_tokenizer_path(queries.TOKENIZER_FILE)

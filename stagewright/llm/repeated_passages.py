"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A suffix array of the whole corpus is too large for one task. However, only suffixes that share
their first `length` bytes need to be compared, and those have the same anchor. Segments of
consecutive suffixes are therefore partitioned by anchor, and each task builds suffix arrays for its
own anchors. A suffix with a unique anchor has no long match, so its bytes need not be shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from stagewright.llm.batches import find_run_bounds, concat_ranges, slices
from stagewright.llm.corpus import select_keyed_texts
from stagewright.llm.expressions import bind
from stagewright.llm.suffix_arrays import compute_anchor_runs, longest_previous_factors
from stagewright.operators.skew import splittable_join
from stagewright.session import get_shuffle_partitions
from stagewright.sources.scratch import Workspace, materialise

# Anchors with more suffixes are split. Sorting and comparing this many takes about 150 MB.
MAX_SUFFIXES_PER_ANCHOR = 250_000
_SUFFIXES_PER_ARRAY = 8192
_POSITION_BATCH_SIZE = 16384
_RUN_FIELDS = ["anchor", "start", "count", "recurs"]


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, max_suffixes: int = MAX_SUFFIXES_PER_ANCHOR
) -> DataFrame:
    """Return `doc`, `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row.

    Texts are processed as UTF-8. A byte is removed if it is part of a `length`-byte substring that
    also occurs earlier, either in a document with a lower id or in the same document. Occurrences
    may overlap but never cross document boundaries. `spans` are the maximal removed ranges
    [`start`, `end`). A span may split a multi-byte character, so decode `kept` with
    `make_valid_utf8`. Texts shorter than `length` are unchanged.
    """
    texts = select_keyed_texts(docs).select(
        "doc", col("text").cast("binary").alias("data")
    )
    initial_ngram_size, *larger_ngram_sizes = [
        max(1, length * thirds // 3) for thirds in (1, 2, 3)
    ]
    with Workspace(docs.sparkSession) as workspace:
        runs = workspace.store(
            _compute_runs(
                texts.withColumn("start", lit(0)), length, initial_ngram_size, ["doc"]
            )
        )
        candidates = workspace.store(_find_candidate_runs(runs, max_suffixes))
        workspace.discard(runs)

        segments = _extract_segments(texts.join(candidates, "doc"), length)
        segments = _split_hot_anchors(
            segments, length, larger_ngram_sizes, max_suffixes, workspace
        )
        first_occurrences = _find_first_occurrences(segments, length)
        first_occurrences = first_occurrences.groupBy("doc").agg(
            collect_list(struct("start", "count")).alias("fresh")
        )
        spans = _repeated_spans(col("runs"), coalesce("fresh", array()), length)
        doc_runs = candidates.join(first_occurrences, "doc", "left")
        removed_spans = materialise(doc_runs.select("doc", spans.alias("spans")))

    texts_with_spans = texts.join(removed_spans, "doc", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return texts_with_spans.select(
        "doc",
        "doc.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        bind(col("data"), partial(_remove_spans, col("spans"))).alias("kept"),
    )


def _compute_runs(
    fragments: DataFrame, length: int, ngram_size: int, passthrough_columns: list[str]
) -> DataFrame:
    """Return `passthrough_columns` and the anchor `runs` of each row's `data`, offset by `start`."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            chunk_runs, offsets = [], [0]
            for data, start in zip(
                batch["data"].to_pylist(), batch["start"].to_pylist()
            ):
                offsets.append(offsets[-1])
                for chunk_start in range(
                    0, len(data) - length + 1, _POSITION_BATCH_SIZE
                ):
                    chunk = data[
                        chunk_start : chunk_start + _POSITION_BATCH_SIZE + length - 1
                    ]
                    anchors, run_starts, counts, recurs = compute_anchor_runs(
                        chunk, length, ngram_size
                    )
                    chunk_runs.append(
                        (anchors, run_starts + (start + chunk_start), counts, recurs)
                    )
                    offsets[-1] += len(anchors)
            runs = pa.StructArray.from_arrays(
                list(map(np.concatenate, zip(*chunk_runs))), _RUN_FIELDS
            )
            runs_by_fragment = pa.ListArray.from_arrays(offsets, runs)
            yield batch.select(passthrough_columns).append_column(
                "runs", runs_by_fragment
            )

    runs_ddl = "runs array<struct<anchor long, start long, count long, recurs boolean>>"
    schema = StructType(
        [*fragments.select(passthrough_columns).schema, *StructType.fromDDL(runs_ddl)]
    )
    return fragments.filter(F.length("data") >= length).mapInArrow(find_anchors, schema)


def _find_candidate_runs(runs: DataFrame, max_suffixes: int) -> DataFrame:
    """Return the `runs` with a repeated anchor per `doc`, flagging hot anchors as `is_crowded`."""
    exploded_runs = runs.select("doc", inline("runs"))
    repeated_anchors = (
        exploded_runs.groupBy("anchor")
        .agg(
            F.sum(1 + col("recurs").cast("int")).alias("seen"),
            _is_hot_anchor(max_suffixes),
        )
        .filter("seen > 1")
    )
    run = struct("anchor", "start", "count", "is_crowded")
    candidate_runs = splittable_join(
        exploded_runs, repeated_anchors, ["anchor"], "inner"
    )
    return candidate_runs.groupBy("doc").agg(collect_set(run).alias("runs"))


def _is_hot_anchor(max_suffixes: int) -> Column:
    return (F.sum("count") > max_suffixes).alias("is_crowded")


def _extract_segments(
    fragments: DataFrame, length: int, fragment_start: Column | int = 0
) -> DataFrame:
    """Explode `runs` into one row per run, with the `data` covered by its substrings."""

    def slice_runs(data: Column) -> Column:
        def with_data(run: Column) -> Column:
            position = run["start"] - fragment_start + 1
            size = run["count"] + length - 1
            return run.withField(
                "data", substring(data, position.cast("int"), size.cast("int"))
            )

        return transform("runs", with_data)

    return fragments.select("doc", inline(bind(col("data"), slice_runs)))


def _split_hot_anchors(
    segments: DataFrame,
    length: int,
    ngram_sizes: list[int],
    max_suffixes: int,
    workspace: Workspace,
) -> DataFrame:
    """Split hot anchors to remove skew while preserving every first occurrence.

    A hot anchor's segments are deduplicated, since only the earliest copy can contain a first
    occurrence. The rest are re-anchored with a longer n-gram, which distinguishes more substrings.
    The last n-gram size is the full substring length.
    """
    cold_segment_dfs = []
    columns = ["anchor", "doc", "start", "data"]
    for ngram_size in ngram_sizes:
        segments, counts = workspace.store_counting(segments, crowded=col("is_crowded"))
        if not counts["crowded"]:
            break
        cold_segment_dfs.append(segments.filter("NOT is_crowded").select(columns))
        hot_segments = _deduplicate_segments(segments.filter("is_crowded")).select(
            "doc", "start", "data"
        )
        split_segments = _extract_segments(
            _compute_runs(hot_segments, length, ngram_size, hot_segments.columns),
            length,
            col("start"),
        )
        split_segments = workspace.store(_deduplicate_segments(split_segments))
        anchors = split_segments.groupBy("anchor").agg(_is_hot_anchor(max_suffixes))
        segments = splittable_join(split_segments, anchors, ["anchor"], "inner")
    return reduce(DataFrame.union, cold_segment_dfs, segments.select(columns))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    dedup_keys = ["anchor", "count", "data"]
    first_occurrence = F.min(struct("doc", "start")).alias("first")
    return (
        segments.groupBy(dedup_keys)
        .agg(first_occurrence)
        .select(*dedup_keys, "first.*")
    )


def _find_first_occurrences(segments: DataFrame, length: int) -> DataFrame:
    """Return the runs of positions in each `doc` whose longest previous factor is under `length`."""

    def search_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            # Drop duplicate segments, as later copies cannot contain a first occurrence.
            codes = batch["data"].dictionary_encode().indices.to_numpy()
            batch = batch.take(np.unique(codes, return_index=True)[1])
            yield pa.concat_batches(
                [
                    _find_first_occurrence_runs(chunk, length)
                    for chunk in _split_suffix_batches(batch, length)
                ]
            )

    partitioned = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "anchor"
    )
    schema = StructType(
        [segments.schema["doc"], *StructType.fromDDL("start long, count long")]
    )
    return partitioned.sortWithinPartitions("anchor", "doc", "start").mapInArrow(
        search_suffixes, schema
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted rows so that no anchor spans two batches."""
    buffer = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        if last_anchor_start := anchors.searchsorted(anchors[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_anchor_start)])
            buffer = []
        buffer.append(batch.slice(last_anchor_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _suffix_counts(segments: pa.RecordBatch, length: int) -> np.ndarray:
    return pc.binary_length(segments["data"]).to_numpy().astype(np.int64) - length + 1


def _split_suffix_batches(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at anchor boundaries into chunks small enough to sort in the CPU cache."""
    anchors = segments["anchor"].to_numpy()
    counts = _suffix_counts(segments, length)
    anchor_offsets = (np.cumsum(counts) - counts)[anchors.searchsorted(anchors)]
    for start, end in find_run_bounds(anchor_offsets // _SUFFIXES_PER_ARRAY):
        yield segments.slice(start, end - start)


def _find_first_occurrence_runs(
    segments: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    counts = _suffix_counts(segments, length)
    offsets = np.cumsum(counts + length - 1) - (counts + length - 1)
    data = np.frombuffer(b"".join(segments["data"].to_numpy(False)), np.uint8)
    suffix_starts = concat_ranges(offsets, counts)
    is_first_occurrence = longest_previous_factors(data, suffix_starts, length) < length

    segment_indices = np.repeat(np.arange(len(counts)), counts)
    run_starts = np.flatnonzero(
        np.diff(2 * segment_indices + is_first_occurrence, prepend=-1)
    )
    run_lengths = np.diff(run_starts, append=len(suffix_starts))[
        is_first_occurrence[run_starts]
    ]
    run_starts = run_starts[is_first_occurrence[run_starts]]
    doc_offsets = (
        suffix_starts[run_starts]
        + (segments["start"].to_numpy() - offsets)[segment_indices[run_starts]]
    )
    doc = segments["doc"].take(segment_indices[run_starts])
    return pa.record_batch({"doc": doc, "start": doc_offsets, "count": run_lengths})


def _repeated_spans(
    candidate_runs: Column, first_occurrence_runs: Column, length: int
) -> Column:
    """Return the byte spans covered by candidate substrings that are not first occurrences."""

    def get_boundaries(runs: Column) -> Column:
        return concat(
            runs["start"], transform(runs, lambda run: run["start"] + run["count"])
        )

    # First-occurrence runs are nested in candidate runs, so every boundary starts or ends a repeat.
    def build_spans(boundaries: Column) -> Column:
        start_indices = sequence(lit(0), F.size(boundaries) - 2, lit(2))
        return transform(
            F.filter(start_indices, lambda i: boundaries[i] < boundaries[i + 1]),
            lambda i: struct(
                boundaries[i].alias("start"),
                (boundaries[i + 1] + length - 1).alias("end"),
            ),
        )

    def merge_spans(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        return zip_with(
            F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span)),
            F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1))),
            lambda first, last: first.withField("end", last["end"]),
        )

    return bind(
        bind(
            sort_array(
                concat(
                    get_boundaries(candidate_runs),
                    get_boundaries(first_occurrence_runs),
                )
            ),
            build_spans,
        ),
        merge_spans,
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    retained_slices = zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], F.length(data).cast("long")),
        lambda start, end: substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    # `concat_ws` needs strings. Casts between binary and string neither validate nor alter bytes.
    return concat_ws("", retained_slices.cast("array<string>")).cast("binary")

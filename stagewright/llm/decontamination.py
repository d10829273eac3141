"""Benchmark contamination detection using winnowing (Schleimer et al., 2003).

A window's fingerprint is the minimum hash of its word k-grams. Adjacent windows usually share a
fingerprint, so each document produces few of them, while identical windows always match. Documents
are joined to the benchmark on fingerprint, then each hit is expanded to its full windows and
verified by exact comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stagewright.llm.corpus import select_keyed_texts, text_or_empty
from stagewright.llm.expressions import (
    ascii_lower,
    bind,
    following,
    ngram_hashes,
    index_range,
    concat_slice,
    words,
)
from stagewright.operators.skew import splittable_join
from stagewright.sources.scratch import Workspace, materialise

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Each fingerprint row holds three numbers, so this limit gives a hash table of about 128 MB.
MAX_BROADCAST_ROWS = 2_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
    most_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find benchmark passages in training documents.

    Returns `doc`, `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each row.

    `benchmark` must have `item_id` and `text` columns. Each item is split into sliding windows of
    `window_words` words; a shorter item forms a single window, and an item with no words has none.
    Matching ignores punctuation and ASCII case, and finds every occurrence of a window. `spans`
    holds the maximal ranges of matched words, from `start` (inclusive) to `end` (exclusive), and
    `n_hit` counts those words. `item_ids` lists the matched items, sorted and deduplicated; an item
    with a null id still matches but is not listed.

    The benchmark fingerprints are broadcast if their row count is at most `most_broadcast_rows`.
    Otherwise a shuffle join is used, with the same result.
    """
    texts = select_keyed_texts(docs)
    window_sizes = _fingerprint_window_sizes(window_words)
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.store(
            _build_benchmark_windows(benchmark, window_sizes, gram_words)
        )
        benchmark_fingerprints, counts = workspace.store_counting(
            windows.select("fingerprint", "reach", "length").distinct(),
            **{str(size): col("reach") == size for size in window_sizes},
        )
        if sum(counts.values()) <= most_broadcast_rows:
            benchmark_fingerprints = broadcast(benchmark_fingerprints)
        used_sizes = [
            size for size in window_sizes if counts[str(size)]
        ] or window_sizes[:1]
        hits = _compute_doc_fingerprints(texts, used_sizes, gram_words).join(
            benchmark_fingerprints, ["fingerprint", "reach"]
        )
        hit = struct("first", "last", "length")
        hits = workspace.store(hits.groupBy("doc").agg(collect_set(hit).alias("hits")))
        matches = materialise(
            _verify_matches(texts.join(hits, "doc"), windows, workspace)
        )

    word_counts = texts.select(
        "doc", regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    return word_counts.join(matches, "doc", "left").select(
        "doc",
        "doc.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        isnotnull("n_hit").alias("contaminated"),
    )


def _normalized_words() -> Column:
    return words(ascii_lower(text_or_empty()), WORD_PATTERN)


def _fingerprint_window_sizes(window_words: int) -> list[int]:
    """Return the window sizes to fingerprint, halving from `window_words` down to 1.

    A short item is fingerprinted on the longest prefix with one of these sizes, so a few sizes
    cover all item lengths.
    """
    return (
        [window_words, *_fingerprint_window_sizes((window_words + 1) // 2)]
        if window_words > 1
        else [1]
    )


def _window_fingerprints(tokens: Column, window_size: int, gram_words: int) -> Column:
    """Return the fingerprint of each sliding window of `window_size` words."""
    gram_words = min(gram_words, window_size)
    grams_per_window = window_size - gram_words + 1

    def sliding_min(hashes: Column) -> Column:
        starts = index_range(F.size(hashes) - grams_per_window + 1)
        return transform(
            starts, lambda start: least(*following(hashes, start, grams_per_window))
        )

    hashes = ngram_hashes(tokens, gram_words)
    return bind(hashes, sliding_min) if grams_per_window > 1 else hashes


def _build_benchmark_windows(
    benchmark: DataFrame, window_sizes: list[int], gram_words: int
) -> DataFrame:
    """Explode each item into windows.

    Each row has the `item_id`, the `window` text, its `length` in words, its `fingerprint`, and the
    number of words that were fingerprinted (`reach`).
    """

    def build_windows(tokens: Column) -> Column:
        length = least(F.size(tokens), lit(window_sizes[0]))
        window_size = coalesce(*[when(length >= n, n) for n in window_sizes])
        fingerprints_by_size = [
            when(window_size == n, _window_fingerprints(tokens, n, gram_words))
            for n in window_sizes
        ]
        return transform(
            F.slice(coalesce(*fingerprints_by_size), 1, F.size(tokens) - length + 1),
            lambda fingerprint, start: struct(
                concat_slice(tokens, start, length, " ").alias("window"),
                length.alias("length"),
                window_size.alias("reach"),
                fingerprint.alias("fingerprint"),
            ),
        )

    return benchmark.select(
        "item_id", inline(bind(_normalized_words(), build_windows))
    ).distinct()


def _compute_doc_fingerprints(
    texts: DataFrame, window_sizes: list[int], gram_words: int
) -> DataFrame:
    """Return one row per run of consecutive windows that share a `fingerprint` in a document.

    `first` and `last` are the start positions of the run's first and last windows.
    """

    def winnow(tokens: Column, window_size: int) -> Column:
        def run_length_encode(fingerprints: Column) -> Column:
            def build_runs(run_starts: Column) -> Column:
                return transform(
                    run_starts,
                    lambda run_start, i: struct(
                        fingerprints[run_start].alias("fingerprint"),
                        lit(window_size).alias("reach"),
                        run_start.alias("first"),
                        (
                            coalesce(get(run_starts, i + 1), F.size(fingerprints)) - 1
                        ).alias("last"),
                    ),
                )

            starts = index_range(F.size(fingerprints))
            change_points = F.filter(
                starts, lambda i: ~fingerprints[i].eqNullSafe(get(fingerprints, i - 1))
            )
            return bind(change_points, build_runs)

        return bind(
            _window_fingerprints(tokens, window_size, gram_words), run_length_encode
        )

    def winnow_all_sizes(tokens: Column) -> Column:
        return concat(*[winnow(tokens, size) for size in window_sizes])

    return texts.select("doc", inline(bind(_normalized_words(), winnow_all_sizes)))


def _verify_matches(
    candidate_docs: DataFrame, windows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Expand `hits` to full windows, keep exact benchmark matches and aggregate per document."""

    def expand_hits(tokens: Column) -> Column:
        def expand_hit(hit: Column) -> Column:
            last_start = least(hit["last"], F.size(tokens) - hit["length"])
            return transform(
                index_range(last_start - hit["first"] + 1),
                lambda offset: struct(
                    concat_slice(
                        tokens, hit["first"] + offset, hit["length"], " "
                    ).alias("window"),
                    (hit["first"] + offset).alias("start"),
                    hit["length"].alias("length"),
                ),
            )

        return flatten(transform("hits", expand_hit))

    candidates = candidate_docs.select(
        "doc", inline(bind(_normalized_words(), expand_hits))
    )
    matches = workspace.store(
        splittable_join(candidates, windows.select("window"), ["window"], "semi")
    )
    positions = sequence("start", col("start") + col("length") - 1)
    coverage = matches.groupBy("doc").agg(
        sort_array(array_distinct(flatten(collect_set(positions)))).alias("covered")
    )
    window_items = windows.select("window", "item_id")
    matched_items = (
        splittable_join(
            matches.select("doc", "window").distinct(),
            window_items,
            ["window"],
            "inner",
        )
        .groupBy("doc")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    spans = bind(col("covered"), _positions_to_spans).alias("spans")
    return coverage.select("doc", F.size("covered").alias("n_hit"), spans).join(
        matched_items, "doc"
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into maximal contiguous `[start, end)` spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )

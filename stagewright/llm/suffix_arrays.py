"""Suffix arrays, longest previous factors and minimizers, computed in memory within one task."""

import numpy as np

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest match length between each suffix in `starts` and any listed before it.

    Only the first `depth` bytes are compared, and every suffix must be at least that long. The best
    earlier match is one of the two nearest in suffix order: the previous or the next smaller
    position in the suffix array (Crochemore and Ilie, 2008).
    """
    prefixes = np.lib.stride_tricks.sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable").astype(
        np.int32
    )
    factors = np.zeros(len(starts), np.int64)
    for positions in (suffix_array, suffix_array[::-1]):
        nearest = previous_smaller_indexes(positions)
        current = positions[nearest >= 0]
        earlier = positions[nearest[nearest >= 0]]
        match_lengths = _common_prefix_lengths(
            prefixes.take(current, axis=0), prefixes.take(earlier, axis=0)
        )
        factors[current] = np.maximum(factors[current], match_lengths)
    return factors


def previous_smaller_indexes(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if there is none.

    Values must be distinct. Vectorised binary lifting over a sparse table skips progressively
    shorter ranges that contain no smaller value.
    """
    minima = [np.concatenate([np.full(1, -1, values.dtype), values])]
    while (step := 1 << len(minima) - 1) < len(values):
        last = minima[-1]
        minima.append(
            np.concatenate([last[:step], np.minimum(last[step:], last[:-step])])
        )
    ends = np.arange(len(values))
    for level in reversed(range(len(minima))):
        ends -= (minima[level].take(ends) > values) * (1 << level)
    return ends - 1


def compute_anchor_runs(
    data: bytes, window_size: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Group sliding windows of `window_size` bytes into consecutive runs with the same anchor.

    A window's anchor (minimizer) is the minimum hash of its `ngram_size`-byte n-grams, so identical
    windows have the same anchor at any position. Returns each run's anchor, start position and
    window count, and whether the anchor occurs more than once in the run. If it does not, the run
    cannot contain duplicate windows.
    """
    hashes = minima = _ngram_hashes(data, ngram_size)
    for step in _doubling_steps(1, window_size - ngram_size + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    run_continues = np.append(
        (minima[1:] == minima[:-1]) & (ngram_size < window_size), False
    )
    ends = np.flatnonzero(~run_continues) + 1
    starts = np.concatenate([[0], ends[:-1]])
    anchor_repeats = np.logical_or.reduceat(
        run_continues & (hashes[: len(minima)] == minima), starts
    )
    return minima[starts].view(np.int64), starts, ends - starts, anchor_repeats


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, left.shape[1]
    )


def _ngram_hashes(data: bytes, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    uint64_windows = np.ndarray(
        len(data) - width + 1, "<u8", data + bytes(7), strides=1
    )
    hashes = (uint64_windows & np.uint64(2 ** (8 * width) - 1)) * _HASH_MULTIPLIER
    for step in _doubling_steps(width, ngram_size):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 32) * _HASH_MULTIPLIER + hashes[
            step:
        ]
    return hashes


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a window to `target_width`, at most doubling it each step."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps

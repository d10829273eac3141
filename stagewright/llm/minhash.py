"""Word shingling, MinHash signatures, and near-duplicate search within a tile of documents."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stagewright.llm.batches import Words, concat_ranges, slices

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of shingles (`shingle_words` consecutive words)
    have a Jaccard similarity of at least `min_percent`. The false negative rate for a pair exactly
    at that threshold is at most `miss_rate`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """The minimum number of signature coordinates that must match for a candidate pair."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1, sum(cdf <= self.miss_rate for cdf in itertools.accumulate(binomial_pmf))
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each `text` to `n_shingles`, a 128-bit shingle set `digest` and a `signature`."""
        seeds = [
            xxhash.xxh3_64_intdigest(b"", seed=n) | 1 for n in range(self.coordinates)
        ]
        multipliers = np.array(seeds, np.uint64)
        for batch in slices(batches):
            shingle_sets = self._sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        _compute_signature(shingles, multipliers)
                        for shingles in shingle_sets
                    ],
                }
            )

    def hashed_sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map each `text` to `elements`, its distinct shingle hashes."""
        for batch in slices(batches):
            shingle_sets = [
                shingles.view(np.int64) for shingles in self._sets(batch["text"])
            ]
            yield pa.record_batch({"id": batch["id"], "elements": shingle_sets})

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the near-duplicate edges in each tile. Item content needs `signature` and `text`."""
        min_collisions = self.min_collisions
        for tiles in batches:
            edges = [
                edge
                for left, right, mirrored in zip(*tiles.columns)
                for edge in self._search_tile(
                    left.values, right.values, mirrored.as_py(), min_collisions
                )
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["id", "other"]
            )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        return [
            self._hashed_shingles(hashes) for hashes in words.by_text(words.hashes())
        ]

    def _hashed_shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.shingle_words, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = word_hashes[:count]
        for offset in range(1, width):
            hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER + word_hashes[
                offset : offset + count
            ]
        return _sorted_unique(hashes)

    def _search_tile(
        self,
        left: pa.StructArray,
        right: pa.StructArray,
        is_mirrored: bool,
        min_collisions: int,
    ) -> Iterator[tuple[int, int]]:
        """Merge each left item's short posting lists, then count collisions with each candidate.

        Long posting lists are skipped because membership can be read from a candidate's signature.
        """
        items = pa.concat_arrays([left, right])
        ids = items.field("id").to_numpy()
        labels = items.field("label").to_numpy()
        content = items.field("content")
        signatures = (
            content.field("signature").flatten().to_numpy().reshape(len(items), -1)
        )
        keys = right.field("keys").flatten().to_numpy()
        order = keys.argsort()
        keys, row_indices = (
            keys[order],
            pc.list_parent_indices(right.field("keys")).to_numpy()[order],
        )
        exact_sets, components = None, labels.copy()

        for probe, prefix in enumerate(left.field("keys")):
            starts, ends = (
                keys.searchsorted(prefix.values, side) for side in ("left", "right")
            )
            candidates = len(left) + np.flatnonzero(
                np.bincount(row_indices[concat_ranges(starts, ends - starts)])
            )
            candidates = (
                candidates[ids[candidates] > ids[probe]] if is_mirrored else candidates
            )
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[probe], axis=1
            )
            for candidate in candidates[collisions >= min_collisions].tolist():
                if components[candidate] == components[probe]:
                    continue
                exact_sets = exact_sets or _ExactShingleSets(
                    content.field("text"), self.shingle_words
                )
                intersection, union = exact_sets.overlap(probe, candidate)
                if 100 * intersection >= self.min_percent * union:
                    components[components == components[probe]] = components[candidate]
                    yield ids[probe], labels[candidate]


class _ExactShingleSets:
    """Shingle sets that are dictionary-encoded from the actual words, for exact comparison."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words.of(pc.ascii_lower(texts))
        shingles = [
            _build_shingle_matrix(codes, shingle_words)
            for codes in words.codes_by_text()
        ]
        all_shingles = np.concatenate(shingles)
        packed = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(all_shingles.itemsize * shingle_words),
            len(all_shingles),
            [None, pa.py_buffer(all_shingles.tobytes())],
        )
        shingle_ids = packed.dictionary_encode().indices.to_numpy().astype(np.intp)
        ends = np.cumsum([len(matrix) for matrix in shingles])
        self._sets = [_sorted_unique(ids) for ids in np.split(shingle_ids, ends[:-1])]
        self._holder = np.full(len(all_shingles), -1)
        self._marked = -1

    def overlap(self, left: int, right: int) -> tuple[int, int]:
        """Return the intersection and union sizes of the shingle sets at two indices."""
        if self._marked != left:
            self._holder[self._sets[left]] = self._marked = left
        intersection = np.count_nonzero(self._holder[self._sets[right]] == left)
        return (
            intersection,
            len(self._sets[left]) + len(self._sets[right]) - intersection,
        )


def _build_shingle_matrix(codes: np.ndarray, width: int) -> np.ndarray:
    """Return one row of word codes per shingle. A text shorter than `width` is padded to one row."""
    padded = np.concatenate(
        [codes, np.full(max(width - len(codes), 0), -1, codes.dtype)]
    )
    return np.lib.stride_tricks.sliding_window_view(padded, width)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature. Multiplying by an odd number permutes the 64-bit hashes."""
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return min_hashes.view(np.int64)

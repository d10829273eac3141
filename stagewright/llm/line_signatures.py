"""MinHash bands and exact Jaccard similarity for lines, computed on Arrow batches.

Signatures use one permutation hashing (Li, Owen and Zhang, 2012): each shingle is assigned to one
bin, and each bin keeps its minimum hash. A shingle therefore costs one update rather than one per
bin. An empty bin is filled with the minimum over the whole line under a bin-specific permutation.
In both cases, two lines agree on a bin with probability equal to their Jaccard similarity.
"""

import codecs
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stagewright.llm.batches import find_run_bounds, concat_ranges, slices

# Number of encoded bytes hashed at a time, chosen to keep the arrays in the CPU cache.
_BATCH_BYTES = 256 * 1024
_CODE_UNITS_PER_WORD = 4
_LINE_FEED = "\n".encode("utf-16-le")
_EMPTY_SENTINEL = np.iinfo(np.uint64).max
# The two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class LineHasher:
    """Vectorised line hashing and tile comparison. The fields match those of `LineSimilarity`."""

    shingle_chars: int
    min_percent: int
    bands: int
    band_size: int

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map `doc` and binary `text` to each non-blank line's position, digest halves and `bands`."""
        for batch in slices(batches):
            lines_by_doc = pc.split_pattern(batch["text"], "\n")
            has_word = pc.match_substring_regex(
                lines_by_doc.flatten(), r"[^\x09-\x0D\x20]"
            )
            lines = lines_by_doc.flatten().filter(has_word).to_numpy(False).tolist()
            if not lines:
                continue
            doc_indices = (
                pc.list_parent_indices(lines_by_doc).filter(has_word).to_numpy()
            )
            line_numbers = (
                np.flatnonzero(has_word.to_numpy(False))
                - lines_by_doc.offsets.to_numpy()[doc_indices]
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, lines)), np.int64
            )
            bands = self.band_hashes([line.decode(errors="replace") for line in lines])
            offsets = np.arange(0, bands.size + 1, self.bands, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_indices),
                    "line_no": line_numbers.astype(np.int32),
                    "digest0": digests[::2],
                    "digest1": digests[1::2],
                    "bands": pa.ListArray.from_arrays(offsets, bands.ravel()),
                }
            )

    def hashed_sets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map `id` and `content` to `id` and the distinct shingle hashes (`elements`)."""
        for batch in slices(batches, "content"):
            sets = pa.array(
                self._sets(batch["content"].to_pylist()), pa.list_(pa.int64())
            )
            yield pa.record_batch({"id": batch["id"], "elements": sets})

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map tiles to (`id`, `other`) links, as described in `SimilarityComparator`."""
        schema = pa.schema({"id": pa.int64(), "other": pa.int64()})
        for batch in batches:
            tiles = zip(batch["left"], batch["right"], batch["is_mirrored"])
            links = [
                link
                for tile in tiles
                for link in self._links(*(x.as_py() for x in tile))
            ]
            if links:
                yield pa.record_batch([list(column) for column in zip(*links)], schema)

    def band_hashes(self, lines: Sequence[str]) -> np.ndarray:
        """Return the LSH band hashes, with one row per line and one column per band."""
        weighted = self.signatures(lines) * self._orders()
        return (
            weighted.reshape(-1, self.bands, self.band_size).sum(axis=2).view(np.int64)
        )

    def signatures(self, lines: Sequence[str]) -> np.ndarray:
        """Return the MinHash signatures, with one row of `bands` * `band_size` values per line."""
        encoded = _encode_lines(lines)
        batch_bounds = find_run_bounds(np.cumsum(_lengths(encoded)) // _BATCH_BYTES)
        return np.concatenate(
            [self._minima(encoded[start:end]) for start, end in batch_bounds]
        )

    def _orders(self) -> np.ndarray:
        """Return an odd multiplier for each bin, which defines that bin's permutation."""
        return (
            _mix_hashes(np.arange(1, self.bands * self.band_size + 1, dtype=np.uint64))
            | 1
        )

    def _minima(self, encoded: Sequence[bytes]) -> np.ndarray:
        hashes, starts, counts = self._shingles(encoded)
        multipliers = self._orders()
        n_bins = len(multipliers)
        # Windows that cross a line boundary go to an extra last row, which is discarded.
        minima = np.full((len(encoded) + 1, n_bins), _EMPTY_SENTINEL, np.uint64)
        rows = np.column_stack(
            [np.arange(len(encoded)), np.full(len(encoded), len(encoded))]
        )
        run_lengths = np.column_stack(
            [counts, np.diff(starts, append=len(hashes)) - counts]
        )
        slots = ((hashes >> 32) * n_bins >> 32).view(np.int64)
        slots += np.repeat(rows.ravel() * n_bins, run_lengths.ravel())
        np.minimum.at(minima.ravel(), slots, hashes)

        is_empty = minima[:-1] == _EMPTY_SENTINEL
        empty_rows, empty_bins = np.nonzero(is_empty)
        for start, end in find_run_bounds(
            np.cumsum(counts[empty_rows]) // _BATCH_BYTES
        ):
            batch_rows = empty_rows[start:end]
            batch_bins = empty_bins[start:end]
            sizes = counts[batch_rows]
            permuted = hashes[concat_ranges(starts[batch_rows], sizes)] * np.repeat(
                multipliers[batch_bins], sizes
            )
            minima[batch_rows, batch_bins] = np.minimum.reduceat(
                permuted, np.cumsum(sizes) - sizes
            )
        return minima[:-1]

    def _shingles(
        self, encoded: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash every sliding window of the concatenated lines.

        Returns the hashes, each line's start offset and each line's shingle count. A short line is
        padded to one shingle with line feeds, so that shingle cannot occur in a different line.
        """
        size = self.shingle_chars
        padding = _LINE_FEED * size
        lengths = _lengths(encoded) // 2
        starts = np.cumsum(lengths + size) - lengths - size
        buffer = padding.join([*encoded, _LINE_FEED * _CODE_UNITS_PER_WORD])
        n_windows = int(starts[-1] + lengths[-1]) + 1
        hashes = np.zeros(n_windows, np.uint64)
        for unit_offset in range(0, size, _CODE_UNITS_PER_WORD):
            words = np.ndarray(
                n_windows, "<u8", buffer, offset=2 * unit_offset, strides=2
            )
            excess_units = unit_offset + _CODE_UNITS_PER_WORD - size
            hashes ^= words << 16 * excess_units if excess_units > 0 else words
            _mix_hashes(hashes)
        return hashes, starts, np.maximum(lengths - size + 1, 1)

    def _sets(self, lines: Sequence[str]) -> list[np.ndarray]:
        hashes, starts, counts = self._shingles(_encode_lines(lines))
        hashes = hashes.view(np.int64)
        spans = [
            slice(*bounds)
            for bounds in zip(starts.tolist(), (starts + counts).tolist())
        ]
        for span in spans:
            hashes[span].sort()
        is_first = np.empty(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[starts] = True
        return [hashes[span][is_first[span]] for span in spans]

    def _links(
        self, left: list[dict], right: list[dict], is_mirrored: bool
    ) -> set[tuple]:
        if not left or not right:
            return set()
        sets = self._sets(
            [item["content"] for item in (left if is_mirrored else left + right)]
        )
        left_sets = sets[: len(left)]
        right_sets = sets[-len(right) :]
        intersection_sizes = _intersection_sizes(left_sets, right_sets)
        union_sizes = (
            np.add.outer(_lengths(left_sets), _lengths(right_sets)) - intersection_sizes
        )
        is_similar = 100 * intersection_sizes >= self.min_percent * union_sizes
        pairs = np.argwhere(
            np.triu(is_similar, 1) if is_mirrored else is_similar
        ).tolist()
        left_keys = [set(item["keys"]) for item in left]
        return {
            (left[i]["id"], right[j]["label"])
            for i, j in pairs
            if not left_keys[i].isdisjoint(right[j]["keys"])
        }


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Sets must be sorted and non-empty."""
    if len(left) > len(right):
        return _intersection_sizes(right, left).T
    sizes = _lengths(right)
    elements = np.concatenate(right)
    vocabulary = left[0] if len(left) == 1 else np.sort(np.concatenate(left))
    codes = vocabulary.searchsorted(elements)
    codes[vocabulary.take(codes, mode="clip") != elements] = len(vocabulary)
    starts = np.cumsum(sizes) - sizes
    is_member = np.zeros(len(vocabulary) + 1, bool)
    counts = np.empty((len(left), len(right)), np.int64)
    for row, left_set in zip(counts, left):
        left_codes = vocabulary.searchsorted(left_set)
        is_member[left_codes] = True
        np.add.reduceat(is_member.take(codes), starts, dtype=np.int64, out=row)
        is_member[left_codes] = False
    return counts


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to `values` in place and return them."""
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 32
    values *= _HASH_MULTIPLIERS[1]
    return values


def _encode_lines(lines: Sequence[str]) -> list[bytes]:
    return [codecs.utf_16_le_encode(line)[0] for line in lines]


def _lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))

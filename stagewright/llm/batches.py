"""Helpers for tasks that process Arrow record batches."""

import itertools
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 4 * 1024 * 1024


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with cloudpickle to include its class code, which plain pickle omits."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of `column` each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in find_run_bounds(
            np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def find_run_bounds(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return itertools.pairwise(
        [0, *boundaries.tolist(), len(values)] if len(values) else []
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts; `codes` index the `distinct` vocabulary."""

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The array must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten().cast(pa.large_binary())
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        word_offsets = np.concatenate([[0], np.cumsum(is_word)])
        bounds = word_offsets[token_lists.offsets.to_numpy()]
        return cls(
            encoded.dictionary.to_numpy(False).tolist(),
            encoded.indices.to_numpy(),
            bounds,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        digests = map(xxhash.xxh3_64_intdigest, self.distinct)
        return np.fromiter(digests, np.uint64, len(self.distinct))

    def codes_by_text(self) -> list[np.ndarray]:
        """Return the word codes of each text, in word order."""
        return [
            self.codes[start:end]
            for start, end in itertools.pairwise(self.bounds.tolist())
        ]

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Map each text's words, in order, to `values`, which has one entry per distinct word."""
        return [values.take(codes, axis=0) for codes in self.codes_by_text()]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one integer per distinct word, over the words of each text."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(values[self.codes], dtype=np.int64)]
        )
        return np.diff(prefix_sums[self.bounds])

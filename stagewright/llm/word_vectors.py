"""Random indexing word vectors (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Each word has a fixed, sparse index vector of +1 and -1 entries derived from its hash. Its context
vector is the sum of the index vectors of all its neighbours in the corpus, so words used in similar
contexts get similar vectors. Words are hashed into a fixed number of buckets, which bounds the
embedding table regardless of vocabulary size. Each word shape (the set of character classes in a
word) also has an embedding, which gives rare and out-of-vocabulary words a meaningful vector.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewright.llm.batches import Words, slices
from stagewright.llm.corpus import text_or_empty

# Character classes for word shapes. All other bytes, including non-ASCII, share one extra class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()[]-/",
    "#$%&*+<=>@\\^_`{|}~",
]
_NUM_WORD_SHAPES = 2 ** (len(_CHAR_CLASSES) + 1)
_CHAR_CLASS_BITS = np.array(
    [
        next(
            (1 << i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            _NUM_WORD_SHAPES // 2,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_INDEX_VECTOR_NONZEROS = 2
_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of L2-normalized context vectors: word shape rows, then hash bucket rows."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        """Number of dimensions in a pooled document vector."""
        return 2 * self.table.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into one vector, or zeros if the text has no words.

        The vector concatenates the mean and standard deviation of the word vectors, the mean
        squared distance between consecutive word vectors, and 1 / sqrt(word count).
        """
        words = Words.of(texts)
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        row_indices = _get_embedding_rows(words, words.hashes(), len(self.table))
        for vector, text_row_indices in zip(pooled, words.by_text(row_indices)):
            if len(text_row_indices):
                vector[:] = self._pool_text(text_row_indices)
        return pooled

    def _pool_text(self, row_indices: np.ndarray) -> np.ndarray:
        num_words = len(row_indices)
        sum_squared_diffs = 0.0
        vector_sum, sum_squares = np.zeros((2, self.table.shape[1]))
        for start in range(0, num_words, _WORD_BATCH_SIZE):
            shape_rows, hash_rows = row_indices[start : start + _WORD_BATCH_SIZE + 1].T
            with_overlap = self.table.take(shape_rows, axis=0) + self.table.take(
                hash_rows, axis=0
            )
            vectors = with_overlap[:_WORD_BATCH_SIZE]
            diffs = with_overlap[1:] - with_overlap[:-1]
            vector_sum += np.einsum("wd->d", vectors)
            sum_squares += np.einsum("wd,wd->d", vectors, vectors)
            sum_squared_diffs += np.einsum("wd,wd->", diffs, diffs)
        mean = vector_sum / num_words
        std = np.sqrt(np.maximum(sum_squares / num_words - mean**2, 0))
        return np.concatenate(
            [mean, std, [sum_squared_diffs / max(num_words - 1, 1), num_words**-0.5]]
        )


def learn_word_vectors(
    docs: DataFrame, num_buckets: int = 1 << 15, dimensions: int = 48
) -> WordVectors:
    """Learn word vectors by summing each word's contexts across all documents.

    Each task builds a partial table and Spark sums them, so only about `num_buckets` x `dimensions`
    values are collected. The sums are integers, so the result is independent of partitioning.
    """
    num_embeddings = _NUM_WORD_SHAPES + num_buckets
    columns = [f"d{i}" for i in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_embeddings, dimensions), np.int64)
        for batch in slices(batches):
            _accumulate_contexts(sums, Words.of(batch["text"]))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([nonzero_rows, *sums[nonzero_rows].T], ["row", *columns])

    schema = ", ".join(f"{name} long" for name in ["row", *columns])
    partial_sums = docs.select(text_or_empty()).mapInArrow(sum_contexts, schema)
    totals = (
        partial_sums.groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .toArrow()
    )
    table = np.zeros((num_embeddings, dimensions))
    table[totals["row"].to_numpy()] = np.column_stack(
        [totals[name] for name in columns]
    )
    # Frequent words dominate every context. Remove the mean direction to separate the vectors.
    mean_direction = _l2_normalize(table.sum(axis=0))
    return WordVectors(
        _l2_normalize(table - np.outer(table @ mean_direction, mean_direction)).astype(
            np.float32
        )
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


def _get_embedding_rows(
    words: Words, hashes: np.ndarray, num_embeddings: int
) -> np.ndarray:
    """Return the shape and hash bucket row indices for each distinct word."""
    lengths = np.fromiter(map(len, words.distinct), np.int64, len(words.distinct))
    class_bits = _CHAR_CLASS_BITS[np.frombuffer(b"".join(words.distinct), np.uint8)]
    shape_rows = np.bitwise_or.reduceat(class_bits, np.cumsum(lengths) - lengths)
    hash_rows = _NUM_WORD_SHAPES + (hashes >> 32) % (num_embeddings - _NUM_WORD_SHAPES)
    return np.column_stack([shape_rows, hash_rows]).astype(np.int32)


def _accumulate_contexts(sums: np.ndarray, words: Words) -> None:
    """Add each word's index vector to the rows of its adjacent words, updating `sums` in place."""
    num_embeddings, dimensions = sums.shape
    hashes = words.hashes()
    row_offsets = _get_embedding_rows(words, hashes, num_embeddings).T * (
        2 * dimensions
    )
    # Each index vector entry encodes a dimension and a sign. The two signs are counted separately.
    entries = [
        ((hashes >> 16 * i) & 0xFFFF) % (2 * dimensions)
        for i in range(_INDEX_VECTOR_NONZEROS)
    ]
    entries = np.array(entries, np.int32)
    has_previous = np.ones(len(words.codes) + 1, bool)
    has_previous[words.bounds] = False
    bigram_ends = np.flatnonzero(has_previous)
    bigrams = words.codes[bigram_ends - 1], words.codes[bigram_ends]
    for word, neighbour in (bigrams, bigrams[::-1]):
        flat_indices = row_offsets.take(word, axis=1)[:, None] + entries.take(
            neighbour, axis=1
        )
        counts = np.bincount(flat_indices.ravel(), minlength=2 * sums.size).reshape(
            num_embeddings, 2, dimensions
        )
        sums += counts[:, 0] - counts[:, 1]

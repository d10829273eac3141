"""Count greedy WordPiece tokens in linear time, without materialising the tokens.

The automaton is LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), with each
node's list of popped tokens replaced by its length.
"""

import base64
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stagewright.llm.batches import Words, broadcast_model, slices
from stagewright.llm.corpus import text_or_empty

WORD_CACHE_SIZE = 1 << 18
_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation pieces, as UTF-8 bytes."""

    starting: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_word_pieces(cls, path: str, prefix: bytes = b"##") -> "Vocabulary":
        """Load a file with one piece per line, where continuation pieces start with `prefix`."""
        pieces = Path(path).read_bytes().split()
        return cls(
            frozenset(piece for piece in pieces if not piece.startswith(prefix)),
            frozenset(
                piece[len(prefix) :] for piece in pieces if piece.startswith(prefix)
            ),
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a byte-level `.tiktoken` file, where a leading space marks a word-initial token.

        Any single byte can also start a word, so no word is out of vocabulary.
        """
        tokens = [
            base64.b64decode(token) for token in Path(path).read_bytes().split()[::2]
        ]
        space_prefixed = {token for token in tokens if token.startswith(b" ")}
        single_bytes = {token for token in tokens if len(token) == 1}
        return cls(
            frozenset({token[1:] for token in space_prefixed} | single_bytes),
            frozenset(tokens) - space_prefixed,
        )


class WordPieceCounter:
    """A vocabulary trie with failure links, followed when the next byte has no matching child.

    Following a failure link pops the pieces that greedy matching would have emitted for the bytes
    read so far, and moves to the node for the remaining suffix. No byte is read twice.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.starting
        }
        terminal_nodes |= {
            self._insert(_WITHIN_WORD, piece) for piece in vocabulary.continuing
        }
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link_failures(terminal_nodes)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while byte not in children[node]:
                n_pieces += popped[node]
                node = failure[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][byte]
        while node not in (_WITHIN_WORD, _NOWHERE):
            n_pieces += popped[node]
            node = failure[node]
        return n_pieces if node == _WITHIN_WORD else 0

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since a link always points to a shallower node."""
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WITHIN_WORD, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while fallback != _NOWHERE and byte not in self._children[fallback]:
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self._failure[node], self._popped[node] = (
                        self._children[fallback][byte],
                        popped,
                    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` per row, in one pass with no shuffle.

    Text is split into words on ASCII whitespace, and each word is tokenized left to right by
    longest match. A word that cannot be tokenized is unknown and counts as one token. Word length
    is unlimited. All counts are 0 for null or empty text, and rows are not deduplicated.
    """
    # The broadcast size depends only on the vocabulary: at most one node per vocabulary byte.
    counter = broadcast_model(docs.sparkSession, WordPieceCounter(vocabulary))

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_count = lru_cache(WORD_CACHE_SIZE)(counter.value.count)
        for batch in slices(batches):
            words = Words.of(batch["text"])
            piece_counts = np.fromiter(
                map(cached_count, words.distinct), np.int64, len(words.distinct)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "n_tokens": words.totals(np.maximum(piece_counts, 1)),
                    "n_unknown": words.totals(piece_counts == 0),
                }
            )

    texts = docs.select("doc_id", text_or_empty())
    counts_schema = StructType.fromDDL("n_words long, n_tokens long, n_unknown long")
    return texts.mapInArrow(
        count_pieces, StructType([texts.schema["doc_id"], *counts_schema])
    )

"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a few megabytes, which is the only shuffle of the
text. Each group is tokenised and packed independently. A tournament tree over the remaining
capacity of its sequences finds the first one that fits a piece in logarithmic time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stagewright.llm.batches import broadcast_model, concat_ranges
from stagewright.llm.corpus import select_keyed_texts
from stagewright.llm.text_encoder import TOKEN_ID_DTYPE, TextEncoder
from stagewright.operators.skew import splittable_join
from stagewright.session import get_shuffle_partitions
from stagewright.sources.scratch import Workspace, materialise

# This many low bits of a sequence id hold its index within the group; the high bits hold the group.
_SEQUENCE_NUMBER_BITS = 32
# Added to each document's size to bound the number of documents per group.
_DOCUMENT_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class PackSettings:
    """Sequence length, end-of-document and padding token ids, and grouping settings.

    Each group holds about `group_bytes` of text. Larger groups pack slightly more efficiently.
    """

    max_tokens: int = 1024
    end_id: int = 0
    pad_id: int = 0
    group_bytes: int = 4 * 1024 * 1024
    seed: int = 0

    def padded_length(self, n_tokens: int) -> int:
        """Return `n_tokens` if it is a power of two, otherwise `max_tokens`."""
        return n_tokens if n_tokens.bit_count() == 1 else self.max_tokens


class TournamentTree:
    """Tree over equal-capacity bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, bins: int, capacity: int):
        self._first_leaf = 1 << max(bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> int:
        """Place an item in the first bin with enough free capacity and return that bin's index."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        bin_index = node - self._first_leaf
        remaining[node] -= size
        while (
            node > 1
            and (max_remaining := max(remaining[node], remaining[node ^ 1]))
            < remaining[node // 2]
        ):
            node //= 2
            remaining[node] = max_remaining
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins = {}
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bins.setdefault(tree.place(sizes[index]), []).append(index)
    return list(bins.values())


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, padded `ids` and `pieces`.

    `ids` holds little-endian uint32 token ids. A piece is a span of `length` tokens from position
    `start` of document `doc_id` (`doc_tokens` tokens in total), placed at `offset` in the sequence.
    Each document is encoded as its token ids followed by `end_id`, so a null or empty text yields
    only `end_id`. Only documents longer than a sequence are split, every `max_tokens` tokens.

    Duplicate rows are packed separately, and empty input yields no sequences. Pieces of equal
    length are placed in a seeded order. The output is deterministic for given documents and
    settings regardless of partitioning, except that duplicate rows are grouped by input partition.
    """
    spark = docs.sparkSession
    broadcast_encoder = broadcast_model(spark, encoder)

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        token_ids = broadcast_encoder.value.encode(
            table["text"].cast(pa.large_string()).combine_chunks()
        )
        first_sequence_id = table["group"][0].as_py() << _SEQUENCE_NUMBER_BITS
        return _pack_group(
            table["doc_id"].combine_chunks(), token_ids, first_sequence_id, settings
        )

    piece_ddl = "start: long, length: long, doc_tokens: long, offset: long"
    doc_id_type = docs.select("doc_id").dtypes[0][1]
    schema = StructType.fromDDL(
        "sequence_id long, n_tokens long, ids binary, "
        f"pieces array<struct<doc_id: {doc_id_type}, {piece_ddl}>>"
    )
    # Tokenising text costs far more than shuffling it, so spread the groups evenly across tasks.
    partitioned = _assign_groups(docs, settings).repartitionById(
        get_shuffle_partitions(spark), "group"
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, schema)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output to one row per piece, with its `sequence_id` and own `ids`."""

    def with_ids(piece: Column) -> Column:
        start, length = (
            (piece[name] * TOKEN_ID_DTYPE.itemsize).cast("int")
            for name in ("offset", "length")
        )
        return piece.withField("ids", substring("ids", start + 1, length))

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))


def _assign_groups(docs: DataFrame, settings: PackSettings) -> DataFrame:
    """Return each row's `doc_id` and `text`, a seeded hash `draw` and the `group` derived from it."""
    texts = select_keyed_texts(docs)
    total_bytes = F.sum(
        octet_length("text").cast("long") + _DOCUMENT_OVERHEAD_BYTES
    ).alias("bytes")
    with Workspace(docs.sparkSession) as workspace:
        doc_stats = workspace.store(
            texts.groupBy("doc").agg(count("*").alias("copies"), total_bytes)
        )
        n_groups = math.ceil(
            (doc_stats.agg(F.sum("bytes")).first()[0] or 1) / settings.group_bytes
        )
        duplicates = materialise(doc_stats.filter("copies > 1").drop("bytes"))

    # Salt duplicate rows to avoid skew; otherwise all copies would hash to the same group.
    texts_with_partition = texts.withColumn("partition", spark_partition_id())
    salt = when(isnotnull("copies"), col("partition"))
    doc_hash = xxhash64(lit(settings.seed), "doc", salt)
    group = pmod(doc_hash, lit(n_groups)).cast("int")
    return splittable_join(texts_with_partition, duplicates, ["doc"], "left").select(
        "doc.doc_id", "text", doc_hash.alias("draw"), group.alias("group")
    )


def _pack_group(
    doc_ids: pa.Array,
    token_ids: list[np.ndarray],
    first_sequence_id: int,
    settings: PackSettings,
) -> pa.Table:
    """Pack one group of tokenised documents into sequences."""
    documents = [
        np.append(ids, TOKEN_ID_DTYPE.type(settings.end_id)) for ids in token_ids
    ]
    doc_tokens = np.array([len(ids) for ids in documents])
    n_pieces = -(-doc_tokens // settings.max_tokens)
    doc_indices = np.repeat(np.arange(len(documents)), n_pieces)
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * settings.max_tokens
    lengths = np.minimum(doc_tokens[doc_indices] - starts, settings.max_tokens)

    bins = first_fit_decreasing(lengths.tolist(), settings.max_tokens)
    order = np.concatenate(bins)
    bin_bounds = np.cumsum([0, *map(len, bins)])
    cumulative_tokens = np.cumsum([0, *lengths[order]])
    offsets = cumulative_tokens[:-1] - np.repeat(
        cumulative_tokens[bin_bounds[:-1]], np.diff(bin_bounds)
    )
    n_tokens = np.diff(cumulative_tokens[bin_bounds])

    def serialise_sequences() -> Iterator[bytes]:
        padding = np.full(settings.max_tokens, settings.pad_id, TOKEN_ID_DTYPE)
        for piece_indices, seq_length in zip(bins, n_tokens.tolist()):
            chunks = [
                documents[doc_indices[i]][starts[i] :][: settings.max_tokens]
                for i in piece_indices
            ]
            yield b"".join(
                [*chunks, padding[seq_length : settings.padded_length(seq_length)]]
            )

    fields = {
        "doc_id": doc_ids.take(doc_indices[order]),
        "start": starts[order],
        "length": lengths[order],
        "doc_tokens": doc_tokens[doc_indices[order]],
        "offset": offsets,
    }
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.table(
        {
            "sequence_id": first_sequence_id + np.arange(len(bins)),
            "n_tokens": n_tokens,
            "ids": pa.array(list(serialise_sequences()), pa.binary()),
            "pieces": pa.ListArray.from_arrays(bin_bounds, pieces),
        }
    )

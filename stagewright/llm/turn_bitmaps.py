"""Build the trie for one shard of conversations by depth-first intersection of vertical bitmaps."""

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

DIGEST_BYTES = 16
ROOT_DIGEST = bytes(DIGEST_BYTES)
# Within a shard, a node's subtree is all nodes with `entered` in its [`entered`, `left`) range.
# `ends` lists conversations that end at the node; `onward`, those that continue in another segment.
SHARD_NODE_SCHEMA = """shard long, node binary, parent binary, depth long, last_turn binary, n_bytes long,
    conv_id long, n_convs long, ends array<long>, onward array<long>, entered int, left int"""
# A shard is also closed after the segment that brings it to at least this many turns.
_TURNS_PER_SHARD = 50_000


class ConversationSegment(NamedTuple):
    """Consecutive turns of a conversation, beginning at node `start` at the given `depth`.

    Most conversations fit in one segment. A full-length segment has its last node's id in `end`.
    """

    number: int
    conv_id: int
    depth: int
    start: bytes
    end: bytes | None
    goes_on: bool
    turns: list[bytes]
    sizes: list[int]


def shards(
    segments: Iterable[ConversationSegment], max_segments: int
) -> Iterator[list[ConversationSegment]]:
    """Group consecutive segments into shards bounded by segment count and turn count."""
    shard, n_turns = [], 0
    for segment in segments:
        shard.append(segment)
        n_turns += len(segment.turns)
        if len(shard) >= max_segments or n_turns >= _TURNS_PER_SHARD:
            yield shard
            shard, n_turns = [], 0
    if shard:
        yield shard


class ShardIndex:
    """Bitmap index over segments sorted by depth and conversation, where bit n is segment n."""

    def __init__(self, segments: list[ConversationSegment]):
        self._strands = segments
        self._clock = itertools.count()
        self._starting, self._postings, self._ending = (
            defaultdict(int) for _ in range(3)
        )
        self._going_on = 0
        for n, segment in enumerate(segments):
            bit = 1 << n
            self._starting[segment.start] |= bit
            self._ending[len(segment.turns)] |= bit
            self._going_on |= segment.goes_on << n
            for position, turn in enumerate(segment.turns):
                self._postings[position, turn] |= bit

    def nodes(self) -> Iterator[dict]:
        """Yield every trie node as a `SHARD_NODE_SCHEMA` row.

        The start node of a continuation segment is emitted by the preceding segment.
        """
        for start, members in self._starting.items():
            subtree = self._walk(start, members)
            yield from (
                node for node in subtree if node["parent"] or start == ROOT_DIGEST
            )

    def _walk(self, start: bytes, members: int) -> Iterator[dict]:
        """Traverse the trie depth-first from `start`, yielding nodes in post-order.

        The stack pairs each open node with its members that are not yet assigned to a child.
        """
        stack = [(self._node(start, members, 0), members & ~self._ending[0])]
        while stack:
            node, unassigned = stack.pop()
            if not unassigned:
                yield node | {"left": next(self._clock)}
                continue
            position = len(stack)
            first = self._strands[_lowest_set_bit(unassigned)]
            turn, length = first.turns[position], position + 1
            child = unassigned & self._postings[position, turn]
            path_digest = hashlib.blake2b(
                node["node"] + turn, digest_size=DIGEST_BYTES
            ).digest()
            node_id = (
                first.end if first.end and length == len(first.turns) else path_digest
            )
            edge = {
                "parent": node["node"],
                "last_turn": turn,
                "n_bytes": first.sizes[position],
            }
            stack.append((node, unassigned ^ child))
            stack.append(
                (
                    self._node(node_id, child, length) | edge,
                    child & ~self._ending[length],
                )
            )

    def _node(self, node_id: bytes, members: int, length: int) -> dict:
        first = self._strands[_lowest_set_bit(members)]
        ending_members = members & self._ending[length]
        return {
            "shard": self._strands[0].number,
            "node": node_id,
            "parent": None,
            "depth": first.depth + length,
            "n_bytes": 0,
            "conv_id": first.conv_id,
            "n_convs": members.bit_count(),
            "ends": self._conv_ids(ending_members & ~self._going_on),
            "onward": self._conv_ids(ending_members & self._going_on),
            "entered": next(self._clock),
        }

    def _conv_ids(self, members: int) -> list[int]:
        ids = []
        while members:
            ids.append(self._strands[_lowest_set_bit(members)].conv_id)
            members &= members - 1
        return ids


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1

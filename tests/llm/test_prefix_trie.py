"""All chat turns in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from stagewright.llm.prefix_trie import build_trie
from stagewright.llm.queries import shared_prefixes
from tests.support import assert_rows, to_multiset

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
METRIC_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes".split()
)


def brute_force(conversations):
    """Map each prefix to its `METRIC_COLUMNS` values and the IDs of conversations ending there."""
    ids_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    children = {
        path: [p for p in ids_by_path if p and p[:-1] == path] for path in ids_by_path
    }

    def compute_metrics(path):
        subtree = [p for p in ids_by_path if p[: len(path)] == path]
        return (
            ids_by_path[path][0],
            len(path),
            ids_by_path[path[:-1]][0] if path else None,
            len(ids_by_path[path]),
            len(children[path]),
            sum(not children[p] for p in subtree),
            sum(
                (len(ids_by_path[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p
            ),
            [n for n in ids_by_path[path] if len(conversations[n]) == len(path)],
        )

    return {path: compute_metrics(path) for path in ids_by_path}


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(13)
    turns = [
        ("user", "hi"),
        ("use", "rhi"),
        (None, "é😀"),
        ("", "é😀"),
        ("bot", None),
        ("bot", ""),
    ]
    ids = rng.sample(range(-50, 400), 240) + [2**62, -(2**62)]
    turns_by_id = {n: rng.choices(turns, k=rng.randint(0, 6)) for n in ids}
    return turns_by_id | dict.fromkeys(
        ids[:80], [("system", "be kind " * 20_000), turns[0]]
    )


@pytest.fixture(scope="module")
def tables(corpus, frame, conversations):
    rows = [
        (conv_id, 10 * n - 25 if n else None, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    turns_df = corpus([*rows, (None, 0, "user", "no id")], TURN_SCHEMA).selectExpr(
        "*", "0 AS digest"
    )
    return turns_df, frame("conv_id long", *zip(conversations))


@pytest.mark.parametrize("sizes", [(1, 1), (7, 2), (1000, 3), (50, 1024)])
def test_trie_nodes_match_brute_force(conversations, tables, sizes):
    trie = build_trie(*tables, *sizes)
    expected = brute_force(conversations)
    assert_rows(
        trie.with_texts(tables[0]).select(*METRIC_COLUMNS, "role", "text"),
        *[
            (*row[:-1], *(path[-1] if path else (None, None)))
            for path, row in expected.items()
        ],
    )
    terminal_df = trie.ends.toDF("node", "ended").join(trie.nodes, "node")
    expected_ends = [
        (*row[:2], conv_id) for row in expected.values() for conv_id in row[-1]
    ]
    assert_rows(terminal_df.select("conv_id", "depth", "ended"), *expected_ends)


def test_shared_prefixes_hashes_ids_ending_at_each_node(conversations, tables):
    expected = [
        (
            *metrics,
            hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest(),
        )
        for *metrics, terminal_ids in brute_force(conversations).values()
    ]
    assert_rows(shared_prefixes(*tables), *expected)


def test_duplicate_turn_numbers_are_retained_in_deterministic_order(corpus):
    turns = [(0, "user", "a"), (0, "user", "b"), (0, "user", "b")]
    rows = [(1, *turn) for turn in turns] + [(2, *turn) for turn in reversed(turns)]
    nodes_df = build_trie(corpus(rows, TURN_SCHEMA)).nodes
    assert_rows(
        nodes_df.select("depth", "n_convs"), *[(depth, 2) for depth in range(4)]
    )


def test_builds_trie_for_conversations_spanning_multiple_tasks(spark):
    depth = 101_000
    turns_df = spark.range(depth + 5000).selectExpr(
        f"id DIV {depth} AS conv_id",
        f"id % {depth} AS turn",
        "'user' AS role",
        "'abc' AS text",
    )
    nodes_df = build_trie(turns_df).nodes.select(
        "depth", "n_convs", "n_leaves", "saved_bytes"
    )
    assert to_multiset(nodes_df) == to_multiset(
        [
            (n, 1 + (n <= 5000), 1, 3 * max(5001 - max(n, 1), 0))
            for n in range(depth + 1)
        ]
    )


def test_empty_input_returns_no_nodes(corpus):
    assert_rows(shared_prefixes(corpus([], TURN_SCHEMA)))

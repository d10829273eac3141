"""Graph traversals of arbitrary depth over `edges`, a DataFrame of `node` and `next_node`.

Nodes may have multiple edges, and the graph may contain cycles. Each iteration runs a few joins and
aggregations and is materialised to the shared scratch directory. Iterations double the distance
covered or contract entire neighbourhoods, so a chain of n edges takes about log(n) iterations. A
traversal only falls back to a fixed step size where paths fan out into dozens of branches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from stagewright.operators.joins import enrich, matched, anti_join
from stagewright.operators.shaping import union_all
from stagewright.operators.skew import balanced_join
from stagewright.sources.scratch import Workspace, materialise, materialise_with_counts

# Paths around a cycle double in length every iteration. No shortest path reaches this limit.
_MAX_PATH_LENGTH = 2**31 - 1
# Pointer jumping only skips over nodes with at most this many active paths.
_MAX_JUMP_FANOUT = 32


def find_reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as `node`, `reached` and the shortest `distance` in hops.

    Self-pairs are excluded. Each iteration doubles the search depth by extending only the frontier,
    so in a tree each pair is generated exactly once.
    """
    direct_edges = _drop_self_loops(edges).distinct()
    pairs = direct_edges.select(
        "node", col("next_node").alias("reached"), lit(1).alias("distance")
    )
    workspace = Workspace(edges.sparkSession)
    checkpoint = None
    depth = 1
    while True:
        pairs, counts = workspace.store_counting(
            pairs, farthest=col("distance") == depth
        )
        workspace.discard(checkpoint)
        checkpoint = pairs
        if not counts["farthest"]:
            return pairs
        frontier = (
            pairs.filter(col("distance") == depth).drop("distance").toDF("node", "via")
        )
        extended_pairs = (
            balanced_join(
                frontier, pairs.withColumnRenamed("node", "via"), ["via"], "inner"
            )
            .filter(col("node") != col("reached"))
            .select("node", "reached", (col("distance") + depth).alias("distance"))
        )
        grouped_pairs = pairs.unionByName(extended_pairs).groupBy("node", "reached")
        pairs = grouped_pairs.agg(F.min("distance").alias("distance"))
        depth *= 2


def find_nearest_goal(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest `goal` and its `distance` for each `node` that can reach one of `goals`.

    `goals` must have a `node` column. Ties go to the smallest goal, and each goal maps to itself.
    """
    paths = _traverse_edges(_drop_self_loops(edges), goals, link_length=1)
    distance = col("length").cast("int").alias("distance")
    return paths.filter("arrived").select("node", col("target").alias("goal"), distance)


def find_cycle_components(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, with its strongly connected component as `group`.

    A component is identified by its smallest node. Its members share the same minimum ancestor and
    minimum descendant, and are resolved when the two are equal. Edges between nodes with different
    labels are dropped and the remaining graph is searched again. Node pairs are never enumerated,
    so storage for a long cycle is linear in its edge count.
    """
    self_loops = edges.filter(col("node") == col("next_node"))
    components = [self_loops.select("node", col("node").alias("group"))]
    edges = _drop_self_loops(edges)
    edges = matched(
        edges, edges.select(col("next_node").alias("node")), ["node"]
    ).distinct()
    while True:
        edges, counts = materialise_with_counts(edges, links=lit(True))
        if not counts["links"]:
            return (
                union_all(components).groupBy("node").agg(F.min("group").alias("group"))
            )
        labels = materialise(_find_min_ancestor_and_descendant(edges))
        # Emit a component's root (smallest node) via its other members, since a root with no other
        # members may lie between cycles rather than on one.
        is_resolved = col("ahead") == col("behind")
        non_root_members = labels.filter(is_resolved & (col("ahead") != col("node")))
        node_and_root = explode(array("node", "ahead")).alias("node")
        components.append(
            non_root_members.select(node_and_root, col("ahead").alias("group"))
        )
        unresolved = labels.filter(~is_resolved)
        edges = matched(
            balanced_join(edges, unresolved, ["node"], "inner"),
            unresolved.withColumnRenamed("node", "next_node"),
            ["next_node", "ahead", "behind"],
        ).select("node", "next_node")


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected component ID as `group`, treating edges as undirected.

    Each iteration draws a new pseudo-random ranking and contracts every node into the lowest-ranked
    node within two hops. This is the local contraction algorithm of Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
    """
    workspace = Workspace(edges.sparkSession)
    checkpoint = None
    leader_maps = []
    while True:
        edge_cols = ("node", "next_node")
        undirected_edges = (
            _drop_self_loops(edges)
            .select(least(*edge_cols), greatest(*edge_cols))
            .toDF(*edge_cols)
        )
        undirected_edges, counts = workspace.store_counting(
            undirected_edges.distinct(), ties=lit(True)
        )
        workspace.discard(checkpoint)
        checkpoint = undirected_edges
        if not counts["ties"]:
            break
        leader_maps.append(
            materialise(_find_two_hop_leaders(undirected_edges, seed=len(leader_maps)))
        )
        edges = _relabel(
            _relabel(undirected_edges, "node", leader_maps[-1]),
            "next_node",
            leader_maps[-1],
        )

    # Mappings from later iterations are smaller, so compose them first.
    while len(leader_maps) > 1:
        last_map = leader_maps.pop()
        leader_maps[-1] = _relabel(leader_maps[-1], "leader", last_map)
    singletons = nodes.withColumn("group", col("node"))
    return _relabel(singletons, "group", leader_maps[0]) if leader_maps else singletons


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select("node", "next_node").filter(col("node") != col("next_node"))


def _edge_struct(node: Column, next_node: Column) -> Column:
    return struct(node.alias("node"), next_node.alias("next_node"))


def _path_struct(target: Column, length: Column, reached_goal: bool) -> Column:
    return struct(
        target.alias("target"),
        length.cast("long").alias("length"),
        lit(reached_goal).alias("arrived"),
    )


def _traverse_edges(edges: DataFrame, goals: DataFrame, link_length: int) -> DataFrame:
    """Extend paths from `node` to `target` until convergence, tracking their `length`.

    Each node keeps its shortest path to a goal, flagged as `arrived`. Its other paths are active,
    and any still active at the end lead into a cycle.
    """
    goal_paths = goals.select(
        "node", _path_struct(col("node"), lit(0), True).alias("route")
    )
    one_hop_paths = edges.select(
        "node", _path_struct(col("next_node"), lit(link_length), False)
    )
    paths = goal_paths.union(one_hop_paths).select("node", "route.*").distinct()
    reached_goal = col("arrived")
    workspace = Workspace(edges.sparkSession)
    paths, counts = workspace.store_counting(paths, open=~reached_goal)
    while counts["open"]:
        previous_paths = paths
        paths, counts = workspace.store_counting(
            _extend_paths(paths),
            open=~reached_goal,
            better=reached_goal & col("is_new"),
        )
        is_stalled = counts["open"] and not counts["better"]
        only_cycles_remain = is_stalled and _count_active_nodes(
            paths
        ) == _count_active_nodes(previous_paths)
        workspace.discard(previous_paths)
        if only_cycles_remain:
            break
    return paths


def _count_active_nodes(paths: DataFrame) -> int:
    return paths.filter(~col("arrived")).select("node").distinct().count()


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Run one iteration, extending each active path with its target's best known path to a goal.

    The active path is then dropped if its target has no active paths, or extended along all of them
    if there are only a few. At a high-fan-out target it is kept unchanged to avoid a row explosion.
    These are the rake and compress steps of Miller and Reif's parallel tree contraction.
    """
    reached_goal = col("arrived")
    length = col("length")
    fanout = col("forks")
    active_paths = paths.filter(~reached_goal)
    path = struct("length", "target")
    node_summaries = paths.groupBy("node").agg(
        F.min(when(reached_goal, path)).alias("best"),
        count_if(~reached_goal).alias("forks"),
    )
    low_fanout_paths = anti_join(
        active_paths, node_summaries.filter(fanout > _MAX_JUMP_FANOUT), ["node"]
    )
    outgoing_paths = low_fanout_paths.groupBy("node").agg(
        collect_list(path).alias("onward")
    )
    node_summaries = node_summaries.join(
        outgoing_paths, "node", "left"
    ).withColumnRenamed("node", "target")

    goal_path = _path_struct(col("best.target"), length + col("best.length"), True)
    jumps = transform(
        "onward",
        lambda suffix: _path_struct(suffix["target"], length + suffix["length"], False),
    )
    unchanged = array(_path_struct(col("target"), length, False))
    next_paths = (
        when(fanout > _MAX_JUMP_FANOUT, unchanged)
        .when(fanout > 0, jumps)
        .otherwise(array())
    )
    joined_paths = balanced_join(active_paths, node_summaries, ["target"], "inner")
    extended_paths = joined_paths.select(
        "node", inline(array_append(next_paths, goal_path))
    )
    candidates = union_all(
        [
            extended_paths.filter(length <= _MAX_PATH_LENGTH).withColumn(
                "is_new", lit(True)
            ),
            paths.filter(reached_goal).withColumn("is_new", lit(False)),
        ]
    )
    shortest_paths = candidates.groupBy(
        "node", "arrived", when(~reached_goal, col("target"))
    ).agg(F.min(struct("length", "target", "is_new")).alias("route"))
    return shortest_paths.select("node", "arrived", "route.*")


def _find_min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Return each node's minimum descendant (`ahead`) and ancestor (`behind`), counting itself.

    Only nodes with a cycle both upstream and downstream are included.
    """

    def tag_direction(forward: bool, column: str) -> Column:
        return struct(col(column).alias("id"), lit(forward).alias("forward"))

    forward_edge = _edge_struct(
        tag_direction(True, "node"), tag_direction(True, "next_node")
    )
    reverse_edge = _edge_struct(
        tag_direction(False, "next_node"), tag_direction(False, "node")
    )
    tagged_edges = edges.select(inline(array(forward_edge, reverse_edge)))
    # With zero-length edges and every node a goal, the nearest goal is the smallest reachable node.
    paths = _traverse_edges(tagged_edges, tagged_edges.select("node"), link_length=0)
    min_reachable = when(col("arrived"), col("target.id"))
    is_forward = col("node.forward")
    is_active = ~col("arrived")
    labels = paths.groupBy(col("node.id").alias("node")).agg(
        F.min(when(is_forward, min_reachable)).alias("ahead"),
        F.min(when(~is_forward, min_reachable)).alias("behind"),
        (bool_or(is_active & is_forward) & bool_or(is_active & ~is_forward)).alias(
            "circles"
        ),
    )
    return labels.filter("circles").drop("circles")


def _find_two_hop_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node = col("node")
    next_node = col("next_node")

    def rank(column: Column) -> Column:
        return struct(xxhash64(lit(seed), column).alias("rank"), column.alias("id"))

    neighbours = edges.select(
        inline(array(_edge_struct(node, next_node), _edge_struct(next_node, node)))
    )
    min_rank = F.min(least(rank(node), rank(next_node))).alias("lowest")
    two_hop_ranks = balanced_join(
        neighbours,
        neighbours.groupBy("next_node").agg(min_rank),
        ["next_node"],
        "inner",
    )
    return two_hop_ranks.groupBy("node").agg(F.min("lowest")["id"].alias("leader"))


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmapped nodes unchanged."""
    lookup_df = leaders.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    joined_df = enrich(df, lookup_df, [column], salt=True)
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")

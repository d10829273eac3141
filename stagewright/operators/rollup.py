"""Roll up totals through a hierarchy without computing its full transitive closure.

Each cycle is collapsed into one node. Nodes that share the same set of multiple parents are linked
to a synthetic *fork* node representing that set. Amounts are then propagated along single-parent
edges by pointer jumping, which doubles the distance in each iteration. If all paths from a fork
converge at the next fork, its amounts continue from there, and it is paired only with the
intermediate nodes. Only the remaining forks are paired with all of their ancestors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, struct, xxhash64

from stagewright.operators.graph import find_cycle_components, find_reachable_pairs
from stagewright.operators.joins import enrich, matched, anti_join
from stagewright.operators.skew import balanced_join
from stagewright.sources.scratch import Workspace, materialise

_IS_FORK = "node.is_fork"


def compute_subtree_totals(
    amounts_df: DataFrame, edges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each `node` and `keys`, sum the other columns over all nodes that can reach that node.

    Totals include the node itself. Each node is counted once, even with multiple paths or cycles.
    """
    value_cols = [name for name in amounts_df.columns if name not in ("node", *keys)]

    def sum_by_node(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(amounts_df.schema[name].dataType).alias(name)
            for name in value_cols
        ]
        return df.groupBy("node", *keys).agg(*sums)

    with Workspace(edges_df.sparkSession) as workspace:
        edges_df = workspace.store(edges_df)
        cycles_df = workspace.store(find_cycle_components(edges_df))
        edges_df = _remap_nodes(
            _remap_nodes(edges_df, "node", cycles_df), "next_node", cycles_df
        )
        edges_df = workspace.store(
            edges_df.filter(col("node") != col("next_node")).distinct()
        )
        edges_df, counts = workspace.store_counting(
            _insert_fork_nodes(edges_df), branches=col(_IS_FORK)
        )
        single_parent_df, fork_ancestors_df = edges_df.filter(
            ~col(_IS_FORK)
        ), edges_df.limit(0)
        if counts["branches"]:
            shortcuts_df, fork_ancestors_df = _resolve_fork_links(
                edges_df.filter(_IS_FORK), single_parent_df, workspace
            )
            single_parent_df = single_parent_df.union(shortcuts_df)

        totals_df = sum_by_node(
            _remap_nodes(amounts_df, "node", cycles_df).withColumn(
                "node", _node_struct("node")
            )
        )
        totals_df = sum_by_node(
            _union_parent_copies(
                _propagate_to_ancestors(
                    totals_df, single_parent_df, sum_by_node, workspace
                ),
                fork_ancestors_df,
            )
        )
        totals_df = totals_df.filter(~col(_IS_FORK)).withColumn("node", col("node.id"))
        return materialise(
            _remap_nodes(totals_df, "node", cycles_df.select("group", "node"))
        )


def _node_struct(id_col: str, is_fork: bool = False) -> Column:
    return struct(col(id_col).alias("id"), lit(is_fork).alias("is_fork"))


def _insert_fork_nodes(edges_df: DataFrame) -> DataFrame:
    """Rewrite the edges so that only fork nodes have multiple parents, preserving reachability.

    Each parent set is identified by a 128-bit digest, and its fork takes the smallest child ID.
    """
    digest = struct([bit_xor(xxhash64(lit(seed), "next_node")) for seed in range(2)])
    parents_df = edges_df.groupBy("node").agg(count("*"), F.min("next_node"), digest)
    parents_df = parents_df.toDF("node", "count", "next_node", "digest")
    multi_parent_df = parents_df.filter("count > 1")
    forks_df = multi_parent_df.groupBy("digest").agg(F.min("node").alias("fork"))
    single_parent_df = parents_df.filter("count = 1").select(
        _node_struct("node"), _node_struct("next_node")
    )
    child_to_fork_df = enrich(multi_parent_df, forks_df, ["digest"]).select(
        _node_struct("node"), _node_struct("fork", True)
    )
    fork_edges_df = matched(
        edges_df, forks_df.select(col("fork").alias("node")), ["node"]
    )
    fork_to_parent_df = fork_edges_df.select(
        _node_struct("node", True), _node_struct("next_node")
    )
    return (
        single_parent_df.union(child_to_fork_df)
        .union(fork_to_parent_df)
        .toDF("node", "next_node")
    )


def _resolve_fork_links(
    fork_edges_df: DataFrame, single_parent_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the shortcut edges and ancestor edges of the fork nodes.

    Shortcut edges link a fork to the fork where its paths converge. Ancestor edges link a fork to
    each ancestor that the shortcuts do not cover.
    """
    reachable_df = _propagate_to_ancestors(
        fork_edges_df.toDF("fork", "node"),
        single_parent_df,
        DataFrame.distinct,
        workspace,
    )
    endpoints_df = workspace.store(anti_join(reachable_df, single_parent_df, ["node"]))
    endpoint_counts_df = endpoints_df.groupBy("fork").agg(
        count("*").alias("count"), F.min("node").alias("node")
    )
    shortcuts_df = (
        endpoint_counts_df.filter(f"count = 1 AND {_IS_FORK}")
        .drop("count")
        .toDF("node", "next_node")
    )
    shortcuts_df = workspace.store(shortcuts_df)
    divergent_forks_df = endpoint_counts_df.filter("count > 1").select("fork")

    next_forks_df = matched(endpoints_df.filter(_IS_FORK), divergent_forks_df, ["fork"])
    fork_pairs_df = _propagate_to_ancestors(
        next_forks_df, shortcuts_df, DataFrame.distinct, workspace
    ).toDF("node", "next_node")
    closure_df = find_reachable_pairs(
        matched(fork_pairs_df, divergent_forks_df.toDF("next_node"), ["next_node"])
    )
    ancestor_forks_df = _copy_to_parents(
        closure_df.drop("distance").toDF("fork", "node"), fork_pairs_df
    ).union(fork_pairs_df)
    ancestors_df = reachable_df.union(
        _copy_to_parents(
            ancestor_forks_df.distinct(), reachable_df.toDF("node", "next_node")
        )
    )
    return shortcuts_df, workspace.store(
        ancestors_df.filter(~col(_IS_FORK)).distinct().toDF("node", "next_node")
    )


def _propagate_to_ancestors(
    df: DataFrame,
    single_parent_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Propagate rows to all ancestors along single-parent edges, reducing them with `combine`."""
    df, counts = workspace.store_counting(df, any=lit(True))
    jumps_df, counts = (
        workspace.store_counting(single_parent_df, any=lit(True))
        if counts["any"]
        else (None, counts)
    )
    while counts["any"]:
        previous_dfs = df, jumps_df
        df = workspace.store(combine(_union_parent_copies(df, jumps_df)))
        next_jumps_df = _copy_to_parents(
            jumps_df.toDF("start", "node"), jumps_df
        ).select("start", "node")
        jumps_df, counts = workspace.store_counting(
            next_jumps_df.toDF(*jumps_df.columns), any=lit(True)
        )
        workspace.discard(*previous_dfs)
    return df


def _copy_to_parents(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return one copy of each row per parent, with `node` set to that parent."""
    joined_df = balanced_join(df, edges_df, ["node"], "inner")
    return joined_df.withColumn("node", col("next_node")).drop("next_node")


def _union_parent_copies(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    return df.unionByName(_copy_to_parents(df, edges_df))


def _remap_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` using the (old, new) pairs in `mapping_df`.

    Unmapped IDs are unchanged, and an ID with several mappings produces one row for each.
    """
    joined_df = enrich(df, mapping_df.toDF(column, "_new"), [column])
    return joined_df.withColumn(column, coalesce("_new", column)).drop("_new")

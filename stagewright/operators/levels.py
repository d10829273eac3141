"""Label hierarchy levels by traversing parent edges for a fixed number of steps."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, stack, when

from stagewright.operators.joins import enrich, matched


class HierarchyTraversal(NamedTuple):
    """The traversable edges and starting nodes of an upward traversal."""

    # `node` and `parent` of the unlabelled rows, the only rows that can be traversed.
    open_links: DataFrame
    # Each unlabelled `node` that is the parent of a row with the base label.
    first_level: DataFrame


def prepare_traversal(
    df: DataFrame, node_col: str, parent_col: str, label_col: str, base_label: str
) -> HierarchyTraversal:
    """Select the edges and starting nodes for traversing up from rows labelled `base_label`."""
    edges_df = df.select(
        col(node_col).alias("node"), col(parent_col).alias("parent"), label_col
    )
    unlabelled_df = edges_df.filter(isnull(label_col)).drop(label_col)
    base_parents_df = edges_df.filter(col(label_col) == base_label).select(
        col("parent").alias("node")
    )
    return HierarchyTraversal(
        unlabelled_df,
        matched(unlabelled_df.select("node"), base_parents_df, ["node"]).distinct(),
    )


def label_hierarchy_levels(
    df: DataFrame,
    node_col: str,
    parent_col: str,
    label_col: str,
    base_label: str,
    prefix: str,
    top_level: int,
) -> DataFrame:
    """Label the unlabelled ancestors of `base_label` rows with `prefix` and their level number.

    The level is the length of the shortest path. Traversal stops at rows with any other label and
    terminates on cycles. Rows above `top_level` stay unlabelled. `df` is read several times, so
    pass a materialised table.
    """
    unlabelled_df, first_level_df = prepare_traversal(
        df, node_col, parent_col, label_col, base_label
    )
    edges_df = unlabelled_df.dropna().distinct()
    level = col("level")
    levels_df = first_level_df.withColumn("level", lit(1))
    # Each step references the previous result once, so the plan grows linearly with depth. Only
    # nodes first reached in the previous step are expanded, and all steps share a narrow edge table.
    for step in range(1, top_level):
        next_node = when(level == step, col("parent"))
        current_and_next = stack(lit(2), "node", level, next_node, level + 1).alias(
            "node", "level"
        )
        reached_df = (
            levels_df.join(edges_df, "node", "left").select(current_and_next).dropna()
        )
        levels_df = reached_df.groupBy("node").agg(F.min(level).alias("level"))
    joined_df = enrich(df, levels_df.toDF(node_col, "_level"), [node_col])
    level_label = concat(lit(prefix), col("_level").cast("string"))
    return joined_df.withColumn(label_col, coalesce(label_col, level_label)).drop(
        "_level"
    )

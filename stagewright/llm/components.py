"""Connected components of an edge table, computed by union-find with iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from stagewright.operators.skew import splittable_join
from stagewright.sources.scratch import Workspace


def find_component_roots(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root `id` with its `root`, the smallest id in its connected component.

    `input_edges` has columns `id` and `other`. A node's parent is its smallest neighbour with a
    lower id. Each iteration redirects parent edges to the grandparent (path halving) and moves all
    other edges to the parents of their endpoints, which merges their trees (Liu and Tarjan, 2019).
    The edge count never grows, and no component has to be collected on a single machine.
    """
    moved = col("moved")
    edges = _canonicalize_edges(input_edges, col("id"), col("other"), lit(True))
    edges, counts = workspace.store_counting(edges, moved=moved)
    while counts["moved"]:
        previous_edges = edges
        edges, counts = workspace.store_counting(
            _union_and_halve_paths(edges), moved=moved
        )
        workspace.discard(previous_edges)
    return edges.select("id", col("lower").alias("root"))


def _union_and_halve_paths(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("id").agg(F.min("lower").alias("parent"))
    edges = splittable_join(edges, parents, ["id"], "inner")
    edges = splittable_join(edges, parents.toDF("lower", "beyond"), ["lower"], "left")
    is_parent_edge = col("lower") == col("parent")
    return _canonicalize_edges(
        edges,
        when(is_parent_edge, col("id")).otherwise(col("parent")),
        coalesce("beyond", "lower"),
        ~is_parent_edge | isnotnull("beyond"),
    )


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Drop self-loops, orient edges from the greater `id` to the `lower`, and deduplicate them."""
    endpoints = greatest(src, dst).alias("id"), least(src, dst).alias("lower")
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(bool_and(moved).alias("moved"))
    )

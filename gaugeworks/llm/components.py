"""Distributed union-find over an edge list, without loading a whole component into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from gaugeworks.llm.relations import Stored, skew_aware_join, store


def _replace_with_parents(
    df: DataFrame, forest: Stored, column: str, how: str = "left"
) -> DataFrame:
    """Replace the ids in `column` with their parents. A left join keeps roots unchanged; an inner join drops them."""
    parents = forest.select(col("doc_id").alias(column), col("parent").alias("_next"))
    return (
        skew_aware_join(df, parents, column, how)
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger id (`doc_id`) to the smaller (`parent`)."""
    src, dst = edges.columns
    return edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("doc_id"), least(src, dst).alias("parent")
    )


def _compress_paths(forest: Stored, folder: str | None) -> Stored:
    """Apply pointer jumping until every id points directly to its root."""
    while _replace_with_parents(forest.rows, forest, "parent", "inner").count():
        forest = store(_replace_with_parents(forest.rows, forest, "parent"), folder)
    return forest


def connected_components(edges: DataFrame, folder: str | None = None) -> Stored:
    """Return `doc_id` and `component_id` (the smallest id in its component) for every non-root id.

    `edges` has two id columns in either order; duplicates, self-loops and nulls are ignored. Each iteration attaches
    every root to its smallest neighbour and compresses paths. Every two iterations at least halve the number
    of unfinished trees. Skew from high-degree nodes is handled by partial aggregation and broadcast joins.
    """
    active_edges = store(_orient_edges(edges), folder)
    forest = Stored(active_edges.rows.limit(0), 0)
    while active_edges.count:
        new_parents = active_edges.rows.groupBy("doc_id").agg(
            F.min("parent").alias("parent")
        )
        forest = _compress_paths(
            store(forest.rows.unionByName(new_parents), folder), folder
        )
        root_edges = _replace_with_parents(
            _replace_with_parents(active_edges.rows, forest, "doc_id"), forest, "parent"
        )
        active_edges = store(_orient_edges(root_edges), folder)
    return forest.select("doc_id", col("parent").alias("component_id"))

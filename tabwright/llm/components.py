"""Distributed connected components for graphs too large for one machine."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.lookup import lookup_join, salted_join
from tabwright.runtime import ROWS_PER_TASK, staged


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` linked by ``edges_df`` (``a``, ``b``) and its ``component``, the smallest reachable node.

    Each iteration contracts the graph by merging nodes that select the same neighbour. Selecting the smallest ID
    collapses a star immediately; selecting by hash, on every third iteration, shortens any chain by a constant
    fraction, so the number of iterations is logarithmic. Joins are salted to handle skew whenever a node has more
    edges than one task should process.
    """
    edges_df = edges_df.select("a", "b").filter("a != b")
    node_mappings, has_skew = [], []
    for step in itertools.count():
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.array("a", "b").alias("options"),
        )
        candidates_df = endpoints_df.select(
            "node", F.explode("options").alias("option")
        )
        sort_key = (
            F.xxhash64("option", F.lit(step)) if step % 3 == 2 else F.col("option")
        )
        degree = F.count_if(F.col("option") != F.col("node")).alias("n_edges")
        mapping_df = staged(
            candidates_df.groupBy("node").agg(
                F.min_by("option", sort_key).alias("merged"), degree
            )
        )
        node_mappings.append(mapping_df.drop("n_edges"))
        has_skew.append(
            not mapping_df.filter(
                F.col("n_edges") > ROWS_PER_TASK.of(edges_df.sparkSession)
            ).isEmpty()
        )
        relabelled_df = _join_node_mapping(
            edges_df, node_mappings[step].toDF("a", "x"), has_skew[step]
        )
        relabelled_df = _join_node_mapping(
            relabelled_df, node_mappings[step].toDF("b", "y"), has_skew[step]
        ).filter("x != y")
        edges_df = staged(
            relabelled_df.select(
                F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
            ).distinct()
        )
        if edges_df.isEmpty():
            break

    # A later iteration can reuse a label, so a completed component is keyed by its label and its last step.
    last_step = len(node_mappings) - 1
    labels_df = node_mappings[last_step].withColumn("step", F.lit(last_step))
    for step in reversed(range(last_step)):
        joined_df = _join_node_mapping(
            node_mappings[step],
            labels_df.toDF("merged", "later", "step"),
            has_skew[step],
        )
        label = F.coalesce("later", "merged")
        label_step = F.coalesce("step", F.lit(step))
        labels_df = joined_df.select(
            "node", label.alias("merged"), label_step.alias("step")
        )
    components_df = labels_df.groupBy("merged", "step").agg(
        F.min("node").alias("component")
    )
    return lookup_join(
        labels_df, components_df, ["merged", "step"], spread_by=["node"]
    ).select("node", "component")


def _join_node_mapping(
    df: DataFrame, mapping_df: DataFrame, has_skew: bool
) -> DataFrame:
    """Left-join ``mapping_df`` on its first column, the node ID, salting the join if the keys are skewed."""
    join_keys = mapping_df.columns[:1]
    return (
        salted_join(df, mapping_df, join_keys, "left", spread_by=df.columns)
        if has_skew
        else df.join(mapping_df, join_keys, "left")
    )

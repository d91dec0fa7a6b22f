"""Linking employee ids that share mail addresses into clusters.

Connected components of the bipartite (id, address) graph by iterated
minimum-label propagation with pointer jumping: every id starts labelled by
itself; each round an address takes the least label of its ids, each id the
least label of its addresses and then its label's label. Rounds stop when no
label changes. Each round is two partial aggregates and three joins (a
large cluster's skewed join keys are split by AQE), and the label table is
checkpointed to the shared checkpoint folder so lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_edges(df: DataFrame, node: str, via: str) -> DataFrame:
    """Distinct (node, via) pairs, keeping only via values that link two or
    more nodes (others cannot join anything)."""
    pairs = df.where(F.col(node).isNotNull() & F.col(via).isNotNull()).select(node, via).distinct()
    linking = pairs.groupBy(via).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select(via)
    return pairs.join(linking, via, "left_semi")


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """(node, label) where label is the least node of its component.

    Each round: an address takes the least label of its nodes, each node the
    least label of its addresses, then every node also takes its label's
    own label (pointer jumping), which shortens long chains by half per
    round instead of one step.
    """
    edges = edges.select(F.col(node).alias("node"), F.col(via).alias("via")).checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        via_label = edges.join(labels, "node").groupBy("via").agg(F.min("label").alias("label"))
        proposed = edges.join(via_label, "via").groupBy("node").agg(F.min("label").alias("proposed"))
        stepped = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("proposed", "label")).alias("label")
        )
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
        nxt = (
            stepped.join(parent, "label", "left")
            .select("node", F.least("label", F.coalesce("parent_label", "label")).alias("label"))
            .checkpoint()
        )
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        )
        done = changed.isEmpty()
        labels = nxt
        if done:
            return labels.select(F.col("node").alias(node), "label")


def clusters(df: DataFrame, node: str, via: str) -> DataFrame:
    """Nodes in clusters of two or more: (node, cluster_id, cluster_size)."""
    labels = connected_components(link_edges(df, node, via), node, via)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").where(F.col("cluster_size") >= 2).select(
        node, F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )

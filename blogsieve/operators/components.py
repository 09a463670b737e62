"""Connected components over overlapping sets of nodes, using label propagation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.operators.skew import join_lookup
from blogsieve.session import materialize_as_table


def connected_components(
    memberships: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame] = materialize_as_table,
) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``component``.

    ``memberships`` has one row per set member, with the set's smallest member as ``label``. Sets
    may be of any size, but each node should belong to only a few. Each iteration replaces every
    label with the minimum label among its nodes, so a chain of n sets converges in about log n
    iterations. ``checkpoint`` materializes the intermediate results.
    """
    while True:
        nodes = checkpoint(
            memberships.groupBy("node").agg(F.collect_set("label").alias("labels"))
        )
        multi_label_nodes = nodes.filter(F.size("labels") > 1)
        if multi_label_nodes.isEmpty():
            return nodes.select("node", F.col("labels")[0].alias("component"))
        label = F.explode("labels").alias("label")
        candidates = multi_label_nodes.select(
            label, F.array_min("labels").alias("lowest")
        )
        label_mapping = checkpoint(
            candidates.groupBy("label").agg(F.min("lowest").alias("lowest"))
        )
        node_labels = nodes.select("node", label)
        joined = join_lookup(
            node_labels, label_mapping, ["label"], "left", spread_by=["node"]
        )
        relabelled = joined.select("node", F.coalesce("lowest", "label").alias("label"))
        # Add each new label as a member of its own set, so that its next update reaches the whole
        # set and doubles the propagation distance (pointer jumping).
        memberships = relabelled.union(label_mapping.select("lowest", "lowest"))

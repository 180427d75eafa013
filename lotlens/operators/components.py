"""Connected components of items linked through shared hubs (lots linked by supplier batches).

The graph is kept bipartite: an edge joins an item to a hub, never an item to another item, so a
hub used by a huge number of items costs one row per use instead of one row per pair of items.
Labels are propagated by minimum: every hub takes the smallest label of its items, every item the
smallest label of its hubs, and then every item jumps to its label's own label (pointer jumping),
which shortens long chains quickly.  Hub minima are partial aggregations, so a hot hub is combined
map-side.  Each round's labels are checkpointed to the shared checkpoint folder, which keeps the
plan short and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.sources.storage import cut_lineage


def linked_components(edges: DataFrame, item: str, hub: str, max_rounds: int = 200) -> DataFrame:
    """Map every item of ``edges`` (columns ``item``, any orderable type, and ``hub``) to the
    smallest item of its component: columns ``item`` and ``component``.

    Raises if the labels have not settled after ``max_rounds`` rounds, rather than returning
    partial components.
    """
    links = edges.select(F.col(item).alias("_item"), F.col(hub).alias("_hub")).distinct()
    links = cut_lineage(links)
    labels = cut_lineage(links.select("_item").distinct().withColumn("_label", F.col("_item")))
    for _ in range(max_rounds):
        hub_min = links.join(labels, "_item").groupBy("_hub").agg(F.min("_label").alias("_hub_label"))
        via_hubs = links.join(hub_min, "_hub").groupBy("_item").agg(F.min("_hub_label").alias("_via"))
        step = labels.join(via_hubs, "_item", "left").select(
            "_item", F.least("_label", F.coalesce("_via", "_label")).alias("_label")
        )
        # Pointer jumping: take the label of the item named by the label.
        jumped = (
            step.alias("a")
            .join(step.alias("b"), F.col("a._label") == F.col("b._item"), "left")
            .select(
                F.col("a._item").alias("_item"),
                F.least(F.col("a._label"), F.coalesce(F.col("b._label"), F.col("a._label"))).alias("_label"),
            )
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "_item")
            .where(F.col("n._label") != F.col("o._label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select(F.col("_item").alias(item), F.col("_label").alias("component"))
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")

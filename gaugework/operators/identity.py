"""Groups of station ids that refer to one place: connected components over shared names.

Ids and names form a bipartite graph with one edge per (id, name) pair.  Each id
starts with itself as label; every round a name takes the smallest label of its
ids and an id the smallest label of its names, until no label changes.  After each
round an id also takes over the label of the id it is labelled with, so the rounds grow
with the logarithm of a chain's length.  The labels of every round are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugework.workspace import cut_lineage


def station_identity_groups(flat_stations: DataFrame) -> DataFrame:
    """Per distinct id: ``group_id``, the smallest id of its component, and ``group_size``."""
    rows = flat_stations.where(F.col("id").isNotNull()).select("id", F.col("monitoring_location_name").alias("name"))
    ids = cut_lineage(rows.select("id").distinct())
    edges = cut_lineage(rows.where(F.col("name").isNotNull()).distinct())
    labels = ids.select("id", F.col("id").alias("label"))
    while True:
        name_label = edges.join(labels, "id").groupBy("name").agg(F.min("label").alias("nlabel"))
        via_names = edges.join(name_label, "name").groupBy("id").agg(F.min("nlabel").alias("cand"))
        updated = (labels.join(via_names, "id", "left")
                   .select("id", F.least("label", F.coalesce("cand", "label")).alias("label"),
                           (F.coalesce(F.col("cand") < F.col("label"), F.lit(False))).alias("_changed")))
        onward = updated.select(F.col("id").alias("label"), F.col("label").alias("_onward"))
        updated = cut_lineage(updated.join(onward, "label")
                              .select("id", F.col("_onward").alias("label"), "_changed"))
        labels = updated.select("id", "label")
        if updated.where("_changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")

"""Lead identity: which lead messages belong to one person.

Two leads are linked when they share a normalised email, or a normalised
name at the same company domain. Clusters are the connected components of
those links. Instead of materialising all pairs of a shared key, every key
becomes a *hub* that its leads attach to, and the smallest message id spreads
through hubs (min-label propagation) until nothing changes. Each round is two
hash aggregations; lineage is cut with a reliable checkpoint every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import domain_key, norm_email, strip_ws


def identity_hubs(leads: DataFrame) -> DataFrame:
    """``(node, hub)`` memberships: a lead joins its email hub and its name-at-domain hub."""
    n = leads.select(
        F.col("message_id").alias("node"),
        norm_email("email").alias("e"),
        F.lower(strip_ws("name")).alias("nm"),
        domain_key("company_website", "email").alias("d"),
    )
    by_email = n.where(F.col("e").isNotNull()).select("node", F.concat(F.lit("e:"), "e").alias("hub"))
    by_name = n.where(F.col("nm").isNotNull() & F.col("d").isNotNull()).select(
        "node", F.concat(F.lit("n:"), "nm", F.lit("\u001f"), "d").alias("hub")
    )
    return by_email.unionByName(by_name)


def connected_components(nodes: DataFrame, hubs: DataFrame) -> DataFrame:
    """``(node, label)`` where label is the smallest node id of the node's component.

    ``nodes`` has column ``node``; ``hubs`` has ``(node, hub)``. Requires a
    checkpoint folder (``spark.checkpoint.dir``) for lineage cuts.
    """
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        hub_min = hubs.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        offered = hubs.join(hub_min, "hub").groupBy("node").agg(F.min("hub_label").alias("offer"))
        new = (
            labels.join(offered, "node", "left")
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("_moved"))
            .checkpoint()
        )
        moved = new.where(F.col("_moved")).limit(1).count()
        labels = new.drop("_moved")
        if moved == 0:
            return labels


def lead_clusters(leads: DataFrame) -> DataFrame:
    """Per lead message: ``cluster_id`` (smallest message id in its cluster) and ``cluster_size``."""
    nodes = leads.select(F.col("message_id").alias("node")).distinct()
    comp = connected_components(nodes, identity_hubs(leads))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("message_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )

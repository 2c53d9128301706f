"""Clusters of adverts that are the same job, across boards and reposts.

Adverts link through shared keys: the exact employer URL, or the normalised
(title, company, location). Clusters are connected components of the
advert-key graph, found by min-label propagation: each key takes the smallest
label of its adverts, each advert the smallest label of its keys and then the
label of its label (pointer jumping, so long chains need about log-many rounds),
until no label changes. Both steps are aggregates, so a key shared by a third of all
adverts is combined map-side, and lineage is cut with ``checkpoint()`` after
every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import shared_root, ship_package

from hirelens.functions.text import strip_ws


def _norm(c):
    return F.lower(strip_ws(c))


def advert_keys(adverts: DataFrame) -> DataFrame:
    """(id, key) edges: URL keys and normalised title/company/location keys."""
    url = (adverts.where(F.col("job_url_direct").isNotNull() & (F.col("job_url_direct") != ""))
           .select("id", F.concat(F.lit("u:"), F.col("job_url_direct")).alias("key")))
    tcl = (adverts.where(F.col("title").isNotNull() & F.col("company").isNotNull()
                         & F.col("location").isNotNull())
           .select("id", F.concat(F.lit("t:"), F.to_json(F.array(
               _norm(F.col("title")), _norm(F.col("company")), _norm(F.col("location"))))).alias("key")))
    return url.unionByName(tcl).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component in the bipartite node-key graph."""
    ship_package(nodes.sparkSession)
    shared_root(nodes.sparkSession)
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        key_min = (edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("kl")))
        node_min = (edges.join(key_min, "key").groupBy("id").agg(F.min("kl").alias("nl")))
        stepped = (labels.join(node_min, "id", "left")
                   .select("id", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jump = stepped.select(F.col("id").alias("label"), F.col("label").alias("jl"))
        updated = (stepped.join(jump, "label", "left")
                   .select("id", F.least("label", F.coalesce("jl", "label")).alias("label"))
                   .checkpoint())
        changed = updated.join(labels.withColumnRenamed("label", "old"), "id") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def posting_clusters(adverts: DataFrame) -> DataFrame:
    """One row per advert: ``cluster_id`` (smallest id), ``cluster_size`` and ``sites``."""
    nodes = adverts.select("id", "site")
    labels = connected_labels(nodes.select("id"), advert_keys(adverts))
    tagged = nodes.join(labels, "id")
    stats = (tagged.groupBy("label")
             .agg(F.count("*").alias("cluster_size"),
                  F.array_sort(F.collect_set("site")).alias("sites")))
    return (tagged.join(stats, "label")
            .select("id", F.col("label").alias("cluster_id"), "cluster_size", "sites"))

"""Algorithms over the in-feed citation graph, as iterated DataFrame joins.

Nodes are current articles; edges are distinct (citing, cited) pairs whose
ends are both current articles, without self-loops. PageRank partitions its
edges by source once and caches them, so an iteration shuffles node values
only. Components join their edges afresh each round, so that adaptive
execution can split the edges of a hub.
Each iteration's node values are stored in the session's shared
checkpoint folder, which keeps plans small however many iterations run and
lets a lost executor resume from the last iteration instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.children import citation_edges, current_with
from citeweave.session import cut_lineage, store_rows

def citation_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the in-feed citation graph, both materialized."""
    cur = current_with(records, "comments")
    cur = cut_lineage(cur)
    nodes = cur.select("id")
    raw = citation_edges(cur).select(F.col("article_id").alias("src"), F.col("cited_pmid").alias("dst"))
    edges = (
        raw.where(F.col("src") != F.col("dst"))
        .distinct()
        .join(nodes.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    return nodes, cut_lineage(edges)


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 10_000) -> DataFrame:
    """PageRank with dangling nodes spreading their rank evenly; iterates until no rank moves more than ``tol``."""
    n_parts = _partitions(edges)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (
        edges.join(out_deg, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
        .repartition(n_parts, "src")
        .cache()
    )
    info = nodes.join(out_deg.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left").select(
        "id", F.coalesce("dangling", F.lit(True)).alias("dangling")
    )
    ranks = cut_lineage(info.select("id", "dangling", F.lit(1.0 / n).alias("rank")).repartition(n_parts, "id"))
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        contrib = (
            weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            ranks.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
            .select("id", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"), F.col("rank").alias("old"))
        )
        new = cut_lineage(new)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        ).first()
        ranks = new.drop("old")
        dangling_mass = stats["dangling_mass"]
        if stats["delta"] <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move by more than {tol} after {max_iter} iterations; raise max_iter or tol")
    weighted.unpersist()
    return ranks.select("id", "rank")


def components(nodes: DataFrame, edges: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """Weakly connected components by min-label propagation with pointer jumping.

    Each round, a node takes the smallest label among its neighbours (edges
    taken both ways) and then the label of its label. Labels are always ids
    of the same component and only decrease, so at the fixed point each
    component carries its smallest id. Jumping makes the number of rounds
    grow with the logarithm of the path lengths instead of the diameter.
    The jump joins many nodes to one label row in a big component; adaptive
    execution splits such a skewed partition. Returns id, component, size.
    """
    both = store_rows(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(),
        "components",
    )
    labels = store_rows(nodes.select("id", F.col("id").alias("label")), "components")
    for _ in range(max_iter):
        offers = both.join(labels.select(F.col("id").alias("src"), "label"), "src").groupBy("dst").agg(F.min("label").alias("offer"))
        stepped = labels.join(offers.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.least("label", F.coalesce("offer", F.col("label"))).alias("label"), F.col("label").alias("old")
        )
        parent = labels.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        new = stepped.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", F.col("label"))).alias("label"), "old"
        )
        new = store_rows(new, "components")
        labels = new.drop("old")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds; raise max_iter")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")

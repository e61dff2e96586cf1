"""Zone graphs from cleaned trips: PageRank of the trip-flow graph and regions of busy routes.

Both are iterative DataFrame jobs over the aggregated edge list, which has at
most one row per (pickup zone, dropoff zone) pair however many trips there
are.  Each iteration is a join and a group-by; the driver only reads one
convergence number per iteration.  The lineage is cut with ``checkpoint()``
(to the session's reliable checkpoint folder) every few iterations, so a lost
executor recomputes at most a few steps and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import ensure_checkpoint_dir
from farebox.sources.tables import TripTables

CHECKPOINT_EVERY = 8


def zone_flows(kept: DataFrame) -> DataFrame:
    """(src, dst, w): trips from pickup zone to dropoff zone, NULL zones included.

    The trips are read once; nodes, edges and totals all come from this small table.
    """
    ensure_checkpoint_dir(kept.sparkSession)
    flows = kept.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(F.count(F.lit(1)).alias("w"))
    return flows.checkpoint()


def flow_edges(flows: DataFrame) -> DataFrame:
    """Flows between known zones, self-loops included."""
    return flows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def zone_nodes(flows: DataFrame) -> DataFrame:
    """Every zone seen as pickup or dropoff, even if the other end is NULL."""
    return graph_nodes(flows).where(F.col("id").isNotNull())


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 300,
    check_every: int = 4,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    Iterates r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/out(u) + dangling/N)
    until the L1 change, measured every ``check_every`` iterations, falls
    below ``tol``.  ``nodes`` defaults to the edges' endpoints; a node with no
    edges gets the teleport and dangling shares only.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = (graph_nodes(edges) if nodes is None else nodes.union(graph_nodes(edges)).distinct()).checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    dangling_nodes = nodes.join(out.select(F.col("src").alias("id")), "id", "left_anti").checkpoint()

    rank = nodes.select("id", F.lit(1.0 / n).alias("r"))
    for i in range(max_iter):
        dangling = rank.join(dangling_nodes, "id").agg(F.sum("r").alias("s")).first()["s"] or 0.0
        contrib = norm.join(rank.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("r") * F.col("p")).alias("c")
        )
        new = nodes.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("r")
        )
        if i % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            new = new.checkpoint()
        if i % check_every == check_every - 1:
            old = rank.withColumnRenamed("r", "old")
            delta = new.join(old, "id").agg(F.sum(F.abs(F.col("r") - F.col("old"))).alias("d")).first()["d"]
            rank = new
            if delta < tol:
                break
        else:
            rank = new
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations")
    return rank.checkpoint().select(F.col("id").cast("int").alias("location_id"), F.col("r").alias("rank"))


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each zone in the directed flow of cleaned trips."""
    flows = zone_flows(TripTables(spark, tables_dir).kept_trips())
    return pagerank(flow_edges(flows), nodes=zone_nodes(flows))


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Label of each node = smallest node id in its component (undirected ``edges`` a-b).

    Min-label propagation: each round every node takes the smallest label among
    itself and its neighbours, until no label changes.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    for _ in range(max_iter):
        offered = both.join(labels.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id")).agg(
            F.min("label").alias("offer")
        )
        new = labels.join(offered, "id", "left").select("id", F.least("label", F.coalesce("offer", "label")).alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"labels still change after {max_iter} rounds")


def zone_connected_components(spark: SparkSession, tables_dir: str, share: float = 1e-4) -> DataFrame:
    """Regions of zones linked by busy routes: trips both ways at least ``share`` of all kept trips."""
    flows = zone_flows(TripTables(spark, tables_dir).kept_trips())
    edges = flow_edges(flows)
    total = flows.agg(F.sum("w").alias("n")).first()["n"] or 0
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w"
    )
    busy = pairs.groupBy("a", "b").agg(F.sum("w").alias("w")).where(F.col("w") >= F.lit(share * total))
    comps = connected_components(zone_nodes(flows), busy)
    return comps.select(F.col("id").cast("int").alias("location_id"), F.col("label").cast("int").alias("component_id"))

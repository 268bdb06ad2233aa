"""Iterative graph algorithms using joins and aggregations. Each step is saved to shared storage."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import ceil_div
from channelhouse.operators.joins import explode_salts, lookup, hash_salt
from channelhouse.session import get_shuffle_partitions
from channelhouse.sources.scratch import checkpoint, staged_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the endpoints of undirected ``a, b`` edges.

    Each component is identified by its minimum node. Alternates the large-star and small-star
    steps of Kiveris et al. (2014), which turn each component into a star around that node in a
    number of iterations logarithmic in its path lengths. No step collects an adjacency list.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lesser")
    )
    oriented_edges = staged_table(
        oriented_edges.filter(F.col("node") != F.col("lesser")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = staged_table(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.select(F.col("lesser").alias("node"), "lesser").distinct()
    return oriented_edges.unionByName(roots).withColumnRenamed("lesser", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))

    return edges.select(
        F.inline(F.array(make_edge("node", "lesser"), make_edge("lesser", "node")))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("lesser").alias("least")
    )
    joined = lookup(
        edges.withColumnRenamed("lesser", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", F.coalesce("least", "via").alias("lesser"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("lesser").alias("least"))
    new_source = F.when(F.col("lesser") == F.col("least"), F.col("node")).otherwise(
        F.col("lesser")
    )
    joined = lookup(edges, min_neighbours, ["node"])
    return joined.select(
        new_source.alias("node"), F.col("least").alias("lesser")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    nodes = nodes.agg(F.count("*").alias("neighbours"), F.min("other").alias("least"))
    return nodes.filter(
        (F.col("neighbours") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    lane_size: int = 100_000,
) -> DataFrame:
    """Return weighted PageRank as ``node, rank`` after ``iterations`` steps from uniform ranks.

    ``nodes`` has a unique ``node`` column; ``edges`` has ``source, target, weight`` between those
    nodes. A dangling node distributes its rank uniformly over all nodes.

    The edges are partitioned once and persisted, so each iteration shuffles only ranks. If a node
    has more than ``lane_size`` outgoing edges, they are salted and its rank is replicated per salt.
    """
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    transitions = _build_transition_edges(nodes, edges, damping, lane_size)
    if transitions.rdd.getNumPartitions() > 1:
        # A join reuses a partitioning only if it has at least the session's number of partitions.
        num_partitions = get_shuffle_partitions(transitions.sparkSession)
        transitions = transitions.repartition(
            num_partitions, "node", "lane"
        ).sortWithinPartitions("node", "lane")
    transitions.persist()

    target_cols = [F.col("target").alias("node"), F.col("target_lanes").alias("lanes")]
    inflow = F.sum(F.col("rank") * F.col("share")).alias("inflow")
    salt = explode_salts(F.col("lanes"))
    ranks = (
        transitions.select(target_cols)
        .distinct()
        .withColumn("rank", F.lit(1 / num_nodes))
    )
    try:
        for _ in range(iterations):
            contributions = transitions.join(
                ranks.withColumn("lane", salt), ["node", "lane"]
            )
            mass_observation = Observation()
            node_inflows = contributions.groupBy(target_cols).agg(inflow)
            node_inflows = checkpoint(
                node_inflows.observe(mass_observation, F.sum("inflow").alias("mass"))
            )
            # Ranks sum to 1, so any mass not propagated along an edge is redistributed uniformly.
            teleport_rank = (1 - mass_observation.get["mass"]) / num_nodes
            ranks = node_inflows.withColumn("rank", F.col("inflow") + teleport_rank)
    finally:
        transitions.unpersist()
    return ranks.select("node", "rank")


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float, lane_size: int
) -> DataFrame:
    """Return each edge with its damped transition probability (``share``) and salt (``lane``).

    Every node also gets a zero-weight self-loop so that it is never dropped from the ranks.
    """
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0).alias("weight")
    )
    edges = staged_table(
        edges.withColumnRenamed("source", "node").unionByName(self_loops)
    )
    sources = edges.groupBy("node").agg(
        F.sum("weight").alias("total"), ceil_div(F.count("*"), lane_size).alias("lanes")
    )
    targets = sources.select("node", "lanes").toDF("target", "target_lanes")
    probability = F.coalesce(
        damping * F.try_divide("weight", "total"), F.lit(0.0)
    ).alias("share")
    salt = hash_salt("target", F.col("lanes")).alias("lane")
    joined = lookup(lookup(edges, sources, ["node"]), targets, ["target"])
    return staged_table(
        joined.select("node", salt, "target", "target_lanes", probability)
    )

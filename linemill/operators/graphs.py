"""Iterative graph algorithms that handle skew from high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.hashing import hash_bucket
from linemill.operators.joins import Lookup, lookup_join
from linemill.sources.scratch import checkpoint

_STEPS_PER_CHECKPOINT = 10


def component_roots(links: DataFrame) -> DataFrame:
    """Return (node, root) for undirected (a, b) edges, where root is the component's minimum node.

    Root nodes are omitted. Implements the alternating large-star/small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and a
    path of n nodes converges in about log(n) iterations.
    """
    high, low = F.col("high"), F.col("low")
    edges = links.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = checkpoint(edges.where(high != low).distinct())

        # Large-star: reconnect each node's larger neighbours to its smallest neighbour.
        directed_edges = _to_directed_edges(edges, "high", "low")
        min_neighbours = Lookup(
            directed_edges.groupBy(F.col("node").alias("low"))
            .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
            .where((F.col("least") < low) & (F.col("degree") > 1))
            .drop("degree"),
            "low",
        )
        if not min_neighbours.n_rows:
            return edges.select(high.alias("node"), low.alias("root"))
        edges = min_neighbours.join(edges, "left").select(
            high, F.coalesce("least", low).alias("low")
        )
        edges = checkpoint(edges)

        # Small-star: reconnect each node and its smaller neighbours to the smallest of them.
        edges = lookup_join(
            edges, edges.groupBy(high).agg(F.min(low).alias("least")), "high"
        )
        new_high = F.when(low == F.col("least"), high).otherwise(low)
        edges = edges.select(new_high.alias("high"), F.col("least").alias("low"))


def page_rank(
    links: DataFrame,
    *,
    steps: int = 10,
    damping: float = 0.85,
    slice_size: int = 10_000,
) -> DataFrame:
    """Return (node, score) after `steps` PageRank iterations on undirected (a, b) edges.

    Duplicate edges add weight, and self-loops are ignored. Each node's edges are salted into slices
    of about `slice_size`, and each iteration replicates its score once per slice. The edges are
    shuffled only once between checkpoints, because Spark reuses that exchange.
    """
    weighted_edges = (
        links.where(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .agg(F.count("*").alias("weight"))
    )
    edges = _to_directed_edges(checkpoint(weighted_edges), "low", "high", "weight")
    # The graph is symmetric, so incoming edges also give a node's outgoing weight and slice count.
    degree_aggs = [
        F.sum("weight").alias("strength"),
        F.ceil(F.count("*") / slice_size).cast("int").alias("n_slices"),
    ]
    nodes = checkpoint(edges.groupBy("node").agg(*degree_aggs))
    hubs = nodes.where(F.col("n_slices") > 1).select("node", "n_slices")
    salt = hash_bucket(F.coalesce("n_slices", F.lit(1)), "neighbour")
    # Filter nulls explicitly: Spark infers this in only some iterations, breaking exchange reuse.
    edges_with_counts = lookup_join(
        edges.where(F.isnotnull("neighbour")), hubs, "node", "left"
    )
    salted_edges = edges_with_counts.select(*edges.columns, salt.alias("slice"))

    scores = nodes.withColumn("score", F.lit(1.0))
    for step in range(1, steps + 1):
        contributions = scores.select(
            "node",
            F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice"),
            (F.col("score") / F.col("strength")).alias("offer"),
        )
        score = (1 - damping) + damping * F.sum(F.col("offer") * F.col("weight"))
        scores = (
            salted_edges.join(contributions.hint("shuffle_hash"), ["node", "slice"])
            .groupBy(F.col("neighbour").alias("node"))
            .agg(*degree_aggs, score.alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = checkpoint(scores)
    n_nodes = nodes.agg(F.count("*")).scalar()
    return scores.select("node", (F.col("score") / n_nodes).alias("score"))


def _to_directed_edges(edges: DataFrame, a: str, b: str, *extra_cols: str) -> DataFrame:
    """Expand each undirected edge into two directed (node, neighbour) rows."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ((a, b), (b, a))
    ]
    return edges.select(F.inline(F.array(*directions)), *extra_cols)

"""The route network as a graph: connected components, PageRank and fewest hops.

Flights first collapse to weighted edges (one row per airport pair, combined map-side), so
the iterations run over a graph bounded by airports squared however many flights there are.
Each iteration is a join and an aggregation whose result is checkpointed to the shared
checkpoint folder, so lineage stays one round deep.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.session import checkpoint_root


def flight_edges(flights: DataFrame) -> DataFrame:
    """Directed edges (src, dst, w): flights per origin → destination, both ids non-NULL."""
    return (flights.where(F.col("origin_airport_id").isNotNull()
                          & F.col("destination_airport_id").isNotNull())
            .groupBy(F.col("origin_airport_id").alias("src"),
                     F.col("destination_airport_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def flight_nodes(flights: DataFrame) -> DataFrame:
    """Every non-NULL origin or destination id, including those of flights whose other
    end is NULL (which are not edges)."""
    return (flights.select(F.col("origin_airport_id").alias("id"))
            .unionByName(flights.select(F.col("destination_airport_id").alias("id")))
            .where(F.col("id").isNotNull()).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected components: each node labelled with the smallest node id it reaches.

    Every round spreads labels by one hop (min over neighbours) and then replaces each label
    by that label's own, so a long chain takes few rounds. It ends when no label changes.
    """
    und = (edges.select("src", "dst")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct())
    checkpoint_root(edges.sparkSession)
    und = und.checkpoint(eager=True)
    labels = nodes.select(F.col("id"), F.col("id").alias("comp")).distinct().checkpoint(
        eager=True)
    while True:
        pushed = (labels.join(und, labels["id"] == und["src"])
                  .select(F.col("dst").alias("id"), F.col("comp")))
        new = (labels.unionByName(pushed).groupBy("id").agg(F.min("comp").alias("comp")))
        of_label = new.select(F.col("id").alias("comp"), F.col("comp").alias("_next"))
        new = (new.join(of_label, "comp").select("id", F.col("_next").alias("comp"))
               .checkpoint(eager=True))
        changed = (new.join(labels.withColumnRenamed("comp", "_old"), "id")
                   .where(F.col("comp") < F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels


def route_network_components(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Components of the undirected flight graph over all known and referenced airports."""
    edges = flight_edges(flights)
    nodes = (airports.select(F.col("airport_id").alias("id")).unionByName(flight_nodes(flights))
             .where(F.col("id").isNotNull()).distinct())
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "comp")
            .select(F.col("id").alias("airport_id"), F.col("comp").alias("component"),
                    "component_size"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             nodes: DataFrame | None = None) -> DataFrame:
    """PageRank over weighted directed edges; dangling nodes spread their rank evenly.

    rank(v) = (1-d)/N + d * (Σ_a rank(a) w(a,v) / out(a) + Σ_dangling rank / N), iterated
    from the uniform vector until no rank moves by more than ``tol``. ``nodes`` (column
    ``id``) may add nodes without edges; by default the nodes are the edges' endpoints.

    Ranks always sum to 1, so the dangling mass is 1 minus the rank that flowed along
    edges; that sum is a window over the node set, whose size is bounded by the airports.
    Each step reads the previous ranks twice (to spread them and to measure the move), so
    every step is checkpointed to keep the plan one step deep.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    ends = edges.select(F.col("src").alias("id")).unionByName(
        edges.select(F.col("dst").alias("id")))
    if nodes is not None:
        ends = ends.unionByName(nodes.select("id"))
    nodes = ends.distinct().checkpoint(eager=True)
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    trans = (edges.join(out, "src")
             .select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
             .checkpoint(eager=True))
    everything = Window.partitionBy()
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"),
                         F.lit(None).cast("double").alias("prev"))
    while True:
        contrib = (ranks.join(trans, ranks["id"] == trans["src"])
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        step = nodes.join(contrib, "id", "left").select(
            "id", F.coalesce(F.col("_in"), F.lit(0.0)).alias("_in"))
        dangling = F.lit(1.0) - F.sum("_in").over(everything)
        new_rank = (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("_in")
                    + F.lit(damping / n) * dangling)
        ranks = (step.join(ranks.select("id", F.col("rank").alias("prev")), "id")
                 .select("id", new_rank.alias("rank"), "prev")
                 .checkpoint(eager=True))
        moved = ranks.agg(F.max(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        if moved is None or moved <= tol:
            break
    return ranks.select("id", "rank")


def airport_rank(flights: DataFrame) -> DataFrame:
    """PageRank of airports over the route graph weighted by flight counts."""
    return pagerank(flight_edges(flights), nodes=flight_nodes(flights)).select(
        F.col("id").alias("airport_id"), "rank")


def min_hops(edges: DataFrame) -> DataFrame:
    """Fewest edges from every node to every other node it can reach (breadth first from
    all sources at once; each round extends only the pairs found in the round before)."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = (edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
         .checkpoint(eager=True))
    known = e.select(F.col("src").alias("origin"), F.col("dst").alias("destination"),
                     F.lit(1).alias("hops")).checkpoint(eager=True)
    frontier = known
    for hop in count(2):
        step = (frontier.join(e, frontier["destination"] == e["src"])
                .select("origin", F.col("dst").alias("destination"))
                .where(F.col("origin") != F.col("destination")).distinct())
        fresh = (step.join(known.select("origin", "destination"), ["origin", "destination"],
                           "left_anti")
                 .withColumn("hops", F.lit(hop)).checkpoint(eager=True))
        if fresh.limit(1).count() == 0:
            break
        known = known.unionByName(fresh).checkpoint(eager=True)
        frontier = fresh
    return known.select("origin", "destination", F.col("hops").cast("int"))


def min_hops_between_airports(flights: DataFrame) -> DataFrame:
    return min_hops(flight_edges(flights))

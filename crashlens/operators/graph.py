"""Graph computations over membership tables, as iterated DataFrame joins.

Graphs here are implied by shared membership: crashes are linked by a VIN
they share, postal codes by a crash they share. Neither algorithm builds the
pairwise edges, which would grow with the square of a hot group's size
(one VIN or one crash can be very large). Both work on the bipartite
membership table ``(member, group)`` instead, so each iteration is a few
grouped aggregations and joins that grow linearly with the data.
Edges and scores are written to the shared folder every iteration, so lineage
stays short and a lost executor recomputes one step, not the loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import shared_dir, stored


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` to the shared folder, computing it only once.

    An eager checkpoint counts the rows and then writes them; persisting for
    the duration lets the write read what the count computed.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected edge list.

    Returns ``(node, component)`` for every node that has an edge to another
    node, where ``component`` is the smallest node reachable. Two steps
    alternate until nothing changes: every node points its larger neighbours
    at its smallest neighbour, then all its smaller neighbours and itself. Paths
    shorten by a constant factor each time, so long chains settle in a number
    of rounds that grows with the logarithm of their length.
    """
    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    links = stored(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    seen = signature(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(lowest, "u").where(F.col("v") != F.col("m"))
                   .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = stored(smaller.unionByName(lowest.withColumnRenamed("m", "v")).distinct(),
                       "components")
        now = signature(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(membership: DataFrame, member: str, group: str) -> DataFrame:
    """Connected components of members linked through shared groups.

    Returns ``(member, component)`` for every member in ``membership``, where
    ``component`` is the smallest member id in its component. Each member is
    linked to the smallest member of its group only, so a group of any size
    adds no more edges than it has members.
    """
    pairs = membership.select(F.col(member).alias("m"), F.col(group).alias("g"))
    smallest = pairs.groupBy("g").agg(F.min("m").alias("first"))
    labels = edge_components(pairs.join(smallest, "g"), "m", "first")
    members = pairs.select("m").where(F.col("m").isNotNull()).distinct()
    return (members.join(labels, F.col("m") == F.col("node"), "left")
            .select(F.col("m").alias(member), F.coalesce("component", "m").alias("component")))


def shared_group_pagerank(membership: DataFrame, nodes: DataFrame, member: str, group: str,
                          damping: float = 0.85, tol: float = 1e-10,
                          max_iterations: int = 200, check_every: int = 5) -> DataFrame:
    """PageRank over members, where the edge weight of two members is the number of
    groups holding both.

    ``nodes`` lists the members (one column named ``member``), including
    those without edges; members of ``membership`` are always included. Out-weights are normalised per member; the teleport
    is uniform; the score of members without edges is spread uniformly. For a
    member ``b`` the inflow ``sum_a r(a) w(a, b) / W(a)`` equals
    ``sum over groups g of b of (S_g - x(b))`` with ``x = r / W`` and ``S_g``
    the sum of ``x`` over the group, which needs no pair table. Returns
    ``(member, score)``; scores sum to 1.
    """
    spark = membership.sparkSession
    shared_dir(spark)
    pairs = (membership.where(F.col(member).isNotNull() & F.col(group).isNotNull())
             .select(F.col(member).alias("m"), F.col(group).alias("g")).distinct())
    sizes = pairs.groupBy("g").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    # Stored partitioned by group, so the per-group sums and the join back to the
    # memberships need no shuffle of the membership table in the iterations.
    links = cut_lineage(pairs.join(sizes, "g").repartition("g"))
    weight = links.groupBy("m").agg(F.sum(F.col("size") - 1).alias("w"),
                                    F.count(F.lit(1)).alias("deg"))
    all_nodes = (nodes.select(F.col(member).alias("m")).unionByName(pairs.select("m"))
                 .where(F.col("m").isNotNull()).distinct())
    n = all_nodes.count()
    if n == 0:
        return spark.createDataFrame([], f"{member} string, score double")
    # Members without edges are exactly the dangling ones. They receive no
    # inflow, so all of them hold the same score, tracked here as one number;
    # only members with edges are iterated as rows.
    ranks = cut_lineage(weight.select("m", F.col("w").cast("double").alias("w"),
                                      F.col("deg").cast("double").alias("deg"),
                                      F.lit(1.0 / n).alias("r")))
    isolated = n - ranks.count()
    r_iso = 1.0 / n
    for i in range(max_iterations):
        x = ranks.select("m", "w", "deg", "r", (F.col("r") / F.col("w")).alias("x"))
        group_sum = links.join(x.select("m", "x"), "m").groupBy("g").agg(F.sum("x").alias("s"))
        inflow = links.join(group_sum, "g").groupBy("m").agg(F.sum("s").alias("sum_s"))
        base_term = (1 - damping) / n + damping * isolated * r_iso / n
        new = cut_lineage(x.join(inflow, "m", "left").select(
            "m", "w", "deg",
            (F.lit(base_term) + F.lit(damping)
             * (F.coalesce("sum_s", F.lit(0.0)) - F.col("deg") * F.col("x"))).alias("r"),
            F.col("r").alias("old")))
        iso_change = abs(base_term - r_iso) * isolated
        r_iso = base_term
        ranks = new.select("m", "w", "deg", "r")
        if i % check_every == check_every - 1 or i == max_iterations - 1:
            delta = new.agg(F.sum(F.abs(F.col("r") - F.col("old")))).first()[0] or 0.0
            if delta + iso_change < tol:
                break
    else:
        raise RuntimeError(f"scores still change by {delta + iso_change} after {max_iterations} rounds")
    scored = all_nodes.join(ranks.select("m", "r"), "m", "left").select(
        "m", F.coalesce(F.col("r"), F.lit(r_iso)).alias("r"))
    return scored.select(F.col("m").alias(member), F.col("r").alias("score"))

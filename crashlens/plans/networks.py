"""Networks implied by the crash records: crashes linked by recurring vehicles,
postal codes linked by crashes that bring their drivers together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.graph import connected_components, shared_group_pagerank


def vin_crash_components(units: DataFrame) -> DataFrame:
    """Crashes grouped into chains linked by vehicles (VINs) that recur across crashes.

    Only VINs seen in two or more crashes can link anything, so the graph is
    built from those alone. One row per crash in a component of at least two
    crashes, with the smallest crash number as ``component_id``.
    """
    pairs = (units.where(F.col("VIN").isNotNull() & F.col("CRASH_ID").isNotNull())
             .select("CRASH_ID", "VIN").distinct())
    recurring = (pairs.groupBy("VIN").agg(F.count(F.lit(1)).alias("__n"))
                 .where(F.col("__n") >= 2).select("VIN"))
    links = pairs.join(recurring, "VIN", "left_semi")
    comps = connected_components(links, "CRASH_ID", "VIN")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select("CRASH_ID", F.col("component").alias("component_id"), "component_size")
            .where(F.col("component_size") >= 2))


def zip_coinvolvement_rank(persons: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of driver postal codes in the network of crashes shared by their drivers."""
    zips = persons.where(F.col("DRVR_ZIP").isNotNull())
    membership = zips.select("DRVR_ZIP", "CRASH_ID")
    return shared_group_pagerank(membership, zips.select("DRVR_ZIP"), "DRVR_ZIP", "CRASH_ID",
                                 damping=damping)

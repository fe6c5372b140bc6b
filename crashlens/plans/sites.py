"""Sites where crashes recur: earlier crashes near the spot of each crash."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import FATAL_SEVERITY
from crashlens.operators.versions import latest_versions

EARTH_KM = 6371.0
DAY = 86_400_000_000
EPOCH = "1970-01-01 00:00:00"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two places given in degrees."""
    half = [F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2) for a, b in
            ((lat1, lat2), (lon1, lon2))]
    root = half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1]
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(root, F.lit(1.0))))


class Grid:
    """Cells to find places within ``km``, in bands of latitude; columns wrap around the globe.

    A cell is about ``side`` km high and wide. In wider cells a place reaches
    into fewer of them, but more places meet in each.
    """

    def __init__(self, km: float, side: float):
        self.angle = math.degrees(km / EARTH_KM)
        self.reach = self.angle * 1.001
        self.height = math.degrees(side / EARTH_KM)

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.height)

    def columns(self, band: Column) -> Column:
        """Number of cells in a band: fewer towards the poles, one at least."""
        edge = F.greatest(F.abs(band * self.height - 90), F.abs((band + 1) * self.height - 90))
        around = F.cos(F.radians(F.least(edge, F.lit(90.0)))) * 360 / self.height
        return F.greatest(F.floor(around), F.lit(1))

    def cell(self, band: Column, lon: Column) -> Column:
        """The column of a longitude, not yet wrapped."""
        return F.floor((lon + 180) / 360 * self.columns(band))

    def placed(self, df: DataFrame) -> DataFrame:
        """Adds ``band`` and ``cell`` of ``lat`` and ``lon``."""
        df = df.withColumn("band", self.band(F.col("lat")))
        return df.withColumn("cell", F.pmod(self.cell(F.col("band"), F.col("lon")),
                                            self.columns(F.col("band"))))

    def spread(self, df: DataFrame) -> DataFrame:
        """Each row once for every cell that may hold a place within ``km``."""
        df = df.withColumn("band", F.explode(F.sequence(self.band(F.col("lat") - self.reach),
                                                        self.band(F.col("lat") + self.reach))))
        ratio = F.lit(math.sin(math.radians(self.angle))) / F.cos(F.radians("lat"))
        reach = F.when(F.abs("lat") + self.angle >= 90, 180.0).otherwise(
            F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * 1.001)
        band = F.col("band")
        cells = F.transform(F.sequence(self.cell(band, F.col("lon") - reach),
                                       self.cell(band, F.col("lon") + reach)),
                            lambda x: F.pmod(x, self.columns(band)))
        return df.withColumn("cell", F.explode(F.array_distinct(cells)))


def crash_site_history(crashes: DataFrame, km: float = 1.0, days: int = 365) -> DataFrame:
    """Per crash, how many others happened within ``km`` in the ``days`` before it.

    Each crash counts once, in its latest version, wherever county borders run.
    Crashes at the same moment don't count. Both counts are NULL for crashes
    without a valid place, and those count for no other crash.

    Crashes are first counted per place and moment, and per place and day.
    Whole days between two crashes are compared by their counts; only for the
    first and last day of the period do exact times matter. So a place that
    many records share, such as a default location, costs a few rows a day.

    To meet, later rows are repeated for each cell in reach and earlier ones for
    each time they count in; no row is repeated for both. Few crashes share a
    day, so those compared by exact times meet in wider cells.
    """
    latest = latest_versions(crashes, cols=["CRASH_DATE", "CRASH_SEV_ID", "LATITUDE", "LONGITUDE"])
    located = F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180)
    moment = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("CRASH_DATE"))
    rows = latest.select(
        "CRASH_ID", F.when(located, F.col("LATITUDE")).alias("lat"),
        F.when(located, F.col("LONGITUDE")).alias("lon"), moment.alias("t"),
        F.floor(moment / DAY).alias("day"),
        F.when(F.col("CRASH_SEV_ID") == FATAL_SEVERITY, 1).otherwise(0).alias("fatal"))

    def counted(*keys: str) -> DataFrame:
        return rows.where("lat IS NOT NULL").groupBy("lat", "lon", *keys).agg(
            F.count(F.lit(1)).alias("n"), F.sum("fatal").alias("fatal"))

    def near(grid: Grid, later: DataFrame, earlier: DataFrame, on: str, when: Column,
             keys: list[str], name: str) -> DataFrame:
        """Sums of the earlier rows around each later one.

        The later rows are spread over their cells just before the join, so
        their size isn't known when it is planned; neither side is broadcast.
        They stand on the right, whose rows of one key the join keeps in memory:
        in a crowded cell they are the fewer.
        """
        earlier = grid.placed(earlier).select(
            "band", "cell", on, *[F.col(c).alias(f"e_{c}") for c in ("lat", "lon", *keys, "n", "fatal")])
        pairs = earlier.join(grid.spread(later).hint("merge"), ["band", "cell", on]).where(
            when & (F.abs(F.col("lat") - F.col("e_lat")) <= grid.reach)
            & (distance_km("lat", "lon", "e_lat", "e_lon") <= km))
        return pairs.groupBy("lat", "lon", *keys).agg(F.sum("e_n").alias(name),
                                                      F.sum("e_fatal").alias(f"{name}_fatal"))

    by_day, by_moment = counted("day"), counted("t", "day")
    # Whole days: a day counts for later ones in its own period and the next one.
    period = F.floor(F.col("day") / days)
    gap = F.col("day") - F.col("e_day")
    whole = near(Grid(km, 1.5 * km), by_day.select("lat", "lon", "day", period.alias("period")),
                 by_day.withColumn("period", F.explode(F.array(period, period + 1))), "period",
                 (gap >= 1) & (gap < days), ["day"], "whole")
    # First and last day: exact times decide on the day itself and on the one that ends the period.
    age = F.col("t") - F.col("e_t")
    edge = near(Grid(km, 8 * km), by_moment.select("lat", "lon", "t", F.col("day").alias("on_day")),
                by_moment.withColumn("on_day", F.explode(F.array("day", F.col("day") + days))),
                "on_day", (age > 0) & (age <= days * DAY), ["t"], "edge")

    def total(suffix: str, name: str) -> Column:
        both = [F.coalesce(f"{part}{suffix}", F.lit(0)) for part in ("whole", "edge")]
        return F.when(F.col("lat").isNotNull(), both[0] + both[1]).cast("bigint").alias(name)

    return (rows.join(whole, ["lat", "lon", "day"], "left").join(edge, ["lat", "lon", "t"], "left")
            .select("CRASH_ID", total("", "earlier_crashes"),
                    total("_fatal", "earlier_fatal_crashes")))


CRASH_SITE_HISTORY_SQL = """
WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (
               PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) = 1),
     loc AS (SELECT CRASH_ID, CRASH_DATE, CRASH_SEV_ID, radians(LATITUDE) AS y,
                    radians(LONGITUDE) AS x
             FROM cur WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
     pairs AS (SELECT a.CRASH_ID, count(*) AS n,
                      count(*) FILTER (b.CRASH_SEV_ID = 'K - FATAL INJURY') AS f
               FROM loc a JOIN loc b ON b.CRASH_DATE < a.CRASH_DATE
                AND b.CRASH_DATE >= a.CRASH_DATE - INTERVAL 365 DAY AND abs(a.y - b.y) < 0.0002
               WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin((a.y - b.y) / 2), 2)
                     + cos(a.y) * cos(b.y) * pow(sin((a.x - b.x) / 2), 2)))) <= 1
               GROUP BY 1)
SELECT cur.CRASH_ID, CASE WHEN loc.CRASH_ID IS NOT NULL THEN coalesce(n, 0) END AS earlier_crashes,
       CASE WHEN loc.CRASH_ID IS NOT NULL THEN coalesce(f, 0) END AS earlier_fatal_crashes
FROM cur LEFT JOIN loc USING (CRASH_ID) LEFT JOIN pairs USING (CRASH_ID)
"""

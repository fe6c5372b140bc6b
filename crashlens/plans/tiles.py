"""Crash counts as the data layer of a zoomable web map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import FATAL_SEVERITY
from crashlens.operators.versions import latest_versions

#: Web maps end a little beyond this latitude.
LAST_LATITUDE = 85


def crash_map_tiles(crashes: DataFrame, zooms: tuple[int, int] = (5, 15)) -> DataFrame:
    """Crashes and fatal crashes per Web Mercator tile, for each zoom level in ``zooms``.

    Crashes are counted once, in the tiles of the deepest level; the levels
    above add up these counts, so a tile always holds the sum of its four parts.
    Crashes without a place on the map are left out.
    """
    top, deepest = zooms
    side = 2 ** deepest
    x = (F.col("LONGITUDE") + 180) / 360 * side
    y = (1 - F.asinh(F.tan(F.radians("LATITUDE"))) / math.pi) / 2 * side
    # A longitude just short of 180 is rounded up to the edge of the map.
    column = F.least(F.floor(x), F.lit(side - 1)).cast("int")
    located = latest_versions(crashes, cols=["LATITUDE", "LONGITUDE", "CRASH_SEV_ID"]).where(
        F.col("LATITUDE").between(-LAST_LATITUDE, LAST_LATITUDE)
        & (F.col("LONGITUDE") >= -180) & (F.col("LONGITUDE") < 180))
    tiles = located.groupBy(column.alias("x"), F.floor(y).cast("int").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("CRASH_SEV_ID") == FATAL_SEVERITY).alias("fatal"))
    levels = F.explode(F.array(*[
        F.struct(F.lit(z).alias("zoom"), F.shiftright("x", deepest - z).alias("tile_x"),
                 F.shiftright("y", deepest - z).alias("tile_y")) for z in range(top, deepest + 1)]))
    return (tiles.select(levels.alias("t"), "n", "fatal").select("t.*", "n", "fatal")
            .groupBy("zoom", "tile_x", "tile_y")
            .agg(F.sum("n").alias("crash_count"), F.sum("fatal").alias("fatal_count")))


CRASH_MAP_TILES_SQL = """
WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (
               PARTITION BY CRASH_ID ORDER BY RPT_SEQ_NBR DESC) = 1)
SELECT CAST(z AS INT) AS zoom, CAST(floor((LONGITUDE + 180) / 360 * pow(2, z)) AS INT) AS tile_x,
       CAST(floor((1 - asinh(tan(radians(LATITUDE))) / pi()) / 2 * pow(2, z)) AS INT) AS tile_y,
       count(*) AS crash_count, count(*) FILTER (CRASH_SEV_ID = 'K - FATAL INJURY') AS fatal_count
FROM cur, range(5, 16) AS levels(z)
WHERE LATITUDE BETWEEN -85 AND 85 AND LONGITUDE >= -180 AND LONGITUDE < 180 GROUP BY 1, 2, 3
"""

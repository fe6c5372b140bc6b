"""Map tiles at the edges of the map and across zoom levels."""

from __future__ import annotations

from crashlens.plans.tiles import crash_map_tiles
from tests.conftest import table

COLS = ["CRASH_ID", "RPT_SEQ_NBR", "LATITUDE", "LONGITUDE", "CRASH_SEV_ID"]
FATAL = "K - FATAL INJURY"


def tiles(spark, places):
    rows = [(i, 1, lat, lon, FATAL if i % 2 else None) for i, (lat, lon) in enumerate(places)]
    return crash_map_tiles(table(spark, "crashes", rows, COLS)).collect()


def test_known_tile_and_parents(spark):
    # Downtown Austin lies in tile 7487/13491 of level 15.
    found = {(r["zoom"], r["tile_x"], r["tile_y"]): (r["crash_count"], r["fatal_count"])
             for r in tiles(spark, [(30.2672, -97.7431), (30.2673, -97.7430), (0.0, 0.0)])}
    assert found[15, 7487, 13491] == (2, 1)
    assert found[15, 16384, 16384] == found[5, 16, 16] == (1, 0)
    for (z, x, y), counts in found.items():
        parts = [n for (w, u, v), n in found.items() if (w, u >> 1, v >> 1) == (z + 1, x, y)]
        assert z == 15 or counts == tuple(map(sum, zip(*parts)))


def test_edges_and_places_off_the_map(spark):
    east = 179.99999999999997
    rows = tiles(spark, [(85.0, -180.0), (-85.0, east), (85.1, 0.0), (-85.1, 0.0), (0.0, 180.0),
                         (0.0, -180.1), (None, 0.0), (0.0, None), (float("nan"), 0.0),
                         (0.0, float("nan"))])
    assert len(rows) == 2 * 11
    assert all(0 <= r["tile_x"] < 2 ** r["zoom"] and 0 <= r["tile_y"] < 2 ** r["zoom"] for r in rows)
    assert {r["tile_x"] for r in rows if r["zoom"] == 15} == {0, 2 ** 15 - 1}


def test_only_the_latest_version_counts(spark):
    rows = [(1, 1, 10.0, 10.0, FATAL), (1, 2, 50.0, 10.0, None), (1, 2, 50.0, 10.0, None)]
    found = crash_map_tiles(table(spark, "crashes", rows, COLS)).collect()
    assert len(found) == 11 and all((r["crash_count"], r["fatal_count"]) == (1, 0) for r in found)

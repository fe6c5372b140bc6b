"""Site history against all pairs, on made-up crashes in awkward places."""

from __future__ import annotations

import datetime as dt
import math
import random

from crashlens.plans.sites import Grid, crash_site_history
from tests.conftest import table

COLS = ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_DATE", "CRASH_SEV_ID", "LATITUDE", "LONGITUDE"]
FATAL = "K - FATAL INJURY"


def distance(a, b):
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def all_pairs(rows):
    out = {}
    for i, _, t, _, *place in rows:
        if None in place or not (-90 <= place[0] <= 90 and -180 <= place[1] <= 180):
            out[i] = (None, None)
            continue
        near = [s for _, _, u, s, *other in rows
                if None not in other and -90 <= other[0] <= 90 and -180 <= other[1] <= 180
                and dt.timedelta(0) < t - u <= dt.timedelta(365) and distance(place, other) <= 1]
        out[i] = (len(near), near.count(FATAL))
    return out


def test_matches_all_pairs(spark):
    rng = random.Random(4)
    centres = [(30.0, -97.0), (60.2, 179.999), (60.2, -179.999), (89.999, 20.0), (-90.0, 0.0),
               (0.0, 0.0), (-33.0, 180.0)]
    moments = [dt.datetime(2022, 1, 1, 12) + dt.timedelta(days=d, hours=h) for d in (0, 1, 364, 365,
                                                                                   366, 500)
               for h in (0, 5, -5)]
    rows = []
    for i in range(900):
        lat, lon = rng.choice(centres)
        spread = 0.02 if abs(lat) < 80 else 0.01
        lat = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        lon = (lon + rng.uniform(-spread, spread) * (1 if abs(lat) < 80 else 8000) + 180) % 360 - 180
        rows.append((i, 1, rng.choice(moments), rng.choice([FATAL, "N - NOT INJURED"]), lat, lon))
    # One crowded spot, and places that are none.
    rows += [(1000 + i, 1, rng.choice(moments), FATAL, 30.0, -97.0) for i in range(300)]
    rows += [(2000, 1, moments[0], FATAL, None, 5.0), (2001, 1, moments[0], FATAL, 91.0, 5.0),
             (2002, 1, moments[0], FATAL, 5.0, None)]
    got = crash_site_history(table(spark, "crashes", rows + rows[:50], COLS)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == all_pairs(rows)
    assert len(got) == len(rows)


def test_latest_version_decides_the_place(spark):
    day = dt.datetime(2022, 5, 1)
    rows = [(1, 1, day, FATAL, 10.0, 10.0), (1, 2, day, "N - NOT INJURED", 20.0, 20.0),
            (2, 1, day + dt.timedelta(1), None, 20.0, 20.001),
            (3, 1, day + dt.timedelta(1), None, 10.0, 10.0)]
    got = crash_site_history(table(spark, "crashes", rows, COLS)).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 0), (2, 1, 0), (3, 0, 0)]
    assert crash_site_history(table(spark, "crashes", [], COLS)).collect() == []


def test_crashes_without_a_date_have_no_neighbours(spark):
    day = dt.datetime(2022, 5, 1)
    rows = [(1, 1, None, FATAL, 10.0, 10.0), (2, 1, day, FATAL, 10.0, 10.0), (3, 1, None, None, None, 10.0),
            (4, 1, day + dt.timedelta(365), None, 10.0, 10.0)]
    got = crash_site_history(table(spark, "crashes", rows, COLS)).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 0), (2, 0, 0), (3, None, None), (4, 1, 1)]


def test_places_are_repeated_only_for_cells_in_reach(spark):
    rng = random.Random(5)
    places = spark.createDataFrame(
        [(rng.uniform(29, 31), rng.uniform(-98, -96)) for _ in range(400)], "lat double, lon double")
    wide, narrow = (Grid(1.0, side).spread(places).count() / 400 for side in (8.0, 1.5))
    assert 1 < wide < 2 and narrow < 7


def test_later_crashes_are_repeated_for_cells_only(spark, capsys):
    rows = [(1, 1, dt.datetime(2022, 5, 1), FATAL, 10.0, 10.0)]
    crash_site_history(table(spark, "crashes", rows, COLS)).explain()
    joins = capsys.readouterr().out.split("SortMergeJoin [band")[1:]
    assert len(joins) == 2
    for join in joins:
        earlier, later = join.split("Exchange hashpartitioning(band")[1:3]
        assert earlier.count("Generate explode") == 1
        assert later.split("Exchange")[0].count("Generate explode") == 2


def test_rows_spread_over_their_cells_are_not_broadcast(spark, capsys):
    rows = [(i, 1, dt.datetime(2022, 5, 1 + i // 2, i), FATAL, 10.0, 10.0) for i in range(6)]
    found = crash_site_history(table(spark, "crashes", rows, COLS))
    assert {r[0]: r[1] for r in found.collect()} == {i: i for i in range(6)}
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "SortMergeJoin [band" in plan
    assert "BroadcastHashJoin [band" not in plan

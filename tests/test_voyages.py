"""Anchorages and encounters against brute force, over made-up fixes and the test tables."""

import datetime as dt
import itertools
import math
import re

import pytest

import oracle
from wakeline.operators.anchorages import anchorages
from wakeline.operators.encounters import close_encounters
from wakeline.plans import common

FIXES = "mmsi int, ts timestamp, lat double, lon double, speed double"


def brute_anchorages(rows, size=0.125):
    columns = int(360 / size)
    cells = {}
    for r in rows:
        if r.speed < 0.5:
            lon = -180.0 if r.lon == 180 else r.lon
            cells.setdefault((math.floor(r.lat / size), math.floor(lon / size)), []).append(r.mmsi)
    found, left = set(), set(cells)
    while left:
        group, edge = set(), [min(left)]
        while edge:
            cell = edge.pop()
            if cell in left:
                left.remove(cell)
                group.add(cell)
                for up, right in itertools.product((-1, 0, 1), repeat=2):
                    edge.append((cell[0] + up, (cell[1] + right + columns // 2) % columns - columns // 2))
        ships = [m for c in group for m in cells[c]]
        found.add((*min(group), len(group), len(ships), len(set(ships))))
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_anchorages_equal_a_search_cell_by_cell(spark, scale):
    reports = common.position_reports(spark, oracle.data_dir(scale))
    found = [tuple(r) for r in anchorages(reports).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_anchorages(reports.collect())


def test_an_anchorage_may_lie_across_180_degrees(spark):
    places = [(0.0, 179.95), (0.0, 180.0), (0.13, -179.8), (5.0, 5.0)]
    fixes = spark.createDataFrame([(i, None, lat, lon, 0.0) for i, (lat, lon) in enumerate(places)], FIXES)
    assert sorted(tuple(r) for r in anchorages(fixes).collect()) == [(0, -1440, 3, 3, 3), (40, 40, 1, 1, 1)]


def test_meetings_across_midnight_180_degrees_and_the_pole(spark):
    night = dt.datetime(2026, 3, 1, 23, 45)
    later = night + dt.timedelta(minutes=30)
    rows = [
        (1, night, 0.0, 179.99), (2, later, 0.0, -179.99), (3, later + dt.timedelta(seconds=1), 0.0, 179.99),
        (4, night, 89.99, 0.0), (5, night, 89.99, 180.0), (5, night, 89.99, 180.0), (6, None, 0.0, 179.99),
    ]
    found = close_encounters(spark.createDataFrame([(*r, 0.0) for r in rows], FIXES)).collect()
    assert sorted((r.mmsi_a, r.mmsi_b, r.meetings) for r in found) == [(1, 2, 1), (2, 3, 1), (4, 5, 1)]


def test_pairs_of_fixes_never_move(spark):
    """Fixes are dealt once by cube; after that only pairs of vessels with their totals move."""
    plan = close_encounters(spark.createDataFrame([(1, None, 0.0, 0.0, 0.0)], FIXES))._jdf.queryExecution().executedPlan().toString()
    keys = {tuple(re.findall(r"(\w+)#", k)) for k in re.findall(r"hashpartitioning\(([^)]*)\)", plan)}
    assert {k for k in keys if len(k) > 1 and k[0] != "mmsi"} == {("x", "y", "z", "t"), ("mmsi_a", "mmsi_b")}


def test_fixes_are_dealt_once_for_both_vessels_of_a_pair(spark):
    """Both sides of the meeting read the same shuffled fixes, from one pass over the reports."""
    start = dt.datetime(2026, 3, 1)
    rows = [(m, start + dt.timedelta(minutes=m), 50.0, 3.0, 0.0) for m in range(50)]
    found = close_encounters(spark.createDataFrame(rows, FIXES))
    assert len(found.collect()) == sum(b - a <= 30 for a, b in itertools.combinations(range(50), 2))
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and len(re.findall(r"- Exchange hashpartitioning\(x#", plan)) == 1


def test_odd_fixes_meet_nobody_and_repeated_ones_meet_once(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    rows = [(1, noon, 50.0, 3.0), (2, noon, 50.0, 3.0), (2, noon, 50.0, 3.0), (1, noon, 0.0, 0.0), (2, noon, -0.0, -0.0), (2, noon, 0.0, 0.0)]
    rows += [(None, noon, 50.0, 3.0), (3, None, 50.0, 3.0), (4, noon, None, 3.0), (5, noon, 50.0, float("nan"))]
    found = close_encounters(spark.createDataFrame([(*r, 0.0) for r in rows], FIXES)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 0.0, noon, noon)]
    assert close_encounters(spark.createDataFrame([], FIXES)).collect() == []


@pytest.mark.parametrize("max_km, max_minutes", [(0.5, 2.0), (5.0, 30.0), (40.0, 200.0)])
def test_each_meeting_counts_once_wherever_cubes_end(spark, max_km, max_minutes):
    """Two vessels sail side by side through many cubes, within half of either limit."""
    start = dt.datetime(2026, 3, 1)
    way = [(start + dt.timedelta(minutes=k * max_minutes * 3), -60 + k / 2, 170 + k * 0.7) for k in range(200)]
    beside = [(ts + dt.timedelta(minutes=max_minutes / 2), lat + max_km / 250, lon) for ts, lat, lon in way]
    rows = [(m, ts, lat, (lon + 180) % 360 - 180, 0.0) for m, fixes in ((1, way), (2, beside)) for ts, lat, lon in fixes]
    found = close_encounters(spark.createDataFrame(rows, FIXES), max_km, max_minutes).collect()
    assert [(r.mmsi_a, r.mmsi_b, r.meetings) for r in found] == [(1, 2, 200)]


def test_many_fixes_in_one_cube_meet_as_by_force(spark):
    """Three vessels close together for hours, one of which sends most fixes."""
    start = dt.datetime(2026, 3, 1)
    rows = [(m, start + dt.timedelta(minutes=k * step), 50 + (k * m % 7) / 60, 3 + (k % 5) / 60) for m, step, n in ((1, 1, 200), (2, 17, 12), (3, 29, 7)) for k in range(n)]
    met = {}
    for a, b in itertools.product(rows, repeat=2):
        h = math.sin(math.radians(b[2] - a[2]) / 2) ** 2 + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
        if a[0] < b[0] and abs(a[1] - b[1]) <= dt.timedelta(minutes=30) and 2 * 6371.0088 * math.asin(math.sqrt(h)) <= 5:
            met[a[0], b[0]] = met.get((a[0], b[0]), 0) + 1
    found = close_encounters(spark.createDataFrame([(*r, 0.0) for r in rows], FIXES)).collect()
    assert len(met) == 3 and {(r.mmsi_a, r.mmsi_b): r.meetings for r in found} == met

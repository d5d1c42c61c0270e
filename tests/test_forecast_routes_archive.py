"""Forecasts, sea routes, gates, tiles and the archive on made-up fixes, against plain Python."""

import datetime as dt
import heapq
import math

import pytest

import oracle
from wakeline.operators import forecast, gates, sea_routes, tiles
from wakeline.plans import archive as archive_jobs
from wakeline.plans import common
from wakeline.sources import archive

START = dt.datetime(2026, 3, 22)
FIXES = "mmsi int, ts timestamp, lat double, lon double, speed double, course double"


def hours(n):
    return START + dt.timedelta(hours=n)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def shuttle(mmsi, centre, knots, reach, lon_of):
    """A ship that sails along the equator, ``reach`` degrees either side of a centre, with a report each hour for two weeks."""
    for n in range(-7 * 24, 7 * 24):
        way = (n * knots / 60 + reach) % (4 * reach)
        east = way < 2 * reach
        yield mmsi, hours(n), 0.0, lon_of(centre + (way - reach if east else 3 * reach - way)), knots, 90.0 if east else 270.0


def test_forecast_follows_ships_that_turn_round(spark):
    wrapped = lambda lon: (lon + 180) % 360 - 180
    rows = [*shuttle(1, 20.0, 10.0, 1.0, wrapped), *shuttle(2, 180.0, 15.0, 1.5, wrapped), (3, hours(1), 5.0, 5.0, 0.0, 360.0), (4, hours(-1), 5.0, 5.0, 0.0, 0.0)]
    fixes = forecast.single_fixes(spark.createDataFrame(rows, FIXES))
    made = {(r.mmsi, r.ts): r for r in forecast.forecast(fixes).collect()}
    assert set(made) == {(m, hours(n)) for m in (1, 2) for n in [*range(7 * 24), 7 * 24 + 5]} | {(3, hours(7))}
    true = {(m, ts): (lat, lon) for m, ts, lat, lon, *_ in rows}
    assert max(km(true[k], (r.lat, r.lon)) for k, r in made.items() if k in true) < 1
    assert (made[3, hours(7)].lat, made[3, hours(7)].lon) == (5.0, 5.0)


def test_forecast_uses_nothing_newer_than_the_horizon(spark):
    """Later fixes that put a ship elsewhere change no forecast made before them."""
    rows = list(shuttle(1, 20.0, 10.0, 1.0, float))
    changed = [r if r[1] <= hours(24) else (1, r[1], 50.0, 100.0, 30.0, 10.0) for r in rows]
    one, two = (
        {r.ts: (r.lat, r.lon) for r in forecast.forecast(forecast.single_fixes(spark.createDataFrame(given, FIXES))).collect() if r.ts <= hours(30)}
        for given in (rows, changed)
    )
    assert one == two and len(one) == 31


def test_forecast_halves_the_error_of_the_last_known_position(spark):
    fixes = forecast.single_fixes(common.position_reports(spark, oracle.data_dir("sf0.01")))
    found = forecast.forecast_accuracy(forecast.forecast(fixes), fixes).first()
    assert found.fixes > 2000 and found.median_km <= found.last_known_median_km / 2


def shortest_ways(cells, start, size):
    """Dijkstra's algorithm over open cells."""
    columns, middle = round(360 / size), lambda c: ((c[0] + 0.5) * size, (c[1] + 0.5) * size)
    best, queue = {}, [(0.0, start)] if start in cells else []
    while queue:
        length, cell = heapq.heappop(queue)
        if cell in best:
            continue
        best[cell] = length
        for up in (-1, 0, 1):
            for right in (-1, 0, 1):
                beside = cell[0] + up, (cell[1] + right + columns // 2) % columns - columns // 2
                if beside in cells and beside not in best:
                    heapq.heappush(queue, (length + km(middle(cell), middle(beside)), beside))
    return {c: (length, km(middle(start), middle(c))) for c, length in best.items()}


@pytest.mark.parametrize("region", [64, 4])
def test_sea_routes_equal_shortest_paths(spark, monkeypatch, region):
    """A winding channel across 180°, a cell at each pole and a lake that no way leads to."""
    monkeypatch.setattr(sea_routes, "REGION", region)
    size = 5.0
    channel = [(0, c) for c in range(20, 36)] + [(0, c) for c in range(-36, -30)] + [(r, -30) for r in range(1, 18)] + [(17, c) for c in range(-29, -20)]
    channel += [(r, -20) for r in range(5, 17)] + [(r, 25) for r in range(-18, 0)] + [(2, -36), (1, 35)]
    lake = [(-10, 0), (-10, 1)]
    points = [(r * size + size / 2, c * size + size / 2) for r, c in channel + lake] + [(90.0, -147.0), (2.0, 180.0)]
    reports = spark.createDataFrame([(1, None, lat, lon, 0.0, 0.0) for lat, lon in points], FIXES)
    found = {(r.cell_lat, r.cell_lon): (r.sea_km, r.direct_km) for r in sea_routes.sea_distances(reports, 2.0, 102.0, size).collect()}
    expected = shortest_ways({*channel, *lake}, (0, 20), size)
    assert set(found) == set(expected) and not set(found) & set(lake)
    assert all(found[c] == pytest.approx(expected[c], abs=1e-6) and found[c][0] >= found[c][1] - 1e-6 for c in found)
    assert sea_routes.sea_distances(reports, 40.0, 0.0, size).collect() == []
    with pytest.raises(ValueError, match="divide"):
        sea_routes.sea_distances(reports, 0.0, 0.0, 0.7)


def test_sea_routes_of_the_feed(spark):
    reports = common.position_reports(spark, oracle.data_dir("odd"))
    cells = {(min(math.floor(r.lat * 2), 179), -360 if r.lon == 180 else math.floor(r.lon * 2)) for r in reports.select("lat", "lon").collect()}
    found = {(r.cell_lat, r.cell_lon): (r.sea_km, r.direct_km) for r in sea_routes.sea_distances(reports, 59.0, 10.4).collect()}
    expected = shortest_ways(cells, (118, 20), 0.5)
    assert set(found) == set(expected) and all(found[c] == pytest.approx(expected[c], abs=1e-6) for c in found)


def test_archive_grows_by_deliveries_and_never_doubles(spark, scratch):
    messages = spark.read.parquet(f"{oracle.data_dir('odd')}/ais_messages.parquet")
    flags = spark.read.parquet(f"{oracle.data_dir('odd')}/mid_flags.parquet")
    flags.write.parquet(f"{scratch}/mid_flags.parquet")
    # The feed arrives in two parts, the first of which ends within a day.
    middle = dt.datetime(2026, 3, 15, 12)
    messages.where(messages.received_at < middle).write.parquet(f"{scratch}/ais_messages.parquet")
    archive_jobs.daily_archive(spark, scratch).collect()
    folder = archive_jobs.archive_folder(spark, scratch)
    untouched = {day: path for day, path in archive._newest(spark, folder, "reports").items() if day < "2026-03-15"}
    messages.where(messages.received_at >= middle).write.mode("append").parquet(f"{scratch}/ais_messages.parquet")
    oracle.assert_matches(archive_jobs.daily_archive(spark, scratch), archive_jobs.DAILY_ARCHIVE_SQL, oracle.data_dir("odd"))
    assert untouched and untouched.items() <= archive._newest(spark, folder, "reports").items()

    reports = common.position_reports(spark, oracle.data_dir("odd"))
    held = archive.read_archive(spark, folder)
    assert held.count() == reports.count()
    assert held.exceptAll(reports).count() == 0
    one = archive.read_archive(spark, folder, dt.date(2026, 3, 3))
    assert one.count() == reports.where("ts >= '2026-03-03' and ts < '2026-03-04'").count() > 0
    assert all("message_day=2026-03-03" in name for name in one.inputFiles())

"""Properties that must hold on any feed, checked on generated messages.

The generated rows are made up for the test: ids drawn from a few MIDs with
lost zeros and junk ids mixed in, positions and kinematics that include
out-of-range values, NaN and NULL, and times in the accepted shape or not.
"""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_KM
from wakeline.operators import enrich, fleet, layers, positions, quality, tracks

FLAGS = [(257, "Norvalen"), (257, "norvalen"), (219, "Danvik"), (373, None)]

ids = st.sampled_from([257000001, 257000002, 219000003, 2570005, 799000004, 992570006, 0, None])
coords = st.one_of(
    st.floats(-95, 95, allow_nan=False), st.just(float("nan")), st.none(), st.just(91.0), st.just(181.0)
)
kinematics = st.one_of(st.floats(-1, 400, allow_nan=False), st.just(102.2), st.just(360.0), st.none())
types = st.sampled_from([1, 2, 3, 18, 19, 5, 27, None])
times = st.one_of(
    st.datetimes(dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 3)).map(
        lambda t: t.strftime("%d.%m.%Y %H:%M:%S.") + f"{t.microsecond // 1000:03d}"
    ),
    st.sampled_from(["junk", "", None, "31.02.2026 00:00:00.000", "1.03.2026 00:00:00.000"]),
)
rows = st.lists(st.tuples(ids, coords, coords, kinematics, kinematics, types, times), min_size=1, max_size=40)

SCHEMA = "mmsi long, lat double, lon double, speed double, course double, msg_type int, Timestamp string"

PROPERTY_SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def _reports(spark, data, partitions=None):
    messages = spark.createDataFrame(data, SCHEMA)
    if partitions:
        messages = messages.repartition(partitions)
    flags = spark.createDataFrame(FLAGS, "mid int, country string")
    enriched = enrich.with_flags(enrich.with_mid(messages), flags)
    return enriched, positions.position_reports(quality.clean_messages(enriched))


def _bag(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
                  key=repr)


@PROPERTY_SETTINGS
@given(data=rows)
def test_cleaning_is_idempotent_and_accounts_for_every_row(spark, data):
    enriched, _ = _reports(spark, data)
    cleaned = quality.clean_messages(enriched)
    again = cleaned.where(quality.passes_cleaning())
    assert again.count() == cleaned.count()
    assert cleaned.count() + quality.cleaning_rejects(enriched).count() == enriched.count()
    summary = {r.outcome: r.row_count for r in quality.cleaning_summary(enriched).collect()}
    assert sum(summary.values()) == enriched.count()


@PROPERTY_SETTINGS
@given(data=rows)
def test_flag_counts_sum_to_vessels_and_distances_are_bounded(spark, data):
    _, reports = _reports(spark, data)
    vessels = reports.select("mmsi").distinct().count()
    assert sum(r.vessel_count for r in fleet.vessels_per_flag(reports).collect()) == vessels
    half_circumference = math.pi * EARTH_RADIUS_KM
    for r in tracks.vessel_displacement_single(reports).collect():
        assert 0.0 <= r.distance_km <= round(half_circumference, 2) + 0.01
    density = layers.map_density(reports).agg(F.sum("fixes")).first()[0] or 0
    assert density == reports.count()


@PROPERTY_SETTINGS
@given(data=rows)
def test_repartitioning_changes_nothing(spark, data):
    _, one = _reports(spark, data)
    _, many = _reports(spark, data, partitions=5)
    for op in (fleet.vessels_per_flag, fleet.avg_speed, tracks.vessel_displacement, tracks.latest_position,
               layers.map_density):
        assert _bag(op(one)) == _bag(op(many))


boxes = st.lists(
    st.tuples(
        st.one_of(st.floats(-95, 95, allow_nan=False), st.none(), st.sampled_from([-90.0, 90.0, 0.0])),
        st.one_of(st.floats(-95, 95, allow_nan=False), st.sampled_from([-90.0, 90.0, 0.0])),
        st.one_of(st.floats(-185, 185, allow_nan=False), st.sampled_from([-180.0, 180.0, 179.0])),
        st.one_of(st.floats(-185, 185, allow_nan=False), st.sampled_from([-180.0, 180.0, -179.0])),
    ),
    min_size=1,
    max_size=8,
)
points = st.lists(
    st.tuples(
        st.one_of(st.floats(-90, 90, allow_nan=False), st.sampled_from([-90.0, 90.0, 0.0, 0.5])),
        st.one_of(st.floats(-180, 180, allow_nan=False), st.sampled_from([-180.0, 180.0, 179.5, -179.5])),
    ),
    min_size=1,
    max_size=60,
)


@PROPERTY_SETTINGS
@given(box_rows=boxes, point_rows=points)
def test_area_matching_equals_brute_force(spark, box_rows, point_rows):
    from wakeline.operators.areas import match_areas

    areas_df = spark.createDataFrame(
        [(i, f"a{i}", *b) for i, b in enumerate(box_rows)],
        "area_id long, area_name string, lat_min double, lat_max double, lon_min double, lon_max double",
    )
    reports = spark.createDataFrame(
        [(j, lat, lon) for j, (lat, lon) in enumerate(point_rows)], "mmsi int, lat double, lon double"
    )
    got = sorted((r.area_id, r.mmsi) for r in match_areas(reports, areas_df).collect())
    want = []
    for i, (lat_min, lat_max, lon_min, lon_max) in enumerate(box_rows):
        if None in (lat_min, lat_max, lon_min, lon_max) or lat_min > lat_max:
            continue
        for j, (lat, lon) in enumerate(point_rows):
            lon_ok = lon_min <= lon <= lon_max if lon_min <= lon_max else (lon >= lon_min or lon <= lon_max)
            if lat_min <= lat <= lat_max and lon_ok:
                want.append((i, j))
    assert got == sorted(want)


fixes = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3]),
        st.integers(0, 72 * 60).map(lambda m: dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m)),
        st.sampled_from([0.0, 0.5, 1.0, 30.0]),
        st.sampled_from([0.0, 0.5, 10.0]),
    ),
    min_size=1,
    max_size=50,
)


def _haversine_km(a_lat, a_lon, b_lat, b_lon):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


@PROPERTY_SETTINGS
@given(rows=fixes, gap_hours=st.sampled_from([0.0, 0.5, 1.0, 2.5, 12.0]))
def test_gaps_and_jumps_equal_brute_force(spark, rows, gap_hours):
    from wakeline.operators.gaps import vessel_track_gaps
    from wakeline.operators.jumps import position_jumps

    df = spark.createDataFrame(rows, "mmsi int, ts timestamp, lat double, lon double")
    got_gaps = sorted((r.mmsi, r.gap_start, r.gap_end) for r in vessel_track_gaps(df, gap_hours).collect())
    got_jumps = sorted((r.mmsi, r.from_ts, r.from_lat, r.from_lon, r.to_ts) for r in position_jumps(df, 60.0).collect())
    want_gaps, want_jumps = [], []
    for vessel in {r[0] for r in rows}:
        times = sorted({r[1] for r in rows if r[0] == vessel})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > gap_hours * 3600:
                want_gaps.append((vessel, a, b))
        fx = sorted({(r[1], r[2], r[3]) for r in rows if r[0] == vessel})
        for a, b in zip(fx, fx[1:]):
            seconds = (b[0] - a[0]).total_seconds()
            if seconds > 0 and _haversine_km(a[1], a[2], b[1], b[2]) / 1.852 / (seconds / 3600) > 60.0:
                want_jumps.append((vessel, a[0], a[1], a[2], b[0]))
    assert got_gaps == sorted(want_gaps)
    assert got_jumps == sorted(want_jumps)


visits = st.lists(
    st.tuples(
        st.sampled_from([1, 2]),
        st.sampled_from([7, 8]),
        st.integers(0, 96 * 60).map(lambda m: dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m)),
    ),
    min_size=1,
    max_size=40,
)


@PROPERTY_SETTINGS
@given(rows=visits, gap_hours=st.sampled_from([1.0, 3.0, 6.0, 24.0]))
def test_area_stays_equal_brute_force(spark, rows, gap_hours):
    from wakeline.operators.areas import area_stays

    df = spark.createDataFrame(rows, "area_id long, mmsi int, ts timestamp")
    got = sorted((r.area_id, r.mmsi, r.arrival, r.departure, r.fixes) for r in area_stays(df, gap_hours).collect())
    want = []
    for area, vessel in {(r[0], r[1]) for r in rows}:
        times = sorted(r[2] for r in rows if (r[0], r[1]) == (area, vessel))
        start, count = times[0], 1
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > gap_hours * 3600:
                want.append((area, vessel, start, a, count))
                start, count = b, 1
            else:
                count += 1
        want.append((area, vessel, start, times[-1], count))
    assert got == sorted(want)

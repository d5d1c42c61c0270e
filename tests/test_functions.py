import datetime as dt
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine, haversine_km, latitude_margin_deg
from wakeline.functions.ids import is_nine_digit_ship_id, is_ship_id, mid_of
from wakeline.functions.times import parse_message_time, utc_day, utc_hour

# Known great-circle distances with the mean earth radius.
DISTANCES = [
    ((10.0, 10.0), (10.0, 10.0), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 111.195080),
    ((0.0, 0.0), (1.0, 0.0), 111.195080),
    ((0.0, 179.5), (0.0, -179.5), 111.195080),
    ((60.0, 5.0), (60.0, 6.0), 55.597011),
    ((0.0, 0.0), (0.0, 180.0), 20015.114442),
    ((90.0, 0.0), (-90.0, 0.0), 20015.114442),
]


def test_haversine_known_values(spark):
    rows = [(a[0], a[1], b[0], b[1], want) for a, b, want in DISTANCES]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double, want double")
    got = df.select("want", haversine_km("lat1", "lon1", "lat2", "lon2").alias("d")).collect()
    for row in got:
        assert row.d == pytest.approx(row.want, abs=1e-6)


def test_haversine_null_and_out_of_range_give_null(spark):
    df = spark.createDataFrame(
        [(None, 0.0, 0.0, 1.0), (91.0, 0.0, 0.0, 0.0), (0.0, 181.0, 0.0, 0.0), (float("nan"), 0.0, 0.0, 0.0)],
        "lat1 double, lon1 double, lat2 double, lon2 double",
    )
    assert [r.d for r in df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("d")).collect()] == [None] * 4


def test_haversine_symmetric_and_bounded(spark):
    df = spark.range(200).select(
        (F.rand(1) * 180 - 90).alias("a"), (F.rand(2) * 360 - 180).alias("b"),
        (F.rand(3) * 180 - 90).alias("c"), (F.rand(4) * 360 - 180).alias("d"),
    )
    rows = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    for r in rows:
        assert r.x == pytest.approx(r.y, abs=1e-9)
        assert 0.0 <= r.x <= math.pi * EARTH_RADIUS_KM + 1e-6


def test_haversine_units(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    row = df.select(
        haversine("a", "b", "c", "d", unit="km").alias("km"),
        haversine("a", "b", "c", "d", unit="nmi").alias("nmi"),
        haversine("a", "b", "c", "d", unit="m").alias("m"),
        haversine("a", "b", "c", "d", unit="deg").alias("deg"),
    ).first()
    assert row.nmi == pytest.approx(row.km / 1.852)
    assert row.m == pytest.approx(row.km * 1000)
    assert row.deg == pytest.approx(1.0)
    with pytest.raises(ValueError):
        haversine("a", "b", "c", "d", unit="furlong")


def test_latitude_margin_holds_every_point_in_radius(spark):
    margin = latitude_margin_deg(25.0)
    df = spark.createDataFrame([(59.0 + margin * 1.0001, 10.4), (59.0 + margin * 0.999, 10.4)], "lat double, lon double")
    d = [r.d for r in df.select(haversine_km("lat", "lon", F.lit(59.0), F.lit(10.4)).alias("d")).collect()]
    assert d[0] > 25.0 and d[1] <= 25.0


def test_grid_cell_floors_negative_values(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (0.49,), (0.5,), (-180.0,), (180.0,)], "v double")
    assert [r.c for r in df.select(grid_cell("v", 0.5).alias("c")).collect()] == [-1, 0, 0, 1, -360, 360]


# Message-time texts in the accepted shape and in shapes that must give NULL.
TIME_CASES = [
    ("01.03.2026 00:12:44.886", dt.datetime(2026, 3, 1, 0, 12, 44, 886000)),
    ("29.02.2024 10:00:00.123", dt.datetime(2024, 2, 29, 10, 0, 0, 123000)),
    ("1.03.2026 00:12:44.886", None),
    ("31.02.2026 00:00:00.000", None),
    ("01.03.2026 00:12:44", None),
    ("2026-03-01T00:12:44", None),
    ("", None),
    (None, None),
    (" 01.03.2026 00:12:44.886", None),
    ("01.03.2026 00:12:44.886 ", None),
    ("01.03.2026 24:00:00.000", None),
    ("01.03.2026 00:12:44.8861", None),
    ("01.3.2026 00:12:44.886", None),
    ("30.01.0000 11:51:04.420", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_message_time_is_strict_and_utc(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
        got = df.select(F.unix_micros(parse_message_time("t")).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    for (text, want), row in zip(TIME_CASES, got):
        expected = None if want is None else int((want - epoch).total_seconds() * 1_000_000)
        assert row.us == expected, text


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_utc_day_and_hour_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1772409599_999_999,), (1772409600_000_000,)], "us long")
        rows = df.select(
            utc_day(F.timestamp_micros("us")).alias("d"),
            F.unix_micros(utc_hour(F.timestamp_micros("us"))).alias("h"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.d for r in rows] == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    assert [r.h for r in rows] == [1772406000_000_000, 1772409600_000_000]


def test_mid_and_ship_rules(spark):
    df = spark.createDataFrame([(257000001,), (2570005,), (0,), (None,), (992570006,), (111250000,)], "mmsi long")
    rows = df.select(
        mid_of("mmsi").alias("mid"), is_ship_id("mmsi").alias("ship"), is_nine_digit_ship_id("mmsi").alias("nine")
    ).collect()
    assert [r.mid for r in rows] == [257, 257, 0, None, 992, 111]
    assert [r.ship for r in rows] == [True, True, False, None, False, False]
    assert [r.nine for r in rows] == [True, False, False, None, False, False]


def _expected_micros(text):
    """Brute-force reading of the message-time rule: exact shape, then a real calendar time."""
    if text is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}", text):
        return None
    day, month, year = int(text[0:2]), int(text[3:5]), int(text[6:10])
    hour, minute, second, milli = int(text[11:13]), int(text[14:16]), int(text[17:19]), int(text[20:23])
    try:
        value = dt.datetime(year, month, day, hour, minute, second, milli * 1000)
    except ValueError:
        return None
    return (value - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


_digit = st.sampled_from("0123456789")
_sep = st.sampled_from([".", ".", ".", ":", " ", "-", "/"])


def _near_miss():
    two = st.tuples(_digit, _digit).map("".join)
    four = st.tuples(_digit, _digit, _digit, _digit).map("".join)
    three = st.tuples(_digit, _digit, _digit).map("".join)
    day = st.one_of(two, st.sampled_from(["01", "28", "29", "30", "31", "1"]))
    month = st.one_of(two, st.sampled_from(["01", "02", "12", "13"]))
    year = st.one_of(four, st.sampled_from(["2024", "2026", "1900", "2000", "0000"]))
    time = st.tuples(two, two, two, three).map(lambda p: f"{p[0]}:{p[1]}:{p[2]}.{p[3]}")
    return st.tuples(day, _sep, month, _sep, year, st.sampled_from([" ", "T", "  "]), time).map("".join)


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.one_of(_near_miss(), st.none(), st.text(max_size=24)), min_size=1, max_size=300))
def test_parse_message_time_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.us for r in df.select(F.unix_micros(parse_message_time("t")).alias("us")).collect()]
    assert got == [_expected_micros(t) for t in texts]

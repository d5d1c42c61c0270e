import datetime as dt

from wakeline.operators.gaps import vessel_track_gaps


def test_gaps_within_and_across_days(spark):
    t = dt.datetime
    # Fixes made up for the test.
    rows = [
        (1, t(2026, 3, 1, 1, 0)),
        (1, t(2026, 3, 1, 14, 0)),   # 13 h after the first fix, same day
        (1, t(2026, 3, 1, 14, 0)),   # repeated time: no gap
        (1, t(2026, 3, 1, 23, 0)),
        (1, t(2026, 3, 2, 13, 0)),   # 14 h across midnight
        (1, t(2026, 3, 5, 1, 0)),    # 60 h across empty days
        (1, None),
        (2, t(2026, 3, 1, 0, 0)),    # a single fix
        (3, t(2026, 3, 1, 0, 0)),
        (3, t(2026, 3, 1, 11, 59)),  # under the threshold
    ]
    df = spark.createDataFrame(rows, "mmsi int, ts timestamp")
    got = sorted((r.mmsi, r.gap_start, r.gap_end, round(r.gap_hours, 6)) for r in vessel_track_gaps(df, 12.0).collect())
    assert got == [
        (1, t(2026, 3, 1, 1, 0), t(2026, 3, 1, 14, 0), 13.0),
        (1, t(2026, 3, 1, 23, 0), t(2026, 3, 2, 13, 0), 14.0),
        (1, t(2026, 3, 2, 13, 0), t(2026, 3, 5, 1, 0), 60.0),
    ]
    everything = vessel_track_gaps(df, 0.0).count()
    assert everything == 5


def test_area_stays_split_at_long_silences_and_keep_tied_fixes(spark):
    from wakeline.operators.areas import area_stays

    t = dt.datetime
    # Area visits made up for the test.
    rows = [
        (1, 7, t(2026, 3, 1, 0, 0)),
        (1, 7, t(2026, 3, 1, 5, 0)),    # 5 h later: same stay
        (1, 7, t(2026, 3, 1, 12, 0)),   # 7 h later: a new stay
        (1, 7, t(2026, 3, 1, 12, 0)),   # the same fix delivered twice
        (1, 7, t(2026, 3, 1, 13, 30)),
        (1, 7, None),
        (2, 7, t(2026, 3, 1, 1, 0)),    # another area, its own stay
        (1, 8, t(2026, 3, 1, 1, 0)),
    ]
    matches = spark.createDataFrame(rows, "area_id long, mmsi int, ts timestamp")
    got = sorted((r.area_id, r.mmsi, r.arrival, r.departure, r.fixes, r.hours) for r in area_stays(matches, 6.0).collect())
    assert got == [
        (1, 7, t(2026, 3, 1, 0, 0), t(2026, 3, 1, 5, 0), 2, 5.0),
        (1, 7, t(2026, 3, 1, 12, 0), t(2026, 3, 1, 13, 30), 3, 1.5),
        (1, 8, t(2026, 3, 1, 1, 0), t(2026, 3, 1, 1, 0), 1, 0.0),
        (2, 7, t(2026, 3, 1, 1, 0), t(2026, 3, 1, 1, 0), 1, 0.0),
    ]


def test_position_jumps_within_and_across_hours(spark):
    from wakeline.operators.jumps import position_jumps

    t = dt.datetime
    # Fixes made up for the test, with a deliberate jump out and back.
    rows = [
        (1, t(2026, 3, 1, 10, 0), 0.0, 0.0),
        (1, t(2026, 3, 1, 10, 0), 0.0, 0.0),    # delivered twice
        (1, t(2026, 3, 1, 10, 30), 0.0, 0.1),   # 6 km in 30 min: about 6.5 knots
        (1, t(2026, 3, 1, 10, 40), 1.0, 0.1),   # 111 km in 10 min: a jump
        (1, t(2026, 3, 1, 11, 5), 0.0, 0.1),    # back again across the hour: a jump
        (1, t(2026, 3, 1, 11, 5), 5.0, 5.0),    # same time, another place: no pair in time
        (1, None, 9.0, 9.0),
        (2, t(2026, 3, 1, 10, 0), 10.0, 10.0),
    ]
    df = spark.createDataFrame(rows, "mmsi int, ts timestamp, lat double, lon double")
    got = sorted((r.mmsi, r.from_ts, r.from_lat, r.to_ts, r.to_lat) for r in position_jumps(df, 60.0).collect())
    assert got == [
        (1, t(2026, 3, 1, 10, 30), 0.0, t(2026, 3, 1, 10, 40), 1.0),
        (1, t(2026, 3, 1, 10, 40), 1.0, t(2026, 3, 1, 11, 5), 0.0),
    ]
    for r in position_jumps(df, 60.0).collect():
        assert r.implied_knots > 60.0 and r.distance_km > 100.0

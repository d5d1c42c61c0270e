"""Exact results on a small hand-made feed with every awkward case."""

import os

import pytest
from pyspark.sql import functions as F

from wakeline.operators import areas, enrich, fleet, positions, quality, search, tracks
from wakeline.sources.readers import read_messages

# A made-up feed: rows 1-3 a detour and a late last fix, 4-5 upper bounds, 6-7 tied
# times across 180°, 8-9 an unknown MID and an unparsable time, 10 lost leading
# zeros, 11/12/17 clean but not ship reports, 13-16 and 18-21 rejected.
FEED = """id,mmsi,lat,lon,speed,course,msg_type,Timestamp
1,257000001,60.0,5.0,10.0,90.0,1,05.03.2025 08:00:00.000
2,257000001,70.0,20.0,20.0,90.0,2,05.03.2025 09:00:00.000
3,257000001,60.0,6.0,0.0,360.0,3,01.04.2025 08:00:00.000
4,258000002,90.0,180.0,102.1,0.0,18,05.03.2025 08:00:00.000
5,258000002,60.0,5.0,102.2,0.0,18,05.03.2025 08:00:00.000
6,219000003,0.0,179.5,5.0,90.0,19,05.03.2025 08:00:00.000
7,219000003,0.0,-179.5,5.0,90.0,19,05.03.2025 08:00:00.000
8,799000004,56.0,9.0,1.0,10.0,1,junk
9,799000004,61.0,11.0,3.0,10.0,1,05.03.2025 08:00:00.000
10,002570005,-90.0,-180.0,0.0,0.0,1,05.03.2025 08:00:00.000
11,992570006,60.0,10.0,0.0,0.0,1,05.03.2025 08:00:00.000
12,257000007,60.0,10.0,0.0,0.0,27,05.03.2025 08:00:00.000
13,257000008,91.0,5.0,1.0,1.0,1,05.03.2025 08:00:00.000
14,257000009,60.0,5.0,1.0,1.0,,05.03.2025 08:00:00.000
15,257000010,abc,5.0,1.0,1.0,1,05.03.2025 08:00:00.000
16,257000011,,,,,5,05.03.2025 08:00:00.000
17,,60.0,5.0,1.0,1.0,1,05.03.2025 08:00:00.000
18,257000012,NaN,5.0,1.0,1.0,1,05.03.2025 08:00:00.000
19,257000013,60.0,5.0,1.0,360.1,1,05.03.2025 08:00:00.000
20,257000014,60.0,5.0,-0.1,1.0,1,05.03.2025 08:00:00.000
21,257000015,60.0,181.0,1.0,1.0,1,05.03.2025 08:00:00.000
"""

LOOKUP = [(257, "Norway"), (258, "Norway"), (219, "Denmark")]


@pytest.fixture(scope="module")
def feed_dir():
    import tempfile

    folder = tempfile.mkdtemp(prefix="wakeline-feed-")
    with open(os.path.join(folder, "feed.csv"), "w") as fh:
        fh.write(FEED)
    return folder


@pytest.fixture(scope="module")
def flags(spark):
    return spark.createDataFrame(LOOKUP, "mid int, country string")


@pytest.fixture(scope="module")
def enriched(spark, feed_dir, flags):
    messages = read_messages(spark, os.path.join(feed_dir, "feed.csv"), fmt="csv")
    return enrich.with_flags(enrich.with_mid(messages), flags)


@pytest.fixture(scope="module")
def reports(enriched):
    return positions.position_reports(quality.clean_messages(enriched))


def ids(df):
    return sorted(int(r.id) for r in df.select("id").collect())


def test_cleaning_keeps_exact_rows(enriched):
    assert ids(quality.clean_messages(enriched)) == [1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 17]


def test_position_reports(reports):
    assert ids(reports) == [1, 2, 3, 4, 6, 7, 8, 9, 10]


def test_unknown_columns_pass_and_mid_moves_first(enriched):
    cleaned = quality.clean_messages(enriched)
    assert cleaned.columns[0] == "mid"
    assert "id" in cleaned.columns and "ts" in cleaned.columns and "Timestamp" not in cleaned.columns


def test_rejects_account_for_every_row(enriched):
    rejects = quality.cleaning_rejects(enriched)
    reasons = {r.mmsi: r.reason for r in rejects.collect()}
    assert reasons[258000002] == "bad_speed"
    assert reasons[257000008] == "bad_lat"
    assert reasons[257000009] == "missing_type"
    assert reasons[257000010] == "bad_lat"
    assert reasons[257000011] == "bad_lon"
    assert reasons[257000012] == "bad_lat"
    assert reasons[257000013] == "bad_course"
    assert reasons[257000014] == "bad_speed"
    assert reasons[257000015] == "bad_lon"
    assert rejects.count() + quality.clean_messages(enriched).count() == enriched.count()


def test_unparsable_time_keeps_row_with_null_ts(reports):
    row = reports.where(F.col("id") == "8").first()
    assert row.ts is None


def test_lost_leading_zeros_pass_as_ship(reports):
    row = reports.where(F.col("id") == "10").first()
    assert (row.mmsi, row.mid, row.country) == (2570005, 257, "Norway")
    assert ids(positions.strict_position_reports(reports)) == [1, 2, 3, 4, 6, 7, 8, 9]


def test_search_box_and_flag(reports):
    assert ids(search.search_bbox(reports, 56, 61, 9, 11)) == [8, 9]
    assert ids(search.search_flag(reports, "way")) == [1, 2, 3, 4, 10]
    assert ids(search.search_flag(reports, "WAY")) == [1, 2, 3, 4, 10]
    assert ids(search.search_flag_exact(reports, "norway")) == [1, 2, 3, 4, 10]
    assert ids(search.search_flag_exact(reports, "way")) == []


def test_box_with_min_above_max_is_empty_unless_wrapping(reports):
    assert ids(search.search_bbox(reports, -1, 1, 179, -179)) == []
    assert ids(search.search_bbox_wrap(reports, -1, 1, 179, -179)) == [6, 7]
    assert ids(search.search_bbox_wrap(reports, 56, 61, 9, 11)) == [8, 9]


def test_vessel_lists(reports):
    assert ids(search.search_vessels(reports, [219000003, 219000003, None])) == [6, 7]
    assert ids(search.search_vessels(reports, [])) == []
    assert search.search_vessels(reports, []).columns == reports.columns


def test_vessels_per_flag(reports):
    got = {r.country: r.vessel_count for r in fleet.vessels_per_flag(reports).collect()}
    assert got == {"Norway": 3, "Denmark": 1, None: 1}


def test_avg_speed(reports):
    got = {r.mmsi: r.avg_speed_kmh for r in fleet.avg_speed(reports).collect()}
    assert got == {257000001: 18.52, 258000002: 189.09, 219000003: 9.26, 799000004: 3.7, 2570005: 0.0}


def test_displacement_keeps_ties_and_drops_untimed_vessels(reports):
    rows = tracks.vessel_displacement(reports).collect()
    got = {}
    for r in rows:
        got.setdefault(r.mmsi, []).append(round(r.distance_km, 1))
    assert sorted(got[219000003]) == [0.0, 0.0, 111.2, 111.2]
    assert got[257000001] == [55.6]
    assert got[258000002] == [0.0]
    assert got[2570005] == [0.0]
    assert 799000004 not in got


def test_displacement_single_breaks_ties(reports):
    got = {r.mmsi: r.distance_km for r in tracks.vessel_displacement_single(reports).collect()}
    assert got == {257000001: 55.6, 258000002: 0.0, 219000003: 111.2, 799000004: 0.0, 2570005: 0.0}


def test_both_tie_modes_agree_without_ties(reports):
    untied = reports.where(~F.col("mmsi").isin(219000003, 799000004))
    a = sorted(tuple(r) for r in tracks.vessel_displacement(untied).collect())
    b = sorted(tuple(r) for r in tracks.vessel_displacement_single(untied).collect())
    assert a == b


def test_latest_and_first_position(reports):
    latest = {r.mmsi: (r.lat, r.lon) for r in tracks.latest_position(reports).collect()}
    first = {r.mmsi: (r.lat, r.lon) for r in tracks.first_position(reports).collect()}
    assert latest[257000001] == (60.0, 6.0) and first[257000001] == (60.0, 5.0)
    assert latest[219000003] == (0.0, 179.5) and first[219000003] == (0.0, -179.5)
    assert latest[799000004] == (61.0, 11.0) == first[799000004]


def test_vessel_with_two_spellings_counts_once_under_smallest(spark, feed_dir):
    messages = read_messages(spark, os.path.join(feed_dir, "feed.csv"), fmt="csv")
    flags = spark.createDataFrame([(257, "norway"), (257, "Norway"), (258, "Norway"), (219, "Denmark")],
                                  "mid int, country string")
    enriched = enrich.with_flags(enrich.with_mid(messages), flags)
    assert enriched.count() == messages.count() + messages.where(F.col("mmsi").cast("string").startswith("257")).count()
    reports = positions.position_reports(quality.clean_messages(enriched))
    got = {r.country: r.vessel_count for r in fleet.vessels_per_flag(reports).collect()}
    assert got == {"Norway": 3, "Denmark": 1, None: 1}
    approx = {r.country: r.vessel_count for r in fleet.approx_vessels_per_flag(reports).collect()}
    assert approx["norway"] == 2 and approx["Norway"] == 3


def test_clashing_lookup_columns_are_rejected(spark, feed_dir):
    messages = read_messages(spark, os.path.join(feed_dir, "feed.csv"), fmt="csv").withColumn("country", F.lit("x"))
    flags = spark.createDataFrame(LOOKUP, "mid int, country string")
    with pytest.raises(ValueError, match="clash"):
        enrich.with_flags(enrich.with_mid(messages), flags)


def test_reordered_text_columns_bind_by_name(spark, feed_dir, scratch):
    lines = FEED.strip().splitlines()
    header = lines[0].split(",")
    order = list(reversed(range(len(header))))
    with open(os.path.join(scratch, "reordered.csv"), "w") as fh:
        for line in lines:
            cells = line.split(",")
            fh.write(",".join(cells[i] for i in order) + "\n")
    a = read_messages(spark, os.path.join(feed_dir, "feed.csv"), fmt="csv").drop("id")
    b = read_messages(spark, os.path.join(scratch, "reordered.csv"), fmt="csv").drop("id")
    assert a.columns == b.columns

    def rows(df):
        return sorted((tuple("nan" if v != v else v for v in r) for r in df.collect()), key=repr)

    assert rows(a) == rows(b)


def test_bad_text_values_become_null_not_errors(spark, feed_dir):
    messages = read_messages(spark, os.path.join(feed_dir, "feed.csv"), fmt="csv")
    row = messages.where(F.col("id") == "15").first()
    assert row.lat is None and row.lon == 5.0


def test_named_areas_match_brute_force(spark, reports):
    boxes = spark.createDataFrame(
        [
            (1, "box", 56.0, 61.0, 9.0, 11.0),
            (2, "dateline", -1.0, 1.0, 179.0, -179.0),
            (3, "inverted", 61.0, 56.0, 9.0, 11.0),
            (4, "world", -90.0, 90.0, -180.0, 180.0),
            (5, "open", 0.0, 1.0, None, 1.0),
            (6, "point", 61.0, 61.0, 11.0, 11.0),
        ],
        "area_id long, area_name string, lat_min double, lat_max double, lon_min double, lon_max double",
    )
    got = sorted((r.area_id, int(r.id)) for r in areas.match_areas(reports, boxes).collect())
    expected = []
    for b in boxes.collect():
        for r in reports.collect():
            if None in (b.lat_min, b.lat_max, b.lon_min, b.lon_max) or b.lat_min > b.lat_max:
                continue
            lon_ok = (b.lon_min <= r.lon <= b.lon_max) if b.lon_min <= b.lon_max else (r.lon >= b.lon_min or r.lon <= b.lon_max)
            if b.lat_min <= r.lat <= b.lat_max and lon_ok:
                expected.append((b.area_id, int(r.id)))
    assert got == sorted(expected)
    traffic = {r.area_id: r.fixes for r in areas.area_traffic(areas.match_areas(reports, boxes), boxes).collect()}
    assert traffic == {1: 2, 2: 2, 3: 0, 4: 9, 5: 0, 6: 1}


def test_sources_fold_left_to_right_on_mid(spark, feed_dir, scratch):
    from wakeline.sources.readers import read_joined_sources

    with open(os.path.join(scratch, "flags.csv"), "w") as fh:
        fh.write("mid,country\n257,Norway\n258,Norway\n219,Denmark\n")
    with open(os.path.join(scratch, "regions.csv"), "w") as fh:
        fh.write("mid,region\n257,Europe\n219,Europe\n")
    joined = read_joined_sources(
        spark, os.path.join(feed_dir, "feed.csv"),
        [os.path.join(scratch, "flags.csv"), os.path.join(scratch, "regions.csv")], fmt="csv",
    )
    assert joined.columns[-3:] == ["mid", "country", "region"]
    row = joined.where(F.col("id") == "4").first()
    assert (row.mid, row.country, row.region) == (258, "Norway", None)
    assert joined.count() == 21
    only_messages = read_joined_sources(spark, os.path.join(feed_dir, "feed.csv"), [], fmt="csv")
    assert "mid" in only_messages.columns and "country" not in only_messages.columns


def test_first_and_last_fixes_keep_ties(reports):
    firsts = sorted(int(r.id) for r in tracks.first_fixes(reports).collect())
    lasts = sorted(int(r.id) for r in tracks.last_fixes(reports).collect())
    assert firsts == [1, 4, 6, 7, 10]
    assert lasts == [3, 4, 6, 7, 9, 10]
    one = {r.mmsi: r.distance_km for r in tracks.vessel_displacement(reports, ties="one").collect()}
    assert one[219000003] == 111.2 and one[799000004] == 0.0

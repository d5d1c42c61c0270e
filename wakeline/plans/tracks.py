"""Track jobs: first and last fixes, displacement, positions and proximity.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import gaps, jumps, search, tracks
from wakeline.operators.ranking import top_k
from wakeline.plans import common

# Default watch list and point for the list and proximity jobs.
DEFAULT_LIST = "tanker_watch"
DEFAULT_POINT = (59.0, 10.4)


def vessel_displacement(spark: SparkSession, tables_dir: str, unit: str = "km") -> DataFrame:
    """First-to-last distance per vessel with every tied end fix kept (k x m rows)."""
    return tracks.vessel_displacement(common.position_reports(spark, tables_dir), unit=unit)


def vessel_displacement_single(spark: SparkSession, tables_dir: str, unit: str = "km") -> DataFrame:
    """One row per vessel: first-to-last distance with deterministic ties."""
    return tracks.vessel_displacement_single(common.position_reports(spark, tables_dir), unit)


def top_displacement(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vessels that ended farthest from where they were first seen."""
    moved = tracks.vessel_displacement_single(common.position_reports(spark, tables_dir))
    ranked = top_k(moved, k, [F.desc("distance_km"), F.asc("mmsi")])
    return ranked.select("rank", "mmsi", "country", "distance_km")


def flag_displacement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flag: vessels, mean and largest displacement, and vessels that did not move."""
    moved = tracks.vessel_displacement_single(common.position_reports(spark, tables_dir))
    return moved.groupBy("country").agg(
        F.count(F.lit(1)).alias("vessel_count"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
        F.count_if(F.col("distance_km") == 0.0).alias("stationary_vessels"),
    )


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each vessel was last seen."""
    return tracks.latest_position(common.position_reports(spark, tables_dir))


def first_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each vessel was first seen."""
    return tracks.first_position(common.position_reports(spark, tables_dir))


def nearest_vessels(
    spark: SparkSession,
    tables_dir: str,
    lat: float = DEFAULT_POINT[0],
    lon: float = DEFAULT_POINT[1],
    k: int = 10,
) -> DataFrame:
    """The ``k`` vessels whose last known position is nearest a point."""
    latest = tracks.latest_position(common.position_reports(spark, tables_dir))
    return tracks.nearest_vessels(latest, lat, lon, k)


def watch_list_last_position(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Last known position of every vessel on a list, NULL for vessels never heard.

    Reports are first cut down to the listed vessels with a semi-join, so the
    per-vessel aggregate only runs over the list's vessels.
    """
    t = common.tables(spark, tables_dir)
    members = search.watch_list_members(t.watch_lists(), list_name)
    reports = search.keep_matching(common.position_reports(spark, tables_dir), members)
    latest = tracks.latest_position(reports).withColumnRenamed("mmsi", "vessel")
    joined = members.join(latest, members["mmsi"] == latest["vessel"], "left")
    return joined.select("mmsi", "ts", "lat", "lon", "speed", "country")


def watch_list_displacement(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """First-to-last displacement of every vessel on a list that has a timed fix."""
    t = common.tables(spark, tables_dir)
    members = search.watch_list_members(t.watch_lists(), list_name)
    reports = search.keep_matching(common.position_reports(spark, tables_dir), members)
    return tracks.vessel_displacement_single(reports)


def vessel_track_gaps(spark: SparkSession, tables_dir: str, min_gap_hours: float = gaps.DEFAULT_GAP_HOURS) -> DataFrame:
    """Silences longer than ``min_gap_hours`` between each vessel's consecutive timed reports."""
    return gaps.vessel_track_gaps(common.position_reports(spark, tables_dir), min_gap_hours)


def position_jumps(spark: SparkSession, tables_dir: str, max_knots: float = jumps.DEFAULT_JUMP_KNOTS) -> DataFrame:
    """Consecutive position reports of a vessel implying more than ``max_knots``."""
    return jumps.position_jumps(common.position_reports(spark, tables_dir), max_knots)


_DIST = common.round2_sql(common.haversine_sql("f.lat", "f.lon", "l.lat", "l.lon"))

VESSEL_DISPLACEMENT_SQL = common.POSITION_REPORTS_CTE + f"""
, b AS (
    SELECT mmsi, min(ts) AS t0, max(ts) AS t1, count(*) FILTER (WHERE ts IS NULL) AS untimed
    FROM p GROUP BY mmsi
),
f AS (SELECT p.* FROM p JOIN b ON p.mmsi = b.mmsi WHERE b.untimed = 0 AND p.ts = b.t0),
l AS (SELECT p.* FROM p JOIN b ON p.mmsi = b.mmsi WHERE p.ts = b.t1)
SELECT f.mmsi, f.ts AS first_ts, f.lat AS first_lat, f.lon AS first_lon, f.country,
       l.ts AS last_ts, l.lat AS last_lat, l.lon AS last_lon, {_DIST} AS distance_km
FROM f JOIN l ON f.mmsi = l.mmsi
ORDER BY distance_km DESC, f.mmsi
"""

_SINGLE = common.POSITION_REPORTS_CTE + f"""
, e AS (
    SELECT mmsi,
        min({{'ts': ts, 'lat': lat, 'lon': lon}}) AS f,
        max({{'ts': ts, 'lat': lat, 'lon': lon}}) AS l,
        min(country) AS country
    FROM p WHERE ts IS NOT NULL GROUP BY mmsi
),
single AS (
    SELECT mmsi, f.ts AS first_ts, f.lat AS first_lat, f.lon AS first_lon, country,
           l.ts AS last_ts, l.lat AS last_lat, l.lon AS last_lon, {_DIST} AS distance_km
    FROM e
)
"""

VESSEL_DISPLACEMENT_SINGLE_SQL = _SINGLE + """
SELECT * FROM single
"""

TOP_DISPLACEMENT_SQL = _SINGLE + """
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, mmsi) AS INTEGER) AS rank, mmsi, country, distance_km
FROM single ORDER BY rank LIMIT 10
"""

FLAG_DISPLACEMENT_SUMMARY_SQL = _SINGLE + """
SELECT country, count(*) AS vessel_count, avg(distance_km) AS mean_distance_km,
       max(distance_km) AS max_distance_km, count(*) FILTER (WHERE distance_km = 0) AS stationary_vessels
FROM single GROUP BY country
"""

_END = common.POSITION_REPORTS_CTE + """
, e AS (
    SELECT mmsi,
        PICK({'ts': ts, 'lat': lat, 'lon': lon, 'speed': speed, 'course': course})
            FILTER (WHERE ts IS NOT NULL) AS fix,
        min(country) AS country
    FROM p GROUP BY mmsi
),
positions AS (
    SELECT mmsi, fix.ts AS ts, fix.lat AS lat, fix.lon AS lon, fix.speed AS speed, fix.course AS course, country
    FROM e WHERE fix IS NOT NULL
)
"""

LATEST_POSITION_SQL = _END.replace("PICK", "max") + """
SELECT * FROM positions
"""

FIRST_POSITION_SQL = _END.replace("PICK", "min") + """
SELECT * FROM positions
"""

NEAREST_VESSELS_SQL = _END.replace("PICK", "max") + f"""
, d AS (SELECT mmsi, ts, lat, lon, {common.haversine_sql('lat', 'lon', '59.0', '10.4')} AS distance_km
        FROM positions)
SELECT CAST(row_number() OVER (ORDER BY distance_km, mmsi) AS INTEGER) AS rank, mmsi, ts, lat, lon, distance_km
FROM d ORDER BY rank LIMIT 10
"""

WATCH_LIST_LAST_POSITION_SQL = _END.replace("PICK", "max") + """
, m AS (SELECT DISTINCT mmsi FROM watch_lists WHERE list_name = 'tanker_watch' AND mmsi IS NOT NULL)
SELECT m.mmsi, positions.ts, positions.lat, positions.lon, positions.speed, positions.country
FROM m LEFT JOIN positions ON m.mmsi = positions.mmsi
"""

WATCH_LIST_DISPLACEMENT_SQL = _SINGLE + """
SELECT * FROM single
WHERE mmsi IN (SELECT mmsi FROM watch_lists WHERE list_name = 'tanker_watch' AND mmsi IS NOT NULL)
"""

VESSEL_TRACK_GAPS_SQL = common.POSITION_REPORTS_CTE + """
, o AS (
    SELECT mmsi, lag(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS gap_start, ts AS gap_end
    FROM p WHERE ts IS NOT NULL
)
SELECT mmsi, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 / 3600.0 AS gap_hours
FROM o WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 12 * 3600.0
"""

POSITION_JUMPS_SQL = common.POSITION_REPORTS_CTE + f"""
, f AS (SELECT DISTINCT mmsi, ts, lat, lon FROM p WHERE ts IS NOT NULL),
o AS (
    SELECT mmsi,
        lag(ts) OVER w AS from_ts, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon,
        ts AS to_ts, lat AS to_lat, lon AS to_lon
    FROM f WINDOW w AS (PARTITION BY mmsi ORDER BY ts, lat, lon)
),
d AS (
    SELECT *, {common.haversine_sql('from_lat', 'from_lon', 'to_lat', 'to_lon')} AS distance_km,
        (epoch_us(to_ts) - epoch_us(from_ts)) / 1e6 AS seconds
    FROM o WHERE from_ts IS NOT NULL AND to_ts > from_ts
)
SELECT mmsi, from_ts, from_lat, from_lon, to_ts, to_lat, to_lon, distance_km,
       distance_km / 1.852e0 / (seconds / 3600.0) AS implied_knots
FROM d WHERE distance_km / 1.852e0 / (seconds / 3600.0) > 60
"""

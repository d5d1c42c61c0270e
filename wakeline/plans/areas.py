"""Named-area jobs: traffic, visits and flags inside the boxes of ``search_areas``.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import areas, fleet
from wakeline.plans import common

DEFAULT_AREA = "skagerrak_east"


def _matches(spark: SparkSession, tables_dir: str, area_filter=None) -> tuple[DataFrame, DataFrame]:
    t = common.tables(spark, tables_dir)
    boxes = t.search_areas()
    if area_filter is not None:
        boxes = boxes.where(area_filter)
    return areas.match_areas(common.position_reports(spark, tables_dir), boxes), boxes


def area_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes, vessels and first and last time seen in every named area."""
    matches, boxes = _matches(spark, tables_dir)
    return areas.area_traffic(matches, boxes)


def area_vessel_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vessels were seen in which named areas, how often and when."""
    matches, _ = _matches(spark, tables_dir)
    return areas.area_vessel_visits(matches)


def area_vessels_per_flag(
    spark: SparkSession, tables_dir: str, area_id: int | None = None, area_name: str = DEFAULT_AREA
) -> DataFrame:
    """Distinct vessels per flag state among the reports inside one named area.

    The area is ``area_id`` when given, else the area called ``area_name``.
    """
    chosen = F.col("area_id") == F.lit(area_id) if area_id is not None else F.col("area_name") == F.lit(area_name)
    matches, _ = _matches(spark, tables_dir, chosen)
    return fleet.vessels_per_flag(matches)


def area_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels per flag state in every named area at once."""
    matches, _ = _matches(spark, tables_dir)
    return areas.area_flags(matches)


def area_stays(
    spark: SparkSession, tables_dir: str, max_gap_hours: float = areas.DEFAULT_STAY_GAP_HOURS
) -> DataFrame:
    """Each stay of a vessel in a named area, from arrival to departure."""
    matches, _ = _matches(spark, tables_dir)
    return areas.area_stays(matches, max_gap_hours)


def watch_list_area_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area visits of watch-listed vessels, one row per list, vessel and area."""
    matches, _ = _matches(spark, tables_dir)
    t = common.tables(spark, tables_dir)
    return areas.watch_list_area_hits(areas.area_vessel_visits(matches), t.watch_lists())


_MATCHES = common.POSITION_REPORTS_CTE + """
, m AS (
    SELECT a.area_id, p.* FROM p JOIN search_areas a
    ON a.lat_min IS NOT NULL AND a.lat_max IS NOT NULL AND a.lon_min IS NOT NULL AND a.lon_max IS NOT NULL
       AND a.lat_min <= a.lat_max AND p.lat BETWEEN a.lat_min AND a.lat_max
       AND CASE WHEN a.lon_min <= a.lon_max THEN p.lon BETWEEN a.lon_min AND a.lon_max
                ELSE p.lon >= a.lon_min OR p.lon <= a.lon_max END
)
"""

AREA_TRAFFIC_SQL = _MATCHES + """
, g AS (SELECT area_id, count(*) AS fixes, count(DISTINCT mmsi) AS vessels, min(ts) AS first_ts, max(ts) AS last_ts
        FROM m GROUP BY area_id)
SELECT a.area_id, a.area_name, coalesce(g.fixes, 0) AS fixes, coalesce(g.vessels, 0) AS vessels,
       g.first_ts, g.last_ts
FROM search_areas a LEFT JOIN g ON a.area_id = g.area_id
"""

AREA_VESSEL_VISITS_SQL = _MATCHES + """
SELECT area_id, mmsi, count(*) AS fixes, min(ts) AS first_ts, max(ts) AS last_ts
FROM m GROUP BY area_id, mmsi
"""

AREA_VESSELS_PER_FLAG_SQL = _MATCHES + """
, v AS (
    SELECT mmsi, min(country) AS country FROM m
    WHERE area_id IN (SELECT area_id FROM search_areas WHERE area_name = 'skagerrak_east')
    GROUP BY mmsi
)
SELECT country, count(*) AS vessel_count FROM v GROUP BY country
"""

WATCH_LIST_AREA_HITS_SQL = _MATCHES + """
, v AS (SELECT area_id, mmsi, count(*) AS fixes, min(ts) AS first_ts, max(ts) AS last_ts
        FROM m GROUP BY area_id, mmsi),
w AS (SELECT DISTINCT list_name, mmsi FROM watch_lists WHERE mmsi IS NOT NULL)
SELECT w.list_name, v.area_id, v.mmsi, v.fixes, v.first_ts, v.last_ts
FROM v JOIN w ON v.mmsi = w.mmsi
"""

AREA_STAYS_SQL = _MATCHES + """
, t AS (SELECT DISTINCT area_id, mmsi, ts FROM m WHERE ts IS NOT NULL),
o AS (SELECT *, lag(ts) OVER (PARTITION BY area_id, mmsi ORDER BY ts) AS prev FROM t),
s AS (
    SELECT area_id, mmsi, ts,
        sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 6 * 3600000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY area_id, mmsi ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay
    FROM o
)
SELECT s.area_id, s.mmsi, min(s.ts) AS arrival, max(s.ts) AS departure, count(*) AS fixes,
       (epoch_us(max(s.ts)) - epoch_us(min(s.ts))) / 3600000000.0 AS hours
FROM s JOIN m ON m.area_id = s.area_id AND m.mmsi = s.mmsi AND m.ts = s.ts
GROUP BY s.area_id, s.mmsi, s.stay
"""

AREA_FLAGS_SQL = _MATCHES + """
, v AS (SELECT area_id, mmsi, min(country) AS country FROM m GROUP BY area_id, mmsi)
SELECT area_id, country, count(*) AS vessel_count FROM v GROUP BY area_id, country
"""

"""Map-layer jobs: point layers written as files, density grids and samples.

Each job takes a SparkSession and the folder holding the input tables. The
point-layer jobs write their layer (Parquet and GeoJSON) under the session's
shared checkpoint folder and return the points as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import layers, search, tiles
from wakeline.operators.ranking import top_k
from wakeline.plans import common
from wakeline.plans.search import DEFAULT_BOX, DEFAULT_FLAG_TEXT, DEFAULT_VESSEL
from wakeline.sources import layers as layer_files
from wakeline.sources.workspace import job_dir

# The watch list whose vessels form the default fleet.
DEFAULT_FLEET_LIST = "fleet_seven"


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position report as ``(mmsi, lon, lat)``, kept distributed."""
    return layers.map_points(common.position_reports(spark, tables_dir))


def map_points_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A uniform Bernoulli sample of the point layer at ``fraction``."""
    return layers.map_points_sample(common.position_reports(spark, tables_dir), fraction, seed)


def map_density(spark: SparkSession, tables_dir: str, cell_deg: float = layers.DEFAULT_CELL_DEG) -> DataFrame:
    """Reports and distinct vessels per grid cell."""
    return layers.map_density(common.position_reports(spark, tables_dir), cell_deg)


def approx_cell_vessels(
    spark: SparkSession, tables_dir: str, cell_deg: float = layers.DEFAULT_CELL_DEG
) -> DataFrame:
    """Reports and estimated distinct vessels per grid cell."""
    return layers.approx_cell_vessels(common.position_reports(spark, tables_dir), cell_deg)


def flag_density(
    spark: SparkSession, tables_dir: str, text: str = DEFAULT_FLAG_TEXT, cell_deg: float = layers.DEFAULT_CELL_DEG
) -> DataFrame:
    """Density grid of the vessels whose flag name contains ``text``."""
    reports = search.search_flag(common.position_reports(spark, tables_dir), text)
    return layers.map_density(reports, cell_deg)


def hot_cells(spark: SparkSession, tables_dir: str, cell_deg: float = layers.DEFAULT_CELL_DEG, k: int = 20) -> DataFrame:
    """The ``k`` grid cells with the most reports."""
    density = layers.map_density(common.position_reports(spark, tables_dir), cell_deg)
    return top_k(density, k, [F.desc("fixes"), F.asc("cell_lat"), F.asc("cell_lon")])


def hourly_density(spark: SparkSession, tables_dir: str, cell_deg: float = 1.0) -> DataFrame:
    """Reports and vessels per UTC hour and grid cell."""
    return layers.hourly_density(common.position_reports(spark, tables_dir), cell_deg)


def map_tiles(spark: SparkSession, tables_dir: str, min_zoom: int = 0, max_zoom: int = tiles.MAX_ZOOM) -> DataFrame:
    """The whole fleet on a zoomable map, written so that a map can fetch a single tile."""
    made = tiles.map_tiles(common.position_reports(spark, tables_dir), min_zoom, max_zoom)
    snapshot = layer_files.write_tile_layer(made, f"{job_dir(spark, 'map_tiles', tables_dir)}/layer")
    return spark.read.schema(made.schema).parquet(snapshot).select(*made.columns)


def _write_and_read(spark: SparkSession, points: DataFrame, job: str, tables_dir: str) -> DataFrame:
    layer = f"{job_dir(spark, job, tables_dir)}/layer"
    snapshot = layer_files.write_point_layer(points, layer)
    return layer_files.read_geojson_points(spark, f"{snapshot}/{layer_files.GEOJSON_FOLDER}")


def flag_in_area_points(
    spark: SparkSession,
    tables_dir: str,
    text: str = DEFAULT_FLAG_TEXT,
    lat_min: float = DEFAULT_BOX[0],
    lat_max: float = DEFAULT_BOX[1],
    lon_min: float = DEFAULT_BOX[2],
    lon_max: float = DEFAULT_BOX[3],
) -> DataFrame:
    """Points of vessels under a flag inside a box, written as a map layer."""
    reports = search.search_bbox(
        search.search_flag(common.position_reports(spark, tables_dir), text), lat_min, lat_max, lon_min, lon_max
    )
    return _write_and_read(spark, layers.map_points(reports), "flag_in_area_points", tables_dir)


def export_point_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flag-in-area point layer as Parquet and GeoJSON; return the GeoJSON read back."""
    reports = search.search_bbox(
        search.search_flag(common.position_reports(spark, tables_dir), DEFAULT_FLAG_TEXT), *DEFAULT_BOX
    )
    return _write_and_read(spark, layers.map_points(reports), "export_point_layer", tables_dir)


def vessel_route_points(spark: SparkSession, tables_dir: str, mmsi: int = DEFAULT_VESSEL) -> DataFrame:
    """Points of one vessel, written as a map layer; the id also filters the raw scan."""
    reports = search.search_vessel(common.position_reports(spark, tables_dir, common.id_prefilter([mmsi])), mmsi)
    return _write_and_read(spark, layers.map_points(reports), "vessel_route_points", tables_dir)


def fleet_route_points(
    spark: SparkSession,
    tables_dir: str,
    mmsis: Sequence[int | None] | None = None,
    list_name: str = DEFAULT_FLEET_LIST,
) -> DataFrame:
    """Points of a fleet, written as a map layer.

    The fleet is ``mmsis`` when given, else the vessels of a watch list.
    """
    reports = common.position_reports(spark, tables_dir)
    if mmsis is None:
        t = common.tables(spark, tables_dir)
        chosen = search.search_vessels(reports, search.watch_list_members(t.watch_lists(), list_name))
    else:
        chosen = search.search_vessels(reports, mmsis)
    return _write_and_read(spark, layers.map_points(chosen), "fleet_route_points", tables_dir)


_CELLS = "floor(lat / 0.5)::BIGINT AS cell_lat, floor(lon / 0.5)::BIGINT AS cell_lon"

MAP_TILES_SQL = common.POSITION_REPORTS_CTE + """
, pixels AS (
    SELECT z AS zoom, mmsi, CAST(floor(256 * 2**z * ((CASE lon WHEN 180 THEN -180 ELSE lon END) + 180) / 360) AS INTEGER) AS x,
           CAST(floor(256 * 2**z * (0.5 - ln(tan(pi() / 4 + radians(lat) / 2)) / (2 * pi()))) AS INTEGER) AS y
    FROM p, range(11) t(z) WHERE lat BETWEEN -85.05 AND 85.05
)
SELECT zoom, x // 256 AS tile_x, y // 256 AS tile_y, x % 256 AS pixel_x, y % 256 AS pixel_y, count(*) AS reports,
       count(DISTINCT mmsi) AS vessels, CASE WHEN count(DISTINCT mmsi) = 1 THEN min(mmsi) END AS mmsi
FROM pixels GROUP BY zoom, x, y
"""

MAP_POINTS_SQL = common.POSITION_REPORTS_CTE + """
SELECT mmsi, lon, lat FROM p
"""

MAP_DENSITY_SQL = common.POSITION_REPORTS_CTE + f"""
SELECT cell_lat, cell_lon, count(*) AS fixes, count(DISTINCT mmsi) AS vessels
FROM (SELECT mmsi, {_CELLS} FROM p) GROUP BY cell_lat, cell_lon
"""

FLAG_DENSITY_SQL = common.POSITION_REPORTS_CTE + f"""
SELECT cell_lat, cell_lon, count(*) AS fixes, count(DISTINCT mmsi) AS vessels
FROM (SELECT mmsi, {_CELLS} FROM p WHERE contains(lower(country), 'norv')) GROUP BY cell_lat, cell_lon
"""

HOT_CELLS_SQL = common.POSITION_REPORTS_CTE + f"""
, d AS (
    SELECT cell_lat, cell_lon, count(*) AS fixes, count(DISTINCT mmsi) AS vessels
    FROM (SELECT mmsi, {_CELLS} FROM p) GROUP BY cell_lat, cell_lon
)
SELECT CAST(row_number() OVER (ORDER BY fixes DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
       cell_lat, cell_lon, fixes, vessels
FROM d ORDER BY rank LIMIT 20
"""

HOURLY_DENSITY_SQL = common.POSITION_REPORTS_CTE + """
SELECT date_trunc('hour', ts) AS hour, floor(lat)::BIGINT AS cell_lat, floor(lon)::BIGINT AS cell_lon,
       count(*) AS fixes, count(DISTINCT mmsi) AS vessels
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

FLAG_IN_AREA_POINTS_SQL = common.POSITION_REPORTS_CTE + """
SELECT mmsi, lon, lat FROM p
WHERE contains(lower(country), 'norv') AND lat BETWEEN 56 AND 61 AND lon BETWEEN 9 AND 11
"""

EXPORT_POINT_LAYER_SQL = FLAG_IN_AREA_POINTS_SQL

VESSEL_ROUTE_POINTS_SQL = common.POSITION_REPORTS_CTE + """
SELECT mmsi, lon, lat FROM p WHERE mmsi = 259990417
"""

FLEET_ROUTE_POINTS_SQL = common.POSITION_REPORTS_CTE + """
SELECT mmsi, lon, lat FROM p
WHERE mmsi IN (SELECT mmsi FROM watch_lists WHERE list_name = 'fleet_seven' AND mmsi IS NOT NULL)
"""

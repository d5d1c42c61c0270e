"""Row searches over position reports: by vessel, list, box, radius and flag.

Each search is a predicate or a semi-join, so its filter is pushed down with
Catalyst's rules and returns matching fixes, never whole tracks.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km, latitude_margin_deg


def keep_matching(rows: DataFrame, keys: DataFrame, column: str = "mmsi", anti: bool = False) -> DataFrame:
    """Rows whose ``column`` value appears (or, with ``anti``, does not) in ``keys``.

    A semi-join never repeats a row however often its key appears, and keeps
    the columns of ``rows`` in their order.
    """
    other = keys.select(F.col(column).alias("_key"))
    return rows.join(other, rows[column] == other["_key"], "left_anti" if anti else "left_semi")


def search_vessel(reports: DataFrame, mmsi: int) -> DataFrame:
    """All rows of one vessel."""
    return reports.where(F.col("mmsi") == F.lit(mmsi))


def id_frame(ids: DataFrame, column: str = "mmsi") -> DataFrame:
    """Distinct non-NULL ids of one column, named ``mmsi``."""
    return ids.select(F.col(column).alias("mmsi")).where(F.col("mmsi").isNotNull()).distinct()


def search_vessels(reports: DataFrame, mmsis: Iterable[int] | DataFrame, column: str = "mmsi") -> DataFrame:
    """Rows whose id is in a list; repeated ids never repeat rows, NULL never matches.

    The ids, a Python list or a column of a DataFrame, are matched by a left
    semi-join, so lists of millions of ids work. An empty list gives no rows.
    """
    if not isinstance(mmsis, DataFrame):
        mmsis, column = listed_ids(reports.sparkSession, mmsis), "mmsi"
    return keep_matching(reports, id_frame(mmsis, column))


def listed_ids(spark: SparkSession, mmsis: Iterable[int | None]) -> DataFrame:
    """A Python list of ids as a local table, whose size Spark knows."""
    ids = sorted({int(m) for m in mmsis if m is not None})
    return spark.createDataFrame(pa.table({"mmsi": pa.array(ids, pa.int64())}))


def in_box(lat_min, lat_max, lon_min, lon_max, wrap: bool = False):
    """Inclusive box predicate; with ``wrap`` a box with lon_min > lon_max crosses 180°."""
    lat, lon = F.col("lat"), F.col("lon")
    lat_in = (lat >= F.lit(lat_min)) & (lat <= F.lit(lat_max))
    plain = (lon >= F.lit(lon_min)) & (lon <= F.lit(lon_max))
    if not wrap:
        return lat_in & plain
    crossing = (lon >= F.lit(lon_min)) | (lon <= F.lit(lon_max))
    return lat_in & F.when(F.lit(lon_min) > F.lit(lon_max), crossing).otherwise(plain)


def search_bbox(reports: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> DataFrame:
    """Rows inside an inclusive box; a box with min above max is empty."""
    return reports.where(in_box(lat_min, lat_max, lon_min, lon_max))


def search_bbox_wrap(
    reports: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float
) -> DataFrame:
    """Rows inside a box that crosses the 180° meridian when lon_min > lon_max."""
    return reports.where(in_box(lat_min, lat_max, lon_min, lon_max, wrap=True))


def flag_contains(text: str):
    """Case-insensitive substring match on ``country``; NULL country never matches."""
    return F.lower(F.col("country")).contains(F.lower(F.lit(text)))


def flag_equals(text: str):
    """Case-insensitive whole-name match on ``country``, without trimming."""
    return F.lower(F.col("country")) == F.lower(F.lit(text))


def search_flag(reports: DataFrame, text: str) -> DataFrame:
    """Rows whose flag name contains ``text``, ignoring case ("X" also finds "X Islands")."""
    return reports.where(flag_contains(text))


def search_flag_exact(reports: DataFrame, text: str) -> DataFrame:
    """Rows whose flag name equals ``text``, ignoring case only."""
    return reports.where(flag_equals(text))


def search_radius(reports: DataFrame, lat: float, lon: float, radius_km: float) -> DataFrame:
    """Rows within ``radius_km`` great-circle distance of a point, with ``distance_km``.

    A latitude band that provably holds every match is added first; it is a
    plain range on ``lat`` and so reaches the Parquet scan, letting it skip
    row groups far from the point. The exact distance then decides.
    """
    margin = latitude_margin_deg(radius_km)
    band = (F.col("lat") >= F.lit(lat - margin)) & (F.col("lat") <= F.lit(lat + margin))
    distance = haversine_km("lat", "lon", F.lit(float(lat)), F.lit(float(lon)))
    return (
        reports.where(band)
        .withColumn("distance_km", distance)
        .where(F.col("distance_km") <= F.lit(float(radius_km)))
    )


def watch_list_members(watch_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct non-NULL ids on one named list."""
    return id_frame(watch_lists.where(F.col("list_name") == F.lit(list_name)))


def watch_list_pairs(watch_lists: DataFrame) -> DataFrame:
    """Distinct (list_name, mmsi) pairs with a non-NULL id."""
    return watch_lists.where(F.col("mmsi").isNotNull()).select("list_name", "mmsi").distinct()


def search_watch_list(reports: DataFrame, watch_lists: DataFrame, list_name: str) -> DataFrame:
    """Rows of vessels on one named list, each row once, tagged with ``list_name``."""
    members = watch_list_members(watch_lists, list_name)
    return keep_matching(reports, members).withColumn("list_name", F.lit(list_name))


def watch_list_hits(reports: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """One row per report and distinct list its vessel is on, with ``list_name``."""
    pairs = watch_list_pairs(watch_lists).withColumnRenamed("mmsi", "listed_mmsi")
    joined = reports.join(pairs, reports["mmsi"] == pairs["listed_mmsi"])
    return joined.select(*[reports[c] for c in reports.columns], pairs["list_name"])

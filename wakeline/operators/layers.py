"""Map layers kept distributed: points, grid density and time-lapse density.

Spark computes and writes the layers in parallel; a map client reads the
written layer or the per-cell counts instead of receiving every fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import grid_cell
from wakeline.functions.times import utc_day, utc_hour
from wakeline.operators.fleet import APPROX_DISTINCT_RSD, vessel_flags

POINT_COLUMNS = ("mmsi", "lon", "lat")
DEFAULT_CELL_DEG = 0.5


def map_points(reports: DataFrame) -> DataFrame:
    """Every report as ``(mmsi, lon, lat)``: unordered, unsampled, not collected."""
    return reports.select(*POINT_COLUMNS)


def map_points_sample(reports: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each report kept independently with probability ``fraction``.

    Bernoulli sampling per row, seeded per partition; the same input files
    and seed give the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return map_points(reports).sample(withReplacement=False, fraction=fraction, seed=seed)


def with_cells(reports: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    return reports.withColumns(
        {"cell_lat": grid_cell("lat", cell_deg), "cell_lon": grid_cell("lon", cell_deg)}
    )


def map_density(reports: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Reports and distinct vessels per grid cell of ``cell_deg`` degrees.

    The distinct count plans as a partial aggregate on (cell, vessel) before
    the shuffle, so a busy vessel or cell is reduced map-side.
    """
    return (
        with_cells(reports, cell_deg)
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("fixes"), F.count_distinct("mmsi").alias("vessels"))
    )


def approx_cell_vessels(
    reports: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, rsd: float = APPROX_DISTINCT_RSD
) -> DataFrame:
    """Exact fixes and sketch-estimated distinct vessels per grid cell."""
    return (
        with_cells(reports, cell_deg)
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("fixes"), F.approx_count_distinct("mmsi", rsd).alias("vessels"))
    )


def hourly_density(reports: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Reports and vessels per UTC hour and grid cell; rows without time are left out.

    A late row counts in the hour of its message time.
    """
    timed = reports.where(F.col("ts").isNotNull()).withColumn("hour", utc_hour("ts"))
    return (
        with_cells(timed, cell_deg)
        .groupBy("hour", "cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("fixes"), F.count_distinct("mmsi").alias("vessels"))
    )


def daily_traffic(reports: DataFrame) -> DataFrame:
    """Per UTC day (NULL day for untimed rows): reports, vessels and distinct flags."""
    return (
        reports.withColumn("day", utc_day("ts"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("mmsi").alias("vessels"),
            F.count_distinct("country").alias("flags"),
        )
    )


def approx_daily_vessels(reports: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact reports and sketch-estimated distinct vessels."""
    return (
        reports.withColumn("day", utc_day("ts"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("reports"), F.approx_count_distinct("mmsi", rsd).alias("vessels"))
    )


def daily_vessels_per_flag(reports: DataFrame) -> DataFrame:
    """Distinct vessels per UTC day and flag, each vessel under its smallest country.

    The reports are read once and reduced to one row per vessel and day, from
    which each vessel's country follows.
    """
    vessel_days = reports.groupBy("mmsi", utc_day("ts").alias("day")).agg(F.min("country").alias("country"))
    country = F.min("country").over(Window.partitionBy("mmsi"))
    return (
        vessel_days.withColumn("country", country)
        .where(F.col("day").isNotNull() & F.col("mmsi").isNotNull())
        .groupBy("day", "country")
        .agg(F.count(F.lit(1)).alias("vessel_count"))
    )

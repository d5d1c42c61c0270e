"""Map tiles: what every pixel of a zoomable web map shows, from the whole world down to single harbours.

Reports are counted once, per vessel and pixel of the closest zoom level. Each
level above is made from the one below it: a pixel covers four there. So the
feed is read once and every level has fewer rows to shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.workspace import work_root

TILE_PIXELS = 256
MAX_ZOOM = 10
# Beyond this latitude the square map of the Web Mercator projection ends.
MAX_LATITUDE = 85.05


def _vessel_pixels(reports: DataFrame, zoom: int) -> DataFrame:
    """``x, y, mmsi, reports`` over all pixels of a zoom level, counted from the map's north-western corner."""
    width = F.lit(float(TILE_PIXELS * 2**zoom))
    lon = F.when(F.col("lon") == 180, F.lit(-180.0)).otherwise(F.col("lon"))
    north = F.log(F.tan(F.radians("lat") / 2 + F.lit(math.pi / 4)))
    shown = reports.where(F.col("lat").between(-MAX_LATITUDE, MAX_LATITUDE))
    pixels = shown.select(
        F.floor(width * (lon + 180) / 360).alias("x"), F.floor(width * (0.5 - north / F.lit(2 * math.pi))).alias("y"), "mmsi"
    )
    return pixels.groupBy("x", "y", "mmsi").agg(F.count("*").alias("reports"))


def map_tiles(reports: DataFrame, min_zoom: int = 0, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``zoom, tile_x, tile_y, pixel_x, pixel_y, reports, vessels, mmsi`` for each pixel with a report.

    ``mmsi`` names the vessel where there is only one. Reports nearer to a pole
    than the map shows are left out.
    """
    work_root(reports.sparkSession)
    levels = [_vessel_pixels(reports, max_zoom).checkpoint()]
    for _ in range(min_zoom, max_zoom):
        wider = levels[-1].groupBy(F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y"), "mmsi")
        levels.append(wider.agg(F.sum("reports").alias("reports")).checkpoint())
    zooms = range(max_zoom, min_zoom - 1, -1)
    pixels = reduce(DataFrame.unionByName, (level.withColumn("zoom", F.lit(z)) for z, level in zip(zooms, levels)))
    shown = pixels.groupBy("zoom", "x", "y").agg(
        F.sum("reports").alias("reports"), F.count("*").alias("vessels"), F.min("mmsi").alias("mmsi")
    )
    return shown.select(
        "zoom",
        *(F.floor(F.col(axis) / TILE_PIXELS).cast("int").alias(f"tile_{axis}") for axis in ("x", "y")),
        *((F.col(axis) % TILE_PIXELS).cast("int").alias(f"pixel_{axis}") for axis in ("x", "y")),
        "reports",
        "vessels",
        F.when(F.col("vessels") == 1, F.col("mmsi")).alias("mmsi"),
    )

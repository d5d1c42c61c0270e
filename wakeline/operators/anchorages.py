"""Anchorages: waters where ships lie still, found without a list of ports.

Slow fixes are counted per grid cell first, so the search for connected
cells works on cells, whose number the globe bounds, and not on fixes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import grid_cell
from wakeline.operators.components import components

ANCHORAGE_CELL_DEG = 0.125
# Slower than this, in knots, a ship counts as lying still.
STILL_KNOTS = 0.5


def anchorages(reports: DataFrame, cell_deg: float = ANCHORAGE_CELL_DEG, max_knots: float = STILL_KNOTS) -> DataFrame:
    """``cell_lat, cell_lon, cells, reports, vessels`` of each group of touching cells with a slow fix.

    Cells touch along an edge or at a corner, across 180° too. A group is named
    by its cell with the smallest ``cell_lat``, then ``cell_lon``.
    """
    west, south = math.floor(-180 / cell_deg), math.floor(-90 / cell_deg)
    columns = math.ceil(180 / cell_deg) - west
    # Cells are numbered row by row from the south-west, so the least number is the cell that names a group.
    lon = F.when(F.col("lon") == 180, F.lit(-180.0)).otherwise(F.col("lon"))
    cell = (grid_cell("lat", cell_deg) - south) * columns + grid_cell(lon, cell_deg) - west
    still = reports.where(F.col("speed") < max_knots)
    seen = still.groupBy(cell.alias("cell"), "mmsi").agg(F.count("*").alias("reports"))

    cells = seen.select("cell").distinct()
    row, column = F.floor(F.col("cell") / columns), F.col("cell") % columns
    # The other four neighbours have this cell as one of theirs.
    beside = [(0, 1), (1, -1), (1, 0), (1, 1)]
    neighbours = F.array(*((row + up) * columns + F.pmod(column + right, F.lit(columns)) for up, right in beside))
    links = cells.select(F.col("cell").alias("a"), F.explode(neighbours).alias("b"))
    links = links.join(cells.select(F.col("cell").alias("b")), "b", "left_semi")
    groups = components(links).select(F.col("node").alias("cell"), "component")

    placed = seen.join(groups, "cell", "left").withColumn("component", F.coalesce("component", "cell"))
    sizes = placed.select("component", "cell").distinct().groupBy("component").agg(F.count("*").alias("cells"))
    vessels = placed.groupBy("component", "mmsi").agg(F.sum("reports").alias("reports"))
    totals = vessels.groupBy("component").agg(F.sum("reports").alias("reports"), F.count("*").alias("vessels"))
    return sizes.join(totals, "component").select(
        (F.floor(F.col("component") / columns) + south).alias("cell_lat"),
        (F.col("component") % columns + west).alias("cell_lon"),
        "cells",
        "reports",
        "vessels",
    )

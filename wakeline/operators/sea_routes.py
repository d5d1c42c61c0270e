"""How far it is by sea: shortest ways over waters that ships are known to sail.

Open water is a grid of cells with at least one report. The grid is cut into
square regions. In each round every region works out the shortest ways inside
itself from what it and its neighbours' outermost cells know so far, until no
region finds a shorter one. So the number of rounds grows with the regions that
a way crosses, not with its cells, and a task never holds more than a region.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
from wakeline.operators.layers import DEFAULT_CELL_DEG
from wakeline.sources.workspace import on_workers, work_root

# Cells along a side of a region.
REGION = 64
AROUND = [(up, right) for up in (-1, 0, 1) for right in (-1, 0, 1)]


def _step_km(rows: np.ndarray, up: int, right: int, rows_in_all: int) -> np.ndarray:
    """Length of a step from the middle of a cell in each row of the grid, counted from the south."""
    size = np.pi / rows_in_all
    lat = (rows + 0.5) * size - np.pi / 2
    h = np.sin(up * size / 2) ** 2 + np.cos(lat) * np.cos(lat + up * size) * np.sin(right * size / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def _shortened(km: np.ndarray, steps: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
    """Shortest ways to the cells of a region, given those known; closed cells are NaN and stay so."""
    while True:
        shorter = km
        padded = np.pad(km, 1, constant_values=np.nan)
        for (up, right), length in steps.items():
            from_there = padded[1 - up : len(padded) - 1 - up, 1 - right : padded.shape[1] - 1 - right]
            # A closed cell on either side gives NaN, which is never shorter.
            shorter = np.where(from_there + length[:, None] < shorter, from_there + length[:, None], shorter)
        if np.array_equal(shorter, km, equal_nan=True):
            return km
        km = shorter


def _place(row: Column, column: Column, up: int, right: int) -> Column:
    """The region of a cell, and where in it the cell lies that is so many steps before that one."""
    return F.struct(
        F.floor(row / REGION).cast("int").alias("region_row"),
        F.floor(column / REGION).cast("int").alias("region_column"),
        (row % REGION + 1 - up).cast("int").alias("y"),
        (column % REGION + 1 - right).cast("int").alias("x"),
    )


def sea_distances(reports: DataFrame, lat: float, lon: float, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``cell_lat, cell_lon, sea_km, direct_km`` for every cell that open water links to the start point's.

    Steps lead to the eight cells around one, across 180° too, from middle to
    middle. ``cell_deg`` must divide 90. There are no rows if no ship was ever in
    the start point's cell.
    """
    rows = 2 * round(90 / cell_deg)
    if abs(rows * cell_deg - 180) > 1e-9:
        raise ValueError("the cell size must divide 90 degrees")
    columns, south, west = 2 * rows, -rows // 2, -rows
    on_workers(reports.sparkSession)
    work_root(reports.sparkSession)

    # Rows and columns are counted from the south-western corner.
    row = F.least(grid_cell("lat", cell_deg) - south, F.lit(rows - 1)).cast("int")
    column = F.pmod(grid_cell("lon", cell_deg) - west, F.lit(columns)).cast("int")
    start = (min(math.floor(lat / cell_deg) - south, rows - 1), (math.floor(lon / cell_deg) - west) % columns)
    at_start = (F.col("row") == start[0]) & (F.col("column") == start[1])
    cells = reports.select(row.alias("row"), column.alias("column")).distinct()
    cells = cells.withColumn("km", F.when(at_start, 0.0).otherwise(float("inf"))).withColumn("changed", at_start).checkpoint()

    def solve(key: tuple[pa.Scalar, ...], region: pa.Table) -> pa.Table:
        top, left = (k.as_py() * REGION - 1 for k in key)
        own, y, x, km = (region.column(c).to_numpy() for c in ("own", "y", "x", "km"))
        known = np.full((REGION + 2, REGION + 2), np.nan)
        known[y, x] = km
        lengths = {step: _step_km(np.arange(top, top + REGION + 2) - step[0], *step, rows) for step in AROUND if any(step)}
        found = _shortened(known, lengths)[y[own], x[own]]
        return pa.table(
            {"row": pa.array(y[own] + top, pa.int32()), "column": pa.array(x[own] + left, pa.int32()), "km": found, "changed": found < km[own]}
        )

    while cells.where("changed").limit(1).count():
        # Every cell goes to its own region and to those that one of the cells around it lies in.
        places = [
            F.when((F.col("row") + up).between(0, rows - 1), _place(F.col("row") + up, F.pmod(F.col("column") + right, F.lit(columns)), up, right))
            for up, right in AROUND
        ]
        shared = cells.select("row", "column", "km", F.explode(F.array_distinct(F.array_compact(F.array(*places)))).alias("at"))
        own = F.col("at") == _place(F.col("row"), F.col("column"), 0, 0)
        cells = shared.select("at.*", "km", own.alias("own")).groupBy("region_row", "region_column").applyInArrow(
            solve, "row int, column int, km double, changed boolean"
        ).checkpoint()

    cell_lat, cell_lon = F.col("row") + south, F.col("column") + west
    middle = [(c + F.lit(0.5)) * cell_deg for c in (cell_lat, cell_lon)]
    start_middle = [(start[0] + south + 0.5) * cell_deg, (start[1] + west + 0.5) * cell_deg]
    return cells.where(F.col("km") < float("inf")).select(
        cell_lat.cast("bigint").alias("cell_lat"),
        cell_lon.cast("bigint").alias("cell_lon"),
        F.col("km").alias("sea_km"),
        haversine_km(*start_middle, *middle).alias("direct_km"),
    )

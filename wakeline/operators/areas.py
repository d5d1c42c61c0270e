"""Matching fixes against many named boxes at once.

A box test is a range condition, and Spark has no range join: a bare
condition join would compare every fix with every box. Instead each box is
listed under the grid cells it overlaps, each fix computes its own cell, and
the two meet in an equi-join on the cell followed by the exact test. The work
per fix is the number of boxes sharing its cell, not the number of boxes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import grid_cell
from wakeline.functions.times import utc_hour
from wakeline.operators.search import watch_list_pairs

# Cell size of the box index, in degrees.
INDEX_CELL_DEG = 1.0
# The box index is broadcast only up to this many (box, cell) rows; beyond it both sides shuffle on the cell.
BROADCAST_INDEX_ROWS = 500_000


def usable_areas(areas: DataFrame) -> DataFrame:
    """Boxes that can match: no NULL bound and lat_min <= lat_max."""
    bounds = [F.col(c) for c in ("lat_min", "lat_max", "lon_min", "lon_max")]
    ok = bounds[0].isNotNull()
    for b in bounds[1:]:
        ok = ok & b.isNotNull()
    return areas.where(ok & (F.col("lat_min") <= F.col("lat_max")))


def _clamp(c: Column, lo: float, hi: float) -> Column:
    return F.greatest(F.least(c, F.lit(hi)), F.lit(lo))


def area_index(areas: DataFrame, cell_deg: float = INDEX_CELL_DEG) -> DataFrame:
    """One row per (box, grid cell it overlaps), with the box's bounds.

    A box with lon_min > lon_max crosses 180° and covers the cells from
    lon_min to 180 and from -180 to lon_max.
    """
    lat_lo = grid_cell(_clamp(F.col("lat_min"), -90.0, 90.0), cell_deg)
    lat_hi = grid_cell(_clamp(F.col("lat_max"), -90.0, 90.0), cell_deg)
    lon_lo = grid_cell(_clamp(F.col("lon_min"), -180.0, 180.0), cell_deg)
    lon_hi = grid_cell(_clamp(F.col("lon_max"), -180.0, 180.0), cell_deg)
    east = grid_cell(F.lit(180.0), cell_deg)
    west = grid_cell(F.lit(-180.0), cell_deg)
    # Both edges of a crossing box may lie in one cell; a cell listed twice would count its fixes twice.
    lon_cells = F.when(F.col("lon_min") <= F.col("lon_max"), F.sequence(lon_lo, lon_hi)).otherwise(
        F.array_distinct(F.concat(F.sequence(lon_lo, east), F.sequence(west, lon_hi)))
    )
    return (
        usable_areas(areas)
        .select("area_id", "lat_min", "lat_max", "lon_min", "lon_max",
                F.explode(F.sequence(lat_lo, lat_hi)).alias("cell_lat"), lon_cells.alias("lon_cells"))
        .select("area_id", "lat_min", "lat_max", "lon_min", "lon_max", "cell_lat",
                F.explode("lon_cells").alias("cell_lon"))
    )


def in_area() -> Column:
    """Exact test of a fix against its candidate box, bounds included, 180° wrap allowed."""
    lat, lon = F.col("lat"), F.col("lon")
    lat_in = (lat >= F.col("lat_min")) & (lat <= F.col("lat_max"))
    plain = (lon >= F.col("lon_min")) & (lon <= F.col("lon_max"))
    crossing = (lon >= F.col("lon_min")) | (lon <= F.col("lon_max"))
    return lat_in & F.when(F.col("lon_min") <= F.col("lon_max"), plain).otherwise(crossing)


def match_areas(
    reports: DataFrame,
    areas: DataFrame,
    cell_deg: float = INDEX_CELL_DEG,
    broadcast_rows: int = BROADCAST_INDEX_ROWS,
) -> DataFrame:
    """Each report paired with every box it lies in, with ``area_id`` appended.

    The box index is counted first; it is broadcast only when that count is
    within ``broadcast_rows``, so its size is known, not assumed. Otherwise
    both sides shuffle on the cell and adaptive execution splits hot cells.
    """
    index = area_index(areas, cell_deg)
    index_rows = index.count()
    if index_rows <= broadcast_rows:
        index = F.broadcast(index)
    cells = reports.withColumns(
        {"_cell_lat": grid_cell("lat", cell_deg), "_cell_lon": grid_cell("lon", cell_deg)}
    )
    joined = cells.join(
        index,
        (cells["_cell_lat"] == index["cell_lat"]) & (cells["_cell_lon"] == index["cell_lon"]),
    ).where(in_area())
    return joined.select(*[cells[c] for c in reports.columns], index["area_id"])


def area_traffic(matches: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per box, matching or not: fixes, vessels, first and last time seen."""
    per_area = matches.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct("mmsi").alias("vessels"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return areas.select("area_id", "area_name").join(per_area, "area_id", "left").select(
        "area_id",
        "area_name",
        F.coalesce("fixes", F.lit(0).cast("bigint")).alias("fixes"),
        F.coalesce("vessels", F.lit(0).cast("bigint")).alias("vessels"),
        "first_ts",
        "last_ts",
    )


def area_vessel_visits(matches: DataFrame) -> DataFrame:
    """One row per (box, vessel) seen inside: fixes, first and last time seen."""
    return matches.groupBy("area_id", "mmsi").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def area_flags(matches: DataFrame) -> DataFrame:
    """Per box and flag: vessels seen inside, each under its smallest country there.

    A vessel counts once per box, under the smallest non-NULL country of its
    rows inside that box (NULL if none). (vessel, box, country) triples are
    de-duplicated with a hash aggregate first, so the string minimum only
    sees one or two rows per vessel and box.
    """
    triples = matches.select("area_id", "mmsi", "country").distinct()
    per_vessel = triples.groupBy("area_id", "mmsi").agg(F.min("country").alias("country"))
    return per_vessel.groupBy("area_id", "country").agg(F.count(F.lit(1)).alias("vessel_count"))


# A vessel unseen inside an area for longer than this many hours has left it.
DEFAULT_STAY_GAP_HOURS = 6.0


def area_stays(matches: DataFrame, max_gap_hours: float = DEFAULT_STAY_GAP_HOURS) -> DataFrame:
    """Each stay of a vessel in a box: a run of its timed fixes inside, split at long silences.

    A new stay starts when more than ``max_gap_hours`` (at least one hour)
    pass between consecutive timed fixes of the vessel inside the box. Such
    a silence crosses an hour boundary, so stays are numbered from one row
    per box, vessel and active hour (first and last time, fixes), a
    map-side-combined aggregate, with a running sum over each vessel's active
    hours; no window ever holds a vessel's fixes. Rows with NULL ``ts`` are
    ignored. Columns: area_id, mmsi, arrival, departure, fixes, hours.
    """
    if max_gap_hours < 1.0:
        raise ValueError("max_gap_hours must be at least one hour")
    gap_micros = int(max_gap_hours * 3_600_000_000)
    hours = (
        matches.where(F.col("ts").isNotNull())
        .groupBy("area_id", "mmsi", utc_hour("ts").alias("hour"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    )
    by_vessel = Window.partitionBy("area_id", "mmsi").orderBy("hour")
    previous = F.lag("last_ts").over(by_vessel)
    starts = previous.isNull() | ((F.unix_micros("first_ts") - F.unix_micros(previous)) > F.lit(gap_micros))
    numbered = hours.withColumn("starts", starts.cast("int")).withColumn(
        "stay", F.sum("starts").over(by_vessel.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.groupBy("area_id", "mmsi", "stay")
        .agg(F.min("first_ts").alias("arrival"), F.max("last_ts").alias("departure"), F.sum("n").alias("fixes"))
        .select(
            "area_id", "mmsi", "arrival", "departure", "fixes",
            ((F.unix_micros("departure") - F.unix_micros("arrival")) / F.lit(3_600_000_000.0)).alias("hours"),
        )
    )


def watch_list_area_hits(visits: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Box visits of watch-listed vessels, once per distinct list the vessel is on."""
    pairs = watch_list_pairs(watch_lists).withColumnRenamed("mmsi", "listed_mmsi")
    joined = visits.join(pairs, visits["mmsi"] == pairs["listed_mmsi"])
    return joined.select("list_name", "area_id", visits["mmsi"], "fixes", "first_ts", "last_ts")

"""Transmission gaps: silences between a vessel's consecutive timed position reports.

Consecutive fixes are found with a window, but never over a whole vessel: a
single vessel may send a large share of a feed. The window runs per vessel
and UTC hour, a group bounded by how often a transponder may report however
large the vessel's share, and the pairs that straddle an hour boundary are
added from one row per vessel and active hour (its first and last time),
ordered per vessel over hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.times import utc_hour

# Silences longer than this many hours are reported by default.
DEFAULT_GAP_HOURS = 12.0


def _seconds(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def vessel_track_gaps(reports: DataFrame, min_gap_hours: float = DEFAULT_GAP_HOURS) -> DataFrame:
    """Per vessel, each silence longer than ``min_gap_hours`` between consecutive timed fixes.

    Rows with NULL ``ts`` are ignored; fixes at the same time form no gap.
    Columns: mmsi, gap_start (time of the fix before the silence), gap_end
    (time of the fix after it), gap_hours.

    A silence of an hour or more always crosses an hour boundary, so for
    such thresholds only each vessel's first and last time per active hour
    are needed, a map-side-combined aggregate; the per-hour window over every
    fix runs only for shorter thresholds.
    """
    timed = reports.where(F.col("ts").isNotNull()).select("mmsi", "ts", utc_hour("ts").alias("hour"))
    hours = timed.groupBy("mmsi", "hour").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    by_vessel = Window.partitionBy("mmsi").orderBy("hour")
    across = hours.select(
        "mmsi", F.lag("last_ts").over(by_vessel).alias("gap_start"), F.col("first_ts").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())

    gaps = across
    if min_gap_hours < 1.0:
        by_hour = Window.partitionBy("mmsi", "hour").orderBy("ts")
        within = timed.select(
            "mmsi", F.lag("ts").over(by_hour).alias("gap_start"), F.col("ts").alias("gap_end")
        ).where(F.col("gap_start").isNotNull())
        gaps = within.unionByName(across)
    threshold = float(min_gap_hours) * 3600.0
    return (
        gaps
        .withColumn("gap_hours", _seconds("gap_end", "gap_start") / F.lit(3600.0))
        .where(F.col("gap_hours") * F.lit(3600.0) > F.lit(threshold))
    )

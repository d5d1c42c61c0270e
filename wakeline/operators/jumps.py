"""Position jumps: consecutive fixes of a vessel too far apart for the time between them.

A jump means a faulty position, a spoofed one, or two transmitters sharing
an id. Consecutive fixes are paired without ever windowing over a whole
vessel: pairs inside a UTC hour come from a window per vessel and hour (a
group bounded by the reporting rate), and pairs across hours from the last
fix of one active hour and the first of the next, taken from a map-side
combined aggregate per vessel and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.fleet import KMH_PER_KNOT
from wakeline.operators.steps import consecutive_fixes, fixes_by_minute

# Implied speeds above this many knots are reported by default; no vessel in service sails this fast.
DEFAULT_JUMP_KNOTS = 60.0


def position_jumps(reports: DataFrame, max_knots: float = DEFAULT_JUMP_KNOTS) -> DataFrame:
    """Pairs of consecutive distinct timed fixes whose implied speed exceeds ``max_knots``.

    Fixes are a vessel's distinct (ts, lat, lon) ordered by time, then
    latitude and longitude; pairs at the same time are skipped. Columns:
    mmsi, from_ts, from_lat, from_lon, to_ts, to_lat, to_lon, distance_km,
    implied_knots.
    """
    pairs = consecutive_fixes(fixes_by_minute(reports).distinct()).where(F.col("b.ts") > F.col("a.ts"))
    seconds = (F.unix_micros("b.ts") - F.unix_micros("a.ts")) / F.lit(1_000_000.0)
    distance = haversine_km("a.lat", "a.lon", "b.lat", "b.lon")
    knots = F.try_divide(distance / F.lit(KMH_PER_KNOT), seconds / F.lit(3600.0))
    return pairs.select(
        "mmsi",
        F.col("a.ts").alias("from_ts"),
        F.col("a.lat").alias("from_lat"),
        F.col("a.lon").alias("from_lon"),
        F.col("b.ts").alias("to_ts"),
        F.col("b.lat").alias("to_lat"),
        F.col("b.lon").alias("to_lon"),
        distance.alias("distance_km"),
        knots.alias("implied_knots"),
    ).where(F.col("implied_knots") > F.lit(float(max_knots)))

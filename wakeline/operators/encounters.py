"""Close encounters: pairs of vessels that were near each other at nearly the same time.

Fixes are put into cubes of space and time. Straight lines through the earth
are never longer than the way over it, so cubes have no trouble at 180° or the
poles. A fix meets the other vessels of its cube first, and only then their
fixes: the many fixes of one busy vessel are never compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_KM, haversine_km

ENCOUNTER_KM = 5.0
ENCOUNTER_MINUTES = 30.0
# Cubes are this many times as wide as the limits: wider ones copy fewer fixes but compare more.
CUBE_WIDTH = 4
CUBE = ("x", "y", "z", "t")


def _cubes(value: Column, reach: float) -> Column:
    """Numbers of the cubes within half of ``reach`` of a value, with room for rounding, each with its position among them."""
    width, half = CUBE_WIDTH * reach, reach / 2 * (1 + 1e-9) + 1e-6
    return F.posexplode(F.sequence(F.floor((value - half) / width), F.floor((value + half) / width)))


def close_encounters(
    reports: DataFrame, max_km: float = ENCOUNTER_KM, max_minutes: float = ENCOUNTER_MINUTES
) -> DataFrame:
    """``mmsi_a, mmsi_b, meetings, min_distance_km, first_ts, last_ts`` per pair of vessels that met.

    Two fixes meet when they are at most ``max_km`` and ``max_minutes`` apart.
    Fixes are distinct ``(ts, lat, lon)``; those without a time are ignored.
    ``first_ts`` and ``last_ts`` span all fixes of the meetings.
    """
    fixes = reports.where(F.col("ts").isNotNull()).select("mmsi", "ts", "lat", "lon").distinct()
    lat, lon = F.radians("lat"), F.radians("lon")
    place = {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM,
        "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
        "z": F.sin(lat) * EARTH_RADIUS_KM,
        "t": F.unix_micros("ts") / 60_000_000,
    }
    reach = {"x": max_km, "y": max_km, "z": max_km, "t": max_minutes}
    # Fixes within reach of each other share a cube, as each stands in all cubes within half the reach.
    # ``later`` has a bit for each side along which a cube is not the first of its fix.
    fixes = fixes.withColumn("later", F.lit(0))
    for bit, c in enumerate(CUBE):
        fixes = fixes.select("*", _cubes(place[c], reach[c]).alias("nth", c))
        fixes = fixes.withColumn("later", F.col("later") + F.when(F.col("nth") > 0, 2**bit).otherwise(0)).drop("nth")
    fix = F.struct("ts", "lat", "lon", "later")

    # Dealt by cube alone, a vessel's fixes are listed and met where they are, and pairs of fixes never move.
    listed = fixes.repartition(*CUBE).groupBy("mmsi", *CUBE).agg(F.collect_list(fix).alias("fixes"))
    one, other = (listed.withColumnsRenamed({"mmsi": f"mmsi_{k}", "fixes": f"fixes_{k}"}) for k in "ab")
    met = one.join(other, list(CUBE)).where("mmsi_a < mmsi_b")
    met = met.select("mmsi_a", "mmsi_b", F.explode("fixes_a").alias("a"), "fixes_b")
    met = met.select("mmsi_a", "mmsi_b", "a", F.explode("fixes_b").alias("b"))
    # Of the cubes that two fixes share, only the first counts: along each side it is the first cube of one of them.
    met = met.where(F.col("a.later").bitwiseAND(F.col("b.later")) == 0)
    apart = F.abs(F.unix_micros("a.ts") - F.unix_micros("b.ts"))
    met = met.where(apart <= F.lit(int(max_minutes * 60_000_000)))
    met = met.withColumn("km", haversine_km("a.lat", "a.lon", "b.lat", "b.lon")).where(F.col("km") <= max_km)
    return met.groupBy("mmsi_a", "mmsi_b").agg(
        F.count("*").alias("meetings"),
        F.min("km").alias("min_distance_km"),
        F.min(F.least("a.ts", "b.ts")).alias("first_ts"),
        F.max(F.greatest("a.ts", "b.ts")).alias("last_ts"),
    )

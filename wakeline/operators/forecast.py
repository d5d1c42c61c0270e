"""Where vessels will be some hours from now, learned from their past tracks.

Most ships go back and forth between the same waters. A vessel is taken to sail
on from its last known fix, on its last course and at its mean speed so far, and
to turn round at the edges of the waters it has been in. All this is learned
from fixes that were known when the forecast would have been made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.operators.asof import last_known
from wakeline.operators.steps import fixes_by_minute

HORIZON_HOURS = 6.0
FORECAST_START = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)
NO_COURSE = 360.0
MILES_PER_DEGREE = 60.0

def _spans() -> dict[str, Column]:
    """Latitude, and longitude counted from -180 and from 0: waters across 180° are narrow in the second count alone."""
    return {"lat": F.col("lat"), "lon": F.col("lon"), "east": F.pmod("lon", F.lit(360.0))}


def single_fixes(reports: DataFrame) -> DataFrame:
    """``mmsi, minute, ts, lat, lon, speed, course``: of a vessel's reports at one time the northernmost, then easternmost."""
    best = F.max(F.struct("lat", "lon", "speed", "course"))
    fixes = fixes_by_minute(reports, ("ts", "lat", "lon", "speed", "course"))
    return fixes.groupBy("mmsi", "minute", "ts").agg(best.alias("at")).select("mmsi", "minute", "ts", "at.*")


def _with_habits(fixes: DataFrame) -> DataFrame:
    """Each fix with its vessel's mean speed, last course and edges of its waters, from earlier minutes and itself."""
    course = F.when(F.col("course") != NO_COURSE, F.col("course"))
    edges = [(f"{edge}_{name}", edge, column) for name, column in _spans().items() for edge in ("least", "most")]
    pick = {"least": (F.min, F.least), "most": (F.max, F.greatest)}
    minutes = fixes.groupBy("mmsi", "minute").agg(
        F.count("*").alias("n"),
        F.sum("speed").alias("knots"),
        F.max(F.when(course.isNotNull(), F.struct("ts", "course"))).alias("headed"),
        *(pick[edge][0](column).alias(name) for name, edge, column in edges),
    )
    earlier = Window.partitionBy("mmsi").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.select(
        "mmsi",
        "minute",
        *(F.sum(c).over(earlier).alias(c) for c in ("n", "knots")),
        F.last("headed.course", ignorenulls=True).over(earlier).alias("headed"),
        *(pick[edge][0](name).over(earlier).alias(name) for name, edge, _ in edges),
    )
    none = F.lit(0)
    return fixes.join(before, ["mmsi", "minute"]).select(
        "mmsi",
        "ts",
        "lat",
        "lon",
        ((F.coalesce("knots", none) + F.col("speed")) / (F.coalesce("n", none) + 1)).alias("knots"),
        F.coalesce(course, "headed", F.lit(0.0)).alias("course"),
        *(pick[edge][1](name, column).alias(name) for name, edge, column in edges),
    )


def _turned_back(value: Column, least: Column, most: Column) -> Column:
    """A value that runs on within two edges, turning round at each."""
    width = most - least
    into = F.pmod(value - least, 2 * width)
    return F.when(width > 0, least + F.least(into, 2 * width - into)).otherwise(least)


def forecast(fixes: DataFrame, start: dt.datetime = FORECAST_START, horizon_hours: float = HORIZON_HOURS) -> DataFrame:
    """``mmsi, ts, lat, lon, last_lat, last_lon``: positions forecast, and those last known then.

    There is one for each fix from ``start`` on whose vessel has a fix at least
    ``horizon_hours`` older, and one for that long after the last fix of each
    vessel seen since ``start``. A forecast rests only on fixes that much older.
    ``fixes`` are those of ``single_fixes``.
    """
    horizon = F.lit(int(horizon_hours * 3_600_000_000))
    since = F.lit(start)
    ahead = fixes.groupBy("mmsi").agg(F.max("ts").alias("ts")).where(F.col("ts") >= since)
    asked = fixes.where(F.col("ts") >= since).select("mmsi", F.timestamp_micros(F.unix_micros("ts") - horizon).alias("ts"))
    asked = asked.unionByName(ahead).withColumn("asked", F.lit(True))

    habits = _with_habits(fixes)
    known = habits.select("mmsi", "ts", F.struct(*[c for c in habits.columns if c != "mmsi"]).alias("fix"))
    found = last_known(known.unionByName(asked, allowMissingColumns=True), ["fix"])
    found = found.where(F.col("asked") & F.col("fix").isNotNull()).select(
        "mmsi", F.timestamp_micros(F.unix_micros("ts") + horizon).alias("at"), "fix.*"
    )
    miles = F.col("knots") * (F.unix_micros("at") - F.unix_micros("ts")) / F.lit(3_600_000_000.0)
    heading, shrink = F.radians("course"), F.greatest(F.cos(F.radians("lat")), F.lit(1e-3))
    north, east = F.cos(heading) * miles / MILES_PER_DEGREE, F.sin(heading) * miles / MILES_PER_DEGREE / shrink
    ends = {name: (F.col(f"least_{name}"), F.col(f"most_{name}")) for name in _spans()}
    lat = _turned_back(F.col("lat") + north, *ends["lat"])
    by_lon, by_east = (_turned_back(_spans()[name] + east, *ends[name]) for name in ("lon", "east"))
    across = ends["east"][1] - ends["east"][0] < ends["lon"][1] - ends["lon"][0]
    return found.select(
        "mmsi",
        F.col("at").alias("ts"),
        lat.alias("lat"),
        F.when(~across, by_lon).when(by_east > 180, by_east - 360).otherwise(by_east).alias("lon"),
        F.col("lat").alias("last_lat"),
        F.col("lon").alias("last_lon"),
    )


def forecast_accuracy(forecasts: DataFrame, fixes: DataFrame) -> DataFrame:
    """``fixes, median_km, last_known_median_km``: how far forecasts, and positions last known, were from where vessels were."""
    there = fixes.select("mmsi", "ts", F.col("lat").alias("true_lat"), F.col("lon").alias("true_lon"))
    errors = forecasts.join(there, ["mmsi", "ts"]).select(
        haversine_km("lat", "lon", "true_lat", "true_lon").alias("error"),
        haversine_km("last_lat", "last_lon", "true_lat", "true_lon").alias("last_known"),
    )
    return errors.agg(
        F.count("*").alias("fixes"),
        F.percentile_approx("error", 0.5, 10_000).alias("median_km"),
        F.percentile_approx("last_known", 0.5, 10_000).alias("last_known_median_km"),
    )

"""Track ends: first and last fixes per vessel and the distance between them.

A vessel's fixes are never gathered in one task. The deterministic forms use
``min``/``max`` over a struct, which Spark combines map-side, so the shuffle
carries one partial row per vessel and input partition. The tie-preserving
form finds each vessel's end times with the same kind of aggregate, picks the
rows at those times with one equi-join, which adaptive execution can split
when one vessel is hot, and pairs them up per vessel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine, haversine_km
from wakeline.operators.ranking import top_k
from wakeline.sources.workspace import work_root

# Order in which ties between fixes at the same time are broken.
FIX_ORDER = ("ts", "lat", "lon", "speed", "course")
# Per-vessel end times are broadcast to the join with the reports up to this many vessels (about 40 MB).
BROADCAST_VESSELS = 1_000_000


def _distance(unit: str, first_lat="first_lat", first_lon="first_lon", last_lat="last_lat", last_lon="last_lon"):
    return F.round(haversine(first_lat, first_lon, last_lat, last_lon, unit=unit), 2)


def vessel_displacement_single(reports: DataFrame, unit: str = "km") -> DataFrame:
    """One row per vessel with a timed fix: distance from its first to its last fix.

    First and last are the smallest and largest ``(ts, lat, lon)``; rows with
    NULL ``ts`` are ignored. ``country`` is the vessel's smallest non-NULL
    country. The distance, ``distance_<unit>``, is rounded to 2 decimals.
    """
    ends = (
        reports.where(F.col("ts").isNotNull())
        .groupBy("mmsi")
        .agg(
            F.min(F.struct("ts", "lat", "lon")).alias("first"),
            F.max(F.struct("ts", "lat", "lon")).alias("last"),
            F.min("country").alias("country"),
        )
    )
    return ends.select(
        "mmsi",
        F.col("first.ts").alias("first_ts"),
        F.col("first.lat").alias("first_lat"),
        F.col("first.lon").alias("first_lon"),
        "country",
        F.col("last.ts").alias("last_ts"),
        F.col("last.lat").alias("last_lat"),
        F.col("last.lon").alias("last_lon"),
        _distance(unit, "first.lat", "first.lon", "last.lat", "last.lon").alias(f"distance_{unit}"),
    )


def track_end_fixes(reports: DataFrame) -> DataFrame:
    """Each vessel's rows at its first and at its last time, flagged ``is_first`` / ``is_last``.

    First fixes are the rows at the smallest ``ts``, and a vessel with any
    NULL ``ts`` has none; last fixes are the rows at the largest non-NULL
    ``ts``. All tied rows are kept. The end times come from an aggregate
    combined map-side and are checkpointed to the session's shared checkpoint
    folder, which also gives their exact row count: up to
    ``BROADCAST_VESSELS`` vessels they are broadcast, so the reports are
    joined where they lie and never shuffled; beyond it both sides shuffle on
    ``(mmsi, ts)``, which spreads the reports of a busy vessel.
    """
    work_root(reports.sparkSession)
    bounds = reports.groupBy("mmsi").agg(
        F.min("ts").alias("t_first"),
        F.max("ts").alias("t_last"),
        F.count_if(F.col("ts").isNull()).alias("untimed"),
    ).checkpoint(eager=True)
    times = F.explode(F.array_distinct(F.array("t_first", "t_last"))).alias("ts")
    ends = bounds.select("mmsi", times, "t_first", "t_last", "untimed").where(F.col("ts").isNotNull())
    ends = ends.select(
        "mmsi",
        "ts",
        ((F.col("ts") == F.col("t_first")) & (F.col("untimed") == 0)).alias("is_first"),
        (F.col("ts") == F.col("t_last")).alias("is_last"),
    ).where("is_first or is_last")
    if bounds.count() <= BROADCAST_VESSELS:
        ends = F.broadcast(ends)
    return reports.join(ends, ["mmsi", "ts"]).select(*reports.columns, "is_first", "is_last")


def first_fixes(reports: DataFrame) -> DataFrame:
    """Every row at each vessel's first time; vessels with a NULL time have none."""
    return track_end_fixes(reports).where("is_first").drop("is_first", "is_last")


def last_fixes(reports: DataFrame) -> DataFrame:
    """Every row at each vessel's last non-NULL time."""
    return track_end_fixes(reports).where("is_last").drop("is_first", "is_last")


def vessel_displacement(reports: DataFrame, ties: str = "all", unit: str = "km") -> DataFrame:
    """First-to-last distance with every tied end fix kept.

    With ``ties="one"`` this is ``vessel_displacement_single``: one row per
    vessel, ties broken by ``(ts, lat, lon)``, NULL times ignored.

    A vessel's first fixes are its rows at its smallest ``ts``; a vessel with
    any NULL ``ts`` has none and is absent. Its last fixes are its rows at its
    largest non-NULL ``ts``. Each pair of a first and a last fix gives a row,
    so k tied first and m tied last fixes give k x m rows. ``country`` is the
    first fix's. Largest distance first. ``unit`` is that of the distance and
    ends its column's name.

    The end times come from a map-side-combined aggregate; one join back to
    the reports keeps only the rows at those times, which are checkpointed
    (a handful per vessel) so the reports are not read again; first and last
    rows are then paired by an equi-join on ``mmsi``, which Spark can spill,
    so no vessel's rows are ever gathered into one list.
    """
    if ties == "one":
        return vessel_displacement_single(reports, unit).orderBy(F.desc(f"distance_{unit}"), "mmsi")
    if ties != "all":
        raise ValueError("ties must be 'all' or 'one'")
    ends = track_end_fixes(reports.select("mmsi", "ts", "lat", "lon", "country")).checkpoint(eager=True)
    first = ends.where("is_first").select(
        "mmsi",
        F.col("ts").alias("first_ts"),
        F.col("lat").alias("first_lat"),
        F.col("lon").alias("first_lon"),
        "country",
    )
    last = ends.where("is_last").select(
        "mmsi",
        F.col("ts").alias("last_ts"),
        F.col("lat").alias("last_lat"),
        F.col("lon").alias("last_lon"),
    )
    return (
        first.join(last, "mmsi")
        .withColumn(f"distance_{unit}", _distance(unit))
        .orderBy(F.desc(f"distance_{unit}"), "mmsi")
    )


def _end_fix(reports: DataFrame, latest: bool) -> DataFrame:
    pick = F.max if latest else F.min
    timed = F.when(F.col("ts").isNotNull(), F.struct(*FIX_ORDER))
    agg = reports.groupBy("mmsi").agg(pick(timed).alias("fix"), F.min("country").alias("country"))
    return agg.where(F.col("fix").isNotNull()).select(
        "mmsi",
        *[F.col(f"fix.{c}").alias(c) for c in FIX_ORDER],
        "country",
    )


def latest_position(reports: DataFrame) -> DataFrame:
    """Each vessel's most recent timed fix; ties go to the largest lat, lon, speed, course.

    ``country`` is the smallest non-NULL country of the vessel's rows. Late
    rows count by their message time, not by when they arrived.
    """
    return _end_fix(reports, latest=True)


def first_position(reports: DataFrame) -> DataFrame:
    """Each vessel's earliest timed fix; ties go to the smallest lat, lon, speed, course."""
    return _end_fix(reports, latest=False)


def nearest_vessels(positions: DataFrame, lat: float, lon: float, k: int = 10) -> DataFrame:
    """The ``k`` positions nearest a point, ranked from 1; ties by ``mmsi``.

    Spark takes the top ``k`` per partition and merges them, so only
    ``k`` rows per partition ever move.
    """
    measured = positions.select(
        "mmsi", "ts", "lat", "lon", haversine_km("lat", "lon", F.lit(lat), F.lit(lon)).alias("distance_km")
    )
    return top_k(measured, k, [F.asc("distance_km"), F.asc("mmsi")])

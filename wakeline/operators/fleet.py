"""Per-vessel and per-flag summaries of position reports.

Every aggregate here groups by ``mmsi`` first with functions Spark can
combine map-side (count, sum, min, max), so a single vessel sending a third
of all rows adds one partial row per input partition to the shuffle, not a
third of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Knots to km/h.
KMH_PER_KNOT = 1.852
# Relative standard deviation of the distinct-count sketches (HyperLogLog++ with 4096 registers).
APPROX_DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketch: error at most n / accuracy positions.
QUANTILE_ACCURACY = 10_000


def vessel_flags(reports: DataFrame) -> DataFrame:
    """One row per vessel: the smallest non-NULL country of its rows, else NULL.

    A vessel whose MID is listed under two spellings is thereby counted once,
    under the spelling that sorts first in code-point order. Distinct
    (vessel, country) pairs are formed first with a hash aggregate, so the
    string minimum, which Spark can only sort-aggregate, sees one or two rows
    per vessel instead of every report.
    """
    pairs = reports.select("mmsi", "country").distinct()
    return pairs.groupBy("mmsi").agg(F.min("country").alias("country"))


def vessels_per_flag(reports: DataFrame) -> DataFrame:
    """Distinct vessels per flag state, the NULL group included, largest first."""
    return (
        vessel_flags(reports)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("vessel_count"))
        .orderBy(F.desc("vessel_count"), F.asc_nulls_last("country"))
    )


def approx_vessels_per_flag(reports: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct vessels per country value, one sketch per country.

    A vessel with rows under two countries counts under both. The sketch is
    merged map-side, so no per-vessel shuffle happens at all.
    """
    return reports.groupBy("country").agg(F.approx_count_distinct("mmsi", rsd).alias("vessel_count"))


def vessel_mean_speed(reports: DataFrame, factor: float = KMH_PER_KNOT) -> DataFrame:
    """Per vessel: unrounded mean of speed x factor over rows with a speed."""
    return (
        reports.where(F.col("speed").isNotNull())
        .groupBy("mmsi")
        .agg(F.avg(F.col("speed") * F.lit(factor)).alias("mean_speed"))
    )


def avg_speed(reports: DataFrame, factor: float = KMH_PER_KNOT) -> DataFrame:
    """Mean reported speed per vessel in km/h, rounded to 2 places, fastest first.

    A plain mean over messages: every row weighs the same and zeros count.
    """
    return (
        vessel_mean_speed(reports, factor)
        .select("mmsi", F.round("mean_speed", 2).alias("avg_speed_kmh"))
        .orderBy(F.desc("avg_speed_kmh"), "mmsi")
    )


def _per_vessel(reports: DataFrame, factor: float) -> DataFrame:
    """Per vessel: smallest country, reports, first and last ts, unrounded mean speed.

    Two levels: a hash aggregate per (vessel, country) with numeric buffers
    reduces every report map-side; the per-vessel step, which needs the
    string minimum, then runs over one or two rows per vessel.
    """
    speed = F.col("speed") * F.lit(factor)
    by_country = reports.groupBy("mmsi", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speed_n"),
    )
    return by_country.groupBy("mmsi").agg(
        F.min("country").alias("country"),
        F.sum("n").alias("reports"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("mean_speed"),
    )


def vessel_summary(reports: DataFrame, factor: float = KMH_PER_KNOT) -> DataFrame:
    """One row per vessel: flag, reports, first and last time seen, mean speed."""
    return _per_vessel(reports, factor).select(
        "mmsi", "country", "reports", "first_ts", "last_ts",
        F.round("mean_speed", 2).alias("avg_speed_kmh"),
    )


def flag_speed_summary(reports: DataFrame, factor: float = KMH_PER_KNOT) -> DataFrame:
    """Per flag: vessels, reports and the mean and maximum of vessels' mean speeds."""
    per_vessel = _per_vessel(reports, factor)
    return per_vessel.groupBy("country").agg(
        F.count(F.lit(1)).alias("vessel_count"),
        F.sum("reports").alias("report_count"),
        F.avg("mean_speed").alias("mean_speed_kmh"),
        F.max("mean_speed").alias("max_speed_kmh"),
    )


def approx_speed_quantiles(reports: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per country value: reports, and sketch-based median and 90th percentile speed."""
    quantiles = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (
        reports.groupBy("country")
        .agg(F.count(F.lit(1)).alias("reports"), quantiles.alias("q"))
        .select(
            "country",
            "reports",
            F.col("q")[0].alias("median_knots"),
            F.col("q")[1].alias("p90_knots"),
        )
    )


def unknown_flag_vessels(unmatched_reports: DataFrame) -> DataFrame:
    """Per vessel of reports whose MID has no lookup row: its MID and report count."""
    return unmatched_reports.groupBy("mmsi", "mid").agg(F.count(F.lit(1)).alias("report_count"))

"""Typing, time parsing and range checks of enriched messages.

Cleaning never repairs, imputes or de-duplicates: a row either passes every
rule unchanged or is rejected with the first rule it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import parse_message_time

# Speed at or above this many knots is "102.2 or more" or "not available" and is rejected.
SPEED_LIMIT_KNOTS = 102.2

# Rejection reasons, in the order the rules are checked.
REJECT_REASONS = ("missing_type", "bad_lon", "bad_lat", "bad_speed", "bad_course")
KEPT = "kept"

# Declared types of the known columns after cleaning.
CLEAN_TYPES = {
    "mid": "int",
    "mmsi": "int",
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "course": "double",
    "msg_type": "int",
}

# Columns of a quarantined row: raw values plus the reason.
REJECT_COLUMNS = (
    "mmsi",
    "mid",
    "msg_type",
    "lat",
    "lon",
    "speed",
    "course",
    "Timestamp",
    "station",
    "received_at",
    "country",
)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def type_ok() -> Column:
    return F.col("msg_type").isNotNull()


def lon_ok() -> Column:
    lon = F.col("lon")
    return _finite(lon) & lon.between(-180.0, 180.0)


def lat_ok() -> Column:
    lat = F.col("lat")
    return _finite(lat) & lat.between(-90.0, 90.0)


def speed_ok() -> Column:
    speed = F.col("speed")
    return _finite(speed) & (speed >= 0.0) & (speed < SPEED_LIMIT_KNOTS)


def course_ok() -> Column:
    course = F.col("course")
    return _finite(course) & course.between(0.0, 360.0)


def passes_cleaning() -> Column:
    """All range rules at once; simple comparisons, so Parquet can skip row groups."""
    return type_ok() & lon_ok() & lat_ok() & speed_ok() & course_ok()


def rejection_reason() -> Column:
    """The first failing rule's name, or NULL for a row that passes."""
    checks = (type_ok(), lon_ok(), lat_ok(), speed_ok(), course_ok())
    reason = None
    for check, name in zip(checks, REJECT_REASONS):
        reason = F.when(~check, F.lit(name)) if reason is None else reason.when(~check, F.lit(name))
    return reason


def typed_and_timed(enriched: DataFrame) -> DataFrame:
    """Cast the known columns and replace ``Timestamp`` by a parsed ``ts``.

    ``mid`` moves to the front; other columns keep their order. A column that
    is absent is skipped, and unknown columns pass through. When the frame
    already has a parsed ``ts`` beside ``Timestamp``, that ``ts`` is used.
    """
    parsed = "ts" in enriched.columns and "Timestamp" in enriched.columns
    cols = []
    if "mid" in enriched.columns:
        cols.append(F.col("mid").try_cast(CLEAN_TYPES["mid"]).alias("mid"))
    for name in enriched.columns:
        if name == "mid" or (parsed and name == "ts"):
            continue
        if name == "Timestamp":
            cols.append(F.col("ts") if parsed else parse_message_time("Timestamp").alias("ts"))
        elif name in CLEAN_TYPES:
            cols.append(F.col(name).try_cast(CLEAN_TYPES[name]).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return enriched.select(*cols)


def clean_messages(enriched: DataFrame) -> DataFrame:
    """Rows that pass the type and range rules, typed, with ``ts`` parsed.

    A row whose time text does not parse stays, with NULL ``ts``.
    """
    return enriched.where(passes_cleaning()).transform(typed_and_timed)


def with_outcome(enriched: DataFrame) -> DataFrame:
    """Every enriched row with ``outcome``: ``kept`` or the first failing rule."""
    return enriched.withColumn("outcome", F.coalesce(rejection_reason(), F.lit(KEPT)))


def cleaning_rejects(enriched: DataFrame) -> DataFrame:
    """Rows cleaning drops, raw values kept, each with the first rule it fails."""
    present = [c for c in REJECT_COLUMNS if c in enriched.columns]
    return (
        enriched.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*present, "reason")
    )


def cleaning_summary(enriched: DataFrame) -> DataFrame:
    """Rows and distinct transmitters per outcome; row counts add up to the input."""
    return (
        with_outcome(enriched)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("mmsi").alias("transmitters"))
    )


def unparsable_times(messages: DataFrame) -> DataFrame:
    """Distinct time texts that do not parse, NULL included, with their row counts."""
    return (
        messages.where(parse_message_time("Timestamp").isNull())
        .groupBy(F.col("Timestamp").alias("timestamp_text"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )

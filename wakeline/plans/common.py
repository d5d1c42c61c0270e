"""The shared preparation chain, as a Spark plan and as DuckDB check SQL.

``position_reports`` is the input every analysis and search starts from:
raw messages with a MID, the flag state joined on, typed and range-checked,
restricted to dynamic reports from ship ids. It stays one lazy plan, so each
job reads only the columns and row groups it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.enrich import with_flags, with_mid
from wakeline.operators.positions import position_reports as select_position_reports
from wakeline.operators.quality import clean_messages
from wakeline.sources import snapshots
from wakeline.sources.readers import Source, Tables
from wakeline.sources.workspace import job_dir

# Session setting that makes jobs read the landed position-report table.
LANDED_SETTING = "wakeline.positionReports.landed"


def tables(spark: SparkSession, tables_dir: str | Source) -> Tables:
    return Tables(spark, tables_dir)


def loaded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages, typed by name, with ``mid``."""
    return with_mid(tables(spark, tables_dir).messages())


def _raw(spark: SparkSession, tables_dir: str, message_filter: Column | None) -> DataFrame:
    messages = tables(spark, tables_dir).messages()
    return messages if message_filter is None else messages.where(message_filter)


def enriched_messages(spark: SparkSession, tables_dir: str, message_filter: Column | None = None) -> DataFrame:
    """Every raw message with its flag state (NULL when the MID is unknown).

    ``message_filter``, a predicate on the raw columns, is applied before
    anything else, where the Parquet scan can use it.
    """
    t = tables(spark, tables_dir)
    return with_flags(with_mid(_raw(spark, tables_dir, message_filter)), t.flags())


def cleaned_messages(spark: SparkSession, tables_dir: str, message_filter: Column | None = None) -> DataFrame:
    """Enriched messages that pass the type and range rules, typed, with ``ts``."""
    return clean_messages(enriched_messages(spark, tables_dir, message_filter))


def computed_position_reports(
    spark: SparkSession, tables_dir: str, message_filter: Column | None = None
) -> DataFrame:
    """Position reports computed from the raw feed in one lazy plan."""
    return select_position_reports(cleaned_messages(spark, tables_dir, message_filter))


def id_prefilter(ids) -> Column:
    """Raw-feed predicate keeping exactly the messages whose id is listed.

    Cleaning narrows ``mmsi`` to a 32-bit integer, a cast no filter can be
    pushed through; the same test on the raw column reaches the scan. A raw
    id equals a listed id exactly when its 32-bit form does, since ids that
    do not fit become NULL.
    """
    return F.col("mmsi").isin(sorted({int(i) for i in ids if i is not None}))


def landed_reports_table(spark: SparkSession, tables_dir: str) -> str:
    """Where ``prepare_position_reports`` lands the reports of ``tables_dir``."""
    return f"{job_dir(spark, 'prepare', tables_dir)}/position_reports"


def position_reports(spark: SparkSession, tables_dir: str, message_filter: Column | None = None) -> DataFrame:
    """Cleaned dynamic position reports from ship ids: the input of all analyses.

    By default they are computed from the raw feed, fused into each job's
    plan. With ``wakeline.positionReports.landed`` set to ``true`` on the
    session, jobs read the table ``prepare_position_reports`` last published
    instead, so a large feed is cleaned once and analysed many times.

    ``message_filter`` narrows the input early; it must be a predicate on
    columns that keep their values through cleaning (``mmsi`` as a listed id,
    positions, times as text), so it selects the same reports either way.
    """
    if spark.conf.get(LANDED_SETTING, "false").lower() == "true":
        snapshot = snapshots.latest_snapshot(spark, landed_reports_table(spark, tables_dir))
        if snapshot is None:
            raise FileNotFoundError(f"{LANDED_SETTING} is set but no position reports were landed for {tables_dir}")
        landed = spark.read.parquet(snapshot)
        return landed if message_filter is None else landed.where(message_filter)
    return computed_position_reports(spark, tables_dir, message_filter)


# DuckDB SQL of the same chain, over views named after the tables. It ends in
# the relation ``p``; queries append their own SELECT. Integers are built with
# TRY_CAST so a bad value becomes NULL as in Spark.
POSITION_REPORTS_CTE = r"""
WITH loaded AS (
    SELECT *, TRY_CAST(substr(CAST(mmsi AS VARCHAR), 1, 3) AS INTEGER) AS mid
    FROM ais_messages
),
enriched AS (
    SELECT m.*, f.country FROM loaded m LEFT JOIN mid_flags f ON m.mid = f.mid
),
outcomes AS (
    SELECT *,
        CASE
            WHEN msg_type IS NULL THEN 'missing_type'
            WHEN lon IS NULL OR isnan(lon) OR lon < -180 OR lon > 180 THEN 'bad_lon'
            WHEN lat IS NULL OR isnan(lat) OR lat < -90 OR lat > 90 THEN 'bad_lat'
            WHEN speed IS NULL OR isnan(speed) OR speed < 0 OR speed >= 102.2 THEN 'bad_speed'
            WHEN course IS NULL OR isnan(course) OR course < 0 OR course > 360 THEN 'bad_course'
        END AS reason
    FROM enriched
),
cleaned AS (
    SELECT
        mid, TRY_CAST(mmsi AS INTEGER) AS mmsi, lat, lon, speed, course, msg_type,
        CASE WHEN regexp_full_match(Timestamp,
                '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                  AND substr(Timestamp, 7, 4) <> '0000'
             THEN try_strptime(Timestamp, '%d.%m.%Y %H:%M:%S.%g') END AS ts,
        heading, nav_status, shipname, destination, station, received_at, payload, country
    FROM outcomes
    WHERE reason IS NULL
),
p AS (
    SELECT * FROM cleaned
    WHERE msg_type IN (1, 2, 3, 18, 19) AND regexp_matches(CAST(mmsi AS VARCHAR), '^[2-7]')
)
"""

# Haversine in km between (a_lat, a_lon) and (b_lat, b_lon), as a SQL template.
HAVERSINE_SQL = (
    "(2 * 6371.0088 * asin(sqrt(least(1.0, "
    "pow(sin(radians({b_lat} - {a_lat}) / 2), 2) + "
    "cos(radians({a_lat})) * cos(radians({b_lat})) * pow(sin(radians({b_lon} - {a_lon}) / 2), 2)))))"
)

# Round a double half away from zero on its shortest decimal text, as Spark does.
ROUND2_SQL = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


def haversine_sql(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    return HAVERSINE_SQL.format(a_lat=a_lat, a_lon=a_lon, b_lat=b_lat, b_lon=b_lon)


def round2_sql(x: str) -> str:
    return ROUND2_SQL.format(x=x)

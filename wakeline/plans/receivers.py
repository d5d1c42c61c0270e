"""Feed-health and registry jobs over the raw message feed.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import receivers, registry
from wakeline.plans import common


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiving station and UTC day: messages, transmitters, messages only it heard."""
    return receivers.station_coverage(common.tables(spark, tables_dir).messages())


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: messages delivered more than once identical in every column."""
    return receivers.duplicate_deliveries(common.tables(spark, tables_dir).messages())


def reception_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station kind: how long after its time a message is stored."""
    return receivers.reception_delay(common.tables(spark, tables_dir).messages())


def vessel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transmitter: the name its static messages report most often."""
    return registry.vessel_names(common.tables(spark, tables_dir).messages())


def unique_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message sent, with how often and by how many stations it was received."""
    return receivers.unique_messages(common.tables(spark, tables_dir).messages())


UNIQUE_MESSAGES_SQL = """
SELECT * EXCLUDE (station, received_at), count(*) AS receptions, count(DISTINCT station) AS stations,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ais_messages GROUP BY ALL
"""

STATION_COVERAGE_SQL = """
WITH heard AS (
    SELECT payload, Timestamp, count(DISTINCT station) AS stations FROM ais_messages GROUP BY payload, Timestamp
)
SELECT m.station, CAST(m.received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       count(DISTINCT m.mmsi) AS transmitters, count(*) FILTER (WHERE h.stations = 1) AS exclusive_messages
FROM ais_messages m JOIN heard h
     ON m.payload IS NOT DISTINCT FROM h.payload AND m.Timestamp IS NOT DISTINCT FROM h.Timestamp
GROUP BY 1, 2
"""

DUPLICATE_DELIVERIES_SQL = """
WITH copies AS (
    SELECT station, count(*) AS copies FROM ais_messages
    GROUP BY mmsi, lat, lon, speed, course, msg_type, Timestamp, heading, nav_status, shipname,
             destination, station, received_at, payload
)
SELECT station, count(*) AS repeated_messages, sum(copies - 1) AS extra_copies
FROM copies WHERE copies > 1 GROUP BY station
"""

VESSEL_NAMES_SQL = """
WITH named AS (
    SELECT mmsi, nullif(upper(trim(regexp_replace(shipname, '[@ ]+$', ''))), '') AS shipname
    FROM ais_messages WHERE msg_type IN (5, 24) AND mmsi IS NOT NULL
),
counts AS (
    SELECT mmsi, shipname, count(*) AS n FROM named WHERE shipname IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY n DESC, shipname) AS r,
           count(*) OVER (PARTITION BY mmsi) AS name_variants,
           sum(n) OVER (PARTITION BY mmsi) AS named_messages
    FROM counts
)
SELECT mmsi, shipname, n AS name_reports, name_variants, named_messages FROM ranked WHERE r = 1
"""

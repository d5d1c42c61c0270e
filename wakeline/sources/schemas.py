"""Declared column types of the inputs.

Every reader binds columns by name against these declarations, so a source
whose columns come in another order, or as text, yields the same typed rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Decoded vessel-tracking radio messages, one row per received message.
MESSAGE_SCHEMA = StructType(
    [
        StructField("mmsi", LongType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("speed", DoubleType()),
        StructField("course", DoubleType()),
        StructField("msg_type", IntegerType()),
        StructField("Timestamp", StringType()),
        StructField("heading", IntegerType()),
        StructField("nav_status", IntegerType()),
        StructField("shipname", StringType()),
        StructField("destination", StringType()),
        StructField("station", StringType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# Columns cleaning cannot work without; the rest are optional.
REQUIRED_MESSAGE_COLUMNS = ("msg_type", "lat", "lon", "speed", "course")

# Flag lookup: maritime identification digits to flag state.
FLAG_SCHEMA = StructType(
    [
        StructField("mid", IntegerType()),
        StructField("country", StringType()),
    ]
)

# Named lists of vessels of interest.
WATCH_LIST_SCHEMA = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("list_name", StringType()),
        StructField("mmsi", LongType()),
        StructField("added_at", TimestampType()),
        StructField("note", StringType()),
    ]
)

# Named latitude-longitude boxes for area searches.
SEARCH_AREA_SCHEMA = StructType(
    [
        StructField("area_id", LongType()),
        StructField("area_name", StringType()),
        StructField("lat_min", DoubleType()),
        StructField("lat_max", DoubleType()),
        StructField("lon_min", DoubleType()),
        StructField("lon_max", DoubleType()),
    ]
)

# Ports as crews declare them, and the search area each lies in.
PORT_SCHEMA = StructType(
    [
        StructField("port_id", LongType()),
        StructField("port_name", StringType()),
        StructField("area_id", LongType()),
    ]
)

# Table names inside a tables folder: ``<folder>/<name>.parquet``.
MESSAGES_TABLE = "ais_messages"
FLAGS_TABLE = "mid_flags"
WATCH_LISTS_TABLE = "watch_lists"
SEARCH_AREAS_TABLE = "search_areas"
PORTS_TABLE = "ports"

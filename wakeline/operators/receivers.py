"""Feed health: how stations hear the fleet, repeated deliveries and reception delay.

A message is identified by its raw payload: the armored body encodes the
transmitter, type and content, so the same payload heard by two stations is
the same message heard twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import parse_message_time, utc_day
from wakeline.operators.fleet import QUANTILE_ACCURACY

# Station name prefixes: shore receivers and satellites.
SHORE_PREFIX = "rx-"
SATELLITE_PREFIX = "sat-"
# A message counts as late when it is stored more than this many seconds after its time.
LATE_AFTER_SECONDS = 3600


def station_kind(station: Column | str = "station") -> Column:
    """``shore``, ``satellite`` or ``other`` from the receiving station's name."""
    s = F.col(station) if isinstance(station, str) else station
    return (
        F.when(s.startswith(SHORE_PREFIX), F.lit("shore"))
        .when(s.startswith(SATELLITE_PREFIX), F.lit("satellite"))
        .otherwise(F.lit("other"))
    )


def station_coverage(messages: DataFrame) -> DataFrame:
    """Per station and UTC day of receipt: messages, transmitters, and messages no other station heard.

    A message is its payload and its time, as ships repeat static messages
    unchanged. The stations that heard each one are counted from distinct
    (message, station) pairs and joined back; no station's messages are
    gathered in one place.
    """
    message = [F.coalesce(c, F.lit("")).alias(c) for c in ("payload", "Timestamp")]
    heard = (
        messages.select(*message, "station")
        .distinct()
        .groupBy("payload", "Timestamp")
        .agg(F.count(F.lit(1)).alias("stations"))
    )
    return (
        messages.select(*message, "station", "mmsi", utc_day("received_at").alias("day"))
        .join(heard, ["payload", "Timestamp"])
        .groupBy("station", "day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("mmsi").alias("transmitters"),
            F.count_if(F.col("stations") == 1).alias("exclusive_messages"),
        )
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Per station: rows delivered more than once identical in every column, and the extra copies."""
    copies = messages.groupBy(*messages.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.where(F.col("copies") > 1)
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("repeated_messages"),
            F.sum(F.col("copies") - 1).alias("extra_copies"),
        )
    )


def reception_delay(messages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per station kind: delay from message time to storage, in seconds.

    Rows whose time does not parse are left out. ``late_messages`` counts
    delays above ``LATE_AFTER_SECONDS``; the median and 90th percentile come
    from a mergeable quantile sketch. This is the figure a streaming
    watermark has to cover.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros(parse_message_time("Timestamp"))) / F.lit(1_000_000.0)
    timed = messages.select(station_kind().alias("station_kind"), delay.alias("delay_s")).where(
        F.col("delay_s").isNotNull()
    )
    quantiles = F.percentile_approx("delay_s", [0.5, 0.9], accuracy)
    return (
        timed.groupBy("station_kind")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("delay_s") > LATE_AFTER_SECONDS).alias("late_messages"),
            F.max("delay_s").alias("max_delay_s"),
            quantiles.alias("q"),
        )
        .select(
            "station_kind", "messages", "late_messages", "max_delay_s",
            F.col("q")[0].alias("median_delay_s"), F.col("q")[1].alias("p90_delay_s"),
        )
    )


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message sent, however many stations received it or deliveries repeated it.

    Receptions of one message agree in every column but ``station`` and
    ``received_at``. Adds ``receptions``, ``stations``, ``first_received_at``
    and ``last_received_at``.
    """
    shared = [c for c in messages.columns if c not in ("station", "received_at")]
    return messages.groupBy(*shared).agg(
        F.count("*").alias("receptions"),
        F.count_distinct("station").alias("stations"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )

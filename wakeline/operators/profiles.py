"""Data-quality reports on the feed and the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.ids import POSITION_REPORT_TYPES, is_ship_id
from wakeline.operators.quality import passes_cleaning


def message_type_profile(messages: DataFrame) -> DataFrame:
    """Per message type, NULL included: raw rows, clean rows, position reports, transmitters.

    Computed on the raw feed in one aggregation, without the lookup join. The
    ship rule reads the id as cleaning types it (a 32-bit integer), so an id
    that does not fit is not a ship.
    """
    clean = passes_cleaning()
    report = (
        clean
        & F.col("msg_type").isin(list(POSITION_REPORT_TYPES))
        & is_ship_id(F.col("mmsi").try_cast("int"))
    )
    return messages.groupBy("msg_type").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(report).alias("position_reports"),
        F.count_distinct("mmsi").alias("transmitters"),
    )


def flag_lookup_check(flags: DataFrame) -> DataFrame:
    """MIDs listed more than once, with their distinct spellings in code-point order.

    This runs over the lookup, a small dimension table; the set kept per MID
    holds only its distinct spellings, however often they repeat.
    """
    return (
        flags.groupBy("mid")
        .agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_set("country")).alias("countries"))
        .where(F.col("row_count") > 1)
    )

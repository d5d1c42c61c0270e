"""A vessel registry from static messages: the name each transmitter reports most."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Message types that carry a vessel name: class A static data (5) and class B static data (24).
STATIC_TYPES = (5, 24)


def clean_name(name: Column | str) -> Column:
    """Upper-case name without the ``@`` padding and surrounding spaces; NULL when nothing is left."""
    c = F.col(name) if isinstance(name, str) else name
    cleaned = F.upper(F.trim(F.regexp_replace(c, "[@ ]+$", "")))
    return F.when(F.length(cleaned) > 0, cleaned)


def vessel_names(messages: DataFrame, types: Sequence[int] = STATIC_TYPES) -> DataFrame:
    """Per transmitter: its most reported cleaned name, how often, and how many variants.

    Ties between equally frequent names go to the smallest in code-point
    order. Names are counted per (transmitter, name) first, a map-side
    combined aggregate, so a chatty transmitter never lands in one task.
    """
    named = messages.where(F.col("msg_type").isin(list(types)) & F.col("mmsi").isNotNull()).select(
        "mmsi", clean_name("shipname").alias("shipname")
    )
    counts = named.where(F.col("shipname").isNotNull()).groupBy("mmsi", "shipname").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("shipname")))
    return counts.groupBy("mmsi").agg(
        best.alias("best"),
        F.count(F.lit(1)).alias("name_variants"),
        F.sum("n").alias("named_messages"),
    ).select(
        "mmsi",
        F.col("best.shipname").alias("shipname"),
        (-F.col("best.neg_n")).alias("name_reports"),
        "name_variants",
        "named_messages",
    )

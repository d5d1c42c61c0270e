"""MID derivation and the flag-state join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.ids import mid_of


def with_mid(messages: DataFrame) -> DataFrame:
    """Set ``mid`` from the first three digits of ``mmsi``.

    Without an ``mmsi`` column the frame is returned unchanged. An existing
    ``mid`` column is replaced in place; otherwise ``mid`` is appended.
    """
    if "mmsi" not in messages.columns:
        return messages
    return messages.withColumn("mid", mid_of("mmsi"))


def with_flags(messages: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join the flag lookup on ``mid``, keeping every message.

    A message whose MID is unknown or NULL keeps one row with NULL lookup
    columns; a MID listed twice repeats its messages, once per listing, as a
    plain relational join does. Lookup columns other than ``mid`` are appended
    after the message columns.

    The lookup is keyed by a three-digit code, so it is small, but it is never
    hinted blindly: Catalyst broadcasts it only when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both
    sides, with AQE splitting hot MIDs. Either way the message side is never
    collected or sorted as a whole.
    """
    if "mid" not in messages.columns or "mid" not in flags.columns:
        raise ValueError("both inputs need a mid column")
    extra = [c for c in flags.columns if c != "mid"]
    clash = sorted(set(extra) & set(messages.columns))
    if clash:
        raise ValueError(f"message and lookup columns clash: {clash}; rename them before joining")
    left = messages.alias("message")
    right = flags.alias("lookup")
    joined = left.join(right, F.col("message.mid") == F.col("lookup.mid"), "left")
    return joined.select("message.*", *[F.col(f"lookup.`{c}`") for c in extra])


def with_lookups(messages: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    """Derive ``mid`` and left-join each lookup on it in turn, left to right.

    With no lookups the messages come back with ``mid`` only. Lookup columns
    that clash with columns already present are rejected, as in ``with_flags``.
    """
    return reduce(with_flags, lookups, with_mid(messages))


def mid_unmatched(messages: DataFrame, flags: DataFrame) -> DataFrame:
    """Messages whose MID has no lookup row (a row with NULL country is a match)."""
    keys = flags.select(F.col("mid").alias("_mid")).where(F.col("_mid").isNotNull()).distinct()
    return messages.join(keys, messages["mid"] == keys["_mid"], "left_anti")

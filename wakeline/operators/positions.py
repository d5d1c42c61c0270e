"""Selection of dynamic position reports sent by ships."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.ids import (
    POSITION_REPORT_TYPES,
    SHIP_ID_PATTERN,
    is_nine_digit_ship_id,
    is_ship_id,
)


def is_position_report(
    types: Sequence[int] = POSITION_REPORT_TYPES, pattern: str = SHIP_ID_PATTERN
) -> Column:
    """Dynamic message type from a ship id; NULL type or id fails."""
    return F.col("msg_type").isin(list(types)) & is_ship_id("mmsi", pattern)


def position_reports(
    cleaned: DataFrame,
    types: Sequence[int] = POSITION_REPORT_TYPES,
    pattern: str = SHIP_ID_PATTERN,
) -> DataFrame:
    """Cleaned rows of the dynamic types whose decimal id starts with 2 to 7.

    The length of the id is not checked, so base stations whose leading zeros
    were lost pass; ``strict_position_reports`` removes them.
    """
    return cleaned.where(is_position_report(types, pattern))


def strict_position_reports(reports: DataFrame) -> DataFrame:
    """Position reports whose id has exactly nine digits with a ship MID."""
    return reports.where(is_nine_digit_ship_id("mmsi"))

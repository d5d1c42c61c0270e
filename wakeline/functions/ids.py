"""Rules on transmitter identifiers (MMSI) and the MID they carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message types that carry a dynamic position report: class A (1, 2, 3) and class B (18, 19).
POSITION_REPORT_TYPES = (1, 2, 3, 18, 19)
# Ship identifiers start with a digit from 2 to 7 when written in decimal.
SHIP_ID_PATTERN = "^[2-7]"
# A proper ship identifier has nine digits: MID first, then the vessel number.
NINE_DIGIT_MIN = 200_000_000
NINE_DIGIT_MAX = 799_999_999


def _col(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def mid_of(mmsi) -> Column:
    """The integer formed by the first three characters of the decimal id.

    Leading zeros are already lost in a numeric id, so base station 002570005
    arrives as 2570005 and gets MID 257. NULL stays NULL.
    """
    return F.substring(_col(mmsi).cast("string"), 1, 3).try_cast("int")


def is_ship_id(mmsi, pattern: str = SHIP_ID_PATTERN) -> Column:
    """True when the decimal id matches ``pattern``; length is not checked."""
    return _col(mmsi).cast("string").rlike(pattern)


def is_nine_digit_ship_id(mmsi) -> Column:
    """True for ids from 200000000 to 799999999: nine digits with a ship MID."""
    return _col(mmsi).between(NINE_DIGIT_MIN, NINE_DIGIT_MAX)

"""Message-time parsing and UTC calendar buckets that ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The message-time layout written by the decoder: day, month, year, time with milliseconds.
MESSAGE_TIME_FORMAT = "dd.MM.yyyy HH:mm:ss.SSS"
# The exact text shape accepted: two-digit day and month, four-digit year, three-digit milliseconds.
MESSAGE_TIME_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_message_time(text) -> Column:
    """Parse ``dd.MM.yyyy HH:mm:ss.SSS`` as a UTC instant, NULL when it does not fit.

    Text of any other shape, and impossible dates such as 31 February or
    year 0000, give NULL rather than an error. The explicit ``+0000`` offset
    makes the result independent of ``spark.sql.session.timeZone``.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")), F.lit(MESSAGE_TIME_FORMAT + " Z")
    )
    return F.when(text.rlike(MESSAGE_TIME_SHAPE) & (F.substring(text, 7, 4) != F.lit("0000")), parsed)


def utc_day(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))

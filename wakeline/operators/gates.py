"""Traffic through gates: stretches of a meridian that ships pass, such as a strait or a fairway."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import utc_day
from wakeline.operators.steps import MAX_SILENCE_HOURS


class Gate(NamedTuple):
    name: str
    lon: float
    lat_min: float
    lat_max: float


GATES = (Gate("fjord", 10.4, 58, 60), Gate("baltic", 16, 53, 60), Gate("reef", 180, -21, -12))


def _passage(gate: Gate) -> Column:
    """The gate's name and the direction in which a leg passes it; NULL if it does not."""
    start, end = F.col("from_lon"), F.col("to_lon")
    passed = F.lit(None)
    # Legs over 180° end beyond it, so the gate's meridian has a second number there.
    for turn in (-360.0, 0.0, 360.0):
        lon = F.lit(gate.lon + turn)
        lat = F.col("from_lat") + (lon - start) / (end - start) * (F.col("to_lat") - F.col("from_lat"))
        east, west = (start < lon) & (lon <= end), (end < lon) & (lon <= start)
        inside = F.when(east | west, lat.between(float(gate.lat_min), float(gate.lat_max)))
        passed = F.when(inside, F.when(east, "east").otherwise("west")).otherwise(passed)
    return F.when(passed.isNotNull(), F.struct(F.lit(gate.name).alias("gate"), passed.alias("direction")))


def gate_passages(legs: DataFrame, gates: Sequence[Gate] = GATES, max_hours: float = MAX_SILENCE_HOURS) -> DataFrame:
    """``gate, day, direction, passages, vessels`` per gate, UTC day and direction with a passage.

    ``legs`` are those of ``steps.route_legs``; longer ones than ``max_hours`` tell
    too little of the way taken. A leg that ends on a gate has passed it, one that
    starts there has not. The day is that of the leg's end.
    """
    lasts = F.unix_micros("to_ts") - F.unix_micros("from_ts")
    known = legs.where(lasts <= F.lit(int(max_hours * 3_600_000_000)))
    passed = F.array_compact(F.array(*(_passage(Gate(*gate)) for gate in gates)))
    passages = known.select("mmsi", utc_day("to_ts").alias("day"), F.inline(passed))
    # A vessel's passages are counted before vessels are, so a busy one is a single row.
    by_vessel = passages.groupBy("gate", "day", "direction", "mmsi").agg(F.count("*").alias("passages"))
    return by_vessel.groupBy("gate", "day", "direction").agg(
        F.sum("passages").alias("passages"), F.count("*").alias("vessels")
    )

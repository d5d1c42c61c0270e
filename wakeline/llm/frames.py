"""Small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.workspace import on_workers, work_root

BROADCAST_ROWS = 2_000_000


def whole_text(column: str = "text") -> Column:
    """A text column with null counted as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` alone, so that no other column of the input can clash."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), *more)


def settled(frame: DataFrame) -> DataFrame:
    """The rows written to the session's shared checkpoint folder, cut off from how they were made.

    Later steps then read the same rows even if executors are lost in between.
    """
    work_root(frame.sparkSession)
    return frame.checkpoint()


def small(frame: DataFrame, rows: int = BROADCAST_ROWS, width: Column | None = None) -> DataFrame:
    """The rows marked for broadcast if they are at most ``rows`` narrow ones, else as they are.

    ``width`` tells for how many narrow rows a row with an array counts. Beyond
    the limit Spark shuffles both sides of the join and splits skewed keys.
    ``frame`` is read to count it, so it should be settled or cheap.
    """
    total = frame.count() if width is None else frame.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(frame) if total <= rows else frame


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``ids``; all columns stay, and so do null ids."""
    dropped = settled(ids.select(F.col("doc_id").alias("dropped id")).dropna().distinct())
    return docs.join(small(dropped), F.col("doc_id") == F.col("dropped id"), "left_anti")

"""An archive of position reports that grows by one delivery at a time.

Every delivery is a snapshot table of its own, partitioned by the UTC day of the
messages. Loading it again replaces it whole, so nothing is ever doubled, and no
load reads or rewrites another delivery. Beside the reports lies a tally of each
delivery, a row per vessel and message day, which tells what arrived when
without opening the archive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import utc_day
from wakeline.sources import snapshots

TALLY = "delivery_day date, messages bigint, mmsi int, message_day date, reports bigint"


def load_delivery(archive: str, delivery: dt.date, messages: int, reports: DataFrame) -> None:
    """Put one delivery's position reports into the archive, in place of what was loaded for it before.

    ``messages`` is the number of raw messages that it had. The tally is published
    last; a delivery without one counts as not loaded.
    """
    spark = reports.sparkSession
    by_day = reports.withColumn("message_day", utc_day("ts"))
    path = snapshots.write_table(by_day.hint("rebalance", "message_day"), f"{archive}/reports/{delivery}", partition_by=["message_day"])
    written = spark.read.schema(by_day.schema).parquet(path)
    tally = written.groupBy("mmsi", "message_day").agg(F.count("*").alias("reports"))
    # A row of no vessel, so that a delivery without reports has a tally too.
    nothing = spark.range(1).select(F.lit(None).cast("int").alias("mmsi"), F.lit(None).cast("date").alias("message_day"), F.lit(0).alias("reports"))
    tally = tally.unionByName(nothing).select(F.lit(delivery).alias("delivery_day"), F.lit(messages).cast("bigint").alias("messages"), "*")
    snapshots.write_table(tally.coalesce(1), f"{archive}/tally/{delivery}")


def _newest(spark: SparkSession, archive: str, kind: str) -> dict[str, str]:
    """The current snapshot of every delivery."""
    return {path.rsplit("/", 2)[-2]: path for _, path in snapshots.published(spark, f"{archive}/{kind}/*")}


def read_tally(spark: SparkSession, archive: str) -> DataFrame:
    """Reports of each delivery by vessel and message day, with the delivery's number of messages in every row."""
    paths = _newest(spark, archive, "tally").values()
    return spark.read.schema(TALLY).parquet(*paths) if paths else spark.createDataFrame([], TALLY)


def read_archive(spark: SparkSession, archive: str, day: dt.date | None = None) -> DataFrame:
    """All archived position reports, or those of one UTC day, for which no file of another day is opened."""
    tables = _newest(spark, archive, "reports")
    if not tables:
        raise FileNotFoundError(f"no delivery was loaded into {archive}")
    reports = spark.read.option("recursiveFileLookup", "true").parquet(*tables.values())
    if day is None:
        return reports
    # Few deliveries have reports of a given day; their tallies tell which.
    held = read_tally(spark, archive).where(F.col("message_day") == F.lit(day)).select("delivery_day").distinct().collect()
    folders = [f"{tables[str(row[0])]}/message_day={day}" for row in held]
    return spark.read.schema(reports.schema).parquet(*folders) if folders else reports.limit(0)


def deliveries(tally: DataFrame) -> DataFrame:
    """``delivery_day, messages, reports, late_reports, message_days, vessels, new_vessels`` of each delivery.

    Late reports are of an earlier UTC day than their delivery. New vessels have no
    report in an earlier delivery.
    """
    late = F.when(F.col("message_day") < F.col("delivery_day"), F.col("reports")).otherwise(0)
    first = tally.where("mmsi is not null").groupBy("mmsi").agg(F.min("delivery_day").alias("delivery_day"))
    new = first.groupBy("delivery_day").agg(F.count("*").alias("new_vessels"))
    totals = tally.groupBy("delivery_day").agg(
        F.max("messages").alias("messages"),
        F.sum("reports").alias("reports"),
        F.sum(late).alias("late_reports"),
        F.count_distinct("message_day").alias("message_days"),
        F.count_distinct("mmsi").alias("vessels"),
    )
    return totals.join(new, "delivery_day", "left").withColumn("new_vessels", F.coalesce("new_vessels", F.lit(0).cast("bigint")))

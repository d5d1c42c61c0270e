"""The daily load: one delivery of the feed at a time into a lasting archive.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import utc_day
from wakeline.operators.enrich import with_flags, with_mid
from wakeline.operators.positions import position_reports
from wakeline.operators.quality import clean_messages
from wakeline.plans import common
from wakeline.sources import archive, schemas, snapshots
from wakeline.sources.workspace import job_dir


def archive_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where ``daily_archive`` keeps the reports of ``tables_dir``."""
    return f"{job_dir(spark, 'archive', tables_dir)}/archive"


def daily_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the archive up to date and return what each delivery held.

    A delivery is what the collector stored on one UTC day. Those that are missing
    from the archive or have grown since they were loaded are loaded, oldest first.
    At the end the newest one is loaded again, for what came in meanwhile.
    """
    folder = archive_folder(spark, tables_dir)
    tables = common.tables(spark, tables_dir)
    messages = tables.messages().withColumn("delivery_day", utc_day("received_at"))

    def load(day: dt.date, delivered: DataFrame) -> None:
        reports = position_reports(clean_messages(with_flags(with_mid(delivered), tables.flags())))
        archive.load_delivery(folder, day, delivered.count(), reports)

    # One row for each day of the feed.
    arrived = dict(messages.groupBy("delivery_day").count().collect())
    loaded = dict(archive.read_tally(spark, folder).select("delivery_day", "messages").distinct().collect())
    due = sorted(day for day, count in arrived.items() if loaded.get(day) != count)
    if due:
        # Files of the feed may hold several deliveries: those due are told apart in one pass, and each is then read alone.
        apart = snapshots.new_snapshot(f"{folder}/due")
        wanted = messages.where(F.col("delivery_day").isin(due)).hint("rebalance", "delivery_day")
        wanted.write.partitionBy("delivery_day").parquet(apart)
        for day in due:
            load(day, spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(f"{apart}/delivery_day={day}"))
        snapshots.discard(spark, apart)
    if arrived:
        newest = max(arrived)
        load(newest, messages.where(F.col("delivery_day") == F.lit(newest)).drop("delivery_day"))
    return archive.deliveries(archive.read_tally(spark, folder))


DAILY_ARCHIVE_SQL = common.POSITION_REPORTS_CTE + """
, delivered AS (SELECT CAST(received_at AS DATE) AS delivery_day, count(*) AS messages FROM ais_messages GROUP BY 1),
r AS (SELECT mmsi, CAST(ts AS DATE) AS message_day, CAST(received_at AS DATE) AS delivery_day FROM p),
first AS (SELECT mmsi, min(delivery_day) AS delivery_day FROM r GROUP BY mmsi)
SELECT delivery_day, messages, count(r.mmsi) AS reports, count(*) FILTER (WHERE message_day < delivery_day) AS late_reports,
       count(DISTINCT message_day) AS message_days, count(DISTINCT r.mmsi) AS vessels,
       (SELECT count(*) FROM first WHERE first.delivery_day = d.delivery_day) AS new_vessels
FROM delivered d LEFT JOIN r USING (delivery_day) GROUP BY delivery_day, messages
"""

"""Streaming jobs: the batch analyses kept current as message files arrive.

Each ``stream_*`` job of ``(spark, tables_dir)`` streams the message files of
``tables_dir`` (``ais_messages.parquet``, a file or a folder of files) with
the flag lookup and watch lists read as static tables. It processes
everything available, checkpointing under the session's shared folder, and
returns the resulting table. Run again, it resumes from its checkpoint and
picks up only files that arrived since.

The ``run_*`` functions take an explicit source folder, output and
checkpoint and a trigger, for deployment as long-running queries.

Stateless jobs append to a Parquet file sink, which commits each batch
exactly once. Aggregates by vessel keep their state in Spark's state store (part
of the checkpoint) and publish their table after every micro-batch. Hourly
density has no such bound, so each micro-batch appends its own counts and
readers add them up. No result depends on arrival order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_km
from wakeline.functions.ids import POSITION_REPORT_TYPES, is_ship_id
from wakeline.functions.times import parse_message_time, utc_hour
from wakeline.operators import enrich, quality, search, tracks
from wakeline.operators.fleet import KMH_PER_KNOT
from wakeline.operators.layers import with_cells
from wakeline.operators.positions import position_reports
from wakeline.plans import common
from wakeline.plans.search import DEFAULT_BOX, DEFAULT_FLAG_TEXT
from wakeline.sources import schemas, snapshots
from wakeline.sources.readers import Source, Tables
from wakeline.sources.workspace import job_dir
from wakeline.streaming import feeds

POSITION_REPORT = "position_report"

Transform = Callable[[DataFrame], DataFrame]


def stream_position_reports(messages: DataFrame, flags: DataFrame) -> DataFrame:
    """Position reports of a message stream, made exactly as the batch preparation makes them."""
    return position_reports(quality.clean_messages(enrich.with_flags(enrich.with_mid(messages), flags)))


def run_append(
    spark: SparkSession,
    source: str | Source,
    transform: Transform,
    output: str,
    checkpoint: str,
    partition_by=None,
    once: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
):
    """Stream ``source`` through ``transform`` and append the rows to ``output``."""
    messages = feeds.read_message_stream(spark, source, max_files_per_trigger)
    return feeds.append_to_files(
        transform(messages), output, checkpoint, partition_by=partition_by, once=once, interval=interval
    )


# Cleaning: position reports and quarantined rows in one sink, partitioned by outcome.


def labelled_stream(messages: DataFrame, flags: DataFrame) -> DataFrame:
    """Enriched messages labelled ``position_report`` or with their reject reason.

    Clean rows that are not position reports are not landed.
    """
    enriched = enrich.with_flags(enrich.with_mid(messages), flags)
    report = F.col("msg_type").isin(list(POSITION_REPORT_TYPES)) & is_ship_id(F.col("mmsi").try_cast("int"))
    outcome = F.coalesce(quality.rejection_reason(), F.when(report, F.lit(POSITION_REPORT)))
    return (
        enriched.withColumn("outcome", outcome)
        .where(F.col("outcome").isNotNull())
        .withColumn("ts", parse_message_time("Timestamp"))
    )


def run_cleaning(spark: SparkSession, source: str, flags: DataFrame, output: str, checkpoint: str, **trigger):
    """Land position reports and quarantined rows of arriving files, each exactly once."""
    return run_append(
        spark, source, lambda m: labelled_stream(m, flags), output, checkpoint, partition_by=["outcome"], **trigger
    )


def read_landed_positions(spark: SparkSession, output: str, like: DataFrame | None = None) -> DataFrame:
    """The landed position-report table of a cleaning stream."""
    rows = feeds.read_appended(spark, output, like).where(F.col("outcome") == POSITION_REPORT).drop("outcome")
    return quality.typed_and_timed(rows)


def read_landed_rejects(spark: SparkSession, output: str, like: DataFrame | None = None) -> DataFrame:
    """The quarantine table of a cleaning stream."""
    rows = feeds.read_appended(spark, output, like).where(F.col("outcome") != POSITION_REPORT)
    return rows.select(*quality.REJECT_COLUMNS, F.col("outcome").alias("reason"))


# Alert feeds: stateless filters appended to a sink.


def area_alerts(reports: DataFrame, text: str, lat_min: float, lat_max: float, lon_min: float, lon_max: float):
    return search.search_bbox(search.search_flag(reports, text), lat_min, lat_max, lon_min, lon_max)


def run_area_alerts(spark, source, flags, output, checkpoint, text=DEFAULT_FLAG_TEXT, box=DEFAULT_BOX, **trigger):
    """Append arriving position reports of a flag inside a box to ``output``."""
    return run_append(
        spark, source, lambda m: area_alerts(stream_position_reports(m, flags), text, *box), output, checkpoint,
        **trigger,
    )


def run_watch_list_hits(spark, source, flags, watch_lists, output, checkpoint, **trigger):
    """Append arriving position reports of listed vessels, tagged with each list, to ``output``."""
    return run_append(
        spark, source, lambda m: search.watch_list_hits(stream_position_reports(m, flags), watch_lists),
        output, checkpoint, **trigger,
    )


# Aggregates by vessel: the state of each vessel, and the table made of all states.


def vessel_flag_state(reports: DataFrame) -> DataFrame:
    return reports.groupBy("mmsi").agg(F.min("country").alias("country"))


def flag_counts(state: DataFrame) -> DataFrame:
    return state.groupBy("country").agg(F.count(F.lit(1)).alias("vessel_count"))


def speed_state(reports: DataFrame, factor: float = KMH_PER_KNOT) -> DataFrame:
    return (
        reports.where(F.col("speed").isNotNull())
        .groupBy("mmsi")
        .agg(F.sum(F.col("speed") * F.lit(factor)).alias("total"), F.count(F.lit(1)).alias("n"))
    )


def mean_speeds(state: DataFrame) -> DataFrame:
    return state.select("mmsi", F.round(F.try_divide("total", "n"), 2).alias("avg_speed_kmh"))


def latest_state(reports: DataFrame) -> DataFrame:
    timed = F.when(F.col("ts").isNotNull(), F.struct(*tracks.FIX_ORDER))
    return reports.groupBy("mmsi").agg(F.max(timed).alias("fix"), F.min("country").alias("country"))


def latest_rows(state: DataFrame) -> DataFrame:
    return state.where(F.col("fix").isNotNull()).select(
        "mmsi", *[F.col(f"fix.{c}").alias(c) for c in tracks.FIX_ORDER], "country"
    )


def ends_state(reports: DataFrame) -> DataFrame:
    timed = F.when(F.col("ts").isNotNull(), F.struct("ts", "lat", "lon"))
    return reports.groupBy("mmsi").agg(
        F.min(timed).alias("first"), F.max(timed).alias("last"), F.min("country").alias("country")
    )


def displacement_rows(state: DataFrame) -> DataFrame:
    return state.where(F.col("first").isNotNull()).select(
        "mmsi",
        F.col("first.ts").alias("first_ts"),
        F.col("first.lat").alias("first_lat"),
        F.col("first.lon").alias("first_lon"),
        "country",
        F.col("last.ts").alias("last_ts"),
        F.col("last.lat").alias("last_lat"),
        F.col("last.lon").alias("last_lon"),
        F.round(haversine_km("first.lat", "first.lon", "last.lat", "last.lon"), 2).alias("distance_km"),
    )


# Each aggregate by vessel: its state, and the table made of all states.
AGGREGATES = {
    "vessels_per_flag": (vessel_flag_state, flag_counts),
    "avg_speed": (speed_state, mean_speeds),
    "latest_position": (latest_state, latest_rows),
    "vessel_displacement": (ends_state, displacement_rows),
}


def run_report_aggregate(
    spark, name: str, source: str | Source, flags: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, **trigger,
):
    """Keep one of ``AGGREGATES`` over the position reports of arriving files as snapshot table ``output``."""
    state, finish = AGGREGATES[name]
    reports = stream_position_reports(feeds.read_message_stream(spark, source, max_files_per_trigger), flags)
    return feeds.publish_state(state(reports), finish, output, checkpoint, **trigger)


# Hourly density: counts of each micro-batch, added up by readers.


def hourly_counts(reports: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Reports by UTC hour, cell and vessel, from which distinct vessels follow exactly."""
    timed = reports.where(F.col("ts").isNotNull()).withColumn("hour", utc_hour("ts"))
    return with_cells(timed, cell_deg).groupBy("hour", "cell_lat", "cell_lon", "mmsi").agg(F.count(F.lit(1)).alias("fixes"))


def hourly_cells(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "cell_lat", "cell_lon").agg(
        F.sum("fixes").alias("fixes"), F.count_distinct("mmsi").alias("vessels")
    )


def run_hourly_density(
    spark, source: str | Source, flags: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, **trigger,
):
    """Append hourly counts of arriving position reports to ``output``; ``read_hourly_density`` adds them up."""
    reports = stream_position_reports(feeds.read_message_stream(spark, source, max_files_per_trigger), flags)
    return feeds.append_counts(reports, hourly_counts, output, checkpoint, **trigger)


def read_hourly_density(spark: SparkSession, output: str) -> DataFrame:
    """Reports and vessels per UTC hour and grid cell, of all that has arrived."""
    return hourly_cells(feeds.read_counts(spark, output))


# Jobs of (spark, tables_dir).


def _paths(spark: SparkSession, job: str, tables_dir: str | Source) -> tuple[Source, str, str]:
    base = job_dir(spark, job, tables_dir)
    source = Source.of(tables_dir).table(schemas.MESSAGES_TABLE)
    return source, f"{base}/output", f"{base}/checkpoint"


def _cleaning(spark: SparkSession, tables_dir: str) -> str:
    source, output, checkpoint = _paths(spark, "stream_cleaning", tables_dir)
    run_cleaning(spark, source, Tables(spark, tables_dir).flags(), output, checkpoint)
    return output


def _labelled_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labelled_stream(t.messages(), t.flags())


def stream_clean_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean arriving messages continuously and append position reports to the landed table."""
    return read_landed_positions(spark, _cleaning(spark, tables_dir), _labelled_columns(spark, tables_dir))


def stream_cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine arriving messages that fail cleaning, each with its reason."""
    return read_landed_rejects(spark, _cleaning(spark, tables_dir), _labelled_columns(spark, tables_dir))


def stream_area_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert on arriving position reports of a flag inside a watched box."""
    source, output, checkpoint = _paths(spark, "stream_area_alerts", tables_dir)
    run_area_alerts(spark, source, Tables(spark, tables_dir).flags(), output, checkpoint)
    return feeds.read_appended(spark, output)


def stream_watch_list_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert on arriving position reports of vessels on any watch list, tagged with the list."""
    source, output, checkpoint = _paths(spark, "stream_watch_list_hits", tables_dir)
    t = Tables(spark, tables_dir)
    run_watch_list_hits(spark, source, t.flags(), t.watch_lists(), output, checkpoint)
    return feeds.read_appended(spark, output)


def _aggregate_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    source, output, checkpoint = _paths(spark, f"stream_{name}", tables_dir)
    run_report_aggregate(spark, name, source, Tables(spark, tables_dir).flags(), output, checkpoint)
    return snapshots.read_table(spark, output)


def stream_vessels_per_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vessels per flag kept current; a vessel moves when a smaller country arrives."""
    return _aggregate_job(spark, tables_dir, "vessels_per_flag")


def stream_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reported speed per vessel kept current, rounded only in the output."""
    return _aggregate_job(spark, tables_dir, "avg_speed")


def stream_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's latest position, upserted as messages arrive; late rows win only by time."""
    return _aggregate_job(spark, tables_dir, "latest_position")


def stream_vessel_displacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's first and last fix and displacement, whatever the arrival order."""
    return _aggregate_job(spark, tables_dir, "vessel_displacement")


def stream_hourly_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly grid-cell traffic kept current; late rows count in the hour of their time."""
    source, output, checkpoint = _paths(spark, "stream_hourly_density", tables_dir)
    run_hourly_density(spark, source, Tables(spark, tables_dir).flags(), output, checkpoint)
    return read_hourly_density(spark, output)


STREAM_AREA_ALERTS_SQL = common.POSITION_REPORTS_CTE + """
SELECT * FROM p
WHERE contains(lower(country), 'norv') AND lat BETWEEN 56 AND 61 AND lon BETWEEN 9 AND 11
"""

STREAM_WATCH_LIST_HITS_SQL = common.POSITION_REPORTS_CTE + """
SELECT p.*, w.list_name FROM p
JOIN (SELECT DISTINCT list_name, mmsi FROM watch_lists WHERE mmsi IS NOT NULL) w ON p.mmsi = w.mmsi
"""

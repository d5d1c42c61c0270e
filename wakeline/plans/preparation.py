"""Preparation jobs: load, enrich, clean, quarantine and land the position reports.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import parse_message_time
from wakeline.operators import enrich, fleet, positions, profiles, quality
from wakeline.plans import common
from wakeline.sources import snapshots
from wakeline.sources.workspace import job_dir

CLEANING_TABLE = "cleaning"


def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with declared types, bound by name, plus the MID of each id."""
    return common.loaded_messages(spark, tables_dir)


def enrich_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message with the flag state of its MID; unknown MIDs keep NULL."""
    return common.enriched_messages(spark, tables_dir)


def clean_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched messages that pass the type and range rules, typed, time parsed."""
    return common.cleaned_messages(spark, tables_dir)


def land_cleaning(enriched: DataFrame, table: str) -> str:
    """Write cleaned rows and quarantined rows from one pass, as one snapshot.

    Every enriched row is labelled with its outcome (``kept`` or the first
    rule it fails), its time is parsed, and the whole is written once,
    partitioned by whether it is kept. One partition is the cleaned table and
    the other the quarantine; readers prune to the one they need, and a task
    writes at most two files. The raw feed is scanned once.
    """
    return snapshots.write_table(_labelled(enriched), table, partition_by=["kept"])


def _labelled(enriched: DataFrame) -> DataFrame:
    labelled = quality.with_outcome(enriched).withColumn("ts", parse_message_time("Timestamp"))
    return labelled.withColumn("kept", F.col("outcome") == quality.KEPT)


def read_cleaned(enriched: DataFrame, snapshot: str) -> DataFrame:
    """The cleaned table of a cleaning snapshot, with the columns of ``clean_messages``.

    ``enriched`` gives the columns only; a feed without rows leaves no file to tell them.
    """
    rows = enriched.sparkSession.read.schema(_labelled(enriched).schema).parquet(snapshot)
    kept = rows.where("kept").drop("outcome", "kept")
    return quality.typed_and_timed(kept)


def read_quarantine(enriched: DataFrame, snapshot: str) -> DataFrame:
    """The quarantined rows of a cleaning snapshot: raw values and the reason."""
    rows = enriched.sparkSession.read.schema(_labelled(enriched).schema).parquet(snapshot).where("not kept")
    return rows.select(*quality.REJECT_COLUMNS, F.col("outcome").alias("reason"))


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the rows cleaning drops, each with the first rule it fails.

    The job writes the cleaned table and the quarantine beside it and returns
    the quarantine as written.
    """
    table = f"{job_dir(spark, 'cleaning', tables_dir)}/{CLEANING_TABLE}"
    enriched = common.enriched_messages(spark, tables_dir)
    return read_quarantine(enriched, land_cleaning(enriched, table))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and transmitters per cleaning outcome: kept or the rule that rejects."""
    return quality.cleaning_summary(common.enriched_messages(spark, tables_dir))


def unparsable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct message-time texts that do not parse, with how many rows carry each."""
    return quality.unparsable_times(common.tables(spark, tables_dir).messages())


def flag_lookup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MIDs listed more than once in the flag lookup, which would repeat messages."""
    return profiles.flag_lookup_check(common.tables(spark, tables_dir).flags())


def message_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, clean rows, position reports and transmitters per message type."""
    return profiles.message_type_profile(common.tables(spark, tables_dir).messages())


def prepare_position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the position reports once as a table every analysis can read.

    Each run writes a new snapshot and publishes it when complete, so a rerun
    replaces the table whole and a failed run leaves the previous one readable.
    Each task sorts its rows by vessel and time before writing, a local sort
    with no shuffle, so Parquet row-group statistics on ``mmsi`` stay narrow
    and vessel searches over the table skip most row groups. Returns the
    table as published.
    """
    reports = common.computed_position_reports(spark, tables_dir).sortWithinPartitions("mmsi", "ts")
    snapshot = snapshots.write_table(reports, common.landed_reports_table(spark, tables_dir))
    return spark.read.parquet(snapshot)


def strict_position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position reports of proper nine-digit ship ids only."""
    return positions.strict_position_reports(common.position_reports(spark, tables_dir))


def unknown_flag_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ships whose MID is missing from the flag lookup, with their report counts."""
    flags = common.tables(spark, tables_dir).flags()
    reports = common.position_reports(spark, tables_dir)
    return fleet.unknown_flag_vessels(enrich.mid_unmatched(reports, flags))


LOAD_MESSAGES_SQL = """
SELECT *, TRY_CAST(substr(CAST(mmsi AS VARCHAR), 1, 3) AS INTEGER) AS mid FROM ais_messages
"""

ENRICH_MESSAGES_SQL = common.POSITION_REPORTS_CTE + """
SELECT * FROM enriched
"""

CLEAN_MESSAGES_SQL = common.POSITION_REPORTS_CTE + """
SELECT * FROM cleaned
"""

CLEANING_REJECTS_SQL = common.POSITION_REPORTS_CTE + """
SELECT mmsi, mid, msg_type, lat, lon, speed, course, Timestamp, station, received_at, country, reason
FROM outcomes WHERE reason IS NOT NULL
"""

CLEANING_SUMMARY_SQL = common.POSITION_REPORTS_CTE + """
SELECT coalesce(reason, 'kept') AS outcome, count(*) AS row_count, count(DISTINCT mmsi) AS transmitters
FROM outcomes GROUP BY 1
"""

UNPARSABLE_TIMES_SQL = r"""
SELECT Timestamp AS timestamp_text, count(*) AS row_count
FROM ais_messages
WHERE NOT coalesce(regexp_full_match(Timestamp,
        '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
      AND substr(Timestamp, 7, 4) <> '0000'
      AND try_strptime(Timestamp, '%d.%m.%Y %H:%M:%S.%g') IS NOT NULL, false)
GROUP BY 1
"""

FLAG_LOOKUP_CHECK_SQL = """
SELECT mid, count(*) AS row_count,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries
FROM mid_flags GROUP BY mid HAVING count(*) > 1
"""

MESSAGE_TYPE_PROFILE_SQL = """
WITH r AS (
    SELECT msg_type, mmsi,
        msg_type IS NOT NULL
        AND coalesce(NOT isnan(lon) AND lon BETWEEN -180 AND 180, false)
        AND coalesce(NOT isnan(lat) AND lat BETWEEN -90 AND 90, false)
        AND coalesce(NOT isnan(speed) AND speed >= 0 AND speed < 102.2, false)
        AND coalesce(NOT isnan(course) AND course BETWEEN 0 AND 360, false) AS clean
    FROM ais_messages
)
SELECT msg_type, count(*) AS raw_rows,
    count(*) FILTER (WHERE clean) AS clean_rows,
    count(*) FILTER (WHERE clean AND msg_type IN (1, 2, 3, 18, 19)
        AND coalesce(regexp_matches(CAST(TRY_CAST(mmsi AS INTEGER) AS VARCHAR), '^[2-7]'), false))
        AS position_reports,
    count(DISTINCT mmsi) AS transmitters
FROM r GROUP BY msg_type
"""

PREPARE_POSITION_REPORTS_SQL = common.POSITION_REPORTS_CTE + """
SELECT * FROM p
"""

STRICT_POSITION_REPORTS_SQL = common.POSITION_REPORTS_CTE + """
SELECT * FROM p WHERE mmsi BETWEEN 200000000 AND 799999999
"""

UNKNOWN_FLAG_VESSELS_SQL = common.POSITION_REPORTS_CTE + """
SELECT mmsi, mid, count(*) AS report_count
FROM p WHERE mid NOT IN (SELECT mid FROM mid_flags WHERE mid IS NOT NULL)
GROUP BY mmsi, mid
"""

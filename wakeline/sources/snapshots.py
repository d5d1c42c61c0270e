"""Tables replaced whole on every write, readable throughout.

A table is a folder of snapshot folders, ``v-<version>-<token>``. A writer
fills a new snapshot with ordinary Spark writes and then creates the marker
``_PUBLISHED`` inside it; readers take the newest marked snapshot. A failed
or running write therefore never shows, and the previous snapshot stays
readable until the new one is complete. Nothing published is deleted: earlier
snapshots are left for a retention job to remove.

File operations go through the Hadoop ``FileSystem`` of the path, so the
same code works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"
PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_snapshot(table: str, version: int | None = None) -> str:
    """Path of a fresh, unpublished snapshot folder of ``table``.

    ``version`` orders snapshots; by default it is the current time in
    nanoseconds, so a later run wins. A random token keeps two attempts at the
    same version apart.
    """
    if version is None:
        version = time.time_ns()
    return f"{table.rstrip('/')}/{PREFIX}{version:020d}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, snapshot: str) -> None:
    """Mark a fully written snapshot as the table's current content."""
    fs, path = _fs(spark, snapshot)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, MARKER)
    fs.create(marker, True).close()


def discard(spark: SparkSession, snapshot: str) -> None:
    """Remove a folder from ``new_snapshot`` that its own run filled, never published and no longer needs."""
    fs, path = _fs(spark, snapshot)
    fs.delete(path, True)


def _published(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Published snapshots found with one glob over their markers, oldest first."""
    fs, path = _fs(spark, table)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.toString()}/{PREFIX}*/{MARKER}")
    statuses = fs.globStatus(pattern)
    found = []
    for status in statuses or []:
        folder = status.getPath().getParent()
        version = int(folder.getName()[len(PREFIX):].split("-")[0])
        found.append((version, folder.toString()))
    return sorted(found)


def published(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """All published snapshots of ``table`` as (version, path), oldest first."""
    return _published(spark, table)


def superseded(spark: SparkSession, table: str, keep: int = 1) -> list[str]:
    """Published snapshots older than the newest ``keep``, for a retention job to remove.

    Nothing is deleted here; the caller decides when readers no longer need
    them. Unpublished folders are not listed: they may belong to a write in
    progress.
    """
    if keep < 1:
        raise ValueError("keep at least the newest snapshot")
    found = _published(spark, table)
    return [path for _, path in found[:-keep]] if len(found) > keep else []


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """Path of the newest published snapshot, or None if there is none."""
    found = _published(spark, table)
    return found[-1][1] if found else None


def write_table(df: DataFrame, table: str, version: int | None = None, partition_by=None) -> str:
    """Write ``df`` as a new snapshot of ``table`` and publish it; return its path."""
    snapshot = new_snapshot(table, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snapshot)
    publish(df.sparkSession, snapshot)
    return snapshot


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest published snapshot of ``table``."""
    snapshot = latest_snapshot(spark, table)
    if snapshot is None:
        raise FileNotFoundError(f"no published snapshot under {table}")
    return spark.read.parquet(snapshot)

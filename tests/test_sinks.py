"""Snapshot tables, point layers and the cleaning split: writes that replace whole."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from wakeline.operators import quality
from wakeline.plans import common, layers, preparation
from wakeline.sources import snapshots


def test_snapshot_replaces_whole_and_ignores_unpublished(spark, scratch):
    table = os.path.join(scratch, "t")
    with pytest.raises(FileNotFoundError):
        snapshots.read_table(spark, table)
    snapshots.write_table(spark.range(3), table)
    snapshots.write_table(spark.range(5), table)
    assert snapshots.read_table(spark, table).count() == 5
    # A write that never got published stays invisible.
    spark.range(7).write.parquet(snapshots.new_snapshot(table))
    assert snapshots.read_table(spark, table).count() == 5


def test_the_highest_version_is_read_whatever_the_order_of_writes(spark, scratch):
    table = os.path.join(scratch, "t")
    snapshots.write_table(spark.range(2), table, version=4)
    snapshots.write_table(spark.range(3), table, version=1)
    assert snapshots.read_table(spark, table).count() == 2


def test_export_rerun_replaces_layer(spark):
    tables_dir = oracle.data_dir("sf0.001")
    first = layers.export_point_layer(spark, tables_dir).count()
    second = layers.export_point_layer(spark, tables_dir).count()
    assert first == second > 0


def test_cleaning_snapshot_splits_every_row_once(spark, scratch):
    tables_dir = oracle.data_dir("odd")
    enriched = common.enriched_messages(spark, tables_dir)
    snapshot = preparation.land_cleaning(enriched, os.path.join(scratch, "cleaning"))
    cleaned = preparation.read_cleaned(enriched, snapshot)
    rejects = preparation.read_quarantine(enriched, snapshot)
    assert cleaned.count() + rejects.count() == enriched.count()
    oracle.assert_matches(cleaned, preparation.CLEAN_MESSAGES_SQL, tables_dir)
    assert cleaned.columns == quality.clean_messages(enriched).columns


def test_prepare_rerun_gives_same_rows(spark):
    tables_dir = oracle.data_dir("sf0.001")
    a = preparation.prepare_position_reports(spark, tables_dir)
    b = preparation.prepare_position_reports(spark, tables_dir)
    assert a.count() == b.count() == common.position_reports(spark, tables_dir).count()
    assert a.where(F.col("mmsi").isNull()).count() == 0


def test_superseded_snapshots_are_listed_not_deleted(spark, scratch):
    table = os.path.join(scratch, "t")
    first = snapshots.write_table(spark.range(1), table)
    second = snapshots.write_table(spark.range(2), table)
    third = snapshots.write_table(spark.range(3), table)
    old = [p.rstrip("/").split("/")[-1] for p in snapshots.superseded(spark, table, keep=1)]
    assert old == [first.split("/")[-1], second.split("/")[-1]]
    assert snapshots.superseded(spark, table, keep=3) == []
    assert snapshots.read_table(spark, table).count() == 3
    assert os.path.isdir(first) and os.path.isdir(third)

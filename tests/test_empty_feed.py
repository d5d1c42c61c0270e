"""Jobs over a feed without any message, and text formats as input."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

import oracle
from wakeline.operators.areas import match_areas
from wakeline.plans import archive, layers, preparation, tracks
from wakeline.sources import readers
from wakeline.streaming import jobs


@pytest.fixture
def empty_tables(spark, scratch):
    source = oracle.data_dir("sf0.001")
    for name in ("mid_flags", "watch_lists", "search_areas", "ports"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), scratch)
    messages = spark.read.parquet(os.path.join(source, "ais_messages.parquet"))
    messages.limit(0).write.parquet(os.path.join(scratch, "ais_messages.parquet"))
    return scratch


@pytest.mark.parametrize(
    "job",
    [
        preparation.cleaning_rejects, preparation.prepare_position_reports, tracks.vessel_displacement,
        jobs.stream_clean_positions, jobs.stream_cleaning_rejects, jobs.stream_hourly_density, jobs.stream_avg_speed,
        
        
        layers.map_tiles, archive.daily_archive,
    ],
)
def test_a_feed_without_messages_gives_an_empty_result(spark, empty_tables, job):
    result = job(spark, empty_tables)
    assert result.collect() == []
    assert result.columns == job(spark, oracle.data_dir("sf0.001")).columns


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_a_crossing_box_with_both_edges_in_one_cell_counts_a_fix_once(spark, broadcast_rows):
    box = spark.createDataFrame([(1, 50.0, 60.0, 10.5, 10.2)], "area_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    fixes = spark.createDataFrame([(1, 55.0, 10.1), (2, 55.0, 10.3), (3, 55.0, 10.7), (4, 55.0, -179.0)], "mmsi int, lat double, lon double")
    found = match_areas(fixes, box, broadcast_rows=broadcast_rows)
    assert sorted(r.mmsi for r in found.collect()) == [1, 3, 4]


def test_csv_files_with_another_column_order_never_swap_values(spark, scratch):
    columns = {name: "1" for name in readers.schemas.REQUIRED_MESSAGE_COLUMNS} | {"lat": "50", "lon": "9"}
    for k, names in enumerate((list(columns), list(reversed(columns)))):
        with open(os.path.join(scratch, f"{k}.csv"), "w") as file:
            file.write(",".join(names) + "\n" + ",".join(columns[n] for n in names) + "\n")
    both = readers.read_messages(spark, scratch, "csv")
    assert [tuple(r) for r in both.select("lat", "lon").collect()] == [(50.0, 9.0)] * 2
    one = readers.read_messages(spark, os.path.join(scratch, "1.csv"), "csv")
    assert [tuple(r) for r in one.select("lat", "lon").collect()] == [(50.0, 9.0)]


def test_json_binds_by_name(spark, scratch):
    source = readers.read_messages(spark, os.path.join(oracle.data_dir("sf0.001"), "ais_messages.parquet"))
    source.where(F.col("mmsi").isNotNull()).write.json(os.path.join(scratch, "feed"))
    back = readers.read_messages(spark, os.path.join(scratch, "feed"), "json")
    sums = [F.sum("mmsi"), F.count("lat"), F.count("Timestamp"), F.count("*")]
    assert back.agg(*sums).first() == source.where(F.col("mmsi").isNotNull()).agg(*sums).first()

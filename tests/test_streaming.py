"""Streams over files arriving in pieces: restarts and arrival order must not change results."""

import glob
import os
import shutil
import tempfile

import pytest

import oracle
from wakeline.plans import layers, preparation, tracks
from wakeline.sources import snapshots
from wakeline.sources.readers import read_flags, read_watch_lists
from wakeline.streaming import jobs

SCALE = "odd"


@pytest.fixture(scope="module")
def pieces(spark):
    """The message table cut into six files by arrival time."""
    folder = tempfile.mkdtemp(prefix="wakeline-pieces-")
    source = os.path.join(oracle.data_dir(SCALE), "ais_messages.parquet")
    spark.read.parquet(source).repartitionByRange(6, "received_at").write.parquet(f"{folder}/all")
    files = sorted(glob.glob(f"{folder}/all/part-*.parquet"))
    assert len(files) == 6
    return files


@pytest.fixture(scope="module")
def flags(spark):
    return read_flags(spark, os.path.join(oracle.data_dir(SCALE), "mid_flags.parquet"))


def land(files, landing, start):
    """Copy files into the landing folder as arrivals, one second apart in that order."""
    import time

    now = time.time()
    for i, path in enumerate(files):
        target = os.path.join(landing, f"m{start + i:04d}.parquet")
        shutil.copy(path, target)
        stamp = now - 3600 + (start + i)
        os.utime(target, (stamp, stamp))


def test_cleaning_survives_restart_without_loss_or_repeat(spark, pieces, flags):
    base = tempfile.mkdtemp(prefix="wakeline-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    output, checkpoint = os.path.join(base, "out"), os.path.join(base, "ck")
    land(pieces[:3], landing, 0)
    jobs.run_cleaning(spark, landing, flags, output, checkpoint, max_files_per_trigger=1)
    land(pieces[3:], landing, 3)
    jobs.run_cleaning(spark, landing, flags, output, checkpoint, max_files_per_trigger=2)
    tables_dir = oracle.data_dir(SCALE)
    oracle.assert_matches(jobs.read_landed_positions(spark, output), preparation.PREPARE_POSITION_REPORTS_SQL, tables_dir)
    oracle.assert_matches(jobs.read_landed_rejects(spark, output), preparation.CLEANING_REJECTS_SQL, tables_dir)
    # A third run with nothing new adds nothing.
    jobs.run_cleaning(spark, landing, flags, output, checkpoint)
    oracle.assert_matches(jobs.read_landed_positions(spark, output), preparation.PREPARE_POSITION_REPORTS_SQL, tables_dir)


AGGREGATE_SQL = {
    "latest_position": tracks.LATEST_POSITION_SQL,
    "vessel_displacement": tracks.VESSEL_DISPLACEMENT_SINGLE_SQL,
}


@pytest.mark.parametrize("name", sorted(AGGREGATE_SQL))
def test_running_aggregates_ignore_arrival_order(spark, pieces, flags, name):
    base = tempfile.mkdtemp(prefix="wakeline-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    output, checkpoint = os.path.join(base, "out"), os.path.join(base, "ck")
    newest_first = list(reversed(pieces))
    land(newest_first[:4], landing, 0)
    jobs.run_report_aggregate(spark, name, landing, flags, output, checkpoint, max_files_per_trigger=2)
    land(newest_first[4:], landing, 4)
    jobs.run_report_aggregate(spark, name, landing, flags, output, checkpoint, max_files_per_trigger=1)
    result = snapshots.read_table(spark, output)
    oracle.assert_matches(result, AGGREGATE_SQL[name], oracle.data_dir(SCALE))
    assert len(snapshots.published(spark, output)) >= 3


def test_late_files_count_in_hourly_density(spark, pieces, flags):
    """The older half of the feed arrives on a later run, weeks behind the newer one."""
    base = tempfile.mkdtemp(prefix="wakeline-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    output, checkpoint = os.path.join(base, "out"), os.path.join(base, "ck")
    half = len(pieces) // 2
    for start, part in enumerate((pieces[half:], pieces[:half])):
        land(part, landing, start * len(pieces))
        jobs.run_hourly_density(spark, landing, flags, output, checkpoint, max_files_per_trigger=1)
    oracle.assert_matches(jobs.read_hourly_density(spark, output), layers.HOURLY_DENSITY_SQL, oracle.data_dir(SCALE))


@pytest.mark.parametrize("name", ["hourly_density"])
def test_a_batch_replayed_after_a_crash_counts_once(spark, pieces, flags, name):
    """The last batch has written its rows, but the stream stopped before noting that it was done."""
    base = tempfile.mkdtemp(prefix="wakeline-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    land(pieces, landing, 0)
    output, checkpoint = os.path.join(base, "out"), os.path.join(base, "ck")

    def run():
        if name == "hourly_density":
            jobs.run_hourly_density(spark, landing, flags, output, checkpoint, max_files_per_trigger=3)
            return jobs.read_hourly_density(spark, output), layers.HOURLY_DENSITY_SQL
        jobs.run_report_aggregate(spark, name, landing, flags, output, checkpoint, max_files_per_trigger=3)
        return snapshots.read_table(spark, output), AGGREGATE_SQL[name]

    run()
    files = len(glob.glob(f"{output}/**/part-*.parquet", recursive=True))
    last = max(os.listdir(f"{checkpoint}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    for path in (f"{checkpoint}/commits/{last}", f"{checkpoint}/commits/.{last}.crc"):
        if os.path.exists(path):
            os.remove(path)
    result, sql = run()
    assert len(glob.glob(f"{output}/**/part-*.parquet", recursive=True)) > files
    oracle.assert_matches(result, sql, oracle.data_dir(SCALE))


def test_watch_list_hits_and_area_alerts(spark, pieces, flags):
    tables_dir = oracle.data_dir(SCALE)
    watch = read_watch_lists(spark, os.path.join(tables_dir, "watch_lists.parquet"))
    base = tempfile.mkdtemp(prefix="wakeline-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    land(pieces, landing, 0)
    jobs.run_watch_list_hits(spark, landing, flags, watch, f"{base}/hits", f"{base}/ck1", max_files_per_trigger=3)
    jobs.run_area_alerts(spark, landing, flags, f"{base}/alerts", f"{base}/ck2", max_files_per_trigger=3)
    oracle.assert_matches(spark.read.parquet(f"{base}/hits"), jobs.STREAM_WATCH_LIST_HITS_SQL, tables_dir)
    oracle.assert_matches(spark.read.parquet(f"{base}/alerts"), jobs.STREAM_AREA_ALERTS_SQL, tables_dir)

"""Jobs give the same rows whatever format the tables are in."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from wakeline.plans import tracks


def rows(frame):
    return sorted((tuple("nan" if v != v else v for v in r) for r in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def text_tables(spark, tmp_path_factory):
    """The tables as CSV with semicolons and columns in reverse, and as JSON."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in oracle.TABLE_NAMES:
        table = spark.read.parquet(os.path.join(oracle.data_dir("odd"), f"{name}.parquet")).repartition(2)
        # As text, so that the writer doesn't cut times to milliseconds.
        table = table.select(*(F.col(c).cast("string") if kind == "timestamp" else c for c, kind in table.dtypes))
        table.select(*reversed(table.columns)).write.csv(
            f"{folder}/{name}.csv", header=True, sep=";", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        table.write.json(f"{folder}/{name}.json")
    return folder


def test_displacement_in_another_unit(spark):
    in_km = {r.mmsi: r.distance_km for r in tracks.vessel_displacement_single(spark, oracle.data_dir("odd")).collect()}
    for r in tracks.vessel_displacement_single(spark, oracle.data_dir("odd"), unit="nmi").collect():
        assert r.distance_nmi == pytest.approx(in_km[r.mmsi] / 1.852, abs=0.01)

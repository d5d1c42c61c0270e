"""Readers bind by name and check required columns; long id lists take the join path."""

import json
import os

import pytest
from pyspark.sql import functions as F

import oracle
from wakeline.functions.geo import haversine
from wakeline.operators import search
from wakeline.plans import common
from wakeline.sources.csv_files import READ_EXACT_TEXT, WRITE_EXACT_TEXT
from wakeline.sources.readers import read_messages, read_table
from wakeline.sources.schemas import FLAG_SCHEMA


def test_missing_required_column_is_named(spark, scratch):
    path = os.path.join(scratch, "m.csv")
    # A feed made up for the test, lacking the course column.
    with open(path, "w") as fh:
        fh.write("mmsi,lat,lon,speed\n257000001,60,5,1\n")
    with pytest.raises(ValueError, match="course"):
        read_messages(spark, path, fmt="csv")


def test_json_lookup_binds_by_name_and_tolerates_bad_values(spark, scratch):
    path = os.path.join(scratch, "flags.json")
    # A lookup made up for the test, with a deliberately malformed MID.
    with open(path, "w") as fh:
        for row in ({"country": "Norvalen", "mid": 259}, {"mid": "not a number", "country": "X"}, {"mid": 219}):
            fh.write(json.dumps(row) + "\n")
    flags = read_table(spark, path, FLAG_SCHEMA, fmt="json")
    assert flags.columns == ["mid", "country"]
    assert sorted(map(tuple, flags.collect()), key=repr) == sorted(
        [(259, "Norvalen"), (None, "X"), (219, None)], key=repr
    )


def test_long_id_lists_use_a_join_and_give_the_same_rows(spark):
    reports = common.position_reports(spark, oracle.data_dir("sf0.001"))
    wanted = [r.mmsi for r in reports.select("mmsi").distinct().limit(3).collect()]
    padding = list(range(900_000_000, 900_000_000 + 10_000))
    short = search.search_vessels(reports, wanted)
    long = search.search_vessels(reports, wanted + padding + wanted)
    plan = long._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
    assert sorted(map(tuple, short.collect()), key=repr) == sorted(map(tuple, long.collect()), key=repr)
    assert short.count() > 0


def test_central_angle_in_radians(spark):
    row = spark.range(1).select(haversine(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0), unit="rad").alias("a")).first()
    assert row.a == pytest.approx(1.5707963267948966)


def test_reordered_parquet_columns_load_the_same_rows(spark, scratch):
    import shutil

    from wakeline.plans import preparation

    source = oracle.data_dir("sf0.001")
    original = spark.read.parquet(os.path.join(source, "ais_messages.parquet"))
    original.select(*reversed(original.columns)).write.parquet(os.path.join(scratch, "ais_messages.parquet"))
    shutil.copy(os.path.join(source, "mid_flags.parquet"), os.path.join(scratch, "mid_flags.parquet"))
    a = preparation.load_messages(spark, source)
    b = preparation.load_messages(spark, scratch)
    assert a.columns == b.columns

    def rows(df):
        return sorted((tuple("nan" if v != v else v for v in r) for r in df.collect()), key=repr)

    assert rows(a) == rows(b)


def test_csv_text_and_numbers_come_back_exactly(spark, scratch):
    # Made-up values that are hard to keep in CSV files.
    texts = ["", None, " a ", 'say "no"', "a,b", "back\\slash\\", "two\nlines", "\r\nx", '"', "é"]
    rows = [(2**62 + i, text, 1.0 / 3, 0.1 + i) for i, text in enumerate(texts)]
    written = spark.createDataFrame(rows, "port_id long, port_name string, lat double, lon double")
    for columns in (written.columns, written.columns[::-1]):
        file = written.select(*columns).coalesce(1).write.mode("append").options(header=True, **WRITE_EXACT_TEXT)
        file.csv(f"{scratch}/t")
    schema = written.schema
    read = read_table(spark, f"{scratch}/t", schema, "csv", READ_EXACT_TEXT)
    assert sorted(map(tuple, read.collect()), key=repr) == sorted(rows * 2, key=repr)

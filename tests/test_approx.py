"""Sketch-based queries against exact brute-force answers, and the sampled point layer."""

import math

import pytest

import oracle
from wakeline.operators import layers
from wakeline.plans import common
from wakeline.plans import layers as layer_jobs


def within(approx, exact):
    """Relative errors of estimates against exact counts keyed alike."""
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / max(exact[k], 1) for k in exact]
    return errors


def check_errors(errors):
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sample_size_subset_and_seed(spark):
    tables_dir = oracle.data_dir("sf0.01")
    points = layers.map_points(common.position_reports(spark, tables_dir))
    n = points.count()
    f = 0.01
    a = layer_jobs.map_points_sample(spark, tables_dir, fraction=f, seed=7)
    b = layer_jobs.map_points_sample(spark, tables_dir, fraction=f, seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert abs(len(rows_a) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    pool = {}
    for row in points.collect():
        pool[tuple(row)] = pool.get(tuple(row), 0) + 1
    for row in rows_a:
        assert pool.get(row, 0) > 0
        pool[row] -= 1
    big = layer_jobs.map_points_sample(spark, tables_dir, fraction=0.3, seed=1).count()
    assert abs(big - n * 0.3) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reception_delay_against_brute_force(spark, scale):


    from wakeline.plans import receivers

    tables_dir = oracle.data_dir(scale)
    exact = oracle.duck(
        r"""
        SELECT CASE WHEN starts_with(station, 'rx-') THEN 'shore'
                    WHEN starts_with(station, 'sat-') THEN 'satellite' ELSE 'other' END AS kind,
               epoch_us(received_at) / 1e6 - epoch_us(try_strptime(Timestamp, '%d.%m.%Y %H:%M:%S.%g')) / 1e6 AS d
        FROM ais_messages
        WHERE regexp_full_match(Timestamp, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
          AND substr(Timestamp, 7, 4) <> '0000'
          AND try_strptime(Timestamp, '%d.%m.%Y %H:%M:%S.%g') IS NOT NULL
        """,
        tables_dir,
    )
    got = {r.station_kind: r for r in receivers.reception_delay(spark, tables_dir).collect()}
    assert set(got) == set(exact["kind"])
    for kind, group in exact.groupby("kind"):
        values = sorted(group["d"])
        row = got[kind]
        n = len(values)
        assert row.messages == n
        assert row.late_messages == sum(v > 3600 for v in values)
        assert row.max_delay_s == pytest.approx(values[-1], abs=1e-3)
        for q, v in ((0.5, row.median_delay_s), (0.9, row.p90_delay_s)):
            rank = sum(x <= v + 1e-6 for x in values)
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n + 1 + sum(abs(x - v) <= 1e-6 for x in values)

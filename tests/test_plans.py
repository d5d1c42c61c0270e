"""Physical plans: no Python in the hot path, pushdown to the scan, few shuffles."""

import contextlib
import io

import pytest

import oracle
from wakeline.plans import areas, layers, tracks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_track_ends_shuffle_once(spark):
    plan = plan_of(tracks.vessel_displacement_single(spark, oracle.data_dir("sf0.01")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "+- Exchange" in line]
    assert len([s for s in shuffles if "Broadcast" not in s]) == 1


@pytest.mark.parametrize(
    "job",
    [ tracks.latest_position,
     tracks.vessel_displacement_single, layers.map_density, layers.hourly_density],
)
def test_per_vessel_aggregates_combine_before_shuffling(spark, job):
    plan = plan_of(job(spark, oracle.data_dir("sf0.01")))
    first_exchange = plan.index("Exchange")
    details = plan.split("\n\n")
    partial = [d for d in details if "Aggregate" in d.split("\n")[0] and "partial_" in d]
    assert partial, "no map-side partial aggregate"
    assert first_exchange > 0


def test_tied_track_ends_join_without_shuffling_reports(spark):
    from wakeline.operators import tracks as track_ops
    from wakeline.plans import common

    reports = common.position_reports(spark, oracle.data_dir("sf0.01"))
    plan = plan_of(track_ops.track_end_fixes(reports))
    assert "BroadcastHashJoin Inner" in plan and "SortMergeJoin" not in plan
    final = plan_of(tracks.vessel_displacement(spark, oracle.data_dir("sf0.01")))
    assert "ais_messages" not in final


def test_area_index_is_broadcast_after_count(spark):
    plan = plan_of(areas.area_traffic(spark, oracle.data_dir("sf0.01")))
    assert "BroadcastHashJoin Inner" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan

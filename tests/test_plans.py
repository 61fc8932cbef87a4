"""Physical plans: no cartesian products or Python UDFs, pushed filters, pruned days."""

from __future__ import annotations

import os

from standcast.plans import demand
from standcast.sources.tables import append_daily, read_table, scan_time_range


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, sf001):
    df = demand.stand_demand_24h(spark, sf001)
    plan = _plan(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, bad
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    # The pairs meet the stands in one broadcast join and nothing is written on the way.
    assert "standcast-" not in plan and plan.count("SortMergeJoin") <= 1


def test_time_range_prunes_day_partitions(spark, sf001, scratch_dir):
    dispatch = read_table(spark, sf001, "dispatch")
    append_daily(dispatch, scratch_dir, "dispatch")
    df = scan_time_range(spark, scratch_dir, "dispatch", "2026-06-27T17:00:00Z")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    want = read_table(spark, sf001, "dispatch").where("created_at >= '2026-06-27 17:00:00'")
    assert df.count() == want.count()
    assert os.path.isdir(os.path.join(scratch_dir, "dispatch.parquet"))

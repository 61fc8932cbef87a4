"""Tables that are changed in place: distinct rows, keyed state, catalog tables."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from standcast.plans import demand, history, ingest, jobs
from standcast.schemas import TABLES
from standcast.sources.state import merge_state, read_state
from standcast.sources.tables import (append_daily, create_tables, drop_repeated_rows, read_table,
                                      table_path, write_load)


def files(folder: str) -> dict[str, float]:
    """Every data file below ``folder`` and when it was written."""
    found = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")]
    return {f: os.stat(f).st_mtime_ns for f in found}


@pytest.mark.parametrize("name", ["stand_weight_history", "dispatch_request"])
def test_only_partitions_with_repeats_are_rewritten(spark, sf0001, scratch_dir, name):
    ts, rows = TABLES[name].event_time, read_table(spark, sf0001, name).distinct()
    day = rows.agg(F.max(F.to_date(ts))).first()[0]
    write_load(rows, scratch_dir, name, F.lit("a"))
    write_load(rows.where(F.to_date(ts) == F.lit(day)), scratch_dir, name, F.lit("b"))
    before, one_day = files(scratch_dir), rows.where(F.to_date(ts) == F.lit(day)).count()
    assert drop_repeated_rows(spark, scratch_dir, name) == one_day > 0
    kept = read_table(spark, scratch_dir, name)
    assert kept.count() == rows.count() and kept.exceptAll(rows).isEmpty()
    after = files(scratch_dir)
    changed = set(before.items()) ^ set(after.items())
    assert {f.split("event_date=")[1].split("/load_id=")[1][0] for f, _ in changed} == {"b"}
    assert drop_repeated_rows(spark, scratch_dir, name) == 0 and files(scratch_dir) == after


def test_flat_tables_are_not_rewritten(spark, sf0001):
    with pytest.raises(ValueError, match="not partitioned"):
        drop_repeated_rows(spark, sf0001, "stand_weight_history")


def test_merge_rewrites_only_the_buckets_that_change(spark, scratch_dir):
    path, at = f"{scratch_dir}/state", datetime(2026, 6, 1)
    kind = "id long, at timestamp, status string, note string"
    first = spark.createDataFrame([(i, at, "A", "x") for i in range(500)] + [(None, at, "A", "x")], kind)
    assert merge_state(first, path, "id", ["at", "status"], 8) == 8
    before = files(path)
    older = [(1, None, "Z", "y"), (2, at, None, "y"), (3, at, "A", "x")]
    assert merge_state(spark.createDataFrame(older, kind), path, "id", ["at", "status"], 8) == 0
    assert merge_state(first, path, "id", ["at", "status"], 8) == 0 and files(path) == before
    newer = spark.createDataFrame([(7, at, "B", "new"), (7, at, "AA", "new")], kind)
    assert merge_state(newer, path, "id", ["at", "status"], 8) == 1
    assert len({f.split("bucket=")[1].split("/")[0] for f, _ in set(before.items()) ^ set(files(path).items())}) == 1
    state = {r.id: r.status for r in read_state(spark, path, first.schema).collect()}
    assert state == {i: "B" if i == 7 else "A" for i in range(500)}


def test_dispatch_state_equals_the_greatest_candidate(spark, sf0001):
    found = {r.dispatch_id: (r.created_at, r.status) for r in ingest.upsert_dispatch_state(spark, sf0001).collect()}
    rows = read_table(spark, sf0001, "dispatch").unionByName(ingest.ingest_dispatch_export(spark, sf0001))
    want = {}
    for r in rows.where("dispatch_id is not null").collect():
        best = max((r.created_at, r.status or ""), want.get(r.dispatch_id, (r.created_at, "")))
        want[r.dispatch_id] = best
    assert {k: (at, status or "") for k, (at, status) in found.items()} == want


def test_sql_sees_all_tables_and_new_days(spark, sf0001, scratch_dir):
    seen = jobs.catalog_columns(spark, sf0001).collect()
    assert len(seen) == 54
    rows = {r.table_name: r.rows for r in seen}
    assert rows["dispatch"] == read_table(spark, sf0001, "dispatch").count()
    assert rows["demand_aggregated"] == demand.stand_demand_24h(spark, sf0001).count()
    assert rows["stand_weight"] == history.restore_weight_snapshot(spark, sf0001).count()
    assert [(r.position, r.column_type) for r in seen if (r.table_name, r.column_name) == ("dispatch", "created_at")] == [(7, "timestamp")]

    assert len(create_tables(spark, scratch_dir, "taxi_test")) == 6
    assert spark.sql("select * from taxi_test.dispatch").isEmpty()
    append_daily(read_table(spark, sf0001, "dispatch"), scratch_dir, "dispatch")
    assert create_tables(spark, scratch_dir, "taxi_test") == []
    assert spark.sql("select count(*) from taxi_test.dispatch").first()[0] == rows["dispatch"]
    assert os.path.isdir(table_path(scratch_dir, "dispatch"))
    spark.sql("drop database taxi_test cascade")


def test_retried_daily_run_adds_no_history(spark, sf0001, scratch_dir):
    for _ in range(2):
        done = jobs.daily_run(spark, sf0001, scratch_dir, trees=2)
    assert read_table(spark, scratch_dir, "stand_weight_history").count() == done["published_rows"]

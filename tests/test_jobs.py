"""Jobs that write: export loads, streams and the daily run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from standcast.plans import demand, ingest, jobs, weights
from standcast.schemas import DISPATCH_EXPORT
from standcast.streaming import jobs as streaming


def _line(file, no, **vals):
    cols = [f.name for f in DISPATCH_EXPORT.fields][2:]
    base = {"dispatch_id": str(no), "request_id": "7", "created_at": "2026-06-30 08:15:02",
            "status": "COMPLETED", "pickup_route_path": '{"points": [[37.5, 127.0]]}'}
    base.update(vals)
    return (file, no, *[base.get(c) for c in cols])


def test_load_rejects_whole_files_and_reruns_add_nothing(spark, scratch_dir):
    # Made-up export lines: one clean file, one file with a broken route and an over-long status.
    lines = [_line("dispatches_20260630_000.csv.gz", 1, fare="12400.0"),
             _line("dispatches_20260630_000.csv.gz", 2, car_id="NA"),
             _line("dispatches_20260630_000.csv.gz", 2, car_id="NA"),
             _line("dispatches_20260701_000.csv.gz", 1, pickup_route_path='{"points": [[37.5'),
             _line("dispatches_20260701_000.csv.gz", 2, status="X" * 51),
             _line("dispatches_20260701_000.csv.gz", 3, created_at="not a time")]
    raw = spark.createDataFrame(lines, DISPATCH_EXPORT)
    report = {r.export_file: r for r in ingest.load_export(spark, raw, "dispatch_export",
                                                           scratch_dir).collect()}
    assert report["dispatches_20260630_000.csv.gz"].rows_appended == 3
    assert not report["dispatches_20260701_000.csv.gz"].accepted
    again = ingest.load_export(spark, raw, "dispatch_export", scratch_dir).collect()
    assert all(r.rows_appended == 0 for r in again)
    stored = spark.read.parquet(os.path.join(scratch_dir, "dispatch.parquet"))
    assert stored.count() == 3
    assert stored.where("fare = 12400").count() == 1
    reasons = {r.reason for r in spark.read.parquet(
        os.path.join(scratch_dir, "dispatch_quarantine.parquet")).collect()}
    assert reasons == {"bad_json", "too_long", "bad_value"}


def test_export_report_counts_match_violations(spark, sf001):
    report = ingest.export_load_report(spark, sf001).collect()
    bad_files = {r.export_file for r in ingest.request_export_violations(spark, sf001).collect()}
    bad_files |= {r.export_file for r in ingest.dispatch_export_violations(spark, sf001).collect()}
    assert {r.export_file for r in report if not r.accepted} == bad_files
    appended = sum(r.rows_appended for r in report if r.kind == "dispatches")
    assert ingest.ingest_dispatch_export(spark, sf001).count() == appended


def test_streams_equal_batch_results(spark, sf001):
    a = sorted(map(tuple, streaming.streaming_stand_demand(spark, sf001).collect()))
    b = sorted(map(tuple, demand.daily_stand_demand(spark, sf001).collect()))
    assert a == b
    clean = ingest.converted_export(spark, sf001, "request_export").where(
        F.size("violations") == 0).count()
    assert streaming.streaming_request_ingest(spark, sf001).count() == clean


def test_hourly_status_counts_total(spark, sf001):
    counts = streaming.streaming_hourly_status_counts(spark, sf001)
    total = counts.agg(F.sum("dispatches")).first()[0]
    assert total == spark.read.parquet(os.path.join(sf001, "dispatch.parquet")).count()


def test_importances_sum_to_one(spark, sf001):
    rows = weights.demand_feature_importance(spark, sf001, trees=10).collect()
    assert [r.feature for r in rows] == ["time_zone", "day_of_week", "is_weekend",
                                         "stand_id_encoded"]
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9 or sum(r.importance for r in rows) == 0


def test_trained_weights_laws(spark, sf001):
    w = weights.train_stand_weights(spark, sf001, trees=10).collect()
    cells = demand.stand_demand_24h(spark, sf001).count()
    assert len(w) == cells
    ws = [r.weight for r in w]
    assert min(ws) >= 0 and max(ws) <= 1
    assert (min(ws) == 0 and max(ws) == 1) or set(ws) == {1.0}
    assert len({r.updated_at for r in w}) == 1


def test_daily_run_snapshot_and_history(spark, sf001, scratch_dir):
    first = jobs.daily_run(spark, sf001, scratch_dir, trees=5)
    assert first["published_rows"] == first["cells"] > 0
    snap = spark.read.parquet(os.path.join(scratch_dir, "stand_weight.parquet")).count()
    jobs.daily_run(spark, sf001, scratch_dir, trees=5, run_ts="2026-07-01T18:00:00Z")
    hist = spark.read.parquet(os.path.join(scratch_dir, "stand_weight_history.parquet"))
    assert hist.count() == 2 * snap
    assert spark.read.parquet(os.path.join(scratch_dir, "stand_weight.parquet")).count() == snap
    assert os.path.isdir(os.path.join(scratch_dir, "weights.json"))


def test_backfill_replaces_a_date_that_became_empty(spark, sf0001, scratch_dir):
    out, tables = f"{scratch_dir}/demand", f"{scratch_dir}/tables"
    jobs.write_backfill_demand(spark, sf0001, out, "2026-06-10", "2026-06-11")
    before = dict(spark.read.parquet(out).groupBy(F.dayofmonth("run_date")).sum("demand").collect())
    assert before[10] > 0 and before[11] > 0
    for name in ("dispatch", "dispatch_request", "taxi_stands"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.where(F.lit(name != "dispatch")).write.parquet(f"{tables}/{name}.parquet")
    jobs.write_backfill_demand(spark, tables, out, "2026-06-11", "2026-06-11")
    after = dict(spark.read.parquet(out).groupBy(F.dayofmonth("run_date")).sum("demand").collect())
    assert after == {10: before[10]}


def test_errors_by_band_add_up_to_the_whole_test_set(spark, sf0001):
    trained = weights.train_cells(demand.stand_demand_28d(spark, sf0001), trees=3)
    whole = weights.held_out_metrics(trained).first()
    bands = weights.errors_by_band(trained.scored).collect()
    assert sum(b.cells for b in bands) == trained.n
    assert sum(b.test_cells for b in bands) == whole.n_test
    tested = [b for b in bands if b.test_cells]
    assert abs(sum(b.mae * b.test_cells for b in tested) / whole.n_test - whole.mae) < 1e-9
    assert all(b.rmse >= b.mae - 1e-12 for b in tested)
    assert all(b.mae is None for b in bands if not b.test_cells)

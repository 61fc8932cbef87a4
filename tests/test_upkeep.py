"""Incremental demand, trip attempts and backtests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from standcast.operators.model import fit_demand_model, predict
from standcast.operators import model
from standcast.plans import backtests, backtests_sql, demand, ingest, riders, upkeep
from standcast.session import materialise
from standcast.sources.tables import read_table
from tests.oracle import assert_matches


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_refreshed_demand_equals_a_full_recount(spark, sf001, scratch_dir):
    upkeep.store_daily_demand(spark, sf001, scratch_dir)
    before = {r[:4]: r[4] for r in rows(upkeep.read_daily_demand(spark, scratch_dir))}
    changed = rows(upkeep.refresh_from_exports(spark, sf001, scratch_dir))
    assert changed and all(old == before.get(tuple(cell), 0) < new for *cell, old, new in changed)
    tables = f"{scratch_dir}/all"
    loads = {"dispatch": ingest.ingest_dispatch_export, "dispatch_request": ingest.ingest_request_export}
    for name in ("dispatch", "dispatch_request", "taxi_stands"):
        table = read_table(spark, sf001, name)
        (table.unionByName(loads[name](spark, sf001)) if name in loads else table).write.parquet(f"{tables}/{name}.parquet")
    recount = rows(demand.daily_stand_demand(spark, tables))
    assert rows(upkeep.read_daily_demand(spark, scratch_dir)) == recount
    assert upkeep.refresh_from_exports(spark, sf001, scratch_dir).isEmpty()
    assert rows(upkeep.read_daily_demand(spark, scratch_dir)) == recount


def test_files_that_arrive_one_by_one_add_up(spark, scratch_dir):
    """Made-up rows: a request comes a file later than its dispatch, and a run is repeated half way."""
    at = datetime(2026, 6, 3, 8)
    stands = spark.createDataFrame([("A", 37.5, 127.0)], "id string, latitude double, longitude double")
    d = spark.createDataFrame([(1, at, "d1"), (2, at, "d1"), (3, at, "d2")], "request_id long, created_at timestamp, export_file string")
    r = spark.createDataFrame([(n, 37.5, 127.0, f) for n, f in ((1, "r1"), (2, "r2"), (3, "r1"))],
                              "request_id long, start_latitude double, start_longitude double, export_file string")

    def refresh(*files: str) -> list[tuple]:
        new = [rows.where(F.col("export_file").isin(*files)) for rows in (d, r)]
        return [tuple(x)[4:] for x in upkeep.refresh_demand_table(
            spark, d.limit(0).drop("export_file"), r.limit(0).drop("export_file"), stands, *new, scratch_dir).collect()]

    assert refresh("d1", "r1") == [(0, 1)]
    assert refresh("d1", "r1", "r2") == [(1, 2)]
    assert refresh("d1", "r1", "r2") == []
    assert refresh("d1", "r1", "r2", "d2") == [(2, 3)]


def attempts(spark, requests, served=()):
    frame = spark.createDataFrame(requests, "user_id long, request_id long, requested_at timestamp")
    cars = spark.createDataFrame([(s,) for s in (*served, None)], "request_id long")
    found = riders.trip_attempts(frame, cars).orderBy("user_id", "started_at").collect()
    return [(r.user_id, r.requests, r.served) for r in found]


def test_trip_attempts(spark):
    start = datetime(2026, 6, 1, 10)
    times = [start + timedelta(minutes=m) for m in (0, 8, 18, 29)]
    base = [(1, n, t) for n, t in enumerate(times)]
    assert attempts(spark, base, [2]) == [(1, 3, True), (1, 1, False)]
    assert attempts(spark, base + base + [(1, 0, times[3]), (None, 5, start), (2, None, start)]) == [
        (1, 3, False), (1, 1, False)]
    gap = timedelta(minutes=10)
    edge = [(3, 1, start), (3, 2, start + gap), (3, 3, start + 2 * gap + timedelta(microseconds=1))]
    assert attempts(spark, edge) == [(3, 2, False), (3, 1, False)]


def test_one_busy_user_reaches_the_window_as_a_few_slots(spark):
    busy = spark.range(200_000).selectExpr("7L as user_id", "id as request_id",
                                           "timestamp_seconds(1780000000 + id % 86400) as requested_at")
    found = riders.trip_attempts(busy, busy.select("request_id").limit(0)).collect()
    assert [r.requests for r in found] == [200_000]


def test_weight_backtest_equals_sql_and_ignores_later_weights(spark, sf001, sf0001):
    for tables in (sf001, sf0001):  # the smaller one has days on which all demand is equal
        assert_matches(backtests.published_weight_backtest(spark, tables), tables,
                       backtests_sql.PUBLISHED_WEIGHT_BACKTEST_SQL)
    day = date(2026, 6, 3)
    cells = spark.createDataFrame([(day, "A", 0, 2, 5), (day, "B", 0, 2, 5)], "event_date date, stand_id string, time_zone int, day_of_week int, demand long")
    midnight = datetime(2026, 6, 3)
    history = [("A", 0, 2, w, at) for w, at in (
        (0.1, midnight - timedelta(days=7)), (0.3, midnight - timedelta(seconds=1)), (0.2, midnight - timedelta(seconds=1)),
        (0.9, midnight), (0.8, midnight + timedelta(hours=3)), (float("nan"), midnight - timedelta(microseconds=1)))]
    frame = spark.createDataFrame(history * 2, "stand_id string, time_zone int, day_of_week int, weight double, created_at timestamp")
    assert {r.stand_id: r.known_weight for r in backtests.last_known_weight(cells, frame).collect()} == {"A": 0.3, "B": None}


def test_forecast_never_learns_from_test_days(spark, sf001):
    days = materialise(demand.daily_stand_demand(spark, sf001), "test-days")
    found = backtests.forecast_errors(days, date(2026, 6, 22), trees=3)
    assert_matches(found.select("event_date", "cells", "mean_demand", "baseline_mae"), sf001, backtests_sql.FORECAST_BASELINE_SQL)
    changed = days.withColumn("demand", F.when(F.col("event_date") >= "2026-06-22", F.col("demand") * 100).otherwise(F.col("demand")))
    fits = []
    for frame in (days, changed):
        cells = backtests.forecast_cells(frame, date(2026, 6, 22))
        scored = predict(fit_demand_model(cells.where("not is_test"), trees=3), cells.where("is_test"))
        fits.append(rows(scored.select("event_date", "stand_id", "time_zone", F.round("prediction", 9))))
    assert fits[0] == fits[1]
    none = backtests.forecast_errors(days, date(2026, 6, 1), trees=3).collect()
    assert len(none) == 7 and all(r.model_mae is None and r.model_rmse is None for r in none)


def test_fits_on_several_tasks_are_repeatable(spark, monkeypatch):
    monkeypatch.setattr(model, "BLOCK_ROWS", 100)
    rng = random.Random(1)
    cells = spark.createDataFrame([(i, i % 5, i % 7, int(i % 7 > 4), i % 50, rng.randrange(9)) for i in range(600)],
                                  "row_order int, time_zone int, day_of_week int, is_weekend int, stand_id_encoded int, demand long")
    fits = [rows(predict(fit_demand_model(c, trees=5), cells).select("row_order", F.round("prediction", 9)))
            for c in (cells, cells.repartition(5, "demand"))]
    assert fits[0] == fits[1]

"""Requests with their stand, looked up by the dispatches of a batch."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from standcast.plans.demand import daily_stand_demand
from standcast.schemas import TABLES
from standcast.sources.placed_requests import PlacedRequests
from standcast.sources.tables import append_daily, drop_repeated_rows, replace_snapshot
from standcast.streaming.jobs import read_stand_demand, start_stand_demand
from tests.oracle import normalise

DAY = datetime(2026, 6, 1, 12)


def rows(spark, name: str, values: list[dict]):
    columns = TABLES[name].columns
    return spark.createDataFrame([tuple(v.get(c) for c in columns) for v in values], TABLES[name].schema)


def request(number: int | None, lat: float = 37.5) -> dict:
    return {"request_id": number, "start_latitude": lat, "start_longitude": 127.0, "requested_at": DAY}


def begin(spark, root: str, requests: list[dict]) -> None:
    replace_snapshot(rows(spark, "taxi_stands", [{"id": "a", "latitude": 37.5, "longitude": 127.0},
                                                 {"id": "b", "latitude": 37.6, "longitude": 127.0}]), root, "taxi_stands")
    append_daily(rows(spark, "dispatch_request", requests), root, "dispatch_request")


def found(placed: PlacedRequests, spark, ids: list) -> Counter:
    asked = spark.createDataFrame([(i,) for i in ids], "request_id long")
    return Counter({(r.request_id, r.stand_id): r.requests for r in placed.of(asked).collect()})


def test_new_request_files_are_added_and_rewritten_ones_not_counted_twice(spark, scratch_dir):
    begin(spark, scratch_dir, [request(i) for i in range(1000)] + [request(None), request(5), request(7, 39.0)])
    placed = PlacedRequests(spark, scratch_dir)
    placed.refresh()
    first = placed.path
    assert found(placed, spark, [5, 7, 2000, None]) == {(5, "a"): 2, (7, "a"): 1}
    append_daily(rows(spark, "dispatch_request", [request(5, 37.6), request(2000), request(5)]), scratch_dir,
                 "dispatch_request")
    placed.refresh()
    assert placed.path == first
    added = placed.spark.read.parquet(first).where("request_id = 5").collect()
    assert Counter((r.stand_id, r.requests) for r in added) == {("a", 2): 1, ("a", 1): 1, ("b", 1): 1}
    drop_repeated_rows(spark, scratch_dir, "dispatch_request")
    placed.refresh()
    assert placed.path != first
    assert found(placed, spark, [5, 2000]) == {(5, "a"): 1, (5, "b"): 1, (2000, "a"): 1}


def test_a_lookup_reads_only_the_buckets_of_its_ids(spark, scratch_dir, capsys):
    begin(spark, scratch_dir, [request(i) for i in range(10_000)])
    placed = PlacedRequests(spark, scratch_dir)
    placed.refresh()
    buckets = {r.request_id: r.bucket for r in spark.read.parquet(placed.path).collect()}
    assert len(set(buckets.values())) > 50
    placed.of(spark.createDataFrame([(17,), (9_000,)], "request_id long")).explain("formatted")
    pruned, = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    wanted = sorted({buckets[17], buckets[9_000]})
    assert ",".join(map(str, wanted)) in pruned or ",".join(map(str, wanted[::-1])) in pruned


def test_stream_counts_requests_stored_between_its_runs(spark, scratch_dir):
    begin(spark, scratch_dir, [request(i) for i in range(20)])
    for more in (0, 1):
        dispatches = [{"request_id": i + 10 * more, "created_at": DAY.replace(day=1 + i % 3)} for i in range(25)]
        append_daily(rows(spark, "dispatch", [*dispatches, {"created_at": DAY}]), scratch_dir, "dispatch")
        if more:
            append_daily(rows(spark, "dispatch_request", [request(i, 37.59) for i in range(25, 40)]), scratch_dir,
                         "dispatch_request")
        start_stand_demand(spark, f"{scratch_dir}/dispatch.parquet", scratch_dir, f"{scratch_dir}/counts",
                           f"{scratch_dir}/checkpoint").awaitTermination()
        total = read_stand_demand(spark, f"{scratch_dir}/counts")
        assert normalise(map(tuple, total.collect())) == normalise(
            map(tuple, daily_stand_demand(spark, scratch_dir).select(total.columns).collect()))


def test_stream_without_requests(spark, scratch_dir):
    begin(spark, scratch_dir, [request(None)])
    append_daily(rows(spark, "dispatch", [{"request_id": 1, "created_at": DAY}]), scratch_dir, "dispatch")
    placed = PlacedRequests(spark, scratch_dir)
    placed.refresh()
    assert not found(placed, spark, [1, None])

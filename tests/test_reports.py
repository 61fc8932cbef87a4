"""Reports over weights and exports against plain versions of the same rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime

from standcast.plans import demand, history, ingest, quality
from standcast.sources.tables import read_table


def test_published_documents_hold_every_weight_of_the_last_run(spark, sf0001):
    rows = read_table(spark, sf0001, "stand_weight_history").collect()
    last = [r for r in rows if r.created_at == max(r.created_at for r in rows)]
    want = sorted((r.stand_id or "", r.time_zone, r.day_of_week, r.weight, r.latitude or 0) for r in last)

    def key(record: dict) -> tuple:
        assert list(record) == ["stand_id", "time_zone", "day_of_week", "weight", "latitude", "longitude", "updated_at"]
        assert datetime.fromisoformat(record["updated_at"]) == last[0].created_at
        return (record["stand_id"] or "", record["time_zone"], record["day_of_week"], record["weight"], record["latitude"] or 0)
    document, = history.export_stand_weights(spark, sf0001).collect()
    assert sorted(map(key, json.loads(document.payload)["weights"])) == want
    lines = history.weights_payload_lines(spark, sf0001).collect()
    assert sorted(key(json.loads(r.record)) for r in lines) == want


def test_last_weight_of_every_cell(spark, sf0001):
    want: dict = {}
    for r in read_table(spark, sf0001, "stand_weight_history").collect():
        cell = (r.stand_id, r.time_zone, r.day_of_week)
        want[cell] = max(want.get(cell, (r.created_at, r.weight)), (r.created_at, r.weight))
    found = history.latest_weight_per_cell(spark, sf0001).collect()
    assert {(r.stand_id, r.time_zone, r.day_of_week): (r.last_run, r.weight) for r in found} == want


def test_late_lines_come_from_before_their_files_day(spark, sf0001):
    rows = ingest.converted_export(spark, sf0001, "request_export").select("export_file", "requested_at").collect()
    want: dict = {}
    for r in rows:
        day = datetime.strptime(r.export_file.split("_")[1], "%Y%m%d")
        lines, late = want.get(r.export_file, (0, 0))
        want[r.export_file] = (lines + 1, late + (r.requested_at is not None and r.requested_at < day))
    found = ingest.late_export_lines(spark, sf0001).where("kind = 'requests'").collect()
    assert {r.export_file: (r.lines, r.late_lines) for r in found} == want
    assert all((r.max_lateness_hours is None) == (r.late_lines == 0) for r in found)


def test_stored_routes_are_valid_json(spark, sf0001):
    def broken(text: str | None) -> bool:
        try:
            return text is not None and json.loads(text) is None and text.strip() != "null"
        except ValueError:
            return True
    want = sum(broken(r[0]) for r in read_table(spark, sf0001, "dispatch_request", ["route_path"]).collect())
    want += sum(broken(r[i]) for r in read_table(spark, sf0001, "dispatch", ["pickup_route_path", "dropoff_route_path"]).collect()
                for i in (0, 1))
    assert quality.invalid_route_json(spark, sf0001).count() == want


def test_users_and_cars_of_each_day(spark, sf0001):
    rows: dict = defaultdict(lambda: ([], []))
    for r in read_table(spark, sf0001, "dispatch_request", ["requested_at", "user_id"]).collect():
        rows[r.requested_at.date()][0].append(r.user_id)
    for r in read_table(spark, sf0001, "dispatch", ["created_at", "car_id"]).collect():
        rows[r.created_at.date()][1].append(r.car_id)
    found = {r.event_date: r for r in quality.approx_daily_active_users(spark, sf0001).collect()}
    assert found.keys() == rows.keys()
    for day, (users, cars) in rows.items():
        assert (found[day].requests, found[day].dispatches) == (len(users), len(cars))
        for estimate, ids in ((found[day].users, users), (found[day].cars, cars)):
            exact = len({i for i in ids if i is not None})
            assert abs(estimate - exact) <= 0.02 * exact


def test_latency_quantiles_have_the_right_rank(spark, sf0001):
    asked = defaultdict(list)
    for r in read_table(spark, sf0001, "dispatch_request", ["request_id", "requested_at"]).collect():
        asked[r.request_id].append(r.requested_at)
    bands = {h: 0 if 7 <= h <= 9 else 1 if 10 <= h <= 16 else 2 if 17 <= h <= 20 else 3 if h >= 21 else 4 for h in range(24)}
    waits = defaultdict(list)
    for r in read_table(spark, sf0001, "dispatch", ["request_id", "created_at"]).where("request_id is not null").collect():
        for at in asked.get(r.request_id, []):
            waits[bands[at.hour]].append((r.created_at - at).total_seconds())
    found = {r.time_zone: r for r in demand.dispatch_latency_quantiles(spark, sf0001).collect()}
    assert {band: r.pairs for band, r in found.items()} == {band: len(w) for band, w in waits.items()}
    for band, values in waits.items():
        for share, value in ((0.5, found[band].p50_s), (0.9, found[band].p90_s)):
            ranks = [n for n, w in enumerate(sorted(values), 1) if math.isclose(w, value, abs_tol=1e-6)]
            assert ranks and min(abs(n - math.ceil(share * len(values))) for n in ranks) <= 0.01 * len(values)

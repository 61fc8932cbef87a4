"""Busy cars and proposed stand sites, against examples and plain versions."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from standcast.plans import fleet, sites

DISPATCH = "car_id long, created_at timestamp, estimated_pickup_time int, estimated_ride_time int"


def test_overlapping_rides_keep_a_car_busy_once(spark):
    day = datetime(2026, 6, 1)
    rides = [(1, day.replace(hour=10, minute=50), 600, 600), (1, day.replace(hour=11), 0, 1200),
             (2, day.replace(hour=11, minute=20), 600, 0),
             (None, day, 60, 60), (3, day, None, 60), (3, day, -1, 60), (3, day, 0, 0), (3, day, 21600, 1)]
    found = fleet.fleet_load(spark.createDataFrame(rides * 2, DISPATCH)).orderBy("hour_start").collect()
    assert [tuple(r) for r in found] == [(day.replace(hour=10), 1, 600.0, 1), (day.replace(hour=11), 2, 1800.0, 1)]


def test_load_within_fractions_of_a_second(spark):
    rng = random.Random(3)
    day = datetime(2026, 6, 1, 9, 59, 50)
    rides = [(rng.randrange(6), day + timedelta(microseconds=rng.randrange(20_000_000)), rng.randrange(3), 1)
             for _ in range(60)]
    spans = [(car, at, at + timedelta(seconds=a + b)) for car, at, a, b in rides]
    found = {r.hour_start: r for r in fleet.fleet_load(spark.createDataFrame(rides, DISPATCH)).collect()}
    for hour in (datetime(2026, 6, 1, 9), datetime(2026, 6, 1, 10)):
        end = hour + timedelta(hours=1)
        marks = sorted({min(max(t, hour), end) for _, a, b in spans for t in (a, b)})
        busy = [({car for car, a, b in spans if a <= t < b}, (u - t).total_seconds()) for t, u in zip(marks, marks[1:])]
        assert found[hour].busy_cars == len(set().union(*(cars for cars, _ in busy)))
        assert found[hour].peak_cars == max(len(cars) for cars, _ in busy)
        assert math.isclose(found[hour].busy_seconds, sum(len(cars) * s for cars, s in busy))


def km(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def plain_sites(pickups: set, stands: list, max_km: float, k: int) -> list:
    left = {p for p in pickups if all(km(p[1:], s) > max_km for s in stands)}
    grid = [((37400 + 5 * i) / 1000, (126800 + 5 * j) / 1000) for i in range(61) for j in range(81)]
    reach = {site: {p for p in left if km(p[1:], site) <= max_km} for site in grid}
    total, gone, found = len(left), 0, []
    while len(found) < k:
        site = min(grid, key=lambda s: (-len(reach[s] & left), s))
        new = reach[site] & left
        if not new:
            break
        left, gone = left - new, gone + len(new)
        found.append((len(found) + 1, *site, len(new), gone / total))
    return found


def test_sites_reach_the_most_pickups_without_a_stand(spark):
    rng = random.Random(5)
    rows = [(i % 70, round(rng.uniform(37.39, 37.5), 3), round(rng.uniform(126.79, 126.95), 3)) for i in range(90)]
    rows += [(n, 37.7, 127.2) for n in range(4)] + rows[:30]
    stands = [("a", 37.45, 126.85), ("b", 37.42, 126.9), ("c", None, 126.8)]
    requests = spark.createDataFrame([*rows, (None, 37.6, 127.0), (5, None, 127.0)],
                                     "request_id long, start_latitude double, start_longitude double")
    directory = spark.createDataFrame(stands, "id string, latitude double, longitude double")
    pickups = {r for r in rows if 37.4 <= r[1] <= 37.7 and 126.8 <= r[2] <= 127.2}
    for max_km, k in ((1.0, 10), (3.0, 50)):
        found = sites.propose_sites(requests, directory, max_km, k).collect()
        assert [tuple(r) for r in found] == plain_sites(pickups, [s[1:] for s in stands[:2]], max_km, k)
    nobody = sites.propose_sites(requests.limit(0), directory)
    assert nobody.count() == 0
    assert sites.propose_sites(requests, directory.limit(0), k=1).first().pickups > 0

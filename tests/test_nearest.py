"""Nearest stand against a brute-force search, on small hand-made stands and points."""

from __future__ import annotations

import math
import random

from standcast.operators import nearest
from standcast.operators.nearest import nearest_stand, stand_stats


def brute(points, stands):
    def dist(p, s):
        if s[1] is None or s[2] is None:
            return None
        a = (math.sin((s[1] - p[1]) * math.pi / 180 / 2) ** 2
             + math.cos(p[1] * math.pi / 180) * math.cos(s[1] * math.pi / 180)
             * math.sin((s[2] - p[2]) * math.pi / 180 / 2) ** 2)
        return 6371.0 * 2 * math.asin(math.sqrt(min(a, 1.0)))
    out = []
    for p in points:
        if p[1] is None or p[2] is None or not stands:
            continue
        scored = [(dist(p, s) is None, dist(p, s) if dist(p, s) is not None else 0.0, s[0])
                  for s in stands]
        best = min(scored)
        out.append((p[0], best[2]))
    return sorted(out)


def run(spark, points, stands, **options):
    p = spark.createDataFrame(points, "pid int, lat double, lon double")
    s = spark.createDataFrame(stands, "id string, latitude double, longitude double")
    rows = nearest_stand(p, s, "lat", "lon", **options).select("pid", "stand_id").collect()
    return sorted(tuple(r) for r in rows)


def test_ties_unlocated_and_far_points(spark):
    stands = [("B", 37.5, 127.0), ("A", 37.5, 127.0), ("C", None, 127.1), ("D", 37.6, 127.1),
              ("E", 37.45, 126.9)]
    points = [(1, 37.5, 127.0), (2, 37.59, 127.09), (3, 0.0, 0.0), (4, 127.0, 37.5),
              (5, None, 127.0), (6, 37.44, 126.91), (7, -89.9, 179.9)]
    got = run(spark, points, stands)
    assert got == brute(points, stands)
    assert dict(got)[1] == "A"


def test_random_points_match_brute_force(spark):
    rng = random.Random(7)
    stands = [(f"S{i:03d}", 37.4 + rng.random() * 0.3, 126.8 + rng.random() * 0.4)
              for i in range(60)]
    stands += [("S999", 35.1, 129.0), ("S998", None, None)]
    points = [(i, 37.3 + rng.random() * 0.5, 126.7 + rng.random() * 0.6) for i in range(400)]
    assert run(spark, points, stands) == brute(points, stands)


def test_only_unlocated_stands_and_no_stands(spark):
    points = [(1, 37.5, 127.0)]
    assert run(spark, points, [("Z", None, None), ("Y", None, 1.0)]) == [(1, "Y")]
    assert run(spark, points, []) == []


def test_every_point_of_the_globe_finds_its_stand_by_one_list(spark):
    """Two towns and a few lone stands; points everywhere, many of them on the edges of cells."""
    rng = random.Random(8)
    stands = [(f"S{i:03d}", round(lat + rng.gauss(0, 0.05), 4), round(lon + rng.gauss(0, 0.05), 4))
              for lat, lon, n in ((37.5, 127.0, 250), (35.1, 129.0, 40), (-80.0, -179.9, 3)) for i in range(n)]
    stands = [(f"{i:03d}-{s[0]}", *s[1:]) for i, s in enumerate(stands)]
    axes = nearest._axes(stand_stats(spark.createDataFrame(stands, "id string, latitude double, longitude double")))
    edges = [[low for low, _ in axis.blocks(1)] for axis in axes]
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    points += [(rng.choice(edges[0]), rng.choice(edges[1])) for _ in range(300)]
    points += [(rng.uniform(37.3, 37.7), rng.uniform(126.8, 127.2)) for _ in range(300)]
    points += [s[1:] for s in stands[::7]] + [(127.0, 37.5), (0.0, 0.0), (90.0, 0.0), (-90.0, 180.0)]
    points = [(i, *p) for i, p in enumerate(points)]
    assert run(spark, points, stands) == brute(points, stands)
    assert run(spark, points, stands, max_broadcast_stands=0) == brute(points, stands)


def test_coordinates_that_are_no_numbers(spark):
    nan, stands = math.nan, [("B", 37.5, 127.0), ("A", None, 127.0), ("C", math.nan, 127.0)]
    assert run(spark, [(1, nan, 127.0), (2, math.inf, 1.0), (3, 37.0, 127.0)], stands) == [(1, "B"), (2, "B"), (3, "B")]
    assert run(spark, [(1, 37.0, 127.0)], stands[1:]) == [(1, "C")]

"""Where new taxi stands would help most."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standcast.functions.geo import haversine_km, in_box
from standcast.operators.nearest import nearest_stand
from standcast.session import materialise, prepare_session
from standcast.settings import EARTH_RADIUS_KM, SERVICE_AREA
from standcast.sources.tables import read_table

#: Distance between candidate sites, in thousandths of a degree.
GRID_STEP = 5

SITES = "rank int, latitude double, longitude double, pickups bigint, covered_share double"


def _grid() -> tuple[int, int, int, int]:
    """South and west edge of the candidates in thousandths of a degree, and their rows and columns."""
    south, north, west, east = (round(v * 1000) for v in SERVICE_AREA)
    return south, west, (north - south) // GRID_STEP + 1, (east - west) // GRID_STEP + 1


def _position(edge: int, number):
    return (edge + number * GRID_STEP) / 1000


def sites_in_reach(max_km: float):
    """The candidates within ``max_km`` of (latitude, longitude), as an array of their numbers.

    Candidates are numbered row by row from the south-west corner.  Only those in a
    slightly larger rectangle are measured.
    """
    south, west, rows, cols = _grid()
    angle = min(max_km / EARTH_RADIUS_KM, math.pi / 2)
    ratio = math.sin(angle) / math.cos(math.radians(max(abs(v) for v in SERVICE_AREA[:2])))
    reach = math.degrees(angle), math.degrees(math.asin(ratio)) if ratio < 1 else 180.0

    def near(value: str, edge: int, count: int, degrees: float):
        first, last = ((F.col(value) * 1000 + sign * degrees * 1000 - edge) / GRID_STEP for sign in (-1, 1))
        return F.sequence(F.greatest(F.floor(first), F.lit(0)), F.least(F.ceil(last), F.lit(count - 1)))

    def in_row(row):
        return F.transform(F.filter(near("longitude", west, cols, reach[1]), lambda col: haversine_km(
            "latitude", "longitude", _position(south, row), _position(west, col)) <= max_km),
            lambda col: (row * cols + col).cast("int"))
    return F.flatten(F.transform(near("latitude", south, rows, reach[0]), in_row))


def propose_sites(requests: DataFrame, stands: DataFrame, max_km: float = 1.0, k: int = 10) -> DataFrame:
    """Up to ``k`` sites, each chosen for the most pickups that no stand or earlier site reaches.

    Pickups that the same candidates reach are counted together.  How many such
    groups there are depends on the grid and ``max_km`` only, not on the number of
    requests, so every choice is one small aggregate over a written table.
    """
    spark = requests.sparkSession
    pickups = (requests.where(F.col("request_id").isNotNull() & in_box("start_latitude", "start_longitude"))
               .select("request_id", F.col("start_latitude").alias("latitude"),
                       F.col("start_longitude").alias("longitude")).distinct())
    spots = pickups.groupBy("latitude", "longitude").agg(F.count("*").alias("pickups"))
    located = stands.where("latitude is not null and longitude is not null")
    served = nearest_stand(spots, located, "latitude", "longitude").where(F.col("distance_km") <= max_km)
    far = spots.join(served.select("latitude", "longitude"), ["latitude", "longitude"], "left_anti")
    groups = materialise(far.groupBy(sites_in_reach(max_km).alias("sites")).agg(F.sum("pickups").alias("pickups")),
                         "open-pickups")
    total = groups.agg(F.sum("pickups")).first()[0]
    south, west, _, cols = _grid()
    chosen: list[int] = []
    found, covered = [], 0
    while len(found) < k:
        left = groups.where(~F.arrays_overlap("sites", F.lit(chosen).cast("array<int>"))) if chosen else groups
        best = (left.select(F.explode("sites").alias("site"), "pickups").groupBy("site")
                .agg(F.sum("pickups").alias("pickups")).orderBy(F.desc("pickups"), "site").first())
        if best is None:
            break
        chosen.append(best["site"])
        covered += best["pickups"]
        found.append((len(chosen), _position(south, best["site"] // cols), _position(west, best["site"] % cols),
                      best["pickups"], covered / total))
    return spark.createDataFrame(found, SITES)


def new_stand_sites(spark: SparkSession, tables: str, max_km: float = 1.0, k: int = 10) -> DataFrame:
    """The best places for new stands, by the pickups that have none within ``max_km`` today."""
    prepare_session(spark)
    return propose_sites(
        read_table(spark, tables, "dispatch_request", ["request_id", "start_latitude", "start_longitude"]),
        read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"]), max_km, k)

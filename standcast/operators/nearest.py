"""Nearest taxi stand of a point by great-circle (haversine) distance.

Exact, with one equi-join and nothing written in between.

The globe is cut into cells by latitude and longitude: small ones where stands
are dense, and outside that area rows and columns that double in width.  The cell
index lists, for each cell, every stand that can be the nearest one to any point
of the cell.  So a point only needs the list of its own cell.

A stand is left out if the stand nearest to the cell's centre beats it all over
the cell.  Two stands share the globe along a great circle, half way between
them; a cell whose centre lies further than the cell's radius on one side of it
belongs to one of them.  Lists are found from the top down: a block of cells
passes on only the stands that its own list has kept.

Distances are always computed with the same haversine expression on the original
coordinates.  Ties go to the smallest stand id; stands without coordinates lose
to any located stand, and win (smallest id, NULL distance) only when no stand
has coordinates.  With no stands at all there are no rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standcast.functions.geo import haversine_km

#: Width of a cell where stands are dense, in mean distances between stands.
CELL_SPACINGS = 0.75
MIN_CELL, MAX_CELL = 0.0005, 1.0
#: A block is so many cells or smaller blocks wide; the search starts with at most ``TOP_BLOCKS``.
BLOCK_CELLS = 4
TOP_BLOCKS = 256

#: The index of a larger stand directory is joined by a shuffle.
MAX_BROADCAST_STANDS = 200_000

#: What rounding can change in the scalar product of two unit vectors, with a wide margin.
ROUNDING = 1e-13


@dataclass(frozen=True)
class Axis:
    """Cells along one coordinate: ``inner`` equal ones from ``start``, ``outer`` growing ones on each side."""

    start: float
    size: float
    inner: int
    outer: int
    limit: float

    @classmethod
    def around(cls, low: float, high: float, size: float, limit: float) -> Axis:
        return cls(low, size, max(1, math.ceil((high - low) / size)),
                   math.ceil(math.log2(2 * limit / size + 1)), limit)

    @property
    def cells(self) -> int:
        return self.inner + 2 * self.outer

    def blocks(self, width: int) -> list[tuple[float, float]]:
        """The lower and upper edge of every ``width`` cells; the last block may have fewer."""
        steps = [*(1 - 2.0 ** k for k in range(self.outer, 0, -1)), *map(float, range(self.inner + 1)),
                 *(self.inner + 2.0 ** k - 1 for k in range(1, self.outer + 1))]
        edges = [min(max(self.start + s * self.size, -self.limit), self.limit) for s in steps]
        return [(edges[i], edges[min(i + width, self.cells)]) for i in range(0, self.cells, width)]

    def cell(self, value: Column) -> Column:
        """The number of the cell that ``value`` lies in."""
        step = (value - self.start) / self.size
        return (F.when(step < 0, self.outer - 1 - F.floor(F.log2(1 - step)))
                .when(step >= self.inner, self.outer + self.inner + F.floor(F.log2(step - self.inner + 1)))
                .otherwise(self.outer + F.floor(step)))


def stand_stats(stands: DataFrame):
    """One aggregate over the directory: its size, its extent and the ids that win by default."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    usable = located & ~F.isnan(F.col("latitude") + F.col("longitude"))
    lat, lon = _normalised(F.col("latitude"), F.col("longitude"))
    return stands.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(usable, 1)).alias("n_usable"),
        F.min("id").alias("min_id"),
        F.min(F.when(located, F.col("id"))).alias("min_located_id"),
        F.percentile_approx(F.when(usable, lat), [0.05, 0.95]).alias("lat_q"),
        F.percentile_approx(F.when(usable, lon), [0.05, 0.95]).alias("lon_q"),
    ).first()


def _axes(stats) -> tuple[Axis, Axis]:
    """Cells for latitude and longitude, as dense as most stands are."""
    spans = [(q[0], q[1], q[1] - q[0]) for q in (stats["lat_q"], stats["lon_q"])]
    area = spans[0][2] * spans[1][2]
    size = CELL_SPACINGS * math.sqrt(area / stats["n_usable"]) if area > 0 else 0.01
    size = min(max(size, MIN_CELL), MAX_CELL)
    return tuple(Axis.around(low - 0.1 * span, high + 0.1 * span, size, limit)
                 for (low, high, span), limit in zip(spans, (90.0, 180.0)))


def _normalised(lat: Column, lon: Column) -> tuple[Column, Column]:
    """The same point on the sphere with latitude in [-90, 90] and longitude in [-180, 180).

    The haversine term depends only on the points' position vectors, so a
    latitude beyond a pole is the point reflected over it, half a turn away
    in longitude.
    """
    lat_w = F.pmod(lat + 90.0, F.lit(360.0)) - 90.0
    over = lat_w > 90.0
    lat_n = F.when(over, 180.0 - lat_w).otherwise(lat_w)
    lon_s = F.when(over, lon + 180.0).otherwise(lon)
    lon_n = F.pmod(lon_s + 180.0, F.lit(360.0)) - 180.0
    return lat_n, lon_n


def _vector(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _area(axes: tuple[Axis, Axis], width: int) -> Column:
    """The centre (x, y, z) of the block (row, col), ``width`` cells wide, and the sine of its radius.

    The sine is 2 where the radius is a quarter of the globe or more.  What
    depends on the row or the column alone is worked out here, once for each.
    """
    (rows, cols) = ([(math.radians(low), math.radians(high)) for low, high in axis.blocks(width)]
                    for axis in axes)

    def each(spans: list[tuple[float, float]], number: str, value) -> Column:
        return F.get(F.lit([float(value(low, high)) for low, high in spans]), F.col(number).cast("int"))

    lat_cos = each(rows, "row", lambda low, high: math.cos((low + high) / 2))
    widest = each(rows, "row", lambda low, high: 1 if low < 0 < high else max(math.cos(low), math.cos(high)))
    tall = each(rows, "row", lambda low, high: math.sin((high - low) / 4) ** 2)
    wide = each(cols, "col", lambda low, high: math.sin((high - low) / 4) ** 2)
    half = tall + lat_cos * widest * wide
    return F.struct(
        (lat_cos * each(cols, "col", lambda low, high: math.cos((low + high) / 2))).alias("x"),
        (lat_cos * each(cols, "col", lambda low, high: math.sin((low + high) / 2))).alias("y"),
        each(rows, "row", lambda low, high: math.sin((low + high) / 2)).alias("z"),
        F.when(half < 0.5, 2 * F.sqrt(half * (1 - half)) * (1 + 1e-9)).otherwise(2.0).alias("sine"))


def _closest(area: Column, stand: Column) -> Column:
    """A struct that is least for the stand closest to the centre of ``area``."""
    nearness = sum((area[i] * stand[i] for i in "xyz"), F.lit(0.0))
    return F.struct((-nearness).alias("rank"), *[stand[i].alias(i) for i in "xyz"])


def _can_win(area: Column, stand: Column, closest: Column) -> Column:
    """False if ``closest`` is nearer than ``stand`` to every point of ``area``."""
    apart = [closest[i] - stand[i] for i in "xyz"]
    lead = sum((area[i] * d for i, d in zip("xyz", apart)), F.lit(0.0))
    return lead <= F.sqrt(sum((d * d for d in apart), F.lit(0.0))) * area["sine"] + ROUNDING


def cell_index(stands: DataFrame, axes: tuple[Axis, Axis]) -> DataFrame:
    """(cell, candidates): for every cell of the globe, the stands that can be nearest in it."""
    lat, lon = _normalised(F.col("latitude"), F.col("longitude"))
    spots = stands.groupBy("latitude", "longitude").agg(F.min("id").alias("id")).select(
        F.struct("id", "latitude", "longitude",
                 *[v.alias(i) for i, v in zip("xyz", _vector(lat, lon))]).alias("stand"))
    width = BLOCK_CELLS
    while math.prod(-(-axis.cells // width) for axis in axes) > TOP_BLOCKS:
        width *= BLOCK_CELLS
    rows, cols = (-(-axis.cells // width) for axis in axes)
    blocks = spots.select("stand", F.explode(F.sequence(F.lit(0), F.lit(rows * cols - 1))).alias("block"))
    blocks = blocks.select("stand", "block", F.floor(F.col("block") / cols).alias("row"),
                           (F.col("block") % cols).alias("col")).withColumn("area", _area(axes, width))
    best = blocks.groupBy("block").agg(F.min(_closest(F.col("area"), F.col("stand"))).alias("closest"))
    lists = (blocks.join(F.broadcast(best), "block")  # TOP_BLOCKS rows at most
             .where(_can_win(F.col("area"), F.col("stand"), F.col("closest")))
             .groupBy("row", "col").agg(F.collect_list("stand").alias("stands")))
    while width > 1:
        width //= BLOCK_CELLS
        lists = _smaller_blocks(lists, axes, width)
    return lists.select(
        (F.col("row") * axes[1].cells + F.col("col")).alias("cell"),
        F.transform("stands", lambda s: F.struct(s["id"], s["latitude"], s["longitude"])).alias("candidates"))


def _smaller_blocks(lists: DataFrame, axes: tuple[Axis, Axis], width: int) -> DataFrame:
    """Cut every block into blocks ``width`` cells wide, each with the stands that it needs."""
    part = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_CELLS ** 2 - 1))).alias("part")
    parts = lists.select("row", "col", "stands", part).select(
        (F.col("row") * BLOCK_CELLS + F.floor(F.col("part") / BLOCK_CELLS)).alias("row"),
        (F.col("col") * BLOCK_CELLS + F.col("part") % BLOCK_CELLS).alias("col"), "stands")
    inside = [F.col(number) * width < axis.cells for axis, number in zip(axes, ("row", "col"))]
    areas = parts.where(inside[0] & inside[1]).withColumn("area", _area(axes, width))
    closest = F.array_min(F.transform("stands", lambda s: _closest(F.col("area"), s)))
    return areas.withColumn("closest", closest).select("row", "col", F.filter(
        "stands", lambda s: _can_win(F.col("area"), s, F.col("closest"))).alias("stands"))


def nearest_stand(points: DataFrame, stands: DataFrame, lat: str = "start_latitude",
                  lon: str = "start_longitude", stand_col: str = "stand_id",
                  dist_col: str = "distance_km",
                  max_broadcast_stands: int = MAX_BROADCAST_STANDS) -> DataFrame:
    """Every row of ``points`` with non-NULL coordinates, plus its nearest stand and distance.

    ``stands`` needs columns id, latitude, longitude.  Rows keep their
    multiplicity; the output has the input columns, ``stand_col`` and
    ``dist_col``.  A point or a directory with NaN for every distance takes the
    smallest id of a located stand.
    """
    stands = stands.select("id", "latitude", "longitude")
    base = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    stats = stand_stats(stands)
    if not stats["n_usable"]:
        distance = F.lit(None if stats["min_located_id"] is None else math.nan).cast("double")
        return (base.where(F.lit(stats["n"] > 0))
                .withColumn(stand_col, F.coalesce(F.lit(stats["min_located_id"]), F.lit(stats["min_id"]))
                            .cast("string")).withColumn(dist_col, distance))
    axes = _axes(stats)
    located = stands.where("latitude is not null and longitude is not null"
                           " and not isnan(latitude + longitude)")
    index = cell_index(located, axes).withColumnRenamed("cell", "_cell")
    if stats["n_usable"] <= max_broadcast_stands:
        index = F.broadcast(index)
    lat_n, lon_n = _normalised(F.col(lat), F.col(lon))
    cell = axes[0].cell(lat_n) * axes[1].cells + axes[1].cell(lon_n)
    placed = base.withColumn("_at", F.when(~F.isnan(lat_n + lon_n), cell))
    nearest = F.array_min(F.transform("candidates", lambda s: F.struct(
        haversine_km(lat, lon, s["latitude"], s["longitude"]).alias("d"), s["id"].alias("id"))))
    nowhere = F.struct(F.lit(math.nan).alias("d"), F.lit(stats["min_located_id"]).alias("id"))
    found = placed.join(index, placed["_at"] == index["_cell"], "left").withColumn(
        "_nearest", F.coalesce(nearest, nowhere))
    return found.select(*base.columns, F.col("_nearest.id").alias(stand_col),
                        F.col("_nearest.d").alias(dist_col))

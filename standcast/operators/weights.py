"""From predictions to published weights: scaling, coordinates and the run stamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standcast.functions.clock import instant_lit

WEIGHT_COLUMNS = ["stand_id", "time_zone", "day_of_week", "weight", "latitude", "longitude"]


def normalize_weights(df: DataFrame, pred: str = "prediction", out: str = "weight",
                      group: list[str] | None = None) -> DataFrame:
    """Min-max scale ``pred`` to [0, 1] over all rows (or per ``group``).

    When the greatest and least predictions are equal every weight is 1.0.
    The range is one small aggregate joined back on the group keys.
    """
    group = list(group or [])
    p = F.col(pred).cast("double")
    if group:
        rng = df.groupBy(*group).agg(F.min(p).alias("_lo"), F.max(p).alias("_hi"))
        scaled = df.join(F.broadcast(rng), group, "inner")
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        row = df.agg(F.min(p).alias("lo"), F.max(p).alias("hi")).first()
        scaled, lo, hi = df, F.lit(row["lo"]).cast("double"), F.lit(row["hi"]).cast("double")
    weight = F.when(hi == lo, F.lit(1.0)).otherwise((p - lo) / (hi - lo))
    return scaled.withColumn(out, weight).drop("_lo", "_hi")


def attach_stand_coords(weights: DataFrame, stands: DataFrame) -> DataFrame:
    """Left join on stand_id = id; a stand_id matching no stand keeps NULL coordinates.

    Ids match as exact text.  The directory is keyed by id, so no row is
    multiplied.
    """
    coords = stands.select(F.col("id").alias("_id"), F.col("latitude").alias("_lat"),
                           F.col("longitude").alias("_lon"))
    base = weights.drop("latitude", "longitude")
    joined = base.join(coords, base["stand_id"] == coords["_id"], "left")
    return joined.withColumnRenamed("_lat", "latitude").withColumnRenamed("_lon", "longitude").drop("_id")


def stamp_weights(df: DataFrame, run_ts: datetime, column: str = "updated_at") -> DataFrame:
    """The six weight columns plus one run instant on every row."""
    return df.select(*WEIGHT_COLUMNS).withColumn(column, instant_lit(run_ts))


def standin_prediction(cells: DataFrame) -> DataFrame:
    """A model-free prediction: the mean demand of all cells of the same stand."""
    means = cells.groupBy("stand_id").agg(F.avg(F.col("demand").cast("double")).alias("prediction"))
    return cells.join(means, "stand_id", "inner")

"""Feature preparation for the demand model: cell order, stand codes and the split.

Cells (one per stand, weekday and band) are ordered by day_of_week,
time_zone, stand_id.  A global position is computed without moving all
cells into one task: the (weekday, band) prefix has at most 35 values, so
positions are an offset per prefix (a running sum over at most 35 counts)
plus a row number inside the prefix, whose windows are as large as the
number of stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standcast.settings import MIN_CELLS_FOR_SPLIT, TRAIN_RATIO

CELL_ORDER = ["day_of_week", "time_zone", "stand_id"]


def global_positions(df: DataFrame, prefix: list[str], last: str, out: str = "row_order") -> DataFrame:
    """0-based position of each row in the order (*prefix, last); (*prefix, last) must be unique.

    ``prefix`` must have few distinct values (they become window partitions
    and a small broadcast table of offsets).
    """
    counts = df.groupBy(*prefix).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*prefix).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*prefix).orderBy(last)
    ranked = df.withColumn("_rn", F.row_number().over(inner))
    return (ranked.join(F.broadcast(offsets), prefix, "inner")
            .withColumn(out, (F.col("_offset") + F.col("_rn") - 1).cast("int"))
            .drop("_offset", "_rn"))


def order_cells(cells: DataFrame) -> DataFrame:
    """Add row_order: the cell's 0-based position by day_of_week, time_zone, stand_id."""
    return global_positions(cells, ["day_of_week", "time_zone"], "stand_id", "row_order")


def first_seen_codes(cells: DataFrame) -> DataFrame:
    """stand_id -> stand_code: the number of distinct stands whose first cell comes earlier.

    A stand's first cell is its least (day_of_week, time_zone); ordering the
    stands by (first cell, stand_id) and numbering them gives the codes.
    """
    firsts = (cells.groupBy("stand_id")
              .agg(F.min(F.struct("day_of_week", "time_zone")).alias("_first"))
              .select("stand_id", F.col("_first.day_of_week").alias("_fd"),
                      F.col("_first.time_zone").alias("_ft")))
    coded = global_positions(firsts, ["_fd", "_ft"], "stand_id", "stand_code")
    return coded.select("stand_id", "stand_code")


def encode_stands(cells: DataFrame) -> DataFrame:
    """Add stand_id_encoded (first-seen code) to every cell."""
    codes = first_seen_codes(cells).withColumnRenamed("stand_code", "stand_id_encoded")
    return cells.join(codes, "stand_id", "inner")


def ordered_split(cells: DataFrame, n: int, ratio: float = TRAIN_RATIO,
                  min_rows: int = MIN_CELLS_FOR_SPLIT) -> DataFrame:
    """Add is_train, is_test, is_data_sufficient from row_order and the cell count ``n``.

    Under ``min_rows`` cells every cell trains and tests; otherwise the first
    floor(ratio·n) cells train and the rest test.
    """
    sufficient = n >= min_rows
    if not sufficient:
        return cells.withColumn("is_train", F.lit(True)).withColumn("is_test", F.lit(True)) \
            .withColumn("is_data_sufficient", F.lit(False))
    cut = int(n * ratio)
    return (cells.withColumn("is_train", F.col("row_order") < cut)
            .withColumn("is_test", F.col("row_order") >= cut)
            .withColumn("is_data_sufficient", F.lit(True)))


def feature_rows(cells: DataFrame) -> DataFrame:
    """Cells with row_order and stand_id_encoded, features in model order."""
    ordered = encode_stands(order_cells(cells))
    return ordered.select("row_order", "stand_id", "time_zone", "day_of_week", "is_weekend",
                          "stand_id_encoded", "demand")

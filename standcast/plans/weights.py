"""Weight queries: from demand cells to published 0-1 stand weights.

The cells are the daily demand table.  They are few (at most 35 per stand),
so they are written once and fed to the encoding, split, model and
scaling steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standcast.functions.clock import as_instant
from standcast.operators.features import encode_stands, first_seen_codes, order_cells, ordered_split
from standcast.operators.metrics import regression_metrics, with_quality_flag
from standcast.operators.model import feature_importance, fit_demand_model, predict
from standcast.operators.weights import (attach_stand_coords, normalize_weights, stamp_weights,
                                         standin_prediction)
from standcast.plans.demand import stand_demand_24h, stand_demand_28d
from standcast.session import materialise
from standcast.settings import DEFAULT_AS_OF
from standcast.sources.tables import read_table

TRAIN_COLUMNS = ["stand_id", "day_of_week", "time_zone", "is_weekend", "demand", "row_order",
                 "stand_id_encoded", "is_train", "is_test", "is_data_sufficient"]


@dataclass
class TrainedCells:
    """Cells with features and split flags, the fitted model and its scores."""
    cells: DataFrame          # TRAIN_COLUMNS
    n: int
    sufficient: bool
    model: object | None
    scored: DataFrame | None  # cells plus prediction


def prepare_cells(demand: DataFrame) -> tuple[DataFrame, int]:
    """Order, encode and split demand cells; returns them, written once, and their count."""
    cells = materialise(demand, "demand-cells")
    ordered = materialise(encode_stands(order_cells(cells)), "ordered-cells")
    n = ordered.count()
    return ordered_split(ordered, n).select(*TRAIN_COLUMNS), n


def train_cells(demand: DataFrame, trees: int | None = None, **model_args) -> TrainedCells:
    """Fit the boosted trees on the training cells and score every cell."""
    cells, n = prepare_cells(demand)
    sufficient = n >= 50
    if n == 0:
        return TrainedCells(cells, 0, False, None, None)
    if trees is not None:
        model_args["trees"] = trees
    model = fit_demand_model(cells.where("is_train"), **model_args)
    scored = predict(model, cells)
    return TrainedCells(cells, n, sufficient, model, scored)


def weights_from_predictions(scored: DataFrame, stands: DataFrame, run_ts: datetime,
                             group: list[str] | None = None) -> DataFrame:
    """Scale predictions, attach stand coordinates and stamp the run instant."""
    scaled = normalize_weights(scored, "prediction", "weight", group)
    located = attach_stand_coords(scaled, stands)
    cols = list(group or [])
    return stamp_weights(located.select(*cols, "stand_id", "time_zone", "day_of_week", "weight",
                                        "latitude", "longitude"), run_ts) if not cols else (
        located.select(*cols, "stand_id", "time_zone", "day_of_week", "weight", "latitude",
                       "longitude"))


def _cells(spark, tables, as_of, days: int = 1):
    if days == 1:
        return stand_demand_24h(spark, tables, as_of)
    return stand_demand_28d(spark, tables, as_of)


def stand_first_seen_codes(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Numeric stand codes by order of first appearance in the daily demand cells."""
    return first_seen_codes(_cells(spark, tables, as_of))


def demand_train_test_split(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Daily demand cells with the ordered 80/20 split flags (all rows when under 50)."""
    cells, _ = prepare_cells(_cells(spark, tables, as_of))
    return cells.select("stand_id", "day_of_week", "time_zone", "demand", "is_train", "is_test",
                        "is_data_sufficient")


def demand_feature_rows(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """The model's feature and target rows, in cell order."""
    ordered = encode_stands(order_cells(_cells(spark, tables, as_of)))
    return ordered.select("row_order", "stand_id", "time_zone", "day_of_week", "is_weekend",
                          "stand_id_encoded", "demand")


def standin_stand_weights(spark: SparkSession, tables: str, as_of=None, run_ts=None) -> DataFrame:
    """Weights from the per-stand mean demand instead of a model."""
    as_of = as_instant(as_of, DEFAULT_AS_OF)
    run_ts = as_instant(run_ts, DEFAULT_AS_OF)
    cells = materialise(_cells(spark, tables, as_of), "demand-cells")
    scored = standin_prediction(cells)
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    return weights_from_predictions(scored, stands, run_ts)


def standin_model_metrics(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """MAE, RMSE and R2 of the per-stand mean prediction on the test cells."""
    cells, n = prepare_cells(_cells(spark, tables, as_of))
    scored = standin_prediction(cells)
    return with_quality_flag(regression_metrics(scored, where=F.col("is_test")), n >= 50)


def _trained(spark, tables, as_of, days=1, trees=None) -> TrainedCells:
    return train_cells(_cells(spark, tables, as_of, days), trees)


def held_out_metrics(trained: TrainedCells) -> DataFrame:
    """MAE, RMSE and R2 on the test cells, and whether the model is too poor to trust."""
    return with_quality_flag(regression_metrics(trained.scored, where=F.col("is_test")),
                             trained.sufficient)


def demand_model_metrics(spark: SparkSession, tables: str, as_of=None,
                         trees: int | None = None) -> DataFrame:
    """Held-out quality of the boosted-tree model with the low-quality warning flag."""
    t = _trained(spark, tables, as_of, trees=trees)
    if t.n == 0:
        return spark.createDataFrame([], "n_train bigint, n_test bigint, mae double, rmse double, "
                                         "r2 double, is_data_sufficient boolean, low_quality boolean")
    metrics = held_out_metrics(t)
    n_train = t.cells.where("is_train").count()
    return metrics.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "mae", "rmse",
                          "r2", "is_data_sufficient", "low_quality")


def errors_by_band(scored: DataFrame) -> DataFrame:
    """Per time band, the cells and the errors of ``prediction`` on its test cells (NULL without any)."""
    demand = F.when(F.col("is_test"), F.col("demand").cast("double"))
    off = demand - F.col("prediction")
    errors = scored.groupBy("time_zone").agg(
        F.count("*").alias("cells"), F.count(demand).alias("test_cells"), F.avg(demand).alias("mean_demand"),
        F.avg(F.abs(off)).alias("mae"), F.sqrt(F.avg(off * off)).alias("rmse"))
    return errors.withColumn("relative_error", F.col("mae") / F.col("mean_demand"))


def model_weight_quality_by_band(spark: SparkSession, tables: str, as_of=None,
                                 trees: int | None = None) -> DataFrame:
    """Where the four-week model is least reliable: its held-out errors per time band."""
    t = _trained(spark, tables, as_of, 28, trees)
    if t.scored is None:
        return errors_by_band(t.cells.withColumn("prediction", F.lit(None).cast("double")))
    return errors_by_band(t.scored)


def demand_feature_importance(spark: SparkSession, tables: str, as_of=None,
                              trees: int | None = None) -> DataFrame:
    """Each feature's share of the fitted model's total loss reduction."""
    t = _trained(spark, tables, as_of, trees=trees)
    if t.model is None:
        return spark.createDataFrame([], "feature string, importance double")
    return feature_importance(spark, t.model)


def score_demand_cells(spark: SparkSession, tables: str, as_of=None,
                       trees: int | None = None) -> DataFrame:
    """Every daily demand cell with its split flags and unscaled model prediction."""
    t = _trained(spark, tables, as_of, trees=trees)
    if t.scored is None:
        return spark.createDataFrame([], "stand_id string, day_of_week int, time_zone int, "
                                         "demand bigint, is_train boolean, is_test boolean, "
                                         "prediction double")
    return t.scored.select("stand_id", "day_of_week", "time_zone", "demand", "is_train", "is_test",
                           "prediction")


def _weights(spark, tables, as_of, run_ts, days, trees) -> DataFrame:
    as_of = as_instant(as_of, DEFAULT_AS_OF)
    run_ts = as_instant(run_ts, as_of)
    t = _trained(spark, tables, as_of, days, trees)
    if t.scored is None:
        return spark.createDataFrame([], "stand_id string, time_zone int, day_of_week int, "
                                         "weight double, latitude double, longitude double, "
                                         "updated_at timestamp")
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    return weights_from_predictions(t.scored, stands, run_ts)


def train_stand_weights(spark: SparkSession, tables: str, as_of=None, run_ts=None,
                        trees: int | None = None) -> DataFrame:
    """Boosted-tree weights of the daily demand cells (snapshot rows, stamped with run_ts)."""
    return _weights(spark, tables, as_of, run_ts, 1, trees)


def train_stand_weights_28d(spark: SparkSession, tables: str, as_of=None, run_ts=None,
                            trees: int | None = None) -> DataFrame:
    """The same weights trained on four weeks of cells, so every weekday and band is weighted."""
    return _weights(spark, tables, as_of, run_ts, 28, trees)

"""Ordering, split, metrics, scaling and the boosted-tree model on hand-made cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from standcast.operators.features import first_seen_codes, order_cells, ordered_split
from standcast.operators.metrics import regression_metrics
from standcast.operators.weights import normalize_weights
from standcast.plans.weights import train_cells

CELL_SCHEMA = "stand_id string, day_of_week int, is_weekend int, time_zone int, demand bigint"


def test_first_seen_codes(spark):
    cells = spark.createDataFrame([("B", 0, 0, 0, 1), ("A", 0, 0, 1, 1), ("B", 0, 0, 2, 1),
                                   ("C", 1, 0, 0, 1)], CELL_SCHEMA)
    codes = dict(tuple(r) for r in first_seen_codes(cells).collect())
    assert codes == {"B": 0, "A": 1, "C": 2}


@pytest.mark.parametrize("n,train,test", [(49, 49, 49), (50, 40, 10), (51, 40, 11)])
def test_split_sizes(spark, n, train, test):
    cells = spark.createDataFrame([(f"S{i:03d}", i % 7, 0, i % 5, 1) for i in range(n)],
                                  CELL_SCHEMA)
    split = ordered_split(order_cells(cells), n)
    assert split.where("is_train").count() == train
    assert split.where("is_test").count() == test


def _metrics(spark, ys, ps):
    df = spark.createDataFrame(list(zip(ys, ps)), "demand double, prediction double")
    return regression_metrics(df).first()


def test_metrics_cases(spark):
    m = _metrics(spark, [1.0, 2.0, 3.0], [1.0, 2.0, 4.0])
    assert (round(m.mae, 6), round(m.rmse, 6), m.r2) == (0.333333, 0.57735, 0.5)
    assert _metrics(spark, [1.0, 2.0, 3.0], [3.0, 2.0, 1.0]).r2 == pytest.approx(-3.0)
    assert _metrics(spark, [1.0, 1.0], [1.0, 1.0]).r2 == 1.0
    assert _metrics(spark, [1.0, 1.0], [2.0, 1.0]).r2 == 0.0
    assert _metrics(spark, [1.0], [1.0]).r2 is None


def test_min_max_scaling(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (6.0,)], "prediction double")
    assert sorted(r[0] for r in normalize_weights(df).select("weight").collect()) == [0.0, 0.5, 1.0]
    flat = spark.createDataFrame([(3.0,), (3.0,)], "prediction double")
    assert [r[0] for r in normalize_weights(flat).select("weight").collect()] == [1.0, 1.0]


def test_model_beats_mean_on_planted_signal(spark):
    rows = [(f"S{s:02d}", d, 1 if d >= 5 else 0, b, 1 + 3 * b + (5 if s < 5 else 0))
            for s in range(12) for d in range(7) for b in range(5)]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    t = train_cells(cells, trees=20)
    scored = t.scored.where("is_test")
    err = scored.agg(F.avg(F.pow(F.col("demand") - F.col("prediction"), 2))).first()[0]
    mean_train = t.cells.where("is_train").agg(F.avg("demand")).first()[0]
    base = scored.agg(F.avg(F.pow(F.col("demand") - F.lit(mean_train), 2))).first()[0]
    assert err <= base


def test_one_cell_gives_weight_one(spark):
    cells = spark.createDataFrame([("A", 0, 0, 0, 3)], CELL_SCHEMA)
    t = train_cells(cells, trees=3)
    w = normalize_weights(t.scored).select("weight").collect()
    assert [r[0] for r in w] == [1.0]

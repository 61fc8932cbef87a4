"""The demand model: gradient-boosted regression trees on the cell features.

Training data are demand cells (at most 35 per stand), so the model is
small whatever the fact volume; MLlib trains it on the executors.

MLlib's squared-error boosting fits each tree to twice the residual
(its loss gradient is 2·(prediction - label)), so a shrinkage of
``learning_rate`` on the residual is MLlib ``stepSize = learning_rate / 2``.
Its first tree is not shrunk.  Trees use 256 split bins.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standcast.settings import (FEATURES, GBT_DEPTH, GBT_LEARNING_RATE, GBT_SEED, GBT_SUBSAMPLE,
                                GBT_TREES)


#: Training cells of a task.
BLOCK_ROWS = 50_000


def assemble(df: DataFrame, features=FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_demand_model(train: DataFrame, trees: int = GBT_TREES, depth: int = GBT_DEPTH,
                     learning_rate: float = GBT_LEARNING_RATE, subsample: float = GBT_SUBSAMPLE,
                     seed: int = GBT_SEED, label: str = "demand",
                     features=FEATURES) -> GBTRegressionModel:
    """Fit squared-error boosted trees on ``train`` (features in ``FEATURES`` order).

    MLlib's row subsampling depends on partitioning and row order.  So rows are
    dealt out in fixed blocks of row_order, which makes a fit repeatable.
    """
    data = assemble(train, features).select("row_order", "features",
                                            F.col(label).cast("double").alias("label"))
    last = data.agg(F.max("row_order")).first()[0] or 0
    block = F.floor(F.col("row_order") / BLOCK_ROWS)
    data = (data.repartition(last // BLOCK_ROWS + 1, block).sortWithinPartitions("row_order")
            .drop("row_order").cache())
    try:
        gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="squared",
                           maxIter=trees, maxDepth=depth, stepSize=learning_rate / 2,
                           subsamplingRate=subsample, seed=seed, maxBins=256,
                           minInstancesPerNode=1, cacheNodeIds=False)
        return gbt.fit(data)
    finally:
        data.unpersist()


def predict(model: GBTRegressionModel, df: DataFrame, out: str = "prediction",
            features=FEATURES) -> DataFrame:
    """Score every row (train and test alike) with no refit."""
    scored = model.setPredictionCol(out).transform(assemble(df, features))
    return scored.drop("features")


def feature_importance(spark: SparkSession, model: GBTRegressionModel,
                       features=FEATURES) -> DataFrame:
    """One row per feature: its share of the loss reduction of all splits (sums to 1).

    MLlib sums each split's gain times the rows it splits over all trees
    and normalises once; a model without splits gives 0 everywhere.
    """
    values = model.featureImportances.toArray().tolist()
    rows = [(name, float(values[i]) if i < len(values) else 0.0) for i, name in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double")

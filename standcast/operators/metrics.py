"""Regression quality on held-out cells, in one aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "demand", pred: str = "prediction",
                       where: Column | None = None) -> DataFrame:
    """One row: n_test, mae, rmse, r2 over the rows selected by ``where``.

    r2 = 1 - SSE/SST with SST around the mean of the selected labels.  When
    every label is equal, r2 is 1 for a perfect fit and 0 otherwise; with
    fewer than two rows it is NULL.  No rows give no row.
    """
    rows = df.where(where) if where is not None else df
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    stats = rows.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
        F.sum(F.pow(y - p, 2)).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        (F.min(y) == F.max(y)).alias("_flat"),
    ).where(F.col("n_test") > 0)
    r2 = (F.when(F.col("n_test") < 2, F.lit(None).cast("double"))
          .when(F.col("_flat"), F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return stats.select("n_test", "mae", "rmse", r2.alias("r2"))


def with_quality_flag(metrics: DataFrame, sufficient: bool) -> DataFrame:
    """Add is_data_sufficient and low_quality (sufficient data and r2 < 0)."""
    return (metrics.withColumn("is_data_sufficient", F.lit(sufficient))
            .withColumn("low_quality", F.lit(sufficient) & F.coalesce(F.col("r2") < 0, F.lit(False))))

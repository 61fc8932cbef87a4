"""How well weights and model predictions showed the demand that came later."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standcast.functions.clock import as_date
from standcast.functions.timebands import is_weekend
from standcast.operators.features import global_positions
from standcast.operators.model import fit_demand_model, predict
from standcast.plans.demand import daily_stand_demand
from standcast.session import materialise
from standcast.sources.tables import read_table

CELL = ["stand_id", "time_zone", "day_of_week"]


def last_known_weight(cells: DataFrame, history: DataFrame) -> DataFrame:
    """``cells`` with the last weight published before their ``event_date`` began.

    Cells and weights of one stand, time band and weekday are put in one order of
    time, and each cell takes the last weight before it.  Of several weights of
    one run the greatest counts; missing ones and NaN never do.
    """
    runs = (history.where("weight is not null and not isnan(weight)")
            .groupBy(*CELL, F.col("created_at").alias("at")).agg(F.max("weight").alias("_weight")))
    days = cells.withColumn("at", F.to_timestamp("event_date"))
    # A weight published at midnight comes after the cells of the day that begins then.
    in_time = Window.partitionBy(*CELL).orderBy("at", F.col("_weight").isNotNull())
    both = days.unionByName(runs, allowMissingColumns=True)
    known = F.last("_weight", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("known_weight", known).where("event_date is not null").select(
        *cells.columns, "known_weight")


def published_weight_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, the demand that published weights covered and how well both agree."""
    cells = last_known_weight(daily_stand_demand(spark, tables), read_table(spark, tables, "stand_weight_history"))
    weight = F.col("known_weight")
    demand = F.when(weight.isNotNull(), F.col("demand"))
    varies = (F.min(weight) < F.max(weight)) & (F.min(demand) < F.max(demand))
    # Built from its parts, since corr() fails on a day without any spread.
    spread = F.stddev_pop(demand) * F.stddev_pop(weight)
    agreement = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(demand, weight), spread)))
    return cells.groupBy("event_date").agg(
        F.count("*").alias("cells"), F.sum("demand").alias("demand"), F.count(weight).alias("weighted_cells"),
        F.coalesce(F.sum(demand), F.lit(0)).alias("weighted_demand"), F.when(varies, agreement).alias("correlation"))


def forecast_cells(days: DataFrame, test_from: date, test_days: int = 7) -> DataFrame:
    """Model rows of daily demand up to the end of the test days, marked by ``is_test``.

    Stand codes follow the first appearance by date, time band and stand.
    ``baseline`` is the demand of the same stand and band a week earlier.
    """
    cells = days.where(F.col("event_date") < F.lit(test_from + timedelta(days=test_days)))
    firsts = (cells.groupBy("stand_id").agg(F.min(F.struct("event_date", "time_zone")).alias("first"))
              .select("stand_id", "first.event_date", "first.time_zone"))
    codes = global_positions(firsts, ["event_date", "time_zone"], "stand_id", "stand_id_encoded")
    week_before = days.select("stand_id", "time_zone", F.date_add("event_date", 7).alias("event_date"),
                              F.col("demand").alias("baseline"))
    ordered = global_positions(cells, ["event_date", "time_zone"], "stand_id", "row_order")
    return (ordered.join(codes.select("stand_id", "stand_id_encoded"), "stand_id")
            .join(week_before, ["stand_id", "time_zone", "event_date"], "left").fillna(0, ["baseline"])
            .withColumn("is_weekend", is_weekend("day_of_week"))
            .withColumn("is_test", F.col("event_date") >= F.lit(test_from)))


def forecast_errors(days: DataFrame, test_from: date, **model_args) -> DataFrame:
    """Per test day, the errors of last week's demand and of a model of the days before ``test_from``."""
    cells = materialise(forecast_cells(days, test_from), "forecast-cells")
    train, test = cells.where("not is_test"), cells.where("is_test")
    if train.isEmpty():
        scored = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = predict(fit_demand_model(train, **model_args), test)
    off = F.col("demand") - F.col("prediction")
    return scored.groupBy("event_date").agg(
        F.count("*").alias("cells"), F.avg("demand").alias("mean_demand"),
        F.avg(F.abs(F.col("demand") - F.col("baseline"))).alias("baseline_mae"),
        F.avg(F.abs(off)).alias("model_mae"), F.sqrt(F.avg(off * off)).alias("model_rmse"))


def demand_forecast_backtest(spark: SparkSession, tables: str, test_from="2026-06-22",
                             trees: int | None = None) -> DataFrame:
    """Whether the demand model predicts the following week better than repeating last week."""
    days = materialise(daily_stand_demand(spark, tables), "daily-demand")
    return forecast_errors(days, as_date(test_from), **({} if trees is None else {"trees": trees}))

"""What riders do across several requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standcast.session import prepare_session
from standcast.sources.tables import read_table


def trip_attempts(requests: DataFrame, served: DataFrame, gap: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Requests of a user that follow each other by at most ``gap``, joined into attempts.

    ``requests`` has user_id, request_id and requested_at; ``served`` the
    request_id of requests that got a car.  Two requests within one time slot of
    length ``gap`` always belong together, so requests are first counted per user
    and slot.  That happens before the shuffle, and only one row for each slot of
    a user reaches the window, however many requests the user made.
    """
    micros = int(gap / timedelta(microseconds=1))
    known = requests.where("user_id is not null and request_id is not null")
    first = known.groupBy("user_id", "request_id").agg(F.min("requested_at").alias("at"))
    cars = served.where("request_id is not null").select("request_id").distinct().withColumn("served", F.lit(True))
    slots = (first.join(cars, "request_id", "left")
             .groupBy("user_id", F.floor(F.unix_micros("at") / F.lit(micros)).alias("slot"))
             .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("requests"),
                  F.max(F.coalesce("served", F.lit(False))).alias("served")))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    attempts = slots.withColumn("begins", (F.coalesce(pause, F.lit(micros + 1)) > micros).cast("int"))
    numbered = attempts.withColumn("attempt", F.sum("begins").over(in_time))
    return (numbered.groupBy("user_id", "attempt")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("requests").alias("requests"), F.max("served").alias("served")).drop("attempt"))


def rider_trip_attempts(spark: SparkSession, tables: str, gap: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Every rider's trip attempts, with the number of requests and whether a car came."""
    prepare_session(spark)
    return trip_attempts(read_table(spark, tables, "dispatch_request", ["user_id", "request_id", "requested_at"]),
                         read_table(spark, tables, "dispatch", ["request_id"]), gap)

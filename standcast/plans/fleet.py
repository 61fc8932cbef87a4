"""Where the cars are busy, and where they become free."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standcast.functions.geo import in_box
from standcast.functions.timebands import with_time_labels
from standcast.operators.demand import join_dispatch_requests
from standcast.operators.nearest import nearest_stand
from standcast.session import prepare_session
from standcast.sources.tables import read_table

SECOND = 1_000_000
HOUR = 3600 * SECOND


def busy_periods(dispatch: DataFrame, max_hours: float = 6) -> DataFrame:
    """(car_id, hour, since, until, is_first): when each car is busy, without overlaps.

    Times are microseconds since 1970, and no period crosses a full hour.
    ``is_first`` marks a car's first period of the hour.  A ride without a car or
    with a missing or negative time is left out, and so is one that takes no time
    or more than ``max_hours``.

    Every ride takes a second or more, so rides of a car that begin within the
    same second overlap.  They are joined before the shuffle; after it an hour of
    a car has at most 3600 rows for each hour that a ride may take, however often
    the car is named.
    """
    seconds = F.col("estimated_pickup_time").cast("long") + F.col("estimated_ride_time")
    since = F.unix_micros("created_at")
    rides = (dispatch.where("car_id is not null and estimated_pickup_time >= 0 and estimated_ride_time >= 0")
             .where((seconds > 0) & (seconds <= max_hours * 3600))
             .groupBy("car_id", F.floor(since / SECOND).alias("second"))
             .agg(F.min(since).alias("since"), F.max(since + seconds * SECOND).alias("until")))
    hours = F.sequence(F.floor(F.col("since") / HOUR), F.floor((F.col("until") - 1) / HOUR))
    start = F.col("hour") * HOUR
    parts = rides.withColumn("hour", F.explode(hours)).select(
        "car_id", "hour", F.greatest("since", start).alias("since"), F.least("until", start + HOUR).alias("until"))
    earlier = (Window.partitionBy("car_id", "hour").orderBy("since", "until")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("busy_until", F.max("until").over(earlier))
            .select("car_id", "hour", F.greatest("since", "busy_until").alias("since"), "until",
                    F.col("busy_until").isNull().alias("is_first"))
            .where("since < until"))


def fleet_load(dispatch: DataFrame, max_hours: float = 6) -> DataFrame:
    """Busy cars, their busy time and the most cars busy at once, per UTC hour.

    Cars that become busy or free are counted at each moment, then within each
    second, so that the running count of an hour goes over 3601 rows at most.
    """
    periods = busy_periods(dispatch, max_hours)
    begins = F.struct(F.col("since").alias("at"), F.lit(1).alias("change"), F.col("is_first").cast("int").alias("cars"),
                      (F.col("until") - F.col("since")).alias("busy"))
    ends = F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("cars"),
                    F.lit(0).cast("long").alias("busy"))
    moments = (periods.select("hour", F.explode(F.array(begins, ends)).alias("e")).select("hour", "e.*")
               .groupBy("hour", F.floor(F.col("at") / SECOND).alias("second"), "at")
               .agg(*[F.sum(c).alias(c) for c in ("change", "cars", "busy")]))
    running = F.sum("change").over(Window.partitionBy("hour", "second").orderBy("at"))
    seconds = (moments.withColumn("top", running).groupBy("hour", "second")
               .agg(F.max("top").alias("top"), *[F.sum(c).alias(c) for c in ("change", "cars", "busy")]))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("second")) - F.col("change")
    return (seconds.withColumn("top", F.col("top") + before).groupBy("hour")
            .agg(F.sum("cars").alias("busy_cars"), (F.sum("busy") / SECOND).alias("busy_seconds"),
                 F.max("top").alias("peak_cars"))
            .select(F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), "busy_cars", "busy_seconds",
                    "peak_cars"))


def fleet_load_by_hour(spark: SparkSession, tables: str, max_hours: float = 6) -> DataFrame:
    """How many cars are busy in each hour, to see when cars can be moved to other stands.

    A car is busy from its dispatch to the expected end of the ride, once however
    many rows say so.
    """
    prepare_session(spark)
    return fleet_load(read_table(spark, tables, "dispatch", [
        "car_id", "created_at", "estimated_pickup_time", "estimated_ride_time"]), max_hours)


def stand_car_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Rides that begin and cars that become free per nearest stand, weekday and time band.

    A positive ``surplus`` means spare cars.  Both ends of a ride count on their
    own, each if it lies in the service area and at its own time.
    """
    prepare_session(spark)
    times = ["estimated_pickup_time", "estimated_ride_time"]
    ends = ["start_latitude", "start_longitude", "end_latitude", "end_longitude"]
    requests = read_table(spark, tables, "dispatch_request", ["request_id", *ends])
    requests = requests.where(in_box(*ends[:2]) | in_box(*ends[2:]))
    rides = join_dispatch_requests(read_table(spark, tables, "dispatch", ["request_id", "created_at", *times]),
                                   requests, ["created_at", *times], ends)
    seconds = sum((F.coalesce(F.col(t).cast("long"), F.lit(0)) for t in times), F.lit(0))
    free_at = F.timestamp_micros(F.unix_micros("created_at") + seconds * SECOND)

    def end(lat: str, lon: str, at, departs: int):
        return F.struct(F.col(lat).alias("latitude"), F.col(lon).alias("longitude"), at.alias("at"),
                        F.lit(departs).alias("departs"))
    points = rides.select(F.explode(F.array(end(*ends[:2], F.col("created_at"), 1), end(*ends[2:], free_at, 0)))
                          .alias("p")).select("p.*").where(in_box("latitude", "longitude"))
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    placed = with_time_labels(nearest_stand(points, stands, "latitude", "longitude"), "at")
    return (placed.groupBy("stand_id", "day_of_week", "time_zone")
            .agg(F.sum("departs").alias("departures"), F.sum(1 - F.col("departs")).alias("arrivals"))
            .withColumn("surplus", F.col("arrivals") - F.col("departures")))

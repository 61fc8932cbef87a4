"""Demand queries: who asked for a car, where, and when.

Every function reads the stored tables under ``tables`` (a folder holding
``<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standcast.functions.clock import as_date, as_instant, day_start, instant_lit, window_start
from standcast.functions.geo import in_box
from standcast.functions.timebands import (day_of_week, hour_of_day, is_weekend, time_band,
                                           with_time_labels)
from standcast.operators.demand import (count_by_day, count_demand, demand_events,
                                        join_dispatch_requests)
from standcast.operators.nearest import nearest_stand
from standcast.session import prepare_session
from standcast.settings import DEFAULT_AS_OF
from standcast.sources.tables import read_table, scan_time_range

DISPATCH_COLS = ["dispatch_id", "request_id", "created_at"]


def _inputs(spark: SparkSession, tables: str, since: datetime | None = None,
            dispatch_cols: list[str] | None = None, request_cols: list[str] | None = None):
    prepare_session(spark)
    d_cols = list(dict.fromkeys(DISPATCH_COLS + list(dispatch_cols or [])))
    r_cols = list(dict.fromkeys(["request_id", "start_latitude", "start_longitude"]
                                + list(request_cols or [])))
    if since is not None:
        dispatch = scan_time_range(spark, tables, "dispatch", since, None, d_cols)
    else:
        dispatch = read_table(spark, tables, "dispatch", d_cols)
    requests = read_table(spark, tables, "dispatch_request", r_cols)
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    return dispatch, requests, stands


def window_events(spark: SparkSession, tables: str, as_of=None, hours: float = 24,
                  tz: str = "UTC", until=None, request_cols: list[str] | None = None) -> DataFrame:
    """Demand events of the trailing window [as_of - hours, until or unbounded)."""
    as_of = as_instant(as_of, DEFAULT_AS_OF)
    since = window_start(as_of, hours)
    dispatch, requests, stands = _inputs(spark, tables, since, request_cols=request_cols)
    return demand_events(dispatch, requests, stands, since=since, until=as_instant(until), tz=tz,
                         request_cols=tuple(["start_latitude", "start_longitude"]
                                            + list(request_cols or [])))


def _demand_table(events: DataFrame) -> DataFrame:
    return count_demand(events).select("stand_id", "day_of_week", "is_weekend", "time_zone",
                                       "demand")


def stand_demand_24h(spark: SparkSession, tables: str, as_of=None, tz: str = "UTC",
                     until=None) -> DataFrame:
    """The daily demand table: last 24 hours of dispatches per nearest stand, weekday and band.

    No upper time bound unless ``until`` is given (replays use one).
    """
    return _demand_table(window_events(spark, tables, as_of, 24, tz, until))


def demand_events_24h(spark: SparkSession, tables: str, as_of=None, tz: str = "UTC") -> DataFrame:
    """The individual events behind ``stand_demand_24h``, before counting."""
    ev = window_events(spark, tables, as_of, 24, tz)
    return ev.select("dispatch_id", "request_id", "stand_id", "day_of_week", "hour",
                     "is_weekend", "time_zone")


def stand_demand_28d(spark: SparkSession, tables: str, as_of=None, tz: str = "UTC") -> DataFrame:
    """Four weeks of demand, so every weekday and band is observed."""
    return _demand_table(window_events(spark, tables, as_of, 24 * 28, tz))


def stand_demand_seoul_time(spark: SparkSession, tables: str, as_of=None,
                            tz: str = "Asia/Seoul") -> DataFrame:
    """The daily demand table with weekday and band read on Seoul wall-clock time."""
    return stand_demand_24h(spark, tables, as_of, tz)


def district_demand(spark: SparkSession, tables: str, as_of=None, tz: str = "UTC") -> DataFrame:
    """Four weeks of demand rolled up to districts (NULL district is one group)."""
    ev = window_events(spark, tables, as_of, 24 * 28, tz)
    districts = read_table(spark, tables, "taxi_stands", ["id", "district"])
    joined = ev.join(districts, ev["stand_id"] == districts["id"], "left")
    return (joined.groupBy("district", "day_of_week", "time_zone")
            .agg(F.count(F.lit(1)).alias("demand"),
                 F.countDistinct("stand_id").alias("stands")))


def daily_stand_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Demand per UTC calendar day, stand and band over the whole history."""
    dispatch, requests, stands = _inputs(spark, tables)
    return count_by_day(demand_events(dispatch, requests, stands))


def top_stands_per_band(spark: SparkSession, tables: str, as_of=None, k: int = 10) -> DataFrame:
    """The k busiest stands of each weekday and band over four weeks.

    Ranking is a window per (weekday, band): at most 35 windows, each as
    large as the number of stands.  Spark keeps only the top k per window
    during the sort (window group limit).
    """
    demand = stand_demand_28d(spark, tables, as_of)
    w = Window.partitionBy("day_of_week", "time_zone").orderBy(F.desc("demand"), F.asc("stand_id"))
    return (demand.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day_of_week", "time_zone", F.col("rank").cast("int").alias("rank"),
                    "stand_id", "demand"))


def stand_coverage_gaps(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Stands that are the nearest stand of no event in four weeks."""
    ev = window_events(spark, tables, as_of, 24 * 28)
    used = ev.select(F.col("stand_id").alias("id")).distinct()
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude", "name",
                                                         "district"])
    return (stands.join(used, "id", "left_anti")
            .select("id", "name", "district",
                    (F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                    .alias("has_location")))


def far_pickups_by_day(spark: SparkSession, tables: str, as_of=None,
                       max_km: float = 1.0) -> DataFrame:
    """Per UTC day, events whose nearest stand is farther than ``max_km`` (or unlocated)."""
    ev = window_events(spark, tables, as_of, 24 * 28)
    far = F.col("distance_km").isNull() | (F.col("distance_km") > max_km)
    return (ev.groupBy(F.to_date("created_at").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(far, 1)).alias("far_events"),
                 F.max("distance_km").alias("max_km_seen")))


def nearest_stand_per_request(spark: SparkSession, tables: str) -> DataFrame:
    """Every request with coordinates (inside the box or not) and its nearest stand."""
    prepare_session(spark)
    requests = read_table(spark, tables, "dispatch_request",
                          ["request_id", "requested_at", "start_latitude", "start_longitude"])
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    return nearest_stand(requests, stands).select(
        "request_id", "requested_at", "start_latitude", "start_longitude", "stand_id",
        "distance_km")


def stand_catchment_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per stand, the requested pickups in the service area nearest to it and their distances."""
    prepare_session(spark)
    requests = read_table(spark, tables, "dispatch_request",
                          ["user_id", "start_latitude", "start_longitude"])
    requests = requests.where(in_box("start_latitude", "start_longitude"))
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    located = nearest_stand(requests, stands)
    return (located.groupBy("stand_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("user_id").alias("users"),
                 F.avg("distance_km").alias("avg_km"),
                 F.max("distance_km").alias("max_km")))


def request_dispatch_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every dispatch joined to every stored request row with the same request_id."""
    prepare_session(spark)
    dispatch = read_table(spark, tables, "dispatch",
                          ["dispatch_id", "request_id", "created_at", "status"])
    requests = read_table(spark, tables, "dispatch_request",
                          ["request_id", "requested_at", "start_latitude", "start_longitude",
                           "status"])
    pairs = join_dispatch_requests(
        dispatch.withColumnRenamed("status", "dispatch_status"),
        requests.withColumnRenamed("status", "request_status"),
        ["dispatch_id", "created_at", "dispatch_status"],
        ["requested_at", "start_latitude", "start_longitude", "request_status"])
    return pairs.select("dispatch_id", "request_id", "created_at", "requested_at",
                        "start_latitude", "start_longitude", "dispatch_status", "request_status")


def service_area_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests whose pickup lies in the service-area box (bounds included)."""
    prepare_session(spark)
    return read_table(spark, tables, "dispatch_request").where(
        in_box("start_latitude", "start_longitude"))


def dispatch_time_labels(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Every dispatch with weekday, hour, weekend flag and band in ``tz``."""
    prepare_session(spark)
    d = read_table(spark, tables, "dispatch", ["dispatch_id", "created_at"])
    return d.select("dispatch_id", "created_at",
                    day_of_week("created_at", tz).alias("day_of_week"),
                    hour_of_day("created_at", tz).alias("hour")) \
        .withColumn("is_weekend", is_weekend("day_of_week")) \
        .withColumn("time_zone", time_band("hour"))


def demand_week_over_week(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Per stand cell, events of the last 7 days against the 7 days before."""
    as_of = as_instant(as_of, DEFAULT_AS_OF)
    since = as_of - timedelta(days=14)
    dispatch, requests, stands = _inputs(spark, tables, since)
    ev = demand_events(dispatch, requests, stands, since=since, until=as_of)
    this_week = F.col("created_at") >= instant_lit(as_of - timedelta(days=7))
    return (ev.groupBy("stand_id", "day_of_week", "time_zone")
            .agg(F.count(F.when(this_week, 1)).alias("this_week"),
                 F.count(F.when(~this_week, 1)).alias("last_week"))
            .withColumn("change", F.col("this_week") - F.col("last_week")))


def approx_distinct_users_per_stand(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Four-week events and distinct riders per stand.

    Events are first counted per stand and rider, then per stand, so no task
    holds a busy stand's riders and the number is exact.
    """
    ev = window_events(spark, tables, as_of, 24 * 28, request_cols=["user_id"])
    pairs = ev.groupBy("stand_id", "user_id").agg(F.count(F.lit(1)).alias("events"))
    return pairs.groupBy("stand_id").agg(F.sum("events").alias("events"),
                                         F.count("user_id").alias("users"))


def run_dates(first_day, last_day) -> list[date]:
    first, last = as_date(first_day), as_date(last_day)
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_events(spark: SparkSession, tables: str, first_day="2026-06-02",
                    last_day="2026-06-28", tz: str = "UTC", run_hour: int = 17) -> DataFrame:
    """Demand events of every daily run in [first_day, last_day], tagged with run_date.

    Run D counts dispatches in [D run_hour:00 - 24 h, D run_hour:00).  The
    closed windows tile the time line, so each pair belongs to exactly one
    run and all runs are computed in one pass instead of one job per day.
    """
    first, last = as_date(first_day), as_date(last_day)
    since = day_start(first) + timedelta(hours=run_hour) - timedelta(hours=24)
    until = day_start(last) + timedelta(hours=run_hour)
    dispatch, requests, stands = _inputs(spark, tables, since)
    ev = demand_events(dispatch, requests, stands, since=since, until=until, tz=tz)
    shift = 24 - run_hour
    return ev.withColumn("run_date", F.to_date(F.col("created_at") + F.expr(
        f"INTERVAL {shift} HOURS")))


def backfill_stand_demand(spark: SparkSession, tables: str, first_day="2026-06-02",
                          last_day="2026-06-28", tz: str = "UTC") -> DataFrame:
    """The daily demand table of every run day in the range, keyed by run_date."""
    ev = backfill_events(spark, tables, first_day, last_day, tz)
    return (count_demand(ev, ["run_date", "stand_id", "day_of_week", "is_weekend", "time_zone"])
            .select("run_date", "stand_id", "day_of_week", "is_weekend", "time_zone", "demand"))


def fulfilment_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of a request's first appearance, the share that got a dispatch."""
    prepare_session(spark)
    requests = read_table(spark, tables, "dispatch_request", ["request_id", "requested_at"])
    dispatched = (read_table(spark, tables, "dispatch", ["request_id"])
                  .where(F.col("request_id").isNotNull()).distinct()
                  .withColumn("_hit", F.lit(1)))
    per_request = (requests.where(F.col("request_id").isNotNull())
                   .groupBy("request_id").agg(F.min("requested_at").alias("first_at")))
    marked = per_request.join(dispatched, "request_id", "left")
    return (marked.groupBy(F.to_date("first_at").alias("request_date"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count("_hit").alias("dispatched"))
            .withColumn("share", F.col("dispatched") / F.col("requests")))


def unserved_stand_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Requests that never got a car, per nearest stand, weekday and time band.

    Demand counts dispatches only, so the weights don't show these.  A request
    counts once in every cell that its rows name.
    """
    prepare_session(spark)
    requests = read_table(spark, tables, "dispatch_request",
                          ["request_id", "requested_at", "start_latitude", "start_longitude"])
    requests = requests.where(F.col("request_id").isNotNull() & in_box("start_latitude", "start_longitude"))
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    cell = ["stand_id", "day_of_week", "time_zone"]
    wanted = with_time_labels(nearest_stand(requests, stands), "requested_at").select(*cell, "request_id").distinct()
    served = (read_table(spark, tables, "dispatch", ["request_id"]).where("request_id is not null").distinct()
              .withColumn("served", F.lit(1)))
    return (wanted.join(served, "request_id", "left").groupBy(*cell)
            .agg(F.count("*").alias("requests"), (F.count("*") - F.count("served")).alias("unserved"))
            .withColumn("unserved_share", F.col("unserved") / F.col("requests")))


def stand_trip_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Requested trips between the stands nearest to both ends, per time band.

    ``share`` is the part of all trips from that stand in that band.
    """
    prepare_session(spark)
    requests = read_table(spark, tables, "dispatch_request", [
        "request_id", "user_id", "requested_at", "start_latitude", "start_longitude", "end_latitude", "end_longitude"])
    requests = requests.where(F.col("request_id").isNotNull() & in_box("start_latitude", "start_longitude")
                              & in_box("end_latitude", "end_longitude"))
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    left = nearest_stand(requests, stands, stand_col="from_stand_id", dist_col="from_km")
    both = nearest_stand(left, stands, "end_latitude", "end_longitude", "to_stand_id", "to_km")
    flows = both.groupBy("from_stand_id", "to_stand_id", time_band(F.hour("requested_at")).alias("time_zone")).agg(
        F.countDistinct("request_id").alias("trips"), F.countDistinct("user_id").alias("riders"))
    return flows.withColumn("share", F.col("trips") / F.sum("trips").over(
        Window.partitionBy("from_stand_id", "time_zone")))


def pickup_density_grid(spark: SparkSession, tables: str, cell_deg: float = 0.01) -> DataFrame:
    """Requested pickups per 0.01-degree cell and time band inside the service area."""
    prepare_session(spark)
    r = read_table(spark, tables, "dispatch_request",
                   ["user_id", "start_latitude", "start_longitude", "requested_at"])
    r = r.where(in_box("start_latitude", "start_longitude"))
    scale = 1.0 / cell_deg
    return (r.groupBy(F.floor(F.col("start_latitude") * scale).cast("int").alias("lat_cell"),
                      F.floor(F.col("start_longitude") * scale).cast("int").alias("lon_cell"),
                      time_band(F.hour("requested_at")).alias("time_zone"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("user_id").alias("users")))


def dispatch_latency_quantiles(spark: SparkSession, tables: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 of request-to-dispatch seconds per band of the request hour."""
    prepare_session(spark)
    dispatch = read_table(spark, tables, "dispatch", ["request_id", "created_at"])
    requests = read_table(spark, tables, "dispatch_request", ["request_id", "requested_at"])
    pairs = join_dispatch_requests(dispatch, requests, ["created_at"], ["requested_at"])
    latency = (F.unix_micros("created_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    return (pairs.withColumn("latency_s", latency)
            .groupBy(time_band(F.hour("requested_at")).alias("time_zone"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.percentile_approx("latency_s", [0.5, 0.9], accuracy).alias("_q"))
            .select("time_zone", "pairs", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p90_s")))

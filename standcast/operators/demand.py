"""Demand events: dispatches joined to their requests, placed at the nearest stand.

A demand event is a pair of a dispatch row and a request row with equal,
non-NULL request_id (rows stored twice multiply pairs), whose dispatch time
lies in the window and whose pickup lies in the service area.  Its time
comes from the dispatch and its place from the request; the car's own
stand_id is not used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standcast.functions.clock import instant_lit
from standcast.functions.geo import in_box
from standcast.functions.timebands import with_time_labels
from standcast.operators.nearest import nearest_stand
from standcast.settings import SERVICE_AREA

DEMAND_KEYS = ["stand_id", "day_of_week", "is_weekend", "time_zone"]


def filter_window(df: DataFrame, ts: str, since: datetime | None = None,
                  until: datetime | None = None) -> DataFrame:
    """Keep ``since <= ts`` (inclusive) and ``ts < until`` when an upper bound is given."""
    if since is not None:
        df = df.where(F.col(ts) >= instant_lit(since))
    if until is not None:
        df = df.where(F.col(ts) < instant_lit(until))
    return df


def join_dispatch_requests(dispatch: DataFrame, requests: DataFrame,
                           dispatch_cols: list[str], request_cols: list[str]) -> DataFrame:
    """Inner equi-join on non-NULL request_id, keeping every matching pair.

    Only the named columns travel through the shuffle; columns present on
    both sides must be renamed by the caller.
    """
    d = dispatch.where(F.col("request_id").isNotNull()).select("request_id", *dispatch_cols)
    r = requests.where(F.col("request_id").isNotNull()).select("request_id", *request_cols)
    return d.join(r, "request_id", "inner")


def demand_events(dispatch: DataFrame, requests: DataFrame, stands: DataFrame,
                  since: datetime | None = None, until: datetime | None = None,
                  tz: str = "UTC", box: tuple = SERVICE_AREA,
                  dispatch_cols: tuple = ("dispatch_id", "created_at"),
                  request_cols: tuple = ("start_latitude", "start_longitude")) -> DataFrame:
    """One row per demand event with stand_id, distance_km and the time labels of created_at.

    The window filter runs before the join so that it reaches the scan.
    """
    d = filter_window(dispatch, "created_at", since, until)
    return place_pairs(service_area_pairs(d, requests, box, dispatch_cols, request_cols), stands, tz)


def service_area_pairs(dispatch: DataFrame, requests: DataFrame, box: tuple = SERVICE_AREA,
                       dispatch_cols: tuple = (), request_cols: tuple = ()) -> DataFrame:
    """Dispatches with their requests whose pickup lies in the service area."""
    d_cols = list(dict.fromkeys(["created_at", *dispatch_cols]))
    r_cols = list(dict.fromkeys(["start_latitude", "start_longitude", *request_cols]))
    r = requests.where(in_box("start_latitude", "start_longitude", box))
    return join_dispatch_requests(dispatch, r, d_cols, r_cols)


def place_pairs(pairs: DataFrame, stands: DataFrame, tz: str = "UTC") -> DataFrame:
    """``pairs`` with the stand nearest to the pickup and the time labels of created_at.

    There are far fewer pairs than stored requests, so the stand is found here.
    """
    located = nearest_stand(pairs, stands, "start_latitude", "start_longitude")
    return with_time_labels(located, "created_at", tz)


def count_demand(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """COUNT(*) per observed (stand_id, day_of_week, is_weekend, time_zone)."""
    keys = keys or DEMAND_KEYS
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("demand"))


def count_by_day(events: DataFrame, *more: str) -> DataFrame:
    """Demand per UTC calendar day, stand and time band (and the columns ``more``)."""
    return (events.withColumn("event_date", F.to_date("created_at"))
            .groupBy("event_date", "stand_id", "time_zone", *more)
            .agg(F.count(F.lit(1)).alias("demand"))
            .withColumn("day_of_week", F.weekday("event_date").cast("int"))
            .select("event_date", "stand_id", "time_zone", "day_of_week", "demand", *more))

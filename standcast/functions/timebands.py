"""Calendar labels of an instant: weekday, hour, weekend flag and time band.

All labels are read on the wall clock of a named time zone.  Stored instants
are UTC; the session time zone is pinned to UTC by ``session.prepare_session``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standcast.settings import OTHER_BAND, TIME_BANDS, WEEKEND_DAYS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts: Column | str, tz: str = "UTC") -> Column:
    """The instant as a wall-clock timestamp of ``tz`` (identity for UTC)."""
    ts = _col(ts)
    return ts if tz.upper() == "UTC" else F.from_utc_timestamp(ts, tz)


def day_of_week(ts: Column | str, tz: str = "UTC") -> Column:
    """ISO weekday minus one: Monday 0 ... Sunday 6."""
    return F.weekday(wall_clock(ts, tz)).cast("int")


def hour_of_day(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour 0-23 on the wall clock of ``tz``."""
    return F.hour(wall_clock(ts, tz)).cast("int")


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date on the wall clock of ``tz``."""
    return F.to_date(wall_clock(ts, tz))


def is_weekend(dow: Column | str) -> Column:
    """1 for Saturday and Sunday (days 5 and 6), else 0."""
    return F.when(_col(dow).isin(*WEEKEND_DAYS), F.lit(1)).otherwise(F.lit(0)).cast("int")


def time_band(hour: Column | str) -> Column:
    """Time band of an hour: 7-9 -> 0, 10-16 -> 1, 17-20 -> 2, 21-23 -> 3, else (and NULL) 4."""
    hour = _col(hour)
    expr = None
    for lo, hi, band in TIME_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(OTHER_BAND)).cast("int")


def with_time_labels(df: DataFrame, ts: str, tz: str = "UTC") -> DataFrame:
    """Add day_of_week, hour, is_weekend and time_zone (the band) read from ``ts`` in ``tz``."""
    return (df.withColumn("day_of_week", day_of_week(ts, tz))
              .withColumn("hour", hour_of_day(ts, tz))
              .withColumn("is_weekend", is_weekend("day_of_week"))
              .withColumn("time_zone", time_band("hour")))

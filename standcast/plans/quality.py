"""Data-quality queries over the stored tables: repeats, restatements, orphans and keys.

Rows are compared whole with NULL equal to NULL and text compared exactly,
which is what grouping by every column does.  Every grouping here is a
partial aggregate first, so a row repeated many times is combined inside
its task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standcast.functions.clock import as_instant, hours_between, instant_lit
from standcast.functions.geo import in_box
from standcast.functions.text import is_valid_json
from standcast.schemas import JSON_COLUMNS, TABLES
from standcast.session import prepare_session
from standcast.settings import DEFAULT_AS_OF, SERVICE_AREA
from standcast.sources.state import latest_per_key
from standcast.sources.tables import read_table, scan_time_range


def _read(spark, tables, name, cols=None) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables, name, cols)


def distinct_request_rows(spark: SparkSession, tables: str) -> DataFrame:
    """dispatch_request with exact repeated rows removed (one copy of each)."""
    return _read(spark, tables, "dispatch_request").distinct()


def _repeats(df: DataFrame, table: str) -> DataFrame:
    spec = TABLES[table]
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.col(spec.row_id).alias("row_id"),
                    F.col(spec.event_time).alias("event_time"), "copies"))


def duplicate_row_report(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of identical rows stored more than once, in both fact tables."""
    return (_repeats(_read(spark, tables, "dispatch_request"), "dispatch_request")
            .unionByName(_repeats(_read(spark, tables, "dispatch"), "dispatch")))


def latest_request_state(spark: SparkSession, tables: str) -> DataFrame:
    """One row per request_id: greatest updated_at, then requested_at, then status (NULL least)."""
    return latest_per_key(_read(spark, tables, "dispatch_request"), "request_id",
                          ["updated_at", "requested_at", "status"])


def request_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Requests stored in several differing versions, with their statuses."""
    df = _read(spark, tables, "dispatch_request").where(F.col("request_id").isNotNull())
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("copies"),
                 F.array_sort(F.collect_set("status")).alias("statuses"))
            .where(F.col("versions") > 1))


def orphan_dispatches(spark: SparkSession, tables: str) -> DataFrame:
    """Dispatch rows whose request_id is NULL or matches no stored request."""
    d = _read(spark, tables, "dispatch", ["dispatch_id", "request_id", "created_at", "status"])
    known = _read(spark, tables, "dispatch_request", ["request_id"]).where(
        F.col("request_id").isNotNull()).distinct()
    nulls = d.where(F.col("request_id").isNull()).withColumn("reason", F.lit("null_request_id"))
    unknown = (d.where(F.col("request_id").isNotNull()).join(known, "request_id", "left_anti")
               .withColumn("reason", F.lit("unknown_request")))
    cols = ["dispatch_id", "request_id", "created_at", "status", "reason"]
    return nulls.select(*cols).unionByName(unknown.select(*cols))


def future_dated_dispatches(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Per UTC day, dispatches stamped after the run instant."""
    as_of = as_instant(as_of, DEFAULT_AS_OF)
    d = _read(spark, tables, "dispatch", ["dispatch_id", "created_at"]).where(
        F.col("created_at") > instant_lit(as_of))
    return (d.groupBy(F.to_date("created_at").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("dispatch_id").alias("distinct_dispatches"),
                 F.max("created_at").alias("_last"))
            .select("event_date", "rows", "distinct_dispatches",
                    hours_between(F.col("_last"), instant_lit(as_of)).alias("max_ahead_hours")))


def stand_location_problems(spark: SparkSession, tables: str, box: tuple = SERVICE_AREA) -> DataFrame:
    """Stands with missing coordinates, outside the service area, or sharing a spot."""
    s = _read(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    lat, lon = F.col("latitude"), F.col("longitude")
    located = lat.isNotNull() & lon.isNotNull()
    missing = s.where(~located).select("id", F.lit("missing_coordinate").alias("problem"),
                                       "latitude", "longitude",
                                       F.lit(None).cast("boolean").alias("tie_winner"))
    outside = s.where(located & ~in_box(lat, lon, box)).select(
        "id", F.lit("outside_area").alias("problem"), "latitude", "longitude",
        F.lit(None).cast("boolean").alias("tie_winner"))
    spots = (s.where(located).groupBy("latitude", "longitude")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_winner"))
             .where(F.col("_n") > 1))
    shared = (s.where(located).join(spots, ["latitude", "longitude"], "inner")
              .select("id", F.lit("shared_spot").alias("problem"), "latitude", "longitude",
                      (F.col("id") == F.col("_winner")).alias("tie_winner")))
    return missing.unionByName(outside).unionByName(shared)


def stand_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Stand ids that are NULL or occur more than once."""
    s = _read(spark, tables, "taxi_stands", ["id"])
    return (s.groupBy("id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("id").isNull() | (F.col("occurrences") > 1)))


def invalid_route_json(spark: SparkSession, tables: str) -> DataFrame:
    """Stored route paths that are not NULL and not valid JSON."""
    parts = []
    for table, cols in JSON_COLUMNS.items():
        row_id = TABLES[table].row_id
        df = _read(spark, tables, table, [row_id, *cols])
        for c in cols:
            parts.append(df.where(F.col(c).isNotNull() & ~is_valid_json(c)).select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(row_id).alias("row_id"), F.col(c).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct ids per UTC day in the request and dispatch tables."""
    parts = []
    for table in ("dispatch_request", "dispatch"):
        spec = TABLES[table]
        df = _read(spark, tables, table, [spec.row_id, spec.event_time])
        parts.append(df.groupBy(F.to_date(spec.event_time).alias("event_date"))
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.countDistinct(spec.row_id).alias("distinct_ids"))
                     .select(F.lit(table).alias("table_name"), "event_date", "rows",
                             "distinct_ids"))
    return parts[0].unionByName(parts[1])


def status_mix_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per UTC day and status (trimmed, upper-cased) in both fact tables."""
    parts = []
    for table in ("dispatch_request", "dispatch"):
        spec = TABLES[table]
        df = _read(spark, tables, table, ["status", spec.event_time])
        parts.append(df.groupBy(F.to_date(spec.event_time).alias("event_date"),
                                F.upper(F.trim("status")).alias("status"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "event_date", "status", "rows"))
    return parts[0].unionByName(parts[1])


def approx_daily_active_users(spark: SparkSession, tables: str, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: exact request and dispatch rows, estimated distinct users and cars."""
    r = (_read(spark, tables, "dispatch_request", ["user_id", "requested_at"])
         .groupBy(F.to_date("requested_at").alias("event_date"))
         .agg(F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("user_id", rsd).alias("users")))
    d = (_read(spark, tables, "dispatch", ["car_id", "created_at"])
         .groupBy(F.to_date("created_at").alias("event_date"))
         .agg(F.count(F.lit(1)).alias("dispatches"), F.approx_count_distinct("car_id", rsd).alias("cars")))
    both = r.join(d, "event_date", "full")
    return both.select("event_date",
                       F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                       F.coalesce("dispatches", F.lit(0)).cast("bigint").alias("dispatches"),
                       F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                       F.coalesce("cars", F.lit(0)).cast("bigint").alias("cars"))


def dispatch_time_range(spark: SparkSession, tables: str, since="2026-06-27T17:00:00Z",
                        until=None) -> DataFrame:
    """All dispatch rows of a time range; only the touched days are read."""
    prepare_session(spark)
    return scan_time_range(spark, tables, "dispatch", since, until)


def request_time_range(spark: SparkSession, tables: str, since="2026-06-21T00:00:00Z",
                       until="2026-06-28T00:00:00Z") -> DataFrame:
    """All ride requests of a time range; only the touched days are read."""
    prepare_session(spark)
    return scan_time_range(spark, tables, "dispatch_request", since, until)

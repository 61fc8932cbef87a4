"""Table layout: how the job's tables are stored, read and written.

A table lives at ``<root>/<name>.parquet``: a single Parquet file or a
folder of them.  Time-series tables written by this package are folders
partitioned by ``event_date`` (the UTC day of the event time), so a time
filter can skip whole days, and then by ``load_id`` (the export file, stream
batch or run that brought the rows), so that repeating a load replaces its own
rows and no others.  Snapshot tables are unpartitioned folders that are
replaced on every run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from standcast.functions.clock import as_instant, instant_lit
from standcast.schemas import TABLES, TableSpec
from standcast.session import materialise

PARTITION_COLUMN = "event_date"
LOAD_COLUMN = "load_id"
CATALOG_TABLES = ["dispatch_request", "dispatch", "taxi_stands", "stand_weight_history", "demand_aggregated",
                  "stand_weight"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(st.getPath().getName().startswith(PARTITION_COLUMN + "=")
               for st in fs.listStatus(hpath))


def _scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All columns of a table, with ``event_date`` where it is partitioned by day."""
    schema, path = TABLES[name].schema, table_path(root, name)
    if _is_partitioned(spark, path):
        schema = StructType([*schema.fields, StructField(PARTITION_COLUMN, DateType()),
                             StructField(LOAD_COLUMN, StringType())])
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan ``columns`` (default: all) of a table by its fixed schema; a missing table is an error."""
    return _scan(spark, root, name).select(*(columns or TABLES[name].columns))


def scan_time_range(spark: SparkSession, root: str, name: str,
                    since: datetime | str | None, until: datetime | str | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Rows with ``since <= event time`` (and ``< until`` when given).

    On a day-partitioned table the same bounds are also applied to
    ``event_date`` so only the touched days are listed and read; on a flat
    file the time predicate is pushed to the Parquet reader.
    """
    spec = TABLES[name]
    ts = spec.event_time
    df = _scan(spark, root, name)
    since_i, until_i = as_instant(since), as_instant(until)
    cond = F.lit(True)
    if since_i is not None:
        cond = cond & (F.col(ts) >= instant_lit(since_i))
    if until_i is not None:
        cond = cond & (F.col(ts) < instant_lit(until_i))
    if PARTITION_COLUMN in df.columns:
        if since_i is not None:
            cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(since_i.date()))
        if until_i is not None:
            last_day = (until_i - timedelta(microseconds=1)).date()
            cond = cond & (F.col(PARTITION_COLUMN) <= F.lit(last_day))
    return df.where(cond).select(*(columns or spec.columns))


def with_event_date(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(ts)))


def _write_partitions(rows: DataFrame, spec: TableSpec, path: str) -> None:
    (rows.select(*spec.columns, PARTITION_COLUMN, LOAD_COLUMN)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN, LOAD_COLUMN).parquet(path))


def write_load(df: DataFrame, root: str, name: str, load_id: Column) -> None:
    """Write rows into the day partitions of a table, replacing earlier rows of the same loads."""
    spec = TABLES[name]
    rows = with_event_date(df.withColumn(LOAD_COLUMN, load_id), spec.event_time)
    _write_partitions(rows, spec, table_path(root, name))


def append_daily(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a day-partitioned table; no deduplication."""
    write_load(df, root, name, F.lit(f"append-{uuid.uuid4().hex}"))


def replace_snapshot(df: DataFrame, root: str, name: str) -> None:
    """Replace an unpartitioned snapshot table; an empty frame still replaces it."""
    spec = TABLES[name]
    df.select(*spec.columns).write.mode("overwrite").parquet(table_path(root, name))


def clear_partition(schema: StructType, spark: SparkSession, table: str, partition: str) -> None:
    """Replace the files of one partition folder, if it is there, by one without rows."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{partition}")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table}/{partition}")


def drop_repeated_rows(spark: SparkSession, root: str, name: str) -> int:
    """Keep one copy of each row of a day-partitioned table; returns how many rows went.

    Rows are repeated if all columns are equal, nulls included.  Hashes find the
    days that may hold repeats, and only those days are compared in full.  Of the
    copies that several loads brought, the first load by name keeps its own.
    Partitions that lose no row keep their files.
    """
    spec, path = TABLES[name], table_path(root, name)
    if not _is_partitioned(spark, path):
        raise ValueError(f"{path} is not partitioned by day")
    rows = _scan(spark, root, name)
    hashes = rows.groupBy(PARTITION_COLUMN, F.xxhash64(*spec.columns).alias("hash")).count()
    days = [r[0] for r in hashes.where("count > 1").select(PARTITION_COLUMN).distinct().collect()]
    if not days:
        return 0
    some = rows.where(F.col(PARTITION_COLUMN).isin(days))
    kept = materialise(some.groupBy(PARTITION_COLUMN, *spec.columns).agg(F.min(LOAD_COLUMN).alias(LOAD_COLUMN)),
                       "distinct-rows")
    parts = [PARTITION_COLUMN, LOAD_COLUMN]
    left = kept.groupBy(*parts).agg(F.count("*").alias("left"))
    losing = (some.groupBy(*parts).agg(F.count("*").alias("had")).join(left, parts, "left")
              .fillna(0, ["left"]).where("had > left").collect())
    if losing:
        touched = spark.createDataFrame([(r[0], r[1]) for r in losing],
                                        f"{PARTITION_COLUMN} date, {LOAD_COLUMN} string")
        _write_partitions(kept.join(F.broadcast(touched), parts, "left_semi"), spec, path)
    for day, load, _, still in losing:
        if not still:
            clear_partition(spec.schema, spark, path, f"{PARTITION_COLUMN}={day}/{LOAD_COLUMN}={load}")
    return sum(r["had"] - r["left"] for r in losing)


def create_tables(spark: SparkSession, root: str, database: str) -> list[str]:
    """Make the job's six tables known to SQL as ``database.<table>``; returns those it created.

    Tables without a folder under ``root`` start empty, time-series tables
    partitioned by UTC day.  Tables that exist stay as they are, but days written
    to their folders since then become visible.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    made = []
    for name in CATALOG_TABLES:
        spec, path, table = TABLES[name], table_path(root, name), f"{database}.{name}"
        parts = f"{PARTITION_COLUMN} date, {LOAD_COLUMN} string" if spec.event_time else ""
        if not table_exists(spark, root, name):
            empty = spark.createDataFrame([], spec.schema)
            if parts:
                empty = with_event_date(empty, spec.event_time).withColumn(LOAD_COLUMN, F.lit("none"))
            empty.write.partitionBy(*([PARTITION_COLUMN, LOAD_COLUMN] if parts else [])).parquet(path)
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields)
            spark.sql(f"CREATE TABLE {table} ({columns}{', ' + parts if parts else ''}) USING parquet "
                      + (f"PARTITIONED BY ({PARTITION_COLUMN}, {LOAD_COLUMN}) " if parts else "")
                      + f"LOCATION '{path}'")
            made.append(name)
        if parts:
            spark.sql(f"MSCK REPAIR TABLE {table}")
        spark.catalog.refreshTable(table)
    return made

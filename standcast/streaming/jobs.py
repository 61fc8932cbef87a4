"""Structured Streaming versions of the load and counting jobs.

All jobs keep their progress in a checkpoint folder and write so that a
restart neither loses nor repeats a row:

* ingest streams append with Spark's file sink, which commits each
  micro-batch exactly once through its metadata log;
* counting streams write each micro-batch's result under its own
  ``batch_id`` partition with dynamic overwrite, so a retried batch replaces
  its own output; readers combine the batches.

``run_*`` helpers drive a stream to the end of the available input
(``availableNow``) and return the sink as a batch DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from standcast.functions.timebands import time_band
from standcast.operators.conversion import EXPORT_TABLE, clean_lines, convert_export
from standcast.schemas import TABLES
from standcast.session import prepare_session, scratch_path
from standcast.sources.placed_requests import PlacedRequests
from standcast.sources.tables import read_table, table_exists, table_path, write_load

STREAM_FILES_PER_TRIGGER = 64


def table_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A stream over the Parquet files of a table as they land.

    ``source`` is the table's folder, or a single-file table
    (``<root>/<name>.parquet``), in which case its folder is watched for
    that file name.
    """
    reader = (spark.readStream.schema(TABLES[name].schema)
              .option("maxFilesPerTrigger", STREAM_FILES_PER_TRIGGER))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def export_stream(spark: SparkSession, source: str, export: str) -> DataFrame:
    """A stream of raw export lines from Parquet files landing in ``source``."""
    return table_stream(spark, source, export)


def start_export_ingest(spark: SparkSession, source: str, export: str, out_root: str,
                        checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Two exactly-once streams: clean lines to the table, violating lines to quarantine.

    Lines are judged one by one (a stream cannot wait for a whole file).
    """
    prepare_session(spark)
    table = EXPORT_TABLE[export]
    converted = convert_export(export_stream(spark, source, export), table)
    rows = clean_lines(converted, table)
    bad = (converted.where(F.size("violations") > 0)
           .select("export_file", "line_no", "violations"))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")

    # A repeated batch has the same number, so it replaces the rows it wrote before.
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, out_root, table, F.lit(f"stream-{stream}-{batch_id}"))

    q_rows = trig(rows.writeStream.foreachBatch(write)
                  .option("checkpointLocation", f"{checkpoint}/rows")).start()
    q_bad = trig(bad.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{checkpoint}/quarantine")).start(
        table_path(out_root, f"{table}_quarantine"))
    return [q_rows, q_bad]


def _run_ingest(spark: SparkSession, tables: str, export: str) -> DataFrame:
    out = scratch_path(spark, f"stream-{export}")
    for q in start_export_ingest(spark, table_path(tables, export), export, f"{out}/tables",
                                 f"{out}/checkpoint"):
        q.awaitTermination()
    table = EXPORT_TABLE[export]
    if not table_exists(spark, f"{out}/tables", table):
        return spark.createDataFrame([], TABLES[table].schema)
    return read_table(spark, f"{out}/tables", table)


def streaming_request_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the request export into dispatch_request; returns the rows appended."""
    return _run_ingest(spark, tables, "request_export")


def streaming_dispatch_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the dispatch export into dispatch; returns the rows appended."""
    return _run_ingest(spark, tables, "dispatch_export")


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
    return write


def start_stand_demand(spark: SparkSession, dispatch_source: str, tables: str, out: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-day stand demand kept current as dispatches arrive.

    The stand of every stored request is found once; a micro-batch reads only the
    buckets of its own request ids, and requests stored since the last batch.
    Its counts per (event_date, stand_id, time_zone) are written under its
    batch_id.  Counts are additive, so the total is the sum over batches and
    a late row simply adds to its own day.
    """
    prepare_session(spark)
    stream = table_stream(spark, dispatch_source, "dispatch").select("request_id", "created_at")
    requests = PlacedRequests(spark, tables)

    def write(batch: DataFrame, batch_id: int) -> None:
        requests.refresh()
        counts = (requests.of(batch)
                  .groupBy(F.to_date("created_at").alias("event_date"), "stand_id",
                           time_band(F.hour("created_at")).alias("time_zone"))
                  .agg(F.sum("requests").alias("demand")))
        _batch_writer(out)(counts, batch_id)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_stand_demand(spark: SparkSession, out: str) -> DataFrame:
    """Totals of the demand stream: the sum of every batch's counts."""
    parts = spark.read.parquet(out)
    return (parts.groupBy("event_date", "stand_id", "time_zone")
            .agg(F.sum("demand").cast("bigint").alias("demand"))
            .withColumn("day_of_week", F.weekday("event_date").cast("int"))
            .select("event_date", "stand_id", "time_zone", "day_of_week", "demand"))


def streaming_stand_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Run the demand stream over the stored dispatches and return its totals."""
    out = scratch_path(spark, "stream-demand")
    q = start_stand_demand(spark, table_path(tables, "dispatch"), tables, f"{out}/counts",
                           f"{out}/checkpoint")
    q.awaitTermination()
    if not _has_output(spark, f"{out}/counts"):
        return spark.createDataFrame([], "event_date date, stand_id string, time_zone int, "
                                         "day_of_week int, demand bigint")
    return read_stand_demand(spark, f"{out}/counts")


def start_hourly_status_counts(spark: SparkSession, dispatch_source: str, out: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Dispatches and distinct cars per UTC hour and status.

    Each micro-batch writes its dispatches per hour, status and car under its
    batch_id; reading adds them up.  The stream itself holds no state, and a
    late row counts in its own hour.
    """
    prepare_session(spark)
    stream = table_stream(spark, dispatch_source, "dispatch").select(
        "created_at", "status", "car_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "created_at").alias("window_start")
        counts = batch.groupBy(hour, "status", "car_id").agg(F.count("*").alias("dispatches"))
        _batch_writer(out)(counts, batch_id)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_hourly_status_counts(spark: SparkSession, out: str) -> DataFrame:
    """Dispatches and distinct cars per hour and status over all batches."""
    cars = spark.read.parquet(out).groupBy("window_start", "status", "car_id").agg(
        F.sum("dispatches").alias("dispatches"))
    return cars.groupBy("window_start", "status").agg(
        F.sum("dispatches").cast("bigint").alias("dispatches"),
        F.count("car_id").alias("distinct_cars"))


def _has_output(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def streaming_hourly_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run the hourly status stream over the stored dispatches and return its final counts."""
    out = scratch_path(spark, "stream-status")
    q = start_hourly_status_counts(spark, table_path(tables, "dispatch"), f"{out}/counts",
                                   f"{out}/checkpoint")
    q.awaitTermination()
    if not _has_output(spark, f"{out}/counts"):
        return spark.createDataFrame([], "window_start timestamp, status string, "
                                         "dispatches bigint, distinct_cars bigint")
    return read_hourly_status_counts(spark, f"{out}/counts")


__all__ = ["streaming_request_ingest", "streaming_dispatch_ingest", "streaming_stand_demand",
           "streaming_hourly_status_counts", "start_export_ingest", "start_stand_demand",
           "start_hourly_status_counts", "time_band"]

"""Loading the raw daily exports into the day-partitioned tables.

Queries (pure, no writes):

* ``request_export_violations`` / ``dispatch_export_violations``: the
  quarantine report, one row per violating field.
* ``ingest_request_export`` / ``ingest_dispatch_export``: the rows a load
  appends (every line of every accepted file).
* ``export_load_report``: lines, violations and outcome per file.
* ``late_export_lines``: lines whose event falls before their file's day.
* ``upsert_dispatch_state``: the keyed current state after merging exports.

Jobs (write under a warehouse root): ``load_export`` appends accepted files
and records them in a ledger; ``merge_dispatch_state`` updates the keyed state
table where it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standcast.functions.clock import hours_between
from standcast.operators.conversion import (EXPORT_KIND, EXPORT_TABLE, accepted_rows,
                                            convert_export, export_violations, file_verdicts,
                                            load_report)
from standcast.schemas import TABLES
from standcast.session import materialise, prepare_session, scratch_path
from standcast.sources.exports import read_export_files
from standcast.sources.state import merge_state, read_state
from standcast.sources.tables import read_table, table_exists, table_path, write_load

LEDGER = "_loaded_exports"


def converted_export(spark: SparkSession, tables: str, export: str) -> DataFrame:
    prepare_session(spark)
    return convert_export(read_table(spark, tables, export), EXPORT_TABLE[export])


def request_export_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Every field of the request export that would make its file fail to load."""
    return export_violations(converted_export(spark, tables, "request_export"))


def dispatch_export_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Every field of the dispatch export that would make its file fail to load."""
    return export_violations(converted_export(spark, tables, "dispatch_export"))


def ingest_request_export(spark: SparkSession, tables: str) -> DataFrame:
    """The dispatch_request rows a load of the request export appends."""
    return accepted_rows(converted_export(spark, tables, "request_export"), "dispatch_request")


def ingest_dispatch_export(spark: SparkSession, tables: str) -> DataFrame:
    """The dispatch rows a load of the dispatch export appends."""
    return accepted_rows(converted_export(spark, tables, "dispatch_export"), "dispatch")


def export_load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per export file of both exports: lines, violating lines, accepted, rows appended."""
    parts = [load_report(converted_export(spark, tables, e), EXPORT_KIND[e])
             for e in ("request_export", "dispatch_export")]
    return parts[0].unionByName(parts[1])


def _late(converted: DataFrame, ts: str, kind: str) -> DataFrame:
    file_day = F.to_date(F.regexp_extract("export_file", r"([0-9]{8})", 1), "yyyyMMdd")
    day_start = F.to_timestamp(file_day)
    late = F.col(ts).isNotNull() & (F.col(ts) < day_start)
    lateness = F.when(late, hours_between(day_start, F.col(ts)))
    return (converted.select("export_file", late.alias("_late"), lateness.alias("_h"))
            .groupBy("export_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_late"), 1)).alias("late_lines"),
                 F.max("_h").alias("max_lateness_hours"))
            .select("export_file", F.lit(kind).alias("kind"), "lines", "late_lines",
                    "max_lateness_hours"))


def late_export_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per export file, the lines whose event time is before 00:00 UTC of the file's day."""
    req = _late(converted_export(spark, tables, "request_export"), "requested_at", "requests")
    dis = _late(converted_export(spark, tables, "dispatch_export"), "created_at", "dispatches")
    return req.unionByName(dis)


def upsert_dispatch_state(spark: SparkSession, tables: str) -> DataFrame:
    """Current state per dispatch_id after merging the accepted dispatch export files into the stored one."""
    path = scratch_path(spark, "dispatch-state")
    merge_dispatch_state(read_table(spark, tables, "dispatch"), path)
    merge_dispatch_state(ingest_dispatch_export(spark, tables), path)
    return read_state(spark, path, TABLES["dispatch"].schema).select(TABLES["dispatch"].columns)


# ---------------------------------------------------------------------------
# Jobs that write


def landed_export(spark: SparkSession, landing: str, export: str) -> DataFrame:
    """The raw lines of an export: its table in ``landing`` or, without one, the .csv.gz files there."""
    if table_exists(spark, landing, export):
        return read_table(spark, landing, export)
    return read_export_files(spark, landing, EXPORT_KIND[export], TABLES[EXPORT_TABLE[export]].columns)


def loaded_files(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    path = f"{warehouse.rstrip('/')}/{LEDGER}_{table}.parquet"
    if not table_exists(spark, warehouse, f"{LEDGER}_{table}"):
        return spark.createDataFrame([], "export_file string")
    return spark.read.parquet(path).select("export_file")


def record_loaded(files: DataFrame, warehouse: str, table: str) -> None:
    """Note in the table's ledger that ``files`` (export_file) were loaded."""
    files.write.mode("append").parquet(f"{warehouse.rstrip('/')}/{LEDGER}_{table}.parquet")


def load_export(spark: SparkSession, raw: DataFrame, export: str, warehouse: str) -> DataFrame:
    """Append the accepted, not yet loaded files of an export to their table.

    The file's name is the load id of its rows in ``<warehouse>/<table>.parquet``: a rerun after a stop rewrites the same partitions instead of
    appending the file twice.  Violating lines go to the quarantine table
    ``<table>_quarantine``.  Returns the per-file report.
    """
    prepare_session(spark)
    table = EXPORT_TABLE[export]
    converted = materialise(convert_export(raw, table), "converted-export")
    verdicts = file_verdicts(converted)
    done = loaded_files(spark, warehouse, table)
    # Fixed before the ledger changes: the files to load now.
    todo = materialise(verdicts.where("accepted").join(done, "export_file", "left_anti")
                       .select("export_file"), "files-to-load")
    rows = accepted_rows(converted, table, verdicts, keep_source=True)
    write_load(rows.join(todo, "export_file", "left_semi"), warehouse, table, F.col("export_file"))
    (export_violations(converted).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("export_file")
     .parquet(table_path(warehouse, f"{table}_quarantine")))
    record_loaded(todo, warehouse, table)
    report = load_report(converted, EXPORT_KIND[export])
    now = todo.withColumn("now", F.lit(True))
    return report.join(now, "export_file", "left").withColumn(
        "rows_appended", F.when(F.col("now"), F.col("rows_appended")).otherwise(F.lit(0))
    ).select(*report.columns)


def merge_dispatch_state(rows: DataFrame, path: str) -> int:
    """Merge dispatches into the state table at ``path``: the last created_at, then the last status, wins.

    Returns the number of buckets rewritten, which is 0 for rows merged before.
    """
    return merge_state(rows, path, "dispatch_id", ["created_at", "status"])

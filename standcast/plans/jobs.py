"""The daily job and the backfills: everything that writes tables.

Tables live under a warehouse root (``<root>/<table>.parquet``).  The
stored history may sit in a separate read-only folder (``history``); the
job reads the union of both and writes only to the warehouse.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from standcast.functions.clock import as_date, as_instant, day_start, window_start
from standcast.operators.demand import count_demand, demand_events
from standcast.plans.demand import (backfill_events, backfill_stand_demand, run_dates,
                                     stand_demand_24h)
from standcast.plans.history import _records, latest_run_rows, restore_weight_snapshot
from standcast.plans.ingest import landed_export, load_export
from standcast.plans.weights import (held_out_metrics, train_cells, train_stand_weights_28d,
                                     weights_from_predictions)
from standcast.schemas import TABLES
from standcast.session import materialise, prepare_session, scratch_path
from standcast.sources.tables import (CATALOG_TABLES, LOAD_COLUMN, PARTITION_COLUMN, append_daily,
                                      clear_partition, create_tables, read_table, replace_snapshot,
                                      scan_time_range, table_exists, table_path, write_load)

log = logging.getLogger(__name__)

DAILY_RUN_AS_OF = datetime(2026, 7, 1, 17, 0, 0)


def read_union(spark: SparkSession, roots: list[str], name: str, columns=None,
               since=None) -> DataFrame:
    """A table read from several roots (stored history plus new loads), each root once.

    ``since`` leaves out earlier events and the day partitions that hold them.
    """
    roots = list(dict.fromkeys(r.rstrip("/") for r in roots if r))
    parts = [scan_time_range(spark, r, name, since, columns=columns) if since else
             read_table(spark, r, name, columns) for r in roots if table_exists(spark, r, name)]
    if not parts:
        raise FileNotFoundError(f"no table {name} in {roots}")
    return reduce(DataFrame.unionByName, parts)


def publish_document(weights: DataFrame, path: str) -> None:
    """Write the weights as one JSON document {"weights": [...]} (one text file)."""
    recs = _records(weights.withColumnRenamed("updated_at", "created_at")
                    if "updated_at" in weights.columns else weights)
    doc = recs.agg(F.collect_list(F.struct(*recs.columns)).alias("weights"))
    (doc.select(F.to_json(F.struct("weights"), {"ignoreNullFields": "false"}).alias("value"))
     .coalesce(1).write.mode("overwrite").text(path))


def publish_lines(weights: DataFrame, path: str) -> None:
    """Write the weights as JSON Lines text files, one record per line, in parallel."""
    recs = _records(weights.withColumnRenamed("updated_at", "created_at")
                    if "updated_at" in weights.columns else weights)
    (recs.select(F.to_json(F.struct(*recs.columns), {"ignoreNullFields": "false"}).alias("value"))
     .write.mode("overwrite").text(path))


def daily_run(spark: SparkSession, history: str | None, warehouse: str, landing: str | None = None,
              as_of=None, run_ts=None, trees: int | None = None) -> dict:
    """Load both exports, count 24-hour demand, train, publish; returns a run summary.

    * exports under ``landing`` (default: ``history``), as .csv.gz files or
      as tables of raw lines, are loaded file by file into the warehouse
      (rejected files load nothing);
    * ``demand_aggregated`` is replaced, also when empty;
    * with cells: ``stand_weight`` is replaced and the same rows appended to
      ``stand_weight_history``; with none, both stay as they are and the
      previous weights are published again (``stale`` in the summary);
    * the published weights go to ``<warehouse>/weights.json`` as one
      document (an error when no weights exist at all).
    """
    prepare_session(spark)
    as_of = as_instant(as_of, as_instant(DAILY_RUN_AS_OF))
    run_ts = as_instant(run_ts, as_of)
    landing = landing or history
    summary: dict = {"as_of": as_of.isoformat(), "loads": {}}
    for export in ("request_export", "dispatch_export"):
        if landing:
            report = load_export(spark, landed_export(spark, landing, export), export, warehouse)
            summary["loads"][export] = [r.asDict() for r in report.collect()]
    roots = [history, warehouse]
    since = window_start(as_of, 24)
    dispatch = read_union(spark, roots, "dispatch", ["dispatch_id", "request_id", "created_at"], since)
    requests = read_union(spark, roots, "dispatch_request",
                          ["request_id", "start_latitude", "start_longitude"])
    stands = read_union(spark, roots, "taxi_stands", ["id", "latitude", "longitude"])
    events = demand_events(dispatch, requests, stands, since=since)
    demand = count_demand(events).select(*TABLES["demand_aggregated"].columns)
    replace_snapshot(demand, warehouse, "demand_aggregated")
    cells = read_table(spark, warehouse, "demand_aggregated")
    trained = train_cells(cells, trees)
    summary["cells"] = trained.n
    if trained.n > 0:
        summary["metrics"] = (held_out_metrics(trained).first() or Row()).asDict()
        if summary["metrics"].get("low_quality"):
            log.warning("the demand model is worse than the mean: %s", summary["metrics"])
        weights = materialise(weights_from_predictions(trained.scored, stands, run_ts), "weights")
        replace_snapshot(weights, warehouse, "stand_weight")
        # The stamp is the load id, so a retried run replaces its rows.
        write_load(weights.withColumnRenamed("updated_at", "created_at"), warehouse,
                   "stand_weight_history", F.lit(f"daily-{run_ts:%Y%m%dT%H%M%S}"))
        summary["stale"] = False
        published = read_table(spark, warehouse, "stand_weight")
    else:
        summary["stale"] = True
        hist = read_union(spark, roots, "stand_weight_history")
        published = latest_run_rows(hist).withColumnRenamed("created_at", "updated_at")
    if published.isEmpty():
        raise ValueError("no stand weights to publish")
    publish_document(published, f"{warehouse.rstrip('/')}/weights.json")
    summary["published_rows"] = published.count()
    return summary


def daily_demand_run(spark: SparkSession, tables: str, as_of=None, trees: int | None = None) -> DataFrame:
    """Run the daily job on ``tables`` into a fresh warehouse; returns the published weights."""
    warehouse = scratch_path(spark, "daily-run")
    daily_run(spark, tables, warehouse, as_of=as_of, trees=trees)
    return spark.read.text(f"{warehouse}/weights.json").select(
        F.explode(F.from_json("value", "weights array<struct<stand_id string, time_zone int, "
                                        "day_of_week int, weight double, latitude double, "
                                        "longitude double, updated_at string>>")["weights"]
                  ).alias("w")).select("w.*").withColumn("updated_at", F.to_timestamp("updated_at"))


def write_backfill_demand(spark: SparkSession, tables: str, out: str, first_day="2026-06-02",
                          last_day="2026-06-28", tz: str = "UTC") -> None:
    """Write the backfilled demand tables, one partition per run_date (reruns replace dates).

    A date that has no demand any more loses the rows that an earlier run wrote for it.
    """
    found = materialise(backfill_stand_demand(spark, tables, first_day, last_day, tz), "backfill-demand")
    (found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(out))
    filled = {r[0] for r in found.select("run_date").distinct().collect()}
    for day in run_dates(first_day, last_day):
        if day not in filled:
            clear_partition(found.drop("run_date").schema, spark, out, f"run_date={day}")


def backfill_stand_weights(spark: SparkSession, tables: str, first_day="2026-06-09",
                           last_day="2026-06-10", trees: int | None = None,
                           run_hour: int = 17) -> DataFrame:
    """Weights of every missed daily run in the range, in date order (one model per date).

    The cells of all dates come from one pass over the facts; each date's
    model is then fitted on that date's cells only.
    """
    events = backfill_events(spark, tables, first_day, last_day)
    cells_all = materialise(count_demand(events, ["run_date", "stand_id", "day_of_week", "is_weekend",
                                      "time_zone"]), "backfill-cells")
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    parts = []
    for d in run_dates(first_day, last_day):
        cells = cells_all.where(F.col("run_date") == F.lit(d)).drop("run_date")
        trained = train_cells(cells, trees)
        if trained.n == 0:
            continue
        stamp = day_start(d) + timedelta(hours=run_hour)
        w = weights_from_predictions(trained.scored, stands, stamp)
        parts.append(w.select(F.lit(d).alias("run_date"), *w.columns))
    if not parts:
        return spark.createDataFrame([], "run_date date, stand_id string, time_zone int, "
                                         "day_of_week int, weight double, latitude double, "
                                         "longitude double, updated_at timestamp")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_backfill_weights(spark: SparkSession, tables: str, warehouse: str,
                           first_day="2026-06-09", last_day="2026-06-10",
                           trees: int | None = None) -> None:
    """Append each date's weights to the history in date order and refresh the snapshot.

    Rerunning a date replaces the rows that an earlier backfill wrote for it, also
    when it has none any more.
    """
    weights = materialise(backfill_stand_weights(spark, tables, first_day, last_day, trees), "backfill-weights")
    dates = sorted(r["run_date"] for r in weights.select("run_date").distinct().collect())
    for d in dates:
        day = weights.where(F.col("run_date") == F.lit(d)).drop("run_date")
        write_load(day.withColumnRenamed("updated_at", "created_at"), warehouse,
                   "stand_weight_history", F.lit(f"backfill-{d}"))
    for d in set(run_dates(first_day, last_day)) - set(dates):
        clear_partition(TABLES["stand_weight_history"].schema, spark,
                        table_path(warehouse, "stand_weight_history"), f"event_date={d}/load_id=backfill-{d}")
    if dates:
        replace_snapshot(weights.where(F.col("run_date") == F.lit(dates[-1])).drop("run_date"),
                         warehouse, "stand_weight")


def write_weights_28d(spark: SparkSession, tables: str, warehouse: str, as_of=None, run_ts=None,
                      trees: int | None = None) -> None:
    """Publish weights trained on four weeks: replace the snapshot and add them to the history.

    The run's stamp is its load id, so repeating a run replaces its rows.
    """
    weights = materialise(train_stand_weights_28d(spark, tables, as_of, run_ts, trees), "weights-28d")
    if weights.isEmpty():
        return
    stamp = F.date_format("updated_at", "yyyyMMdd'T'HHmmss")
    replace_snapshot(weights, warehouse, "stand_weight")
    write_load(weights.withColumn("created_at", F.col("updated_at")), warehouse,
               "stand_weight_history", F.concat(F.lit("weights-28d-"), stamp))


def restore_snapshot(spark: SparkSession, tables: str, warehouse: str) -> None:
    """Replace the weight snapshot with the latest run of the history."""
    replace_snapshot(restore_weight_snapshot(spark, tables), warehouse, "stand_weight")


def publish_tables(spark: SparkSession, tables: str, warehouse: str, database: str) -> None:
    """Fill a new ``warehouse`` from ``tables`` and make its six tables known to SQL.

    Loaded tables keep their rows; demand and weights are those of the last day
    and the last run.
    """
    for name in ("dispatch_request", "dispatch", "stand_weight_history"):
        if not table_exists(spark, warehouse, name):
            append_daily(read_table(spark, tables, name), warehouse, name)
    for name, rows in (("taxi_stands", read_table(spark, tables, "taxi_stands")),
                       ("demand_aggregated", stand_demand_24h(spark, tables)),
                       ("stand_weight", restore_weight_snapshot(spark, tables))):
        if not table_exists(spark, warehouse, name):
            replace_snapshot(rows, warehouse, name)
    create_tables(spark, warehouse, database)


def catalog_columns(spark: SparkSession, tables: str) -> DataFrame:
    """What SQL sees of the job's six tables: per column its place, its type and how often it is filled."""
    prepare_session(spark)
    warehouse = scratch_path(spark, "catalog")
    database = "standcast_" + warehouse[-12:]
    publish_tables(spark, tables, warehouse, database)
    parts = []
    for name in CATALOG_TABLES:
        table = spark.table(f"{database}.{name}")
        columns = [(c, kind) for c, kind in table.dtypes if c not in (PARTITION_COLUMN, LOAD_COLUMN)]
        counts = table.agg(F.count("*").alias("rows"), *[F.count(c).alias(f"filled_{c}") for c, _ in columns])
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.lit(kind).alias("column_type"),
                     F.col(f"filled_{c}").alias("filled")) for i, (c, kind) in enumerate(columns, 1)]))))
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "position", "column_type",
                                                       "rows", "filled")

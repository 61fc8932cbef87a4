"""Queries over published weights (the append-only weight history).

A run is one distinct created_at value; a cell is (stand_id, time_zone,
day_of_week) with NULL stand_id a cell of its own.  The latest run is found
with one aggregate and then read with a pushed-down equality filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standcast.functions.clock import as_date, as_instant, hours_between, instant_lit
from standcast.operators.weights import attach_stand_coords
from standcast.session import materialise, prepare_session, scratch_path
from standcast.settings import MIN_CELLS_FOR_SPLIT
from standcast.sources.tables import read_table, replace_snapshot

CELL = ["stand_id", "time_zone", "day_of_week"]
WEIGHT_FIELDS = ["stand_id", "time_zone", "day_of_week", "weight", "latitude", "longitude"]
TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _history(spark, tables) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables, "stand_weight_history")


def latest_run_rows(history: DataFrame) -> DataFrame:
    """Rows of the greatest created_at, repeats kept (none when the history is empty).

    An equi-join with the one-row aggregate; the run instant never leaves
    the JVM.
    """
    last = history.agg(F.max("created_at").alias("_run"))
    return history.join(F.broadcast(last), history["created_at"] == last["_run"], "inner").drop("_run")


def _records(latest: DataFrame) -> DataFrame:
    return latest.select(*WEIGHT_FIELDS,
                         F.date_format("created_at", TIME_TEXT).alias("updated_at"))


def weights_payload_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The latest weights as JSON Lines: one record per row, NULLs written as null."""
    recs = _records(latest_run_rows(_history(spark, tables)))
    return recs.select(F.to_json(F.struct(*recs.columns), {"ignoreNullFields": "false"})
                       .alias("record"))


def export_stand_weights(spark: SparkSession, tables: str) -> DataFrame:
    """One JSON document {"weights": [...]} holding every record of the latest run.

    The document is one value by definition; its size is that of one run
    (at most 35 cells per stand).  Fails when the history is empty.
    """
    latest = latest_run_rows(_history(spark, tables))
    if latest.isEmpty():
        raise ValueError("no stand weights to publish: stand_weight_history is empty")
    recs = _records(latest)
    doc = recs.agg(F.collect_list(F.struct(*recs.columns)).alias("weights"))
    return doc.select(F.to_json(F.struct("weights"), {"ignoreNullFields": "false"}).alias("payload"))


def restore_weight_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The current snapshot rebuilt from the latest run of the history."""
    latest = latest_run_rows(_history(spark, tables))
    return latest.select(*WEIGHT_FIELDS, F.col("created_at").alias("updated_at"))


def sound_weights(history: DataFrame, metrics: DataFrame, stands: DataFrame) -> DataFrame:
    """Each cell's weight from its newest run with a sound model, and how many poor runs came later.

    A run is poor if it was scored on enough cells to be split and predicted worse
    than the mean (r2 below 0).  Runs without a score are sound.  A cell has one row
    per run in the window, whatever was appended twice.
    """
    poor = (metrics.where((F.col("cells") >= MIN_CELLS_FOR_SPLIT) & (F.col("r2") < 0) & ~F.isnan("r2"))
            .select(F.col("run_at").alias("created_at")).distinct().withColumn("poor", F.lit(True)))
    runs = (history.where("weight is not null and not isnan(weight)").groupBy(*CELL, "created_at")
            .agg(F.max("weight").alias("weight")).join(poor, "created_at", "left"))
    newest = F.max(F.when(F.col("poor").isNull(), F.struct("created_at", "weight"))).over(Window.partitionBy(*CELL))
    cells = (runs.withColumn("newest", newest).where("newest is not null").groupBy(*CELL, "newest")
             .agg(F.count(F.when(F.col("created_at") > F.col("newest.created_at"), 1)).alias("withdrawn_runs")))
    weights = cells.select(*CELL, "newest.weight", F.col("newest.created_at").alias("updated_at"), "withdrawn_runs")
    return attach_stand_coords(weights, stands).select(*WEIGHT_FIELDS, "updated_at", "withdrawn_runs")


def roll_back_poor_weights(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Replace the weight snapshot by the newest weights that a sound model published.

    The snapshot ``stand_weight`` is written to ``warehouse``, or to a fresh folder
    if none is named.  Returns its rows with the number of runs withdrawn for each.
    """
    history = _history(spark, tables)
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    rows = materialise(sound_weights(history, read_table(spark, tables, "weight_run_metrics"), stands), "sound-weights")
    replace_snapshot(rows, warehouse or scratch_path(spark, "roll-back"), "stand_weight")
    return rows


def refresh_history_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Every history row with coordinates re-read from the current stand directory."""
    h = _history(spark, tables)
    stands = read_table(spark, tables, "taxi_stands", ["id", "latitude", "longitude"])
    return attach_stand_coords(h, stands).select(*WEIGHT_FIELDS, "created_at")


def latest_weight_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """The most recent weight of every cell ever weighted."""
    h = _history(spark, tables)
    best = h.groupBy(*CELL).agg(F.max(F.struct("created_at", "weight")).alias("_b"))
    return best.select(*CELL, F.col("_b.created_at").alias("last_run"),
                       F.col("_b.weight").alias("weight"))


def weight_drift_between_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Cell-by-cell change between the two most recent runs (cells in both)."""
    h = _history(spark, tables)
    top2 = (h.select("created_at").distinct()
            .withColumn("_r", F.dense_rank().over(Window.orderBy(F.desc("created_at"))))
            .where(F.col("_r") <= 2))
    sel = h.select(*CELL, "weight", "created_at").distinct().join(F.broadcast(top2), "created_at")
    cur = sel.where(F.col("_r") == 1).select(*CELL, F.col("weight").alias("current_weight"))
    prev = sel.where(F.col("_r") == 2).select(
        *[F.col(c).alias(f"_p_{c}") for c in CELL], F.col("weight").alias("previous_weight"))
    cond = F.lit(True)
    for c in CELL:
        cond = cond & cur[c].eqNullSafe(prev[f"_p_{c}"])
    return (cur.join(prev, cond, "inner")
            .select(*CELL, "previous_weight", "current_weight",
                    (F.col("current_weight") - F.col("previous_weight")).alias("delta")))


def weight_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: rows, distinct rows, stands, weight range and mean, unknown stands, gap."""
    h = _history(spark, tables)
    ids = read_table(spark, tables, "taxi_stands", ["id"]).distinct()
    grouped = h.groupBy(*h.columns).agg(F.count(F.lit(1)).alias("_c"))
    flagged = grouped.join(ids, grouped["stand_id"] == ids["id"], "left")
    w = F.col("weight")
    per_run = flagged.groupBy("created_at").agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("stand_id").alias("stands"),
        F.min(w).alias("min_weight"), F.max(w).alias("max_weight"),
        (F.sum(w * F.col("_c")) / F.sum(F.when(w.isNotNull(), F.col("_c")))).alias("avg_weight"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_c"))), F.lit(0)).alias(
            "unknown_stand_rows"))
    prev = F.lag("created_at").over(Window.orderBy("created_at"))
    return per_run.withColumn("gap_hours", hours_between(F.col("created_at"), prev)).select(
        "created_at", F.col("rows").cast("bigint").alias("rows"), "distinct_rows", "stands",
        "min_weight", "max_weight", "avg_weight",
        F.col("unknown_stand_rows").cast("bigint").alias("unknown_stand_rows"), "gap_hours")


def weight_rolling_mean(spark: SparkSession, tables: str, n: int = 7) -> DataFrame:
    """Each cell's mean weight over its last ``n`` runs, at every run it appears in.

    Identical repeated rows count once; a window per cell holds one row per
    run of that cell.
    """
    h = _history(spark, tables).select(*CELL, "created_at", "weight").distinct()
    per_run = h.groupBy(*CELL, "created_at").agg(F.avg("weight").alias("weight"))
    w = Window.partitionBy(*CELL).orderBy("created_at").rowsBetween(-(n - 1), 0)
    return per_run.select(*CELL, "created_at", F.avg("weight").over(w).alias("rolling_mean"),
                          F.count(F.lit(1)).over(w).cast("int").alias("runs_used"))


def stale_weight_check(spark: SparkSession, tables: str, as_of="2026-06-29 17:00:00") -> DataFrame:
    """Whether the latest published run is older than 24 hours at ``as_of``."""
    h = _history(spark, tables)
    as_of = as_instant(as_of)
    last = h.agg(F.max("created_at").alias("latest_run"))
    counts = h.groupBy(F.col("created_at").alias("latest_run")).agg(
        F.count(F.lit(1)).alias("latest_rows"))
    joined = last.join(counts, "latest_run", "left")
    age = hours_between(instant_lit(as_of), F.col("latest_run"))
    return joined.select("latest_run", F.coalesce("latest_rows", F.lit(0)).alias("latest_rows"),
                         age.alias("age_hours"),
                         (F.col("latest_run").isNull() | (age > 24)).alias("stale"))


def compact_weight_history(spark: SparkSession, tables: str) -> DataFrame:
    """The weight history with rows appended twice removed (one copy of each)."""
    return _history(spark, tables).distinct()


def missing_weight_runs(spark: SparkSession, tables: str, first_day=None,
                        last_day=None) -> DataFrame:
    """UTC days in the range with no published run, and days since the last run before."""
    h = _history(spark, tables)
    days = h.select(F.to_date("created_at").alias("d")).distinct()
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    lo, hi = as_date(first_day, bounds["lo"]), as_date(last_day, bounds["hi"])
    if lo is None or hi is None:
        return spark.createDataFrame([], "run_date date, days_since_last_run int")
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("run_date"))
    marked = (cal.join(days.withColumnRenamed("d", "run_date").withColumn("_has", F.lit(True)),
                       "run_date", "full")
              .withColumn("_has", F.coalesce("_has", F.lit(False))))
    last_run = F.max(F.when(F.col("_has"), F.col("run_date"))).over(
        Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1))
    out = marked.withColumn("_last", last_run)
    return (out.where(~F.col("_has") & F.col("run_date").between(F.lit(lo), F.lit(hi)))
            .select("run_date", F.datediff("run_date", "_last").cast("int").alias(
                "days_since_last_run")))

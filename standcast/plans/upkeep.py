"""Keeping the stored daily demand up to date as exports arrive.

The table ``daily_stand_demand`` holds what each export file added to the demand of
a day, stand and time band, so its cells are sums over files.  A file's rows lie in
partitions of its own: writing them again, after a run that stopped half way,
replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standcast.operators.conversion import EXPORT_TABLE, accepted_rows, convert_export
from standcast.operators.demand import count_by_day, place_pairs, service_area_pairs
from standcast.plans.demand import daily_stand_demand
from standcast.plans.ingest import landed_export, loaded_files, record_loaded
from standcast.session import materialise, prepare_session, scratch_path
from standcast.sources.tables import LOAD_COLUMN, read_table, table_exists, table_path

DAILY_DEMAND = "daily_stand_demand"
#: The load that holds the demand of everything stored before the first export file.
STORED = "stored"
CELL = ["event_date", "stand_id", "time_zone", "day_of_week"]


def store_daily_demand(spark: SparkSession, tables: str, warehouse: str) -> None:
    """Start the daily demand table in ``warehouse`` with the demand of the stored ``tables``."""
    _write(daily_stand_demand(spark, tables).withColumn(LOAD_COLUMN, F.lit(STORED)), warehouse)


def read_daily_demand(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored demand per day, stand and time band, as ``daily_stand_demand`` returns it."""
    added = spark.read.parquet(table_path(warehouse, DAILY_DEMAND))
    return added.groupBy(*CELL).agg(F.sum("demand").alias("demand"))


def _write(added: DataFrame, warehouse: str) -> None:
    (added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", LOAD_COLUMN).parquet(table_path(warehouse, DAILY_DEMAND)))


def new_pairs(dispatch: DataFrame, requests: DataFrame, new_dispatch: DataFrame,
              new_requests: DataFrame) -> DataFrame:
    """Service-area pairs with a new side: new dispatches with all requests, old ones with new requests.

    New rows name their ``export_file``.  A pair's ``load_id`` is the last by name
    of the files that brought it.
    """
    old_file = F.lit(None).cast("string")
    d_new = new_dispatch.select("request_id", "created_at", F.col("export_file").alias("d_file"))
    d_old = dispatch.select("request_id", "created_at", old_file.alias("d_file"))
    place = ["request_id", "start_latitude", "start_longitude"]
    r_new = new_requests.select(*place, F.col("export_file").alias("r_file"))
    r_all = requests.select(*place, old_file.alias("r_file")).unionByName(r_new)
    pairs = [service_area_pairs(d, r, dispatch_cols=("d_file",), request_cols=("r_file",))
             for d, r in ((d_new, r_all), (d_old, r_new))]
    return pairs[0].unionByName(pairs[1]).withColumn(LOAD_COLUMN, F.greatest("d_file", "r_file"))


def refresh_demand_table(spark: SparkSession, dispatch: DataFrame, requests: DataFrame, stands: DataFrame,
                         exported_dispatch: DataFrame, exported_requests: DataFrame,
                         warehouse: str) -> DataFrame:
    """Add what export files change to the stored daily demand; returns the changed cells.

    ``dispatch`` and ``requests`` are the rows from before all export files.
    Exported rows come with their ``export_file``; those of files that were added
    before count as old ones.  Returns event_date, stand_id, time_zone,
    day_of_week, old_demand and new_demand.
    """
    done = materialise(loaded_files(spark, warehouse, DAILY_DEMAND), "known-files")
    exported = [exported_dispatch, exported_requests]
    new = [rows.join(done, "export_file", "left_anti") for rows in exported]
    old = [stored.select(columns).unionByName(rows.join(done, "export_file", "left_semi").select(columns))
           for stored, rows, columns in zip((dispatch, requests), exported, (
               ["request_id", "created_at"], ["request_id", "start_latitude", "start_longitude"]))]
    files = materialise(new[0].select("export_file").unionByName(new[1].select("export_file")).distinct(),
                        "new-files")
    added = materialise(count_by_day(place_pairs(new_pairs(*old, *new), stands), LOAD_COLUMN), "added-demand")
    more = added.groupBy(*CELL).agg(F.sum("demand").alias("added"))
    before = (read_daily_demand(spark, warehouse) if table_exists(spark, warehouse, DAILY_DEMAND)
              else more.select(*CELL, F.lit(0).alias("demand")))
    old_demand = F.coalesce("demand", F.lit(0)).cast("bigint")
    changed = materialise(more.join(before, CELL, "left").select(
        *CELL, old_demand.alias("old_demand"), (old_demand + F.col("added")).alias("new_demand")), "changed-demand")
    _write(added, warehouse)
    record_loaded(files, warehouse, DAILY_DEMAND)
    return changed


def refresh_from_exports(spark: SparkSession, tables: str, warehouse: str, landing: str | None = None) -> DataFrame:
    """Bring the daily demand in ``warehouse`` up to date with the exports in ``landing``.

    ``tables`` holds the stored rows that the table counts so far.  Only files
    without a violation take part.
    """
    prepare_session(spark)
    new = {}
    for export, table in EXPORT_TABLE.items():
        converted = materialise(convert_export(landed_export(spark, landing or tables, export), table),
                                "converted-export")
        new[table] = accepted_rows(converted, table, keep_source=True)
    stored = {name: read_table(spark, tables, name) for name in ("dispatch", "dispatch_request", "taxi_stands")}
    return refresh_demand_table(spark, stored["dispatch"], stored["dispatch_request"], stored["taxi_stands"],
                                new["dispatch"], new["dispatch_request"], warehouse)


def refresh_daily_demand(spark: SparkSession, tables: str) -> DataFrame:
    """The cells of the stored daily demand that the exports not yet loaded change."""
    warehouse = scratch_path(spark, "daily-demand")
    prepare_session(spark)
    store_daily_demand(spark, tables, warehouse)
    return refresh_from_exports(spark, tables, warehouse).select(
        "event_date", "stand_id", "time_zone", "day_of_week", "old_demand", "new_demand")

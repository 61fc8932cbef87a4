"""Stored requests with their stand already found, for jobs that look up a few at a time.

Rows lie in buckets of neighbouring request ids.  Dispatches that arrive together
name requests of about the same time, and so of a few buckets.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standcast.functions.geo import in_box
from standcast.operators.nearest import nearest_stand
from standcast.session import scratch_path
from standcast.sources.tables import read_table

BUCKETS = 256
#: Spark writes the same local path with one slash or with three.
SCHEME = r"^([^/:]+:)/+"
ROWS = "request_id bigint, stand_id string, requests bigint, bucket int"


class PlacedRequests:
    """The pickups in the service area of all stored requests, with their nearest stand.

    The rows are written to the shared scratch folder.  ``refresh`` adds those of
    request files that are new since the last call, and starts again if files are gone,
    because a rewritten file holds rows that are known.
    """

    def __init__(self, spark: SparkSession, tables: str):
        self.spark, self.tables = spark, tables
        self.files: set[str] = set()
        self.path: str | None = None
        self.width = 1

    def _bucket(self):
        return F.pmod(F.floor(F.col("request_id") / self.width), F.lit(BUCKETS)).cast("int")

    def refresh(self) -> None:
        requests = read_table(self.spark, self.tables, "dispatch_request",
                              ["request_id", "start_latitude", "start_longitude"])
        files = {re.sub(SCHEME, r"\1/", path) for path in requests.inputFiles()}
        if self.path and files == self.files:
            return
        if self.path and self.files < files:
            path = F.regexp_replace("_metadata.file_path", SCHEME, "$1/")
            requests = requests.where(path.isin(sorted(files - self.files)))
        else:
            low, high = requests.agg(F.percentile_approx("request_id", [0.05, 0.95])).first()[0] or (0, 0)
            self.width = max(1, 2 * (high - low) // BUCKETS)
            self.path = scratch_path(self.spark, "placed-requests")
        stands = read_table(self.spark, self.tables, "taxi_stands", ["id", "latitude", "longitude"])
        inside = requests.where(F.col("request_id").isNotNull() & in_box("start_latitude", "start_longitude"))
        (nearest_stand(inside, stands).groupBy("request_id", "stand_id").agg(F.count("*").alias("requests"))
         .withColumn("bucket", self._bucket()).repartitionByRange("bucket", "request_id")
         .write.mode("append").partitionBy("bucket").parquet(self.path))
        self.files = files

    def of(self, dispatches: DataFrame) -> DataFrame:
        """``dispatches`` with the stand of each request and its number of rows, from their own buckets only."""
        known = dispatches.where("request_id is not null")
        buckets = [r[0] for r in known.select(self._bucket()).distinct().collect()]
        placed = self.spark.read.schema(ROWS).parquet(self.path).where(F.col("bucket").isin(buckets))
        return known.join(placed.drop("bucket"), "request_id")

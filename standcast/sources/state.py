"""Tables that hold the current state of each key.

Rows lie in buckets by a hash of their key, one partition folder for each.  A merge
reads only the buckets of the keys that it brings and rewrites only those in which
something changes, so merging the same rows again touches no file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from standcast.session import materialise

BUCKET = "bucket"
#: Chosen when a table is begun, and fixed from then on: a bucket should fit a task.
BUCKETS = 32


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` values (NULL least).

    A max over a struct whose leading fields are the order columns; the
    aggregate is partial per task, so a key stored many times is combined
    before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(packed).alias("_best")))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def read_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a state table with their bucket."""
    return spark.read.schema(StructType([*schema.fields, StructField(BUCKET, IntegerType())])).parquet(path)


def merge_state(rows: DataFrame, path: str, key: str, order: list[str], buckets: int = BUCKETS) -> int:
    """Merge ``rows`` into the state table at ``path``; returns the number of buckets rewritten.

    A row replaces the stored one of its key if its ``order`` values are greater
    (NULL least).  Rows without a key are left out.  The table is begun if it is
    missing; later merges need the same number of ``buckets``.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)
    latest = materialise(latest_per_key(rows, key, order).select("*", bucket), "incoming-state")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        met = [r[0] for r in latest.select(BUCKET).distinct().collect()]
        stored = read_state(spark, path, rows.schema).where(F.col(BUCKET).isin(met))
        known = stored.select(F.col(key).alias("_key"), F.struct(*order).alias("_known"))
        newer = F.col("_known").isNull() | (F.struct(*order) > F.col("_known"))
        changes = materialise(latest.join(known, F.col(key) == F.col("_key"), "left").where(newer)
                              .select(latest.columns), "changed-state")
        changed = [r[0] for r in changes.select(BUCKET).distinct().collect()]
        if not changed:
            return 0
        both = stored.where(F.col(BUCKET).isin(changed)).unionByName(changes)
        latest = materialise(latest_per_key(both, key, order), "merged-state")
    else:
        changed = [r[0] for r in latest.select(BUCKET).distinct().collect()]
    (latest.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    return len(changed)

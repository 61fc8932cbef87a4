"""The job's tables in an external relational database reached by JDBC URL.

Reads are split into parallel range queries on a numeric column when one is
given, so a large table is not pulled through a single connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standcast.schemas import TABLES


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a table; with ``partition_column`` the read is split into ``partitions`` ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    df = reader.load()
    spec = TABLES.get(table)
    if spec is None:
        return df
    lower_cols = {c.lower(): c for c in df.columns}
    return df.select(*[df[lower_cols[f.name.lower()]].cast(f.dataType).alias(f.name)
                       for f in spec.schema.fields if f.name.lower() in lower_cols])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append to (``mode="append"``) or replace (``mode="overwrite"``) a database table.

    Each partition writes over its own connection in batches.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()

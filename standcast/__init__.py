"""standcast: taxi-stand demand analytics on Apache Spark.

The package turns ride-request and dispatch records into demand counts per
taxi stand, weekday and time band, fits a boosted-tree model to those counts
and publishes 0-1 stand weights.  Every job is a chain of DataFrame
operations, so the same code runs on a laptop and on a large cluster.

Layout:

* ``functions`` - Column builders (time bands, great-circle distance, text
  conversion, JSON checks).
* ``operators`` - DataFrame -> DataFrame building blocks (nearest stand,
  demand counting, deduplication, ordering, model, weights, history).
* ``sources``   - table layout, export files, JSON and JDBC sinks.
* ``plans``     - the named jobs, each a function of (spark, tables_dir, ...).
* ``streaming`` - Structured Streaming versions of ingest and counting.
"""

__version__ = "0.1.0"

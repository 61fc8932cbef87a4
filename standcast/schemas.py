"""Fixed schemas of the job's tables and of the raw export files."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DISPATCH_REQUEST = _schema(
    ("request_id", LongType()), ("user_id", LongType()),
    ("start_latitude", DoubleType()), ("start_longitude", DoubleType()),
    ("start_location", StringType()), ("start_name", StringType()),
    ("end_latitude", DoubleType()), ("end_longitude", DoubleType()),
    ("end_location", StringType()), ("end_name", StringType()),
    ("fare", LongType()), ("estimated_time", IntegerType()), ("distance_km", DoubleType()),
    ("requested_at", TimestampType()), ("updated_at", TimestampType()),
    ("status", StringType()), ("route_path", StringType()),
)

DISPATCH = _schema(
    ("dispatch_id", LongType()), ("request_id", LongType()), ("user_id", LongType()),
    ("car_id", LongType()), ("car_number", StringType()), ("stand_id", StringType()),
    ("created_at", TimestampType()), ("estimated_pickup_time", IntegerType()),
    ("estimated_ride_time", IntegerType()), ("fare", LongType()), ("status", StringType()),
    ("pickup_route_path", StringType()), ("dropoff_route_path", StringType()),
)

TAXI_STANDS = _schema(
    ("id", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("name", StringType()), ("district", StringType()),
)

DEMAND_AGGREGATED = _schema(
    ("stand_id", StringType()), ("day_of_week", IntegerType()), ("is_weekend", IntegerType()),
    ("time_zone", IntegerType()), ("demand", LongType()),
)

STAND_WEIGHT = _schema(
    ("stand_id", StringType()), ("time_zone", IntegerType()), ("day_of_week", IntegerType()),
    ("weight", DoubleType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("updated_at", TimestampType()),
)

STAND_WEIGHT_HISTORY = _schema(
    ("stand_id", StringType()), ("time_zone", IntegerType()), ("day_of_week", IntegerType()),
    ("weight", DoubleType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("created_at", TimestampType()),
)

WEIGHT_RUN_METRICS = _schema(
    ("run_at", TimestampType()), ("cells", LongType()), ("train_cells", LongType()),
    ("test_cells", LongType()), ("mae", DoubleType()), ("rmse", DoubleType()), ("r2", DoubleType()),
)

VIOLATIONS = _schema(
    ("export_file", StringType()), ("line_no", LongType()), ("column_name", StringType()),
    ("reason", StringType()), ("raw_value", StringType()),
)

def export_schema(table_schema: StructType) -> StructType:
    """Raw export layout: file name, 1-based line number, then every column as text."""
    return StructType([StructField("export_file", StringType(), True),
                       StructField("line_no", LongType(), True)]
                      + [StructField(f.name, StringType(), True) for f in table_schema.fields])


REQUEST_EXPORT = export_schema(DISPATCH_REQUEST)
DISPATCH_EXPORT = export_schema(DISPATCH)


class TableSpec:
    """Name, schema, event-time column and row-id column of a stored table."""

    def __init__(self, name: str, schema: StructType, event_time: str | None = None,
                 row_id: str | None = None):
        self.name = name
        self.schema = schema
        self.event_time = event_time
        self.row_id = row_id

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES = {
    "dispatch_request": TableSpec("dispatch_request", DISPATCH_REQUEST, "requested_at", "request_id"),
    "dispatch": TableSpec("dispatch", DISPATCH, "created_at", "dispatch_id"),
    "taxi_stands": TableSpec("taxi_stands", TAXI_STANDS, None, "id"),
    "demand_aggregated": TableSpec("demand_aggregated", DEMAND_AGGREGATED),
    "stand_weight": TableSpec("stand_weight", STAND_WEIGHT),
    "stand_weight_history": TableSpec("stand_weight_history", STAND_WEIGHT_HISTORY, "created_at"),
    "weight_run_metrics": TableSpec("weight_run_metrics", WEIGHT_RUN_METRICS, "run_at"),
    "request_export": TableSpec("request_export", REQUEST_EXPORT),
    "dispatch_export": TableSpec("dispatch_export", DISPATCH_EXPORT),
}

# Length limits (characters) of the text columns, from the table definitions.
TEXT_LIMITS = {
    "dispatch_request": {"start_location": 255, "start_name": 255, "end_location": 255,
                         "end_name": 255, "status": 50},
    "dispatch": {"car_number": 50, "stand_id": 50, "status": 50},
    "taxi_stands": {"id": 50, "name": 255, "district": 100},
}

# Text columns that must hold valid JSON (or null).
JSON_COLUMNS = {
    "dispatch_request": ("route_path",),
    "dispatch": ("pickup_route_path", "dropoff_route_path"),
}

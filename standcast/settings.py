"""Constants shared by the jobs.

Every literal the daily job depends on lives here so it can be overridden
per call; the defaults reproduce the production job.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Service-area bounding box (degrees, bounds included): latitude then longitude.
SERVICE_AREA = (37.4, 37.7, 126.8, 127.2)

# Mean earth radius used by the haversine distance, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Default run instant of the daily job: 2026-06-28 17:00:00 UTC.
DEFAULT_AS_OF = datetime(2026, 6, 28, 17, 0, 0, tzinfo=timezone.utc)

# Texts that export files use for a missing value (compared exactly).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None", "nan", "<NA>")

# Time bands by hour of day: 7-9 -> 0, 10-16 -> 1, 17-20 -> 2, 21-23 -> 3, other hours -> 4.
TIME_BANDS = ((7, 9, 0), (10, 16, 1), (17, 20, 2), (21, 23, 3))
OTHER_BAND = 4

# Weekdays (Monday 0 ... Sunday 6) that count as weekend.
WEEKEND_DAYS = (5, 6)

# Model defaults of the weight job.
MIN_CELLS_FOR_SPLIT = 50
TRAIN_RATIO = 0.8
GBT_TREES = 100
GBT_DEPTH = 4
GBT_LEARNING_RATE = 0.1
GBT_SUBSAMPLE = 0.8
GBT_SEED = 42

# Feature order of the demand model.
FEATURES = ("time_zone", "day_of_week", "is_weekend", "stand_id_encoded")

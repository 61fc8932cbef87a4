"""Reference SQL (DuckDB dialect) stating what the data-quality queries return."""

from __future__ import annotations

REQ_COLS = ("request_id, user_id, start_latitude, start_longitude, start_location, start_name, "
            "end_latitude, end_longitude, end_location, end_name, fare, estimated_time, "
            "distance_km, requested_at, updated_at, status, route_path")

DISTINCT_REQUEST_ROWS_SQL = "SELECT DISTINCT * FROM dispatch_request"

DUPLICATE_ROW_REPORT_SQL = """
SELECT 'dispatch_request' AS table_name, request_id AS row_id, requested_at AS event_time,
       COUNT(*) AS copies
FROM dispatch_request GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'dispatch', dispatch_id, created_at, COUNT(*) FROM dispatch
GROUP BY dispatch_id, request_id, user_id, car_id, car_number, stand_id, created_at,
         estimated_pickup_time, estimated_ride_time, fare, status, pickup_route_path,
         dropoff_route_path
HAVING COUNT(*) > 1"""

# DuckDB's GROUP BY ALL groups by the non-aggregated select items only, so the
# request side is spelled out to group by every column.
DUPLICATE_ROW_REPORT_SQL = DUPLICATE_ROW_REPORT_SQL.replace(
    "FROM dispatch_request GROUP BY ALL", f"FROM dispatch_request GROUP BY {REQ_COLS}")

REQUEST_RESTATEMENTS_SQL = f"""
SELECT request_id, COUNT(*) AS versions, SUM(c) AS copies,
       COALESCE(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses
FROM (SELECT {REQ_COLS}, COUNT(*) AS c FROM dispatch_request WHERE request_id IS NOT NULL
      GROUP BY {REQ_COLS})
GROUP BY request_id HAVING COUNT(*) > 1"""

ORPHAN_DISPATCHES_SQL = """
SELECT dispatch_id, request_id, created_at, status,
       CASE WHEN request_id IS NULL THEN 'null_request_id' ELSE 'unknown_request' END AS reason
FROM dispatch d
WHERE request_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM dispatch_request r WHERE r.request_id = d.request_id)"""

FUTURE_DATED_DISPATCHES_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, COUNT(*) AS rows,
       COUNT(DISTINCT dispatch_id) AS distinct_dispatches,
       (epoch_us(MAX(created_at)) - epoch_us(TIMESTAMPTZ '2026-06-28 17:00:00+00')) / 3600e6
         AS max_ahead_hours
FROM dispatch WHERE created_at > TIMESTAMPTZ '2026-06-28 17:00:00+00' GROUP BY 1"""

STAND_LOCATION_PROBLEMS_SQL = """
SELECT id, 'missing_coordinate' AS problem, latitude, longitude, NULL::BOOLEAN AS tie_winner
FROM taxi_stands WHERE latitude IS NULL OR longitude IS NULL
UNION ALL
SELECT id, 'outside_area', latitude, longitude, NULL::BOOLEAN FROM taxi_stands
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT (latitude BETWEEN 37.4::DOUBLE AND 37.7::DOUBLE
           AND longitude BETWEEN 126.8::DOUBLE AND 127.2::DOUBLE)
UNION ALL
SELECT s.id, 'shared_spot', s.latitude, s.longitude, s.id = g.winner FROM taxi_stands s
JOIN (SELECT latitude, longitude, MIN(id) AS winner FROM taxi_stands
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      GROUP BY ALL HAVING COUNT(*) > 1) g
  ON s.latitude = g.latitude AND s.longitude = g.longitude"""

STAND_KEY_VIOLATIONS_SQL = """
SELECT id, COUNT(*) AS occurrences FROM taxi_stands GROUP BY id
HAVING id IS NULL OR COUNT(*) > 1"""

DAILY_PARTITION_COUNTS_SQL = """
SELECT 'dispatch_request' AS table_name, CAST(requested_at AS DATE) AS event_date,
       COUNT(*) AS rows, COUNT(DISTINCT request_id) AS distinct_ids
FROM dispatch_request GROUP BY 2
UNION ALL
SELECT 'dispatch', CAST(created_at AS DATE), COUNT(*), COUNT(DISTINCT dispatch_id)
FROM dispatch GROUP BY 2"""

STATUS_MIX_BY_DAY_SQL = """
SELECT 'dispatch_request' AS table_name, CAST(requested_at AS DATE) AS event_date,
       upper(trim(status)) AS status, COUNT(*) AS rows
FROM dispatch_request GROUP BY 2, 3
UNION ALL
SELECT 'dispatch', CAST(created_at AS DATE), upper(trim(status)), COUNT(*) FROM dispatch
GROUP BY 2, 3"""

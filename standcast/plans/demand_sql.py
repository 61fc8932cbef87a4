"""Reference SQL (DuckDB dialect) stating what the demand queries return.

Brute force on purpose: every pickup is compared with every stand.  Each
statement reads views named after the tables and is used by the tests to
check the Spark plans on small tables.
"""

from __future__ import annotations

BOX = ("start_latitude BETWEEN 37.4::DOUBLE AND 37.7::DOUBLE "
       "AND start_longitude BETWEEN 126.8::DOUBLE AND 127.2::DOUBLE")

HAVERSINE = ("6371.0 * 2 * asin(sqrt(least(1.0, pow(sin((s.latitude - p.lat) * pi() / 180 / 2), 2)"
             " + cos(p.lat * pi() / 180) * cos(s.latitude * pi() / 180)"
             " * pow(sin((s.longitude - p.lon) * pi() / 180 / 2), 2))))")


def band(hour: str) -> str:
    return (f"CASE WHEN {hour} BETWEEN 7 AND 9 THEN 0 WHEN {hour} BETWEEN 10 AND 16 THEN 1 "
            f"WHEN {hour} BETWEEN 17 AND 20 THEN 2 WHEN {hour} BETWEEN 21 AND 23 THEN 3 ELSE 4 END")


def nearest(points: str) -> str:
    """CTE body: every row of ``points`` (with pt_no, lat, lon) plus stand_id and distance_km."""
    return f"""
    SELECT * EXCLUDE (rk) FROM (
      SELECT p.*, s.id AS stand_id, {HAVERSINE} AS distance_km,
             row_number() OVER (PARTITION BY p.pt_no
               ORDER BY (s.latitude IS NULL OR s.longitude IS NULL), {HAVERSINE}, s.id) AS rk
      FROM ({points}) p JOIN taxi_stands s ON TRUE) WHERE rk = 1"""


def events(since: str | None, until: str | None = None, tz: str = "UTC",
           extra: str = "") -> str:
    """Demand events: dispatch-request pairs in the window and the box, at the nearest stand."""
    cond = [f"d.created_at >= TIMESTAMPTZ '{since}+00'"] if since else []
    if until:
        cond.append(f"d.created_at < TIMESTAMPTZ '{until}+00'")
    where = " AND ".join(cond + [BOX.replace("start_", "r.start_")]) or "TRUE"
    pairs = f"""SELECT row_number() OVER () AS pt_no, d.dispatch_id, d.request_id, d.created_at,
                  r.start_latitude AS lat, r.start_longitude AS lon {extra}
                FROM dispatch d JOIN dispatch_request r ON d.request_id = r.request_id
                WHERE {where}"""
    return f"""SELECT *, CAST(isodow(created_at AT TIME ZONE '{tz}') - 1 AS INTEGER) AS day_of_week,
                      CAST(hour(created_at AT TIME ZONE '{tz}') AS INTEGER) AS hour
               FROM ({nearest(pairs)})"""


def demand(since: str | None, until: str | None = None, tz: str = "UTC") -> str:
    return f"""SELECT stand_id, day_of_week,
                      CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
                      {band('hour')} AS time_zone, COUNT(*) AS demand
               FROM ({events(since, until, tz)}) GROUP BY ALL"""


STAND_DEMAND_24H_SQL = demand("2026-06-27 17:00:00")
STAND_DEMAND_28D_SQL = demand("2026-05-31 17:00:00")
STAND_DEMAND_SEOUL_TIME_SQL = demand("2026-06-27 17:00:00", tz="Asia/Seoul")

DEMAND_EVENTS_24H_SQL = f"""
SELECT dispatch_id, request_id, stand_id, day_of_week, hour,
       CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END AS is_weekend, {band('hour')} AS time_zone
FROM ({events("2026-06-27 17:00:00")})"""

DISTRICT_DEMAND_SQL = f"""
SELECT t.district, e.day_of_week, {band('e.hour')} AS time_zone, COUNT(*) AS demand,
       COUNT(DISTINCT e.stand_id) AS stands
FROM ({events("2026-05-31 17:00:00")}) e LEFT JOIN taxi_stands t ON e.stand_id = t.id
GROUP BY ALL"""

DAILY_STAND_DEMAND_SQL = f"""
SELECT CAST(created_at AS DATE) AS event_date, stand_id, {band('hour')} AS time_zone,
       CAST(isodow(CAST(created_at AS DATE)) - 1 AS INTEGER) AS day_of_week, COUNT(*) AS demand
FROM ({events(None)}) GROUP BY ALL"""

TOP_STANDS_PER_BAND_SQL = f"""
SELECT day_of_week, time_zone, CAST(rank AS INTEGER) AS rank, stand_id, demand FROM (
  SELECT *, row_number() OVER (PARTITION BY day_of_week, time_zone
                               ORDER BY demand DESC, stand_id) AS rank
  FROM ({STAND_DEMAND_28D_SQL})) WHERE rank <= 10"""

STAND_COVERAGE_GAPS_SQL = f"""
SELECT id, name, district, (latitude IS NOT NULL AND longitude IS NOT NULL) AS has_location
FROM taxi_stands WHERE id NOT IN (SELECT stand_id FROM ({events("2026-05-31 17:00:00")}))"""

FAR_PICKUPS_BY_DAY_SQL = f"""
SELECT CAST(created_at AS DATE) AS event_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE distance_km IS NULL OR distance_km > 1.0) AS far_events,
       MAX(distance_km) AS max_km_seen
FROM ({events("2026-05-31 17:00:00")}) GROUP BY ALL"""

_REQUEST_POINTS = """SELECT row_number() OVER () AS pt_no, request_id, requested_at, user_id,
                            start_latitude, start_longitude, start_latitude AS lat, start_longitude AS lon
                     FROM dispatch_request WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL"""

NEAREST_STAND_PER_REQUEST_SQL = f"""
SELECT request_id, requested_at, start_latitude, start_longitude, stand_id, distance_km
FROM ({nearest(_REQUEST_POINTS)})"""

STAND_CATCHMENT_STATS_SQL = f"""
SELECT stand_id, COUNT(*) AS requests, COUNT(DISTINCT user_id) AS users,
       AVG(distance_km) AS avg_km, MAX(distance_km) AS max_km
FROM ({nearest(_REQUEST_POINTS + " AND " + BOX)}) GROUP BY stand_id"""

REQUEST_DISPATCH_PAIRS_SQL = """
SELECT d.dispatch_id, d.request_id, d.created_at, r.requested_at, r.start_latitude,
       r.start_longitude, d.status AS dispatch_status, r.status AS request_status
FROM dispatch d JOIN dispatch_request r ON d.request_id = r.request_id"""

SERVICE_AREA_REQUESTS_SQL = f"SELECT * FROM dispatch_request WHERE {BOX}"

DISPATCH_TIME_LABELS_SQL = f"""
SELECT dispatch_id, created_at, dow AS day_of_week, hr AS hour,
       CASE WHEN dow IN (5, 6) THEN 1 ELSE 0 END AS is_weekend, {band('hr')} AS time_zone
FROM (SELECT *, CAST(isodow(created_at AT TIME ZONE 'UTC') - 1 AS INTEGER) AS dow,
             CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hr FROM dispatch)"""

DEMAND_WEEK_OVER_WEEK_SQL = f"""
SELECT stand_id, day_of_week, {band('hour')} AS time_zone,
       COUNT(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-21 17:00:00+00') AS this_week,
       COUNT(*) FILTER (WHERE created_at < TIMESTAMPTZ '2026-06-21 17:00:00+00') AS last_week,
       this_week - last_week AS change
FROM ({events("2026-06-14 17:00:00", "2026-06-28 17:00:00")}) GROUP BY ALL"""

BACKFILL_STAND_DEMAND_SQL = f"""
SELECT CAST(created_at + INTERVAL 7 HOUR AS DATE) AS run_date, stand_id, day_of_week,
       CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
       {band('hour')} AS time_zone, COUNT(*) AS demand
FROM ({events("2026-06-01 17:00:00", "2026-06-28 17:00:00")}) GROUP BY ALL"""

FULFILMENT_BY_DAY_SQL = """
SELECT CAST(first_at AS DATE) AS request_date, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE hit) AS dispatched,
       COUNT(*) FILTER (WHERE hit) / COUNT(*) AS share
FROM (SELECT request_id, MIN(requested_at) AS first_at,
             request_id IN (SELECT request_id FROM dispatch WHERE request_id IS NOT NULL) AS hit
      FROM dispatch_request WHERE request_id IS NOT NULL GROUP BY request_id)
GROUP BY ALL"""

PICKUP_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(start_latitude * 100.0) AS INTEGER) AS lat_cell,
       CAST(floor(start_longitude * 100.0) AS INTEGER) AS lon_cell,
       {band('hour(requested_at)')} AS time_zone, COUNT(*) AS requests,
       COUNT(DISTINCT user_id) AS users
FROM dispatch_request WHERE {BOX} GROUP BY ALL"""

APPROX_DISTINCT_USERS_PER_STAND_EXACT_SQL = f"""
SELECT stand_id, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM ({events("2026-05-31 17:00:00", extra=", r.user_id")}) GROUP BY stand_id"""

_KNOWN_POINTS = _REQUEST_POINTS + " AND request_id IS NOT NULL AND " + BOX

UNSERVED_STAND_DEMAND_SQL = f"""
SELECT stand_id, CAST(isodow(requested_at) - 1 AS INTEGER) AS day_of_week, {band('hour(requested_at)')} AS time_zone,
       COUNT(DISTINCT request_id) AS requests,
       COUNT(DISTINCT request_id) FILTER (WHERE NOT served) AS unserved,
       COUNT(DISTINCT request_id) FILTER (WHERE NOT served) / COUNT(DISTINCT request_id) AS unserved_share
FROM (SELECT *, request_id IN (SELECT request_id FROM dispatch WHERE request_id IS NOT NULL) AS served
      FROM ({nearest(_KNOWN_POINTS)})) GROUP BY ALL"""

_TRIP_ENDS = f"""SELECT row_number() OVER () AS pt_no, request_id, requested_at, user_id, end_latitude, end_longitude,
                        start_latitude AS lat, start_longitude AS lon
                 FROM dispatch_request WHERE request_id IS NOT NULL AND {BOX} AND {BOX.replace("start_", "end_")}"""
_FROM = f"""SELECT pt_no, request_id, requested_at, user_id, stand_id AS from_stand_id, end_latitude AS lat,
                   end_longitude AS lon FROM ({nearest(_TRIP_ENDS)})"""

STAND_TRIP_FLOWS_SQL = f"""
SELECT *, trips / SUM(trips) OVER (PARTITION BY from_stand_id, time_zone) AS share FROM (
  SELECT from_stand_id, stand_id AS to_stand_id, {band('hour(requested_at)')} AS time_zone,
         COUNT(DISTINCT request_id) AS trips, COUNT(DISTINCT user_id) AS riders
  FROM ({nearest(_FROM)}) GROUP BY ALL)"""

"""Reference SQL (DuckDB dialect) for the queries over cars."""

from standcast.plans.demand_sql import band, nearest

FLEET_LOAD_BY_HOUR_SQL = """
WITH rides AS (
  SELECT DISTINCT car_id, epoch_us(created_at) AS since,
         epoch_us(created_at) + (estimated_pickup_time::BIGINT + estimated_ride_time) * 1000000 AS until
  FROM dispatch
  WHERE car_id IS NOT NULL AND estimated_pickup_time >= 0 AND estimated_ride_time >= 0
    AND estimated_pickup_time::BIGINT + estimated_ride_time BETWEEN 1 AND 6 * 3600),
steps AS (
  SELECT *, coalesce(since > max(until) OVER (PARTITION BY car_id ORDER BY since, until
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM rides),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY car_id ORDER BY since, until) AS period FROM steps),
periods AS (SELECT car_id, min(since) AS since, max(until) AS until FROM numbered GROUP BY car_id, period),
parts AS (
  SELECT car_id, hour, greatest(since, hour * 3600000000) AS since, least(until, (hour + 1) * 3600000000) AS until
  FROM (SELECT *, unnest(range(since // 3600000000, (until - 1) // 3600000000 + 1)) AS hour FROM periods)),
at_once AS (
  SELECT a.hour, a.car_id, a.since, count(*) AS cars
  FROM parts a JOIN parts b ON a.hour = b.hour AND b.since <= a.since AND a.since < b.until GROUP BY ALL)
SELECT make_timestamptz(hour * 3600000000) AS hour_start, count(DISTINCT car_id) AS busy_cars,
       sum(until - since) / 1e6 AS busy_seconds, any_value(peak) AS peak_cars
FROM parts JOIN (SELECT hour, max(cars) AS peak FROM at_once GROUP BY hour) USING (hour) GROUP BY hour"""


def _ends(lat: str, lon: str, at: str, departs: int) -> str:
    return f"""SELECT r.{lat} AS lat, r.{lon} AS lon, {at} AS moment, {departs} AS departs
    FROM dispatch d JOIN dispatch_request r USING (request_id)
    WHERE r.{lat} BETWEEN 37.4::DOUBLE AND 37.7::DOUBLE AND r.{lon} BETWEEN 126.8::DOUBLE AND 127.2::DOUBLE"""


_FREE_AT = ("d.created_at + to_seconds(coalesce(d.estimated_pickup_time, 0)::BIGINT"
            " + coalesce(d.estimated_ride_time, 0))")
_POINTS = (f"SELECT row_number() OVER () AS pt_no, * FROM ({_ends('start_latitude', 'start_longitude', 'd.created_at', 1)}"
           f" UNION ALL {_ends('end_latitude', 'end_longitude', _FREE_AT, 0)})")

STAND_CAR_BALANCE_SQL = f"""
SELECT stand_id, isodow(moment) - 1 AS day_of_week, {band('hour(moment)')} AS time_zone,
       sum(departs) AS departures, sum(1 - departs) AS arrivals, sum(1 - 2 * departs) AS surplus
FROM ({nearest(_POINTS)}) GROUP BY ALL"""

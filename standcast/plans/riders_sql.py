"""Reference SQL (DuckDB) for the queries over riders."""

RIDER_TRIP_ATTEMPTS_SQL = """
WITH first AS (
  SELECT user_id, request_id, min(requested_at) AS first_at FROM dispatch_request
  WHERE user_id IS NOT NULL AND request_id IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, coalesce(first_at - lag(first_at) OVER (PARTITION BY user_id ORDER BY first_at, request_id)
                     > INTERVAL 10 MINUTES, true) AS begins FROM first),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY first_at, request_id) AS attempt FROM steps)
SELECT user_id, min(first_at) AS started_at, max(first_at) AS ended_at, count(*) AS requests,
       bool_or(request_id IN (SELECT request_id FROM dispatch WHERE request_id IS NOT NULL)) AS served
FROM numbered GROUP BY user_id, attempt"""

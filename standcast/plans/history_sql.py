"""Reference SQL (DuckDB dialect) stating what the weight-history queries return."""

from __future__ import annotations

RESTORE_WEIGHT_SNAPSHOT_SQL = """
SELECT stand_id, time_zone, day_of_week, weight, latitude, longitude, created_at AS updated_at
FROM stand_weight_history
WHERE created_at = (SELECT MAX(created_at) FROM stand_weight_history)"""

ROLL_BACK_POOR_WEIGHTS_SQL = """
WITH poor AS (SELECT DISTINCT run_at FROM weight_run_metrics WHERE cells >= 50 AND r2 < 0),
     runs AS (SELECT stand_id, time_zone, day_of_week, created_at, max(weight) AS weight,
                     created_at IN (SELECT run_at FROM poor) AS is_poor
              FROM stand_weight_history WHERE weight IS NOT NULL AND NOT isnan(weight) GROUP BY ALL),
     sound AS (SELECT * FROM runs WHERE NOT is_poor QUALIFY row_number() OVER (
                 PARTITION BY stand_id, time_zone, day_of_week ORDER BY created_at DESC) = 1)
SELECT n.stand_id, n.time_zone, n.day_of_week, n.weight, s.latitude, s.longitude, n.created_at AS updated_at,
       (SELECT count(*) FROM runs r
        WHERE r.is_poor AND r.created_at > n.created_at AND r.stand_id IS NOT DISTINCT FROM n.stand_id
          AND r.time_zone IS NOT DISTINCT FROM n.time_zone
          AND r.day_of_week IS NOT DISTINCT FROM n.day_of_week) AS withdrawn_runs
FROM sound n LEFT JOIN taxi_stands s ON n.stand_id = s.id"""

REFRESH_HISTORY_COORDINATES_SQL = """
SELECT h.stand_id, h.time_zone, h.day_of_week, h.weight, s.latitude, s.longitude, h.created_at
FROM stand_weight_history h LEFT JOIN taxi_stands s ON h.stand_id = s.id"""

COMPACT_WEIGHT_HISTORY_SQL = "SELECT DISTINCT * FROM stand_weight_history"

WEIGHT_DRIFT_BETWEEN_RUNS_SQL = """
WITH runs AS (SELECT created_at, dense_rank() OVER (ORDER BY created_at DESC) AS r
              FROM (SELECT DISTINCT created_at FROM stand_weight_history)),
     rows AS (SELECT DISTINCT h.stand_id, h.time_zone, h.day_of_week, h.weight, runs.r
              FROM stand_weight_history h JOIN runs USING (created_at) WHERE runs.r <= 2)
SELECT c.stand_id, c.time_zone, c.day_of_week, p.weight AS previous_weight,
       c.weight AS current_weight, c.weight - p.weight AS delta
FROM rows c JOIN rows p
  ON c.r = 1 AND p.r = 2 AND c.stand_id IS NOT DISTINCT FROM p.stand_id
 AND c.time_zone IS NOT DISTINCT FROM p.time_zone AND c.day_of_week IS NOT DISTINCT FROM p.day_of_week"""

WEIGHT_RUN_SUMMARY_SQL = """
WITH g AS (SELECT stand_id, time_zone, day_of_week, weight, latitude, longitude, created_at,
                  COUNT(*) AS c FROM stand_weight_history GROUP BY ALL),
     f AS (SELECT g.*, g.stand_id IN (SELECT id FROM taxi_stands) AS known FROM g),
     r AS (SELECT created_at, SUM(c) AS rows, COUNT(*) AS distinct_rows,
                  COUNT(DISTINCT stand_id) AS stands, MIN(weight) AS min_weight,
                  MAX(weight) AS max_weight,
                  SUM(weight * c) / SUM(c) FILTER (WHERE weight IS NOT NULL) AS avg_weight,
                  COALESCE(SUM(c) FILTER (WHERE known IS NOT TRUE), 0) AS unknown_stand_rows
           FROM f GROUP BY created_at)
SELECT created_at, CAST(rows AS BIGINT) AS rows, distinct_rows, stands, min_weight, max_weight,
       avg_weight, CAST(unknown_stand_rows AS BIGINT) AS unknown_stand_rows,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER (ORDER BY created_at))) / 3600e6
         AS gap_hours
FROM r"""

WEIGHT_ROLLING_MEAN_SQL = """
WITH d AS (SELECT stand_id, time_zone, day_of_week, created_at, AVG(weight) AS weight
           FROM (SELECT DISTINCT stand_id, time_zone, day_of_week, created_at, weight
                 FROM stand_weight_history) GROUP BY ALL)
SELECT stand_id, time_zone, day_of_week, created_at,
       AVG(weight) OVER w AS rolling_mean, CAST(COUNT(*) OVER w AS INTEGER) AS runs_used
FROM d WINDOW w AS (PARTITION BY stand_id, time_zone, day_of_week ORDER BY created_at
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

STALE_WEIGHT_CHECK_SQL = """
WITH m AS (SELECT MAX(created_at) AS latest_run FROM stand_weight_history)
SELECT latest_run, (SELECT COUNT(*) FROM stand_weight_history WHERE created_at = latest_run)
         AS latest_rows,
       (epoch_us(TIMESTAMPTZ '2026-06-29 17:00:00+00') - epoch_us(latest_run)) / 3600e6 AS age_hours,
       latest_run IS NULL OR (epoch_us(TIMESTAMPTZ '2026-06-29 17:00:00+00')
                              - epoch_us(latest_run)) / 3600e6 > 24 AS stale
FROM m"""

MISSING_WEIGHT_RUNS_SQL = """
WITH days AS (SELECT DISTINCT CAST(created_at AS DATE) AS d FROM stand_weight_history),
     cal AS (SELECT CAST(unnest(generate_series((SELECT MIN(d) FROM days)::TIMESTAMP,
                                                (SELECT MAX(d) FROM days)::TIMESTAMP,
                                                INTERVAL 1 DAY)) AS DATE) AS run_date)
SELECT run_date, CAST(run_date - (SELECT MAX(d) FROM days WHERE d < run_date) AS INTEGER)
         AS days_since_last_run
FROM cal WHERE run_date NOT IN (SELECT d FROM days)"""

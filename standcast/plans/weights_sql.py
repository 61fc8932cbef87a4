"""Reference SQL (DuckDB dialect) for the model-independent weight queries."""

from __future__ import annotations

from standcast.plans.demand_sql import STAND_DEMAND_24H_SQL

_CELLS = f"""cells AS ({STAND_DEMAND_24H_SQL}),
ordered AS (SELECT *, CAST(row_number() OVER (ORDER BY day_of_week, time_zone, stand_id) - 1
                          AS INTEGER) AS row_order,
                   COUNT(*) OVER () AS n FROM cells),
codes AS (SELECT stand_id, CAST(row_number() OVER (ORDER BY MIN(row_order)) - 1 AS INTEGER)
                 AS stand_code
          FROM ordered GROUP BY stand_id),
split AS (SELECT o.*, n < 50 OR row_order < floor(0.8 * n) AS is_train,
                 n < 50 OR row_order >= floor(0.8 * n) AS is_test, n >= 50 AS is_data_sufficient
          FROM ordered o),
standin AS (SELECT s.*, AVG(demand) OVER (PARTITION BY stand_id) AS p FROM split s)"""

STAND_FIRST_SEEN_CODES_SQL = f"WITH {_CELLS} SELECT stand_id, stand_code FROM codes"

DEMAND_TRAIN_TEST_SPLIT_SQL = f"""WITH {_CELLS}
SELECT stand_id, day_of_week, time_zone, demand, is_train, is_test, is_data_sufficient FROM split"""

DEMAND_FEATURE_ROWS_SQL = f"""WITH {_CELLS}
SELECT row_order, o.stand_id, time_zone, day_of_week, is_weekend, stand_code AS stand_id_encoded,
       demand
FROM ordered o JOIN codes c USING (stand_id)"""

STANDIN_STAND_WEIGHTS_SQL = f"""WITH {_CELLS},
scaled AS (SELECT *, MIN(p) OVER () AS lo, MAX(p) OVER () AS hi FROM standin)
SELECT x.stand_id, time_zone, day_of_week,
       CASE WHEN hi = lo THEN 1.0 ELSE (p - lo) / (hi - lo) END AS weight,
       t.latitude, t.longitude, TIMESTAMPTZ '2026-06-28 17:00:00+00' AS updated_at
FROM scaled x LEFT JOIN taxi_stands t ON x.stand_id = t.id"""

STANDIN_MODEL_METRICS_SQL = f"""WITH {_CELLS},
t AS (SELECT demand::DOUBLE AS y, p, is_data_sufficient FROM standin WHERE is_test),
m AS (SELECT COUNT(*) AS n_test, AVG(abs(y - p)) AS mae, sqrt(AVG((y - p) ^ 2)) AS rmse,
             SUM((y - p) ^ 2) AS sse, MIN(y) = MAX(y) AS flat, AVG(y) AS ybar,
             bool_or(is_data_sufficient) AS is_data_sufficient FROM t),
s AS (SELECT SUM((y - (SELECT ybar FROM m)) ^ 2) AS sst FROM t)
SELECT n_test, mae, rmse,
       CASE WHEN n_test < 2 THEN NULL WHEN flat THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sse / sst END AS r2,
       is_data_sufficient,
       COALESCE(is_data_sufficient AND (CASE WHEN n_test < 2 THEN NULL WHEN flat THEN
                (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END) < 0, FALSE)
         AS low_quality
FROM m, s WHERE n_test > 0"""

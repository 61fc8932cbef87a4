"""Reference SQL (DuckDB) for the backtests."""

from standcast.plans.demand_sql import DAILY_STAND_DEMAND_SQL

PUBLISHED_WEIGHT_BACKTEST_SQL = f"""
WITH cells AS ({DAILY_STAND_DEMAND_SQL}),
known AS (
  SELECT c.*, (SELECT arg_max(h.weight, (h.created_at, h.weight)) FROM stand_weight_history h
               WHERE h.stand_id = c.stand_id AND h.time_zone = c.time_zone AND h.day_of_week = c.day_of_week
                 AND NOT isnan(h.weight) AND h.created_at < c.event_date::TIMESTAMP AT TIME ZONE 'UTC') AS w
  FROM cells c)
SELECT event_date, count(*) AS cells, sum(demand)::BIGINT AS demand, count(w) AS weighted_cells,
       coalesce(sum(demand) FILTER (WHERE w IS NOT NULL), 0)::BIGINT AS weighted_demand,
       CASE WHEN min(w) < max(w) AND min(demand) FILTER (WHERE w IS NOT NULL) < max(demand) FILTER (WHERE w IS NOT NULL)
            THEN corr(demand, w) END AS correlation
FROM known GROUP BY event_date"""

FORECAST_BASELINE_SQL = f"""
WITH cells AS ({DAILY_STAND_DEMAND_SQL})
SELECT c.event_date, count(*) AS cells, avg(c.demand) AS mean_demand,
       avg(abs(c.demand - coalesce(b.demand, 0))) AS baseline_mae
FROM cells c LEFT JOIN cells b ON b.stand_id = c.stand_id AND b.time_zone = c.time_zone
                              AND b.event_date = c.event_date - 7
WHERE c.event_date BETWEEN DATE '2026-06-22' AND DATE '2026-06-28' GROUP BY c.event_date"""

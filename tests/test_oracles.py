"""Every query that has reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import os

import pytest

from standcast.plans import (demand, demand_sql, fleet, fleet_sql, history, history_sql, quality, quality_sql, riders,
                             riders_sql, weights, weights_sql)
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (demand.stand_demand_24h, demand_sql.STAND_DEMAND_24H_SQL),
    (demand.stand_demand_28d, demand_sql.STAND_DEMAND_28D_SQL),
    (demand.stand_demand_seoul_time, demand_sql.STAND_DEMAND_SEOUL_TIME_SQL),
    (demand.demand_events_24h, demand_sql.DEMAND_EVENTS_24H_SQL),
    (demand.district_demand, demand_sql.DISTRICT_DEMAND_SQL),
    (demand.daily_stand_demand, demand_sql.DAILY_STAND_DEMAND_SQL),
    (demand.top_stands_per_band, demand_sql.TOP_STANDS_PER_BAND_SQL),
    (demand.stand_coverage_gaps, demand_sql.STAND_COVERAGE_GAPS_SQL),
    (demand.far_pickups_by_day, demand_sql.FAR_PICKUPS_BY_DAY_SQL),
    (demand.nearest_stand_per_request, demand_sql.NEAREST_STAND_PER_REQUEST_SQL),
    (demand.stand_catchment_stats, demand_sql.STAND_CATCHMENT_STATS_SQL),
    (demand.request_dispatch_pairs, demand_sql.REQUEST_DISPATCH_PAIRS_SQL),
    (demand.service_area_requests, demand_sql.SERVICE_AREA_REQUESTS_SQL),
    (demand.dispatch_time_labels, demand_sql.DISPATCH_TIME_LABELS_SQL),
    (demand.demand_week_over_week, demand_sql.DEMAND_WEEK_OVER_WEEK_SQL),
    (demand.backfill_stand_demand, demand_sql.BACKFILL_STAND_DEMAND_SQL),
    (demand.fulfilment_by_day, demand_sql.FULFILMENT_BY_DAY_SQL),
    (demand.pickup_density_grid, demand_sql.PICKUP_DENSITY_GRID_SQL),
    (demand.unserved_stand_demand, demand_sql.UNSERVED_STAND_DEMAND_SQL),
    (demand.stand_trip_flows, demand_sql.STAND_TRIP_FLOWS_SQL),
    (fleet.fleet_load_by_hour, fleet_sql.FLEET_LOAD_BY_HOUR_SQL),
    (fleet.stand_car_balance, fleet_sql.STAND_CAR_BALANCE_SQL),
    (riders.rider_trip_attempts, riders_sql.RIDER_TRIP_ATTEMPTS_SQL),
    (quality.distinct_request_rows, quality_sql.DISTINCT_REQUEST_ROWS_SQL),
    (quality.duplicate_row_report, quality_sql.DUPLICATE_ROW_REPORT_SQL),
    (quality.request_restatements, quality_sql.REQUEST_RESTATEMENTS_SQL),
    (quality.orphan_dispatches, quality_sql.ORPHAN_DISPATCHES_SQL),
    (quality.future_dated_dispatches, quality_sql.FUTURE_DATED_DISPATCHES_SQL),
    (quality.stand_location_problems, quality_sql.STAND_LOCATION_PROBLEMS_SQL),
    (quality.stand_key_violations, quality_sql.STAND_KEY_VIOLATIONS_SQL),
    (quality.daily_partition_counts, quality_sql.DAILY_PARTITION_COUNTS_SQL),
    (quality.status_mix_by_day, quality_sql.STATUS_MIX_BY_DAY_SQL),
    (history.restore_weight_snapshot, history_sql.RESTORE_WEIGHT_SNAPSHOT_SQL),
    (history.roll_back_poor_weights, history_sql.ROLL_BACK_POOR_WEIGHTS_SQL),
    (history.refresh_history_coordinates, history_sql.REFRESH_HISTORY_COORDINATES_SQL),
    (history.compact_weight_history, history_sql.COMPACT_WEIGHT_HISTORY_SQL),
    (history.weight_drift_between_runs, history_sql.WEIGHT_DRIFT_BETWEEN_RUNS_SQL),
    (history.weight_run_summary, history_sql.WEIGHT_RUN_SUMMARY_SQL),
    (history.weight_rolling_mean, history_sql.WEIGHT_ROLLING_MEAN_SQL),
    (history.stale_weight_check, history_sql.STALE_WEIGHT_CHECK_SQL),
    (history.missing_weight_runs, history_sql.MISSING_WEIGHT_RUNS_SQL),
    (weights.stand_first_seen_codes, weights_sql.STAND_FIRST_SEEN_CODES_SQL),
    (weights.demand_train_test_split, weights_sql.DEMAND_TRAIN_TEST_SPLIT_SQL),
    (weights.demand_feature_rows, weights_sql.DEMAND_FEATURE_ROWS_SQL),
    (weights.standin_stand_weights, weights_sql.STANDIN_STAND_WEIGHTS_SQL),
    (weights.standin_model_metrics, weights_sql.STANDIN_MODEL_METRICS_SQL),
]


def _folders():
    root = data_root()
    names = ["sf0.01"]
    for odd in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.isdir(odd):
            names.append(odd)
            break
    return names


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, query, sql, folder):
    tables = folder if os.path.isabs(folder) else os.path.join(data_root(), folder)
    assert_matches(query(spark, tables), tables, sql)


def test_distinct_users_within_tolerance(spark, sf001):
    """Estimated riders per stand lie within 5% of the exact count, exactly below 100."""
    from tests.oracle import duckdb_rows
    got = {r.stand_id: (r.events, r.users)
           for r in demand.approx_distinct_users_per_stand(spark, sf001).collect()}
    want = {r[0]: (r[1], r[2]) for r in duckdb_rows(
        sf001, demand_sql.APPROX_DISTINCT_USERS_PER_STAND_EXACT_SQL)}
    assert got.keys() == want.keys()
    for stand, (events, users) in want.items():
        assert got[stand][0] == events
        if users < 100:
            assert got[stand][1] == users
        else:
            assert abs(got[stand][1] - users) <= 0.05 * users

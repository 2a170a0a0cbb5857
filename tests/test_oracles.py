"""Every query that SQL can state, compared with its DuckDB statement."""

import pytest

from eventide.plans import fare_corrections as FC
from eventide.plans import feed_quality as FQ
from eventide.plans import partials as PP
from eventide.plans import shared_events as SE
from eventide.plans import trip_lateness as TL
from eventide.plans import trip_windows as TW
from tests.compare import assert_same_rows

CASES = [
    (TW.trip_events, TW.TRIP_EVENTS_SQL),
    (TW.trip_rejects, TW.TRIP_REJECTS_SQL),
    (TW.hourly_zone_stats, TW.HOURLY_ZONE_STATS_SQL),
    (TW.hourly_zone_sum, TW.HOURLY_ZONE_SUM_SQL),
    (TW.hourly_zone_avg, TW.HOURLY_ZONE_AVG_SQL),
    (TW.hourly_zone_min, TW.HOURLY_ZONE_MIN_SQL),
    (TW.hourly_zone_max, TW.HOURLY_ZONE_MAX_SQL),
    (TW.hourly_zone_count, TW.HOURLY_ZONE_COUNT_SQL),
    (TW.hourly_zone_spread, TW.HOURLY_ZONE_SPREAD_SQL),
    (TW.sliding_zone_stats, TW.SLIDING_ZONE_STATS_SQL),
    (TW.zone_service_hourly, TW.ZONE_SERVICE_HOURLY_SQL),
    (TW.hour_and_day_fares, TW.HOUR_AND_DAY_FARES_SQL),
    (TW.hourly_zone_p95, TW.HOURLY_ZONE_P95_SQL),
    (TW.sliding_zone_p90, TW.SLIDING_ZONE_P90_SQL),
    (TW.daily_route_p99, TW.DAILY_ROUTE_P99_SQL),
    (TW.driver_sessions, TW.DRIVER_SESSIONS_SQL),
    (TW.driver_session_stats, TW.DRIVER_SESSION_STATS_SQL),
    (TW.driver_session_median_duration, TW.DRIVER_SESSION_MEDIAN_DURATION_SQL),
    (TW.membership_check, TW.MEMBERSHIP_CHECK_SQL),
    (TW.hourly_assignment, TW.HOURLY_ASSIGNMENT_SQL),
    (TW.sliding_assignment, TW.SLIDING_ASSIGNMENT_SQL),
    (TW.uneven_sliding_assignment, TW.UNEVEN_SLIDING_ASSIGNMENT_SQL),
    (TW.sampling_assignment, TW.SAMPLING_ASSIGNMENT_SQL),
    (TW.sampling_gap_trips, TW.SAMPLING_GAP_TRIPS_SQL),
    (TL.watermark_per_trip, TL.WATERMARK_PER_TRIP_SQL),
    (TL.watermark_moves, TL.WATERMARK_MOVES_SQL),
    (TL.combined_watermark_elements, TL.COMBINED_WATERMARK_ELEMENTS_SQL),
    (TL.ignored_announcements, TL.IGNORED_ANNOUNCEMENTS_SQL),
    (TL.combined_watermark_hourly, TL.COMBINED_WATERMARK_HOURLY_SQL),
    (TL.combined_watermark_late, TL.COMBINED_WATERMARK_LATE_SQL),
    (TL.hourly_with_lateness, TL.HOURLY_WITH_LATENESS_SQL),
    (TL.sliding_with_lateness, TL.SLIDING_WITH_LATENESS_SQL),
    (TL.sampling_with_lateness, TL.SAMPLING_WITH_LATENESS_SQL),
    (TL.dashboard_minute_avg, TL.DASHBOARD_MINUTE_AVG_SQL),
    (TL.hourly_late_trips, TL.HOURLY_LATE_TRIPS_SQL),
    (TL.sliding_late_pairs, TL.SLIDING_LATE_PAIRS_SQL),
    (TL.hourly_fare_results, TL.HOURLY_FARE_RESULTS_SQL),
    (TL.hourly_closed_windows, TL.HOURLY_CLOSED_WINDOWS_SQL),
    (TL.hourly_flushed_windows, TL.HOURLY_FLUSHED_WINDOWS_SQL),
    (TL.run_summary, TL.RUN_SUMMARY_SQL),
    (TL.hourly_conservation, TL.HOURLY_CONSERVATION_SQL),
    (TL.sliding_conservation, TL.SLIDING_CONSERVATION_SQL),
    (TL.lateness_sweep, TL.LATENESS_SWEEP_SQL),
    (TL.disorder_profile, TL.DISORDER_PROFILE_SQL),
    (TL.late_share_by_zone, TL.LATE_SHARE_BY_ZONE_SQL),
    (TL.late_by_missed_window, TL.LATE_BY_MISSED_WINDOW_SQL),
    (FQ.late_share_by_producer, FQ.LATE_SHARE_BY_PRODUCER_SQL),
    (FQ.broken_promises, FQ.BROKEN_PROMISES_SQL),
    (FQ.lateness_for_late_share, FQ.LATENESS_FOR_LATE_SHARE_SQL),
    (FC.redelivery_safe_fares, FC.REDELIVERY_SAFE_FARES_SQL),
    (FC.clock_guarded_fares, FC.CLOCK_GUARDED_FARES_SQL),
    (FC.hourly_fare_restatement, FC.HOURLY_FARE_RESTATEMENT_SQL),
    (FC.peak_fare_levels, FC.PEAK_FARE_LEVELS_SQL),
    (PP.minute_partials, PP.MINUTE_PARTIALS_SQL),
    (PP.merged_minute_partials, PP.MERGED_MINUTE_PARTIALS_SQL),
    (PP.hourly_rollup, PP.HOURLY_ROLLUP_SQL),
    (SE.user_sessions, SE.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    """The copy with nulls, repeated rows and repeated keys."""
    assert_same_rows(query(spark, odd), odd, sql)


def test_ordered_results_order(spark, sf001):
    assert_same_rows(TL.ordered_hourly_results(spark, sf001), sf001,
                     TL.ORDERED_HOURLY_RESULTS_SQL, ordered=True)


def test_approx_percentile_within_rank_error(spark, sf001):
    """p99 from mergeable summaries lies within 1% of n ranks of the exact nearest rank."""
    import math

    from tests.compare import duck
    got = {(r.route, r.window_start_ms): (r.p99, r.n)
           for r in TW.daily_route_p99_approx(spark, sf001).collect()}
    cols, rows = duck(sf001, (
        "SELECT route, event_ms - (((event_ms % 86400000) + 86400000) % 86400000) AS ws, "
        "list(duration_ms ORDER BY duration_ms) FILTER (WHERE duration_ms IS NOT NULL) AS xs "
        "FROM trip_events WHERE event_ms IS NOT NULL AND service = 'delivery' GROUP BY ALL"))
    assert len(rows) == len(got)
    for route, ws, xs in rows:
        xs = xs or []
        p99, n = got[(route, ws)]
        assert n == len(xs)
        if n == 0:
            assert p99 == 0
            continue
        r, e = math.ceil(0.99 * n), math.ceil(0.01 * n)
        assert xs[max(1, r - e) - 1] <= p99 <= xs[min(n, r + e) - 1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trip_times_from_minutes_within_rank_error(spark, folder, request):
    """Hours and days rolled up from stored minutes: counts exact, percentiles within 1% of n ranks."""
    import math

    from tests.compare import duck
    folder = request.getfixturevalue(folder)
    got = {(r.zone, r.window_start_ms, r.window_end_ms): r for r in PP.trip_time_rollup(spark, folder).collect()}
    _, rows = duck(folder, """
        SELECT zone, event_ms - ((event_ms % size) + size) % size AS ws, ws + size,
            list(duration_ms ORDER BY duration_ms) FILTER (WHERE duration_ms IS NOT NULL) AS xs
        FROM trip_events, (VALUES (3600000), (86400000)) AS sizes(size) WHERE event_ms IS NOT NULL GROUP BY ALL""")
    assert len(rows) == len(got)
    for *key, xs in rows:
        row, xs = got[tuple(key)], xs or []
        assert row.n == len(xs)
        for q, value in ((50, row.p50), (99, row.p99)):
            k, e = math.ceil(q / 100 * row.n), math.ceil(0.01 * row.n)
            assert xs[max(1, k - e) - 1] <= value <= xs[min(row.n, k + e) - 1] if xs else value == 0

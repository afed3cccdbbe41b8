import os
import re

import pytest

from eventlens.plans import marketing, orders, sensors, visits
from tests.oracle import assert_same

CASES = [
    (visits.run_user_sessions, visits.USER_SESSIONS_SQL),
    (visits.run_peak_visitors, visits.PEAK_VISITORS_HOURLY_SQL),
    (marketing.run_install_survival, marketing.INSTALL_SURVIVAL_SQL),
    (visits.run_next_items, visits.NEXT_ITEM_SUGGESTIONS_SQL),
    (visits.run_category_funnel, visits.CATEGORY_PURCHASE_FUNNEL_SQL),
    (visits.run_retention, visits.VISITOR_RETENTION_SQL),
    (orders.run_payment_delays, orders.PAYMENT_DELAY_REPORT_SQL),
    (marketing.run_install_attribution, marketing.INSTALL_ATTRIBUTION_SQL),
    (sensors.run_hourly_series, sensors.SENSOR_HOURLY_SERIES_SQL),
    (sensors.run_alarm_episodes, sensors.TEMPERATURE_ALARM_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same(job(spark, d), d, sql) > 0


CLICKS = "user_id long, item_id long, behavior string, epoch_s long, arrival_seq long"
ODD_CLICKS = [  # made up: repeated deliveries, clicks without a user, time, item or behaviour
    (1, 10, "pv", 3000, 1), (1, 10, "pv", 3000, 1), (1, 11, "pv", 4800, 2), (1, 10, "buy", 6601, 3), (1, 10, "pv", 6601, 4), (1, None, "pv", 6700, 5),
    (None, 10, "pv", 3500, 6), (None, 11, "pv", 3590, 7), (None, 11, None, 3700, 8), (2, 10, "pv", None, 9), (0, 12, "pv", 3700, 10), (0, 12, "pv", 3700, 10),
]


def test_peaks_of_odd_clicks(spark):
    found = visits.peak_visitors(spark.createDataFrame(ODD_CLICKS, CLICKS))
    seconds = found.selectExpr("unix_seconds(hour_start) AS h", "peak_visitors AS n", "unix_seconds(peak_at) AS at")
    assert sorted(map(tuple, seconds.collect())) == [(0, 2, 3500), (3600, 3, 3700)]
    assert visits.peak_visitors(spark.createDataFrame([], CLICKS)).count() == 0


def test_peaks_need_no_join(spark):
    plan = visits.peak_visitors(spark.createDataFrame(ODD_CLICKS, CLICKS))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_sessions_of_odd_clicks(spark):
    found = visits.user_sessions(spark.createDataFrame(ODD_CLICKS, CLICKS))
    rows = found.selectExpr("user_id", "unix_seconds(session_start)", "unix_seconds(session_end)", "events", "views", "items", "buys").collect()
    assert set(map(tuple, rows)) == {
        (1, 3000, 4800, 2, 2, 2, 0), (1, 6601, 6700, 3, 2, 1, 1), (None, 3500, 3590, 2, 2, 2, 0), (None, 3700, 3700, 1, 0, 0, 0), (0, 3700, 3700, 1, 1, 1, 0)}
    assert len(rows) == 5
    assert visits.user_sessions(spark.createDataFrame([], CLICKS)).count() == 0


def test_sessions_are_joined_to_clicks_once(spark):
    plan = visits.user_sessions(spark.createDataFrame(ODD_CLICKS, CLICKS))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\w+Join ", plan)) == 1


def test_hours_without_readings_hold_the_last_temperature(spark):
    minute = 60_000
    rows = [("s", 0, 10.0, 1), ("s", 45 * minute, 20.0, 2), ("s", 120 * minute, 5.0, 3)]
    found = sensors.hourly_series(spark.createDataFrame(rows, "sensor_id string, epoch_ms long, temperature double, arrival_seq long"))
    assert [(r.readings, r.avg_temperature) for r in found.orderBy("hour_start").collect()] == [(2, 12.5), (0, 20.0), (1, 5.0)]

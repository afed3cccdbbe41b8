import os
import re

import pytest

from eventlens.plans import ads, marketing, traffic
from tests.oracle import assert_same

CASES = [
    (traffic.run_page_views, traffic.PAGE_VIEWS_SQL),
    (traffic.run_unique_visitors, traffic.UNIQUE_VISITORS_SQL),
    (traffic.run_unique_visitors_sliding, traffic.UNIQUE_VISITORS_SLIDING_SQL),
    (traffic.run_unique_visitors_bitmap, traffic.UNIQUE_VISITORS_BITMAP_SQL),
    (traffic.run_running_window_visitors, traffic.RUNNING_WINDOW_VISITORS_SQL),
    (traffic.run_window_mean_event_time, traffic.WINDOW_MEAN_EVENT_TIME_SQL),
    (traffic.run_category_sliding_count, traffic.CATEGORY_SLIDING_COUNT_SQL),
    (traffic.run_hot_items_report, traffic.HOT_ITEMS_REPORT_SQL),
    (traffic.run_hourly_traffic_summary, traffic.HOURLY_TRAFFIC_SUMMARY_SQL),
    (traffic.run_sql_behavior_totals, traffic.SQL_BEHAVIOR_TOTALS_SQL),
    (traffic.run_category_lookup_broadcast, traffic.CATEGORY_LOOKUP_BROADCAST_SQL),
    (traffic.run_category_lookup_file, traffic.CATEGORY_LOOKUP_FILE_SQL),
    (traffic.run_category_asof_label, traffic.CATEGORY_ASOF_LABEL_SQL),
    (traffic.run_hot_categories, traffic.HOT_CATEGORIES_SQL),
    (ads.run_cap_filter, ads.AD_CLICK_CAP_FILTER_SQL),
    (ads.run_blacklist, ads.AD_CLICK_BLACKLIST_SQL),
    (ads.run_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (ads.run_fraud_daily_summary, ads.AD_FRAUD_DAILY_SUMMARY_SQL),
    (marketing.run_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.run_total, marketing.MARKETING_TOTAL_SQL),
    (marketing.run_channel_daily, marketing.MARKETING_CHANNEL_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, d), d, sql)


def odd_views(spark):
    """Made-up page views: repeated deliveries, views without a user or arrival number, hours in many arrival ranges."""
    rows = [(s % 7, 5, 1, "pv", 3600 * (s % 3), s) for s in range(100)] + [(s % 9, 5, 1, "pv", 60, s) for s in range(100, 130)]
    rows += [(3, 5, 1, "pv", 0, 3), (None, 5, 1, "pv", 10, 130), (8, 5, 1, "pv", 10, None), (8, 5, 1, "buy", 10, 131), (8, 5, 1, "pv", None, 132)]
    return rows, spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long, arrival_seq long")


@pytest.mark.parametrize("rows_per_bucket", [4, 1000])
def test_running_visitors_of_odd_views(spark, rows_per_bucket):
    rows, clicks = odd_views(spark)
    expected, seen = [(None, 3600, 8, 0)], {}
    for user, _, _, behavior, at, seq in sorted({r for r in rows if r[5] is not None}, key=lambda r: r[5]):
        if behavior == "pv" and at is not None:
            users = seen.setdefault(at // 3600, set())
            users |= {user} - {None}
            expected.append((seq, (at // 3600 + 1) * 3600, user, len(users)))
    found = traffic.running_window_visitors(clicks, rows_per_bucket=rows_per_bucket)
    found = found.selectExpr("arrival_seq", "unix_seconds(window_end)", "user_id", "visitors").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_running_visitors_move_page_views_twice(spark):
    """Once to drop copies and once to count; the join with first arrivals needs no move of its own."""
    plan = traffic.running_window_visitors(odd_views(spark)[1])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_hour" in plan
    assert not re.search(r"Exchange hashpartitioning\(_hour#\w+, _pos#\w+, arrival_seq", plan)


def test_bitmap_hash_examples(spark):
    from pyspark.sql import functions as F

    from eventlens.functions.hashing import bitmap_position
    rows = spark.createDataFrame([(1,), (2,), (12,), (543462,)], "id BIGINT")
    got = [r[0] for r in rows.select(bitmap_position("id")).collect()]
    assert got == [49, 50, 3039, 7208]


def test_unique_visitors_approx_within_bounds(spark, sf001):
    approx = {r[0]: r[1] for r in traffic.run_unique_visitors_approx(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in traffic.run_unique_visitors(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        if v <= 100:
            assert approx[k] == v
        assert abs(approx[k] - v) <= 0.1 * v

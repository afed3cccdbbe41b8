import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import orders, security
from tests.oracle import assert_same

CASES = [
    (security.run_fail_pairs, security.LOGIN_FAIL_PAIRS_SQL),
    (security.run_fail_sequence, security.LOGIN_FAIL_SEQUENCE_SQL),
    (security.run_fail_triples, security.LOGIN_FAIL_TRIPLES_SQL),
    (security.run_fail_burst, security.LOGIN_FAIL_BURST_SQL),
    (security.run_running_ip_list, security.LOGIN_RUNNING_IP_LIST_SQL),
    (security.run_alerts_daily, security.LOGIN_ALERTS_DAILY_SQL),
    (orders.run_timeout_pattern, orders.ORDER_TIMEOUT_PATTERN_SQL),
    (orders.run_timeout_timer, orders.ORDER_TIMEOUT_TIMER_SQL),
    (orders.run_reconcile, orders.ORDER_PAY_RECONCILE_SQL),
    (orders.run_payment_join, orders.ORDER_PAYMENT_JOIN_SQL),
    (orders.run_event_stream, orders.ORDER_EVENT_STREAM_SQL),
    (orders.run_funnel_hourly, orders.ORDER_FUNNEL_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, d), d, sql)

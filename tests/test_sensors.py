import pytest

from eventlens.plans import sensors
from tests.oracle import assert_same

CASES = [
    (sensors.run_window_min, sensors.SENSOR_WINDOW_MIN_SQL),
    (sensors.run_window_min_last_ts, sensors.SENSOR_WINDOW_MIN_LAST_TS_SQL),
    (sensors.run_window_avg, sensors.SENSOR_WINDOW_AVG_SQL),
    (sensors.run_window_min_max, sensors.SENSOR_WINDOW_MIN_MAX_SQL),
    (sensors.run_tumbling_count, sensors.SENSOR_TUMBLING_COUNT_SQL),
    (sensors.run_running_sum, sensors.SENSOR_RUNNING_SUM_SQL),
    (sensors.run_running_min_by, sensors.SENSOR_RUNNING_MIN_BY_SQL),
    (sensors.run_running_reduce, sensors.SENSOR_RUNNING_REDUCE_SQL),
    (sensors.run_class_running_count, sensors.SENSOR_CLASS_RUNNING_COUNT_SQL),
    (sensors.run_jump_alerts, sensors.SENSOR_JUMP_ALERTS_SQL),
    (sensors.run_split_high_low, sensors.SENSOR_SPLIT_HIGH_LOW_SQL),
    (sensors.run_low_side_output, sensors.SENSOR_LOW_SIDE_OUTPUT_SQL),
    (sensors.run_freezing_alarm, sensors.SENSOR_FREEZING_ALARM_SQL),
    (sensors.run_prefix_filter, sensors.SENSOR_PREFIX_FILTER_SQL),
    (sensors.run_gate_by_switch, sensors.SENSOR_GATE_BY_SWITCH_SQL),
    (sensors.run_quality_counters, sensors.SENSOR_QUALITY_COUNTERS_SQL),
    (sensors.run_daily_digest, sensors.SENSOR_DAILY_DIGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sensor_job_matches_sql(spark, job, sql, scale):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, d), d, sql)

"""Small hand-built inputs with rows exactly on thresholds, window edges and deadlines."""

import datetime as dt

from eventlens.operators.running import prefix_aggregate, seq_bucket
from eventlens.plans import lateness, sensors

SCHEMA = "sensor_id STRING, epoch_ms BIGINT, temperature DOUBLE, arrival_seq BIGINT"


def _ts(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_rise_alert_armed_and_fired(spark):
    rows = [("s", t * 1000, v, i) for i, (t, v) in enumerate([(100, 10.0), (102, 11.0), (105, 11.0), (113, 12.0), (115, 9.0)])]
    out = sensors.rise_alerts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.armed_at, r.fired_at) for r in out] == [(_ts(102_000), _ts(112_000))]


def test_rise_alert_fires_at_end_of_input(spark):
    rows = [("s", 0, 1.0, 1), ("s", 1000, 2.0, 2)]
    out = sensors.rise_alerts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.armed_at, r.fired_at) for r in out] == [(_ts(1000), _ts(11_000))]


def test_allowed_lateness_example(spark):
    secs = [101, 104, 103, 110, 102, 115, 100]
    rows = [("s", t * 1000, 1.0, i + 1) for i, t in enumerate(secs)]
    out = sorted((r.window_end, r.n, r.is_update) for r in lateness.allowed_lateness(spark.createDataFrame(rows, SCHEMA)).collect())
    w = _ts(105_000)
    assert (w, 3, False) in out and (w, 4, True) in out
    assert not any(e == w and n > 4 for e, n, _ in out)


def test_late_rows_by_watermark_example(spark):
    secs = [101, 104, 103, 110, 102, 115, 100]
    rows = [("s", t * 1000, 1.0, i + 1) for i, t in enumerate(secs)]
    from eventlens.operators.lateness import late_by_time, with_watermark
    w = with_watermark(spark.createDataFrame(rows, SCHEMA), "epoch_ms", 1)
    late = sorted(r.epoch_ms // 1000 for r in w.where(late_by_time("epoch_ms")).collect())
    assert late == [100, 102, 103]


def test_gate_by_switch_edges(spark):
    switches = spark.createDataFrame([("s", 10_000, 100_000), ("s", 10_000, 105_000)],
                                     "sensor_id STRING, duration_ms BIGINT, epoch_ms BIGINT")
    reads = spark.createDataFrame([("s", t * 1000, 1.0, t) for t in [99, 100, 109, 110, 112]], SCHEMA)
    passed = sorted(r.epoch_ms // 1000 for r in sensors.gate_by_switch(reads, switches).collect())
    assert passed == [100, 109]


def test_prefix_aggregate_across_many_buckets(spark):
    # Many small arrival buckets must give the same running count as one bucket.
    rows = [(i % 3, i) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "k INT, seq BIGINT")
    small = prefix_aggregate(df, ["k"], ["seq"], seq_bucket(df, "seq", 7), {"n": ("count", df.seq)})
    got = {(r.k, r.seq): r.n for r in small.collect()}
    for k in range(3):
        seqs = sorted(s for kk, s in got if kk == k)
        assert [got[(k, s)] for s in seqs] == list(range(1, len(seqs) + 1))

"""Continuous jobs, stopped and resumed, against the same rules replayed over the whole table."""

import time

import pytest
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.plans import replays
from eventlens.plans import orders as order_jobs
from eventlens.plans import sensors as sensor_jobs
from eventlens.streaming import  files, orders, sensors, words


def rows_of(df):
    return sorted(map(str, df.collect()))


def plain_silences(readings, gap=1_800_000):
    """Deliveries one by one, then each sensor's kept readings in time order."""
    kept, top = {}, None
    for _, sensor, ms in sorted({(r.arrival_seq, r.sensor_id, r.epoch_ms) for r in readings}):
        if top is None or ms >= top - 5000:
            kept.setdefault(sensor, []).append(ms)
        top = ms if top is None else max(top, ms)
    out = []
    for sensor, times in kept.items():
        times.sort()
        for a, b in zip(times, [*times[1:], None], strict=True):
            if b is None or b >= a + gap:
                out.append((sensor, a + gap, "silent"))
                out += [] if b is None else [(sensor, b, "back")]
    return sorted(out)


@pytest.mark.parametrize("scale", ["odd", "sf0001"])
def test_silence_alerts(spark, request, scale):
    d = request.getfixturevalue(scale)
    found = sensors.run_silence_alerts(spark, d).selectExpr("sensor_id", "unix_millis(happened_at)", "event").collect()
    assert sorted(map(tuple, found)) == plain_silences(tables.read(spark, d, "sensor_readings").collect())


def plain_takeovers(logins):
    events, top = {}, None
    for seq, user, ip, kind, t in sorted({(r.arrival_seq, r.user_id, r.ip or "", r.event_type, r.epoch_s) for r in logins}):
        if top is None or t >= top - 3:
            events.setdefault(user, []).append((t, seq, ip, kind == "fail"))
        top = t if top is None else max(top, t)
    out = []
    for user, rows in events.items():
        fails, used = [], set()
        for t, seq, ip, fail in sorted(rows):
            if fail:
                fails.append((t, ip))
                continue
            if len(fails) >= 3 and fails[-1][0] - fails[-3][0] < 10 and ip and ip == fails[-1][1] and ip not in used:
                out.append((user, ip, t, len(fails), seq))
            used.add(ip)
            fails = []
    return sorted(out)


def test_words_of_different_windows_are_counted_apart(spark, tmp_path):
    def deliveries():
        for i, lines in enumerate((["a b a", "b"], ["a"])):
            time.sleep(2.1 * i)
            spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{tmp_path}/in/part-{i}")
            yield

    found = words.count_arriving_words(spark, f"{tmp_path}/in/part-*", str(tmp_path / "job"), deliveries(), "2 seconds").orderBy("window_end", "word").collect()
    assert [(r.word, r.n) for r in found] == [("a", 2), ("b", 2), ("a", 1)]
    assert found[0].window_end == found[1].window_end < found[2].window_end


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_order_timeouts(spark, request, scale):
    d = request.getfixturevalue(scale)
    found = rows_of(orders.run_order_timeout_stream(spark, d))
    assert found == rows_of(replays.order_timeout_ascending(order_jobs.order_events(spark, d))) and found


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_jump_alerts(spark, request, scale):
    d = request.getfixturevalue(scale)
    found = rows_of(sensors.run_jump_alerts_stream(spark, d))
    assert found == rows_of(sensor_jobs.run_jump_alerts(spark, d)) and found


def test_a_batch_adds_one_file_per_key(spark, tmp_path):
    readings = spark.range(0, 2000, 1, 8).selectExpr("concat('s', id % 20) sensor_id", "id value", "id arrival_seq")
    readings.write.parquet(f"{tmp_path}/landing")
    feed = spark.readStream.schema(readings.schema).parquet(f"{tmp_path}/landing")
    files.files_by_key(feed, "sensor_id", F.col("value").cast("string"), f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert len(list((tmp_path / "out").glob("sensor_id=*/*.txt"))) == 20
    assert spark.read.schema("value string, sensor_id string").text(f"{tmp_path}/out").distinct().count() == 2000

"""Rise alerts against the rule applied to one reading after the other."""

import random

import pytest

from eventlens import tables
from eventlens.plans import sensors

READING = "sensor_id string, epoch_ms long, temperature double, arrival_seq long"


def plain_alerts(readings, hold=10_000):
    kept = {}
    for t, _, sensor, value in sorted({(r[1], r[3], r[0], r[2]) for r in readings if r[2] is not None}):
        kept.setdefault(sensor, []).append((t, value))
    out = []
    for sensor, rows in kept.items():
        armed, previous = None, None
        for t, value in rows:
            if armed is not None and armed + hold <= t:
                out.append((sensor, armed, armed + hold))
                armed = None
            if previous is not None and value > previous and armed is None:
                armed = t
            if previous is not None and value < previous:
                armed = None
            previous = value
        if armed is not None:
            out.append((sensor, armed, armed + hold))
    return sorted(out)


def found_alerts(readings):
    alerts = sensors.rise_alerts(readings).selectExpr("sensor_id", "unix_millis(armed_at)", "unix_millis(fired_at)")
    return sorted(map(tuple, alerts.collect()))


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_given_readings(spark, request, scale):
    readings = tables.read(spark, request.getfixturevalue(scale), "sensor_readings")
    found = found_alerts(readings)
    assert found == plain_alerts(map(tuple, readings.collect())) and found


def test_climbs_of_several_hours(spark):
    """Made-up sensors that rise for hours, at uneven times, with a few falls, pauses and ties."""
    rng = random.Random(5)
    rows = []
    for sensor, fall in (("steady", 0.0), ("restless", 0.001), ("nervous", 0.2)):
        t, value = 3_590_000, 0.0
        for _ in range(4000):
            t += rng.choice([0, 700, 2500, 3000, 9999] if rng.random() > 0.0005 else [10_000, 60_000])
            value += -1 if rng.random() < fall else rng.choice([0, 1, 1])
            rows.append((sensor, t, value, len(rows)))
    assert max(r[1] for r in rows) > 3 * 3_600_000
    found = found_alerts(spark.createDataFrame(rows, READING))
    assert found == plain_alerts(rows) and {r[0] for r in found} == {"steady", "restless", "nervous"}


def test_a_fall_in_the_next_hour_cancels(spark):
    hour = 3_600_000
    rows = [("s", hour - 8000, 1.0, 1), ("s", hour - 5000, 2.0, 2), ("s", hour + 1000, 3.0, 3), ("s", hour + 4000, 1.0, 4)]
    assert found_alerts(spark.createDataFrame(rows, READING)) == []

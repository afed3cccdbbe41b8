"""Counts and sums of sliding windows against plain Python."""

import random
from collections import Counter

from eventlens.operators.windows import SPAN_WINDOWS, open_parts, sums_by_window, window_sums

SIZE, SLIDE = 60, 10


def ends(time):
    first = time // SLIDE * SLIDE + SLIDE
    return range(first, first + SIZE, SLIDE)


def made_up_rows(far):
    """(key, time, arrival number), mostly in order of time, with late rows and a long gap."""
    draw = random.Random(5)
    rows = [(draw.choice(["a", "a", "b", None]), i * 3 - draw.choice([0, 0, 0, 25, 90]) - 200, i) for i in range(600)]
    return rows + [("a", far, 600), ("b", far - 30, 601), ("b", far - 400, 602)]


def test_sums_of_sliding_windows(spark):
    """Windows of one key reach over several spans of time."""
    rows = made_up_rows(5 * SPAN_WINDOWS * SIZE)
    counts, sums = Counter(), Counter()
    for key, time, seq in rows:
        for end in ends(time):
            counts[end, key] += 1
            sums[end, key] += seq
    found = window_sums(spark.createDataFrame(rows, "k string, t long, seq long"), "t", SIZE, SLIDE, ["k"], {"total": "seq"}, "n").selectExpr("unix_seconds(window_end)", "k", "n", "total").collect()
    assert len(found) == len(counts)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {w: (n, sums[w]) for w, n in counts.items()}


def test_rows_count_in_windows_that_are_open_when_they_arrive(spark):
    rows = made_up_rows(5 * SPAN_WINDOWS * SIZE)
    counts, seen = Counter(), -150
    for key, time, _ in rows:
        counts.update((end, key) for end in ends(time) if end > seen)
        seen = max(seen, time)
    parts = open_parts(spark.createDataFrame(rows, "k string, t long, arrival_seq long").selectExpr("*", "-150L before"), "t", ["k"], SIZE, SLIDE, "before")
    found = sums_by_window(parts, ["k"], ["views"], SIZE, SLIDE).select("end_s", "k", "views").collect()
    assert len(found) == len(counts) and {(r[0], r[1]): r[2] for r in found} == counts

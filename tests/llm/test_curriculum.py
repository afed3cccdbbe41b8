"""Source mixing against plain arithmetic."""

import random
from collections import defaultdict

import pytest

from eventlens.llm import curriculum


def plain_targets(sizes, weights, passes=3):
    """Share all words by weight; what is above a source's limit is shared again by the others."""
    total, target, open_sources = sum(sizes.values()), {}, set(sizes)
    while open_sources:
        left, weight = total - sum(target.values()), sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight >= passes * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / weight for s in open_sources}
        target |= {s: passes * sizes[s] for s in full}
        open_sources -= full
    return target


@pytest.fixture
def docs():
    rng = random.Random(2)
    names = ["b", "a", "é", "Z", None, "", "c", "big"]
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(names[:-1])) for i in range(400)]
    rows += [(1000 + i, "x\ty z\n" * 30, "big") for i in range(300)]
    return rows + [(5000, None, "a"), (5001, "", "b"), (5002, "one " * 30000, "c"), (5003, None, "silent"), (5004, "w w", "a"), (5004, "w w", "a")]


def frame(spark, docs):
    return spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, size string")


def test_targets_and_words_taken(spark, docs, monkeypatch):
    monkeypatch.setattr(curriculum, "BUCKET_ROWS", 50)
    table = frame(spark, docs)
    schedules = curriculum.alternating_schedules(table)
    found = curriculum.scheduled(table, schedules).collect()
    sizes = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len((text or "").replace(" ", "_").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    assert len(found) == len(docs)
    taken = defaultdict(int)
    for r in found:
        assert r.target == pytest.approx(want[r.source])
        assert r.source_size == sizes[r.source]
        assert len(r.passes) <= 3 and all(0 < p.words <= r["size"] for p in r.passes)
        taken[r.source] += sum(p.words for p in r.passes)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    again = curriculum.scheduled(table.repartition(7), schedules).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_positions_follow_the_schedules(spark):
    """At every time each source has given the share of its words that lies under its schedule."""
    table = frame(spark, [(i, "w " * 5, "ab"[i % 2]) for i in range(4000)])
    shapes = spark.createDataFrame([("a", 1.0, [(0.0, 2.0), (0.5, 0.0), (1.0, 0.0)]), ("b", 1.0, [(0.0, 0.0), (1.0, 3.0)])], "source string, weight double, schedule array<struct<time:double,weight:double>>")
    mixed = curriculum.mix(table, shapes).collect()
    assert [r.position for r in mixed] == sorted(r.position for r in mixed)
    for time, a, b in ((0.25, 0.75, 0.0625), (0.5, 1.0, 0.25), (0.9, 1.0, 0.81)):
        for source, share in (("a", a), ("b", b)):
            words = sum(r.words for r in mixed if r.source == source and r.position <= time)
            assert words / 10_000 == pytest.approx(share, abs=0.002)


def test_empty_table(spark):
    table = frame(spark, [])
    assert curriculum.mix(table, curriculum.alternating_schedules(table)).count() == 0

"""Web reports against plain Python and reference SQL."""

import math
from collections import defaultdict

import pyarrow as pa
import pytest

from eventlens.operators import udf
from eventlens.plans import web
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["odd", "sf0001"])
def test_site_errors(spark, request, scale):
    d = request.getfixturevalue(scale)
    assert assert_same(web.run_site_errors_hourly(spark, d), d, web.SITE_ERRORS_HOURLY_SQL) > 0


def test_url_parameters(spark):
    urls = ["/search?q=caf%C3%A9+table&q=", "/a", None, "/b?", "/c?x", "/c?=1&&y=a=b", "/d?p=%zz+1&%41=%C3&a+b=%2B#?no=1", "/e#f?g=1", "/search?q=caf%c3%a9+table", "/f?k=?v"]
    hits = spark.createDataFrame([(u, f"ip{i % 2}") for i, u in enumerate(urls)] * 2, "url string, ip string").selectExpr("url", "ip", "timestamp '2025-06-02 23:59:59' ts")
    found = {(r.name, r.value): (r.uses, r.addresses) for r in web.url_parameters_daily(hits).collect()}
    assert found == {("q", "café table"): (4, 1), ("q", ""): (2, 1), ("x", ""): (2, 1), ("y", "a=b"): (2, 1), ("p", "%zz+1"): (2, 1), ("A", "%C3"): (2, 1), ("a b", "+"): (2, 1), ("k", "?v"): (2, 1)}


def test_page_weights(spark, sf001):
    exact = defaultdict(list)
    for r in web.requests(spark, sf001, size=8).where("size rlike '^[0-9]{1,12}$'").selectExpr("cast(to_date(ts) as string) day", "regexp_extract(url, '^[^?#]*', 0) path", "cast(size as long) n").collect():
        exact[r.day, r.path].append(r.n)
    found = web.run_page_weight_daily(spark, sf001).collect()
    assert len(found) == len(exact)
    for r in found:
        sizes = sorted(exact[str(r.day), r.path])
        assert (r.responses, r.total_bytes) == (len(sizes), sum(sizes))
        for got, share in ((r.median_bytes, 50), (r.p95_bytes, 95)):
            assert got == pytest.approx(sizes[math.ceil(len(sizes) * share / 100) - 1], rel=0.01, abs=0)


def test_a_frequent_key_sends_one_accumulator_a_task(spark):
    rows = spark.range(0, 100_000, 1, 4).selectExpr("if(id % 1000 = 0, id, -1) key", "id")
    parts = udf.accumulate(rows, ["key"], lambda n, new: (n or 0) + len(new))
    assert parts.where("key = -1").count() == 4
    total = udf.merge_accumulators(parts, ["key"], lambda a, b: a + b, lambda n: (n,), "n long")
    assert total.where("key = -1").first().n == 99_900 and total.count() == 101


def test_whole_windows_come_in_batches(spark):
    """One window holds nearly all rows; its function sees the bounds and never the whole group."""

    def span(window, batches):
        n = most = 0
        for batch in batches:
            n, most = n + len(batch), max(most, len(batch))
        yield pa.RecordBatch.from_pylist([{"start": window[0], "end": window[1], "key": window[2], "n": n, "most": most}])

    rows = spark.range(200_000).selectExpr("if(id < 5, 7200 + id, id % 3600) t", "'k' key").union(spark.createDataFrame([(None, "k")], "t long, key string"))
    found = udf.window_process(rows, "t", 3600, ["key"], span, "start long, end long, key string, n long, most long").orderBy("start").collect()
    assert [tuple(r)[:4] for r in found] == [(0, 3600, "k", 199_995), (7200, 10800, "k", 5)]
    assert found[0].most <= 10_000


def test_rows_of_rare_keys_come_as_records(spark):
    """A table for each of many small groups would cost more than the work on it."""
    rows = spark.range(0, 3000, 1, 2).selectExpr("id % 1500 key", "id")
    parts = udf.accumulate(rows, ["key"], lambda ids, new: [*(ids or []), *[int(r.id) for r in new]])
    total = udf.merge_accumulators(parts, ["key"], lambda a, b: a + b, lambda ids: (sum(ids), len(ids)), "total long, n int")
    assert {r.key: (r.total, r.n) for r in total.collect()} == {k: (2 * k + 1500, 2) for k in range(1500)}

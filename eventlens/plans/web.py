"""Web reports over the access log: parameters of requested URLs, page weights and errors."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate as accumulate_counts
from urllib.parse import unquote_to_bytes

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.operators.udf import accumulate, merge_accumulators
from eventlens.session import prepare, work_dir
from eventlens.sources.ingest import parse_access_log

BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")
GROWTH = 1.018  # each size class is this much wider than the one before, so its middle is within 1 %


def requests(spark: SparkSession, tables_dir: str, **more: int) -> DataFrame:
    """Accepted lines, one per delivery, with further fields by their place."""
    lines = tables.deliveries(tables.read(prepare(spark), tables_dir, "access_log_lines"))
    return parse_access_log(lines, more=more)[0]


def path_of(url: str) -> Column:
    return F.regexp_extract(url, r"^[^?#]*", 0)


def unescaped(text: str) -> str:
    """Form text with '+' and %XX read as UTF-8, or as it stands if any of it is malformed."""
    try:
        return text if BAD_ESCAPE.search(text) else unquote_to_bytes(text.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return text


class QueryParameters:
    """A table function: the (name, value) pairs of a URL's query string; none, one or many."""

    def eval(self, url: str) -> Iterator[tuple[str, str]]:
        for piece in (url or "").partition("#")[0].partition("?")[2].split("&"):
            name, _, value = piece.partition("=")
            if name:
                yield unescaped(name), unescaped(value)


def url_parameters_daily(hits: DataFrame) -> DataFrame:
    """How often each parameter value was requested a day, and from how many addresses."""
    spark = hits.sparkSession
    spark.udtf.register("query_parameters", F.udtf(QueryParameters, returnType="name string, value string", useArrow=True))
    asked = hits.where(F.contains("url", F.lit("?"))).select(F.to_date("ts").alias("day"), "ip", "url")
    used = spark.sql("SELECT day, ip, name, value FROM {asked}, LATERAL query_parameters(url)", asked=asked)
    # Uses of one address fold first, so no set of addresses is gathered.
    by_address = used.groupBy("day", "name", "value", "ip").agg(F.count("*").alias("n"))
    return by_address.groupBy("day", "name", "value").agg(F.sum("n").alias("uses"), F.count("ip").alias("addresses"))


def add_sizes(weights: tuple | None, rows: np.recarray) -> tuple[int, int, dict[int, int]]:
    """Count response sizes by class. Class -1 is size 0; there are about 1,600 classes up to 12 digits."""
    sizes = rows["bytes"].tolist()
    found = (len(sizes), sum(sizes), dict(Counter(math.ceil(math.log(n) / math.log(GROWTH)) if n else -1 for n in sizes)))
    return found if weights is None else merge_sizes(weights, found)


def merge_sizes(a: tuple, b: tuple) -> tuple[int, int, dict[int, int]]:
    return a[0] + b[0], a[1] + b[1], {k: a[2].get(k, 0) + b[2].get(k, 0) for k in a[2].keys() | b[2].keys()}


def size_quantiles(total: tuple) -> tuple[int, int, float, float]:
    """responses, total bytes, median and 95th percentile; the last two within 1 %."""
    classes = sorted(total[2])
    reached = list(accumulate_counts(total[2][c] for c in classes))
    picked = [classes[bisect_left(reached, math.ceil(total[0] * percent / 100))] for percent in (50, 95)]
    # The middle of a class, seen from both of its ends.
    return total[0], total[1], *(0.0 if c < 0 else 2 * GROWTH**c / (1 + GROWTH) for c in picked)


def page_weight_daily(hits: DataFrame, summaries: str) -> DataFrame:
    """Response sizes per page and day, from hourly summaries of bounded size kept at ``summaries``."""
    sized = hits.where(F.col("size").rlike("^[0-9]{1,12}$")).select(F.date_trunc("hour", "ts").alias("hour"), path_of("url").alias("path"), F.col("size").cast("long").alias("bytes"))
    hourly = merge_accumulators(accumulate(sized.withColumn("hour", F.unix_seconds("hour")), ["hour", "path"], add_sizes), ["hour", "path"], merge_sizes)
    hourly.write.parquet(summaries)
    stored = hits.sparkSession.read.schema(hourly.schema).parquet(summaries)
    daily = stored.select(F.floor(F.col("hour") / 86_400).cast("int").alias("n_day"), "path", "state")
    found = merge_accumulators(daily, ["n_day", "path"], merge_sizes, size_quantiles, "responses long, total_bytes long, median_bytes double, p95_bytes double")
    return found.select(F.date_from_unix_date("n_day").alias("day"), "path", "responses", "total_bytes", "median_bytes", "p95_bytes")


def site_errors_hourly(hits: DataFrame) -> DataFrame:
    """Requests, client errors and server errors per page and hour; only three-digit codes are known."""
    known = F.col("status").rlike("^[0-9]{3}$")
    return hits.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), path_of("url").alias("path")).agg(
        F.count("*").alias("requests"),
        F.count_if(known & F.col("status").startswith("4")).alias("client_errors"),
        F.count_if(known & F.col("status").startswith("5")).alias("server_errors"),
    )


def run_url_parameters_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_parameters_daily(requests(spark, tables_dir))


def run_page_weight_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_weight_daily(requests(spark, tables_dir, size=8), f"{work_dir(spark, 'page_weight_daily')}/hourly")


def run_site_errors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_errors_hourly(requests(spark, tables_dir, status=7))


# Reference SQL for site_errors_hourly (DuckDB).
SITE_ERRORS_HOURLY_SQL = """
WITH p AS (SELECT string_split(regexp_replace(line, '[ \\t\\n\\r\\f\\v]+$', ''), ' ') AS f FROM (SELECT DISTINCT * FROM access_log_lines)),
t AS (SELECT f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts FROM p WHERE len(f) >= 7)
SELECT date_trunc('hour', ts) AS hour_start, regexp_extract(f[7], '^[^?#]*') AS path, count(*) AS requests,
       count(*) FILTER (regexp_full_match(f[8], '4[0-9][0-9]')) AS client_errors,
       count(*) FILTER (regexp_full_match(f[8], '5[0-9][0-9]')) AS server_errors
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""

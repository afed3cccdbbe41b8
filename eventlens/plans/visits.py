"""Shop visits over the click log: sessions, what is viewed next, purchase funnels and returning visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import seconds_ts, utc_day_of_seconds
from eventlens.operators.ranking import top_n
from eventlens.operators.running import keyed_neighbors, prefix_aggregate, time_bucket
from eventlens.plans.etl import INGEST_ACTIVITY_LINES_SQL
from eventlens.plans.traffic import page_view_rows
from eventlens.session import prepare
from eventlens.sources.ingest import parse_activity_lines

GAP_S = 1800
HOUR_S = 3600
ORDER = ["epoch_s", "arrival_seq"]


def in_stretches(clicks: DataFrame, gap_s: int) -> DataFrame:
    """Clicks with a known time, one per delivery, with the number of their stretch of time.

    A stretch is a part of one hour and at most ``gap_s`` + 1 seconds long, so a user's clicks in it
    are all in the same visit.
    """
    width = max(w for w in range(1, HOUR_S + 1) if HOUR_S % w == 0 and w <= gap_s + 1)
    return tables.deliveries(clicks.where(F.col("epoch_s").isNotNull())).withColumn("stretch", time_bucket("epoch_s", width))


def stretch_visits(clicks: DataFrame, gap_s: int) -> DataFrame:
    """One row per user and stretch: the start of the visit, the last click, and whether the visit ends here.

    A user has one row per stretch, however often they click, so all their rows fit in one window.
    Clicks without a user are taken as one visitor for each hour.
    """
    in_time = Window.partitionBy("user_id", "stretch").orderBy("epoch_s")
    end = F.max("epoch_s").over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = clicks.select("user_id", "stretch", "epoch_s", end.alias("end_s"), F.lag("epoch_s").over(in_time).alias("before")).where("before IS NULL")
    unknown = F.when(F.col("user_id").isNull(), time_bucket("epoch_s", HOUR_S)).alias("unknown")
    stretches = firsts.select("user_id", unknown, "stretch", F.col("epoch_s").alias("start_s"), "end_s")
    visitor = ["user_id", "unknown"]
    n = keyed_neighbors(stretches, visitor, ["start_s"], None, ["end_s"], leads=1)
    starts = F.col("prev_1").isNull() | (F.col("start_s") - F.col("prev_1.end_s") > gap_s)
    ends = F.col("next_1").isNull() | (F.col("next_1.start_s") - F.col("end_s") > gap_s)
    visits = prefix_aggregate(n, visitor, ["start_s"], None, {"session_s": ("max", F.when(starts, F.col("start_s")))})
    return visits.select("user_id", "stretch", "session_s", "end_s", ends.alias("ends"))


def user_sessions(clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """One row per visit with what was viewed and bought in it."""
    timed = in_stretches(clicks.select("user_id", "item_id", "behavior", *ORDER), gap_s)
    starts = stretch_visits(timed, gap_s).select(F.col("user_id").alias("visitor"), F.col("stretch").alias("part"), "session_s")
    same = F.col("user_id").eqNullSafe(F.col("visitor")) & (F.col("stretch") == F.col("part"))
    # Of different clicks with one arrival_seq, either may be kept each time: no click is lost for it.
    c = timed.join(starts, same, "left").withColumn("session_s", F.coalesce("session_s", "epoch_s"))
    viewed = F.col("behavior") == "pv"
    out = c.groupBy("user_id", "session_s").agg(
        F.max("epoch_s").alias("end_s"), F.count("*").alias("events"), F.count_if(viewed).alias("views"),
        F.count_distinct(F.when(viewed, F.col("item_id"))).alias("items"), F.count_if(F.col("behavior") == "buy").alias("buys"))
    return out.select("user_id", seconds_ts("session_s").alias("session_start"), seconds_ts("end_s").alias("session_end"), "events", "views", "items", "buys")


def peak_visitors(clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """For every UTC hour, the most visitors present in one second, and the first such second.

    Visits become one count of arrivals less departures per second, so an hour has at most 3,600
    rows to add up, however many visitors it has.
    """
    visits = stretch_visits(in_stretches(clicks.select("user_id", *ORDER), gap_s), gap_s).where("ends")
    hours = F.sequence(F.floor(F.col("session_s") / HOUR_S), F.floor(F.col("end_s") / HOUR_S))
    stays = visits.select("session_s", "end_s", F.explode(hours).alias("hour"))
    came = F.struct(F.greatest("session_s", F.col("hour") * HOUR_S).alias("s"), F.lit(1).alias("change"))
    left = F.struct((F.col("end_s") + 1).alias("s"), F.lit(-1).alias("change"))
    changes = stays.select("hour", F.inline(F.array(came, left))).where(F.col("s") < (F.col("hour") + 1) * HOUR_S)
    seconds = changes.groupBy("hour", "s").agg(F.sum("change").alias("change"))
    present = seconds.withColumn("n", F.sum("change").over(Window.partitionBy("hour").orderBy("s")))
    peaks = present.groupBy("hour").agg(F.max(F.struct("n", (-F.col("s")).alias("s"))).alias("peak"))
    return peaks.select(seconds_ts(F.col("hour") * HOUR_S).alias("hour_start"), F.col("peak.n").alias("peak_visitors"), seconds_ts(-F.col("peak.s")).alias("peak_at"))


def next_items(clicks: DataFrame, n: int = 5, gap_s: int = GAP_S) -> DataFrame:
    """The ``n`` other items that most visitors view directly after an item, within ``gap_s``."""
    views = page_view_rows(clicks.select("user_id", "item_id", "behavior", *ORDER))
    v = keyed_neighbors(views, ["user_id"], ORDER, time_bucket("epoch_s", HOUR_S), ["item_id"], lags=0, leads=1)
    follows = (F.col("next_1.item_id") != F.col("item_id")) & (F.col("next_1.epoch_s") - F.col("epoch_s") <= gap_s)
    steps = v.where(follows).select("user_id", "item_id", F.col("next_1.item_id").alias("next_item_id")).distinct()
    visitors = steps.groupBy("item_id", "next_item_id").agg(F.count("*").alias("visitors"))
    return top_n(visitors, ["item_id"], [F.col("visitors").desc(), F.col("next_item_id").asc()], n).select("item_id", "rnk", "next_item_id", "visitors")


def category_funnel(clicks: DataFrame) -> DataFrame:
    """Users who viewed, then filled the cart, then bought in a category on one UTC day.

    Each step keeps one time per user, category and day, so a robot's clicks are merged before
    they are shuffled.
    """
    known = F.col("epoch_s").isNotNull() & F.col("category_id").isNotNull()
    c = clicks.where(known).select("user_id", "category_id", "behavior", utc_day_of_seconds("epoch_s").alias("day"), F.struct(*ORDER).alias("at"))
    key = ["user_id", "category_id", "day"]

    def first(behavior: str, name: str, after: DataFrame | None = None) -> DataFrame:
        rows = c.where(F.col("behavior") == behavior)
        rows = rows if after is None else rows.join(after.toDF(*key, "before"), key).where(F.col("at") > F.col("before"))
        return rows.groupBy(*key).agg(F.min("at").alias(name))

    viewed = first("pv", "viewed")
    carted = first("cart", "carted", viewed)
    users = viewed.join(carted, key, "left").join(first("buy", "bought", carted), key, "left")
    return users.groupBy("day", "category_id").agg(F.count("viewed").alias("viewers"), F.count("carted").alias("carters"), F.count("bought").alias("buyers"))


def retention(events: DataFrame) -> DataFrame:
    """Of the visitors first seen on a UTC day, how many are active each number of days later."""
    days = events.select("user_id", F.to_date("event_minute").alias("day")).distinct()
    firsts = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    sizes = firsts.groupBy("cohort_day").agg(F.count("*").alias("cohort_size"))
    active = days.join(firsts, "user_id").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count("*").alias("active_users"))
    return active.join(sizes, "cohort_day").select("cohort_day", "days_later", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read(prepare(spark), tables_dir, "user_behavior")


def run_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(_clicks(spark, tables_dir))


def run_peak_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_visitors(_clicks(spark, tables_dir))


def run_next_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_items(_clicks(spark, tables_dir))


def run_category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_funnel(_clicks(spark, tables_dir))


def run_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention(parse_activity_lines(tables.read(prepare(spark), tables_dir, "activity_lines"))[0])


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_CLICKS = "(SELECT DISTINCT * FROM user_behavior WHERE epoch_s IS NOT NULL)"

_SESSIONS = f"""WITH c AS (SELECT *, coalesce(epoch_s - lag(epoch_s) OVER w > 1800, true)::INT AS starts FROM {_CLICKS}
           WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, arrival_seq)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY epoch_s, arrival_seq) AS session FROM c)"""

USER_SESSIONS_SQL = f"""{_SESSIONS}
SELECT user_id, epoch_ms(min(epoch_s) * 1000) AS session_start, epoch_ms(max(epoch_s) * 1000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(DISTINCT item_id) FILTER (WHERE behavior = 'pv') AS items,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, session
"""

PEAK_VISITORS_HOURLY_SQL = f"""{_SESSIONS},
v AS (SELECT unnest(range(min(epoch_s), max(epoch_s) + 1)) AS s FROM s GROUP BY user_id, session),
n AS (SELECT s, count(*) AS n FROM v GROUP BY 1)
SELECT epoch_ms((s // 3600) * 3600000) AS hour_start, max(n) AS peak_visitors, epoch_ms(arg_max(s, (n, -s)) * 1000) AS peak_at FROM n GROUP BY s // 3600
"""

NEXT_ITEM_SUGGESTIONS_SQL = f"""
WITH v AS (SELECT *, lead(item_id) OVER w AS next_item_id, lead(epoch_s) OVER w AS next_s FROM {_CLICKS} WHERE behavior = 'pv'
           WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, arrival_seq)),
p AS (SELECT item_id, next_item_id, count(DISTINCT user_id) AS visitors FROM v
      WHERE next_item_id <> item_id AND next_s - epoch_s <= 1800 GROUP BY 1, 2)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY visitors DESC, next_item_id) AS rnk, next_item_id, visitors
FROM p QUALIFY rnk <= 5
"""

CATEGORY_PURCHASE_FUNNEL_SQL = f"""
WITH c AS (SELECT *, CAST(epoch_ms(epoch_s * 1000) AS DATE) AS day FROM {_CLICKS} WHERE category_id IS NOT NULL),
v AS (SELECT *, min(CASE WHEN behavior = 'pv' THEN (epoch_s, arrival_seq) END) OVER (PARTITION BY user_id, category_id, day) AS viewed FROM c),
k AS (SELECT *, min(CASE WHEN behavior = 'cart' AND (epoch_s, arrival_seq) > viewed THEN (epoch_s, arrival_seq) END)
                OVER (PARTITION BY user_id, category_id, day) AS carted FROM v)
SELECT day, category_id, count(DISTINCT user_id) AS viewers, count(DISTINCT user_id) FILTER (WHERE carted IS NOT NULL) AS carters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy' AND (epoch_s, arrival_seq) > carted) AS buyers
FROM k WHERE viewed IS NOT NULL GROUP BY 1, 2
"""

VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(event_minute AS DATE) AS day FROM ({INGEST_ACTIVITY_LINES_SQL})),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM d),
n AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_day, day - cohort_day AS days_later, cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
FROM c JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""

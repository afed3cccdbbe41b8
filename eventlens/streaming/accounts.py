"""Continuous login security: fast failure pairs, and takeovers after a burst of failures.

Logins may arrive up to three seconds out of order. They wait that long and are then judged in
time order, together with the few earlier ones that each account keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.time import seconds_ts
from eventlens.operators.running import keyed_neighbors, prefix_aggregate, time_bucket
from eventlens.plans import security
from eventlens.session import prepare, work_dir
from eventlens.streaming.folds import Fold, Tables, in_time_order, run_fold

DISORDER_S = 3
LOGIN = "user_id long, ip string, event_type string, epoch_s long, arrival_seq long"
ORDER = ["epoch_s", "arrival_seq"]


def is_fail() -> Column:
    return F.col("event_type") == "fail"


def last_of_each(logins: DataFrame, n: int) -> DataFrame:
    newest = Window.partitionBy("user_id").orderBy(*[F.col(c).desc() for c in ORDER])
    return logins.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= n).drop("_n")


def fail_pairs_fold(within_s: int = 2) -> Fold:
    """Failures directly after another failure of the account, less than ``within_s`` later."""

    def step(logins: DataFrame | None, now: int | None, state: Tables) -> tuple[Tables, Tables]:
        late, ready, waiting = in_time_order(logins, state["waiting"], "epoch_s", now, DISORDER_S)
        known = ready.unionByName(state["last"])
        pairs = security.fail_pairs(known.withColumn("is_fail", is_fail()), within_s)
        last = last_of_each(known, 1)
        # An older login is too far from anything still to come.
        last = last.limit(0) if now is None else last.where(F.col("epoch_s") > now - DISORDER_S - within_s)
        return {"waiting": waiting, "last": last}, {"alerts": pairs, "late": late}

    return Fold("epoch_s", {"waiting": LOGIN, "last": LOGIN}, {"alerts": "user_id long, first_fail timestamp, last_fail timestamp, last_seq long", "late": LOGIN}, step)


def takeovers(ready: DataFrame, recent: DataFrame, runs: DataFrame, addresses: DataFrame, within_s: int = 10) -> tuple[DataFrame, DataFrame]:
    """(alerts, new ``runs``) for logins that follow all earlier ones.

    ``recent`` holds the three last earlier logins of each account, ``runs`` the failures since
    its last success, and ``addresses`` those that it has logged in from.
    """
    hour = time_bucket("epoch_s", 3600)
    events = ready.withColumn("new", F.lit(True)).unionByName(recent.withColumn("new", F.lit(False))).withColumn("fail", is_fail())
    n = keyed_neighbors(events, ["user_id"], ORDER, hour, ["fail", "ip"], lags=3)
    burst = F.col("prev_1.fail") & F.col("prev_2.fail") & F.col("prev_3.fail") & (F.col("prev_1.epoch_s") - F.col("prev_3.epoch_s") < within_s)
    hits = n.where(F.col("new") & ~F.col("fail") & burst & (F.col("ip") == F.col("prev_1.ip"))).select("user_id", "ip", *ORDER)
    first = ready.where(~is_fail() & F.col("ip").isNotNull()).groupBy("user_id", "ip").agg(F.min(F.struct(*ORDER))["arrival_seq"].alias("arrival_seq"))
    hits = hits.join(first, ["user_id", "ip", "arrival_seq"], "left_semi").join(addresses, ["user_id", "ip"], "left_anti")
    # A run of failures and the success that ends it have the same number of successes before them.
    numbered = prefix_aggregate(ready, ["user_id"], ORDER, hour, {"run": ("count", F.when(~is_fail(), 1))}, inclusive=False)
    sizes = numbered.groupBy("user_id", "run").agg(F.count_if(is_fail()).alias("fails")).join(runs.withColumnRenamed("fails", "before"), "user_id", "left")
    sizes = sizes.select("user_id", "run", (F.col("fails") + F.when(F.col("run") == 0, F.coalesce("before", F.lit(0))).otherwise(0)).alias("fails"))
    alerts = hits.join(numbered.select("arrival_seq", "run"), "arrival_seq").join(sizes, ["user_id", "run"])
    successes = ready.groupBy("user_id").agg(F.count_if(~is_fail()).alias("run"))
    open_runs = successes.join(sizes, ["user_id", "run"], "left").select("user_id", F.coalesce("fails", F.lit(0)).alias("fails"))
    return alerts.select("user_id", "ip", seconds_ts("epoch_s").alias("logged_in_at"), "fails", "arrival_seq"), open_runs.unionByName(runs.join(successes, "user_id", "left_anti"))


def takeover_fold() -> Fold:
    """Successes from an address new to the account, right after three or more fast failures from there."""

    def step(logins: DataFrame | None, now: int | None, state: Tables) -> tuple[Tables, Tables]:
        late, ready, waiting = in_time_order(logins, state["waiting"], "epoch_s", now, DISORDER_S)
        alerts, runs = takeovers(ready, state["recent"], state["runs"], state["addresses"])
        used = ready.where(~is_fail() & F.col("ip").isNotNull()).select("user_id", "ip")
        new_state = {"waiting": waiting, "recent": last_of_each(ready.unionByName(state["recent"]), 3), "runs": runs, "addresses": state["addresses"].unionByName(used).distinct()}
        return new_state, {"alerts": alerts, "late": late}

    schemas = {"waiting": LOGIN, "recent": LOGIN, "runs": "user_id long, fails long", "addresses": "user_id long, ip string"}
    return Fold("epoch_s", schemas, {"alerts": "user_id long, ip string, logged_in_at timestamp, fails long, arrival_seq long", "late": LOGIN}, step)


def run_fail_pairs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast failure pairs from a stream of logins that is stopped half-way and resumed."""
    logins = tables.read(prepare(spark), tables_dir, "login_log")
    return run_fold(logins, fail_pairs_fold(), work_dir(spark, "login_fail_pairs_stream")).results("alerts")


def run_takeover_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account takeovers from a stream of logins that is stopped half-way and resumed."""
    logins = tables.read(prepare(spark), tables_dir, "login_log")
    return run_fold(logins, takeover_fold(), work_dir(spark, "login_takeover_alerts")).results("alerts")

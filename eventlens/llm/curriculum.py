"""Mixing of sources to target weights that change over the course of training.

Each source has a schedule: its weight at some points of training time, from 0 (start) to 1 (end),
linear in between. The area under a schedule up to a time is the share of the source's words that
must have been read by then. Turned around, a word's place in its source gives the time at which it
is due. So every pass over a document gets a position of its own, and sorting by position
interleaves all sources as the schedules ask.

No source is read more than a set number of times. What it can't give, the others share by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import read, settle
from eventlens.llm.spans import bound

MAX_PASSES = 3
BUCKET_ROWS = 5_000  # documents whose places in their source one task works out
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Weight at the start, in the middle and at the end, relative to the source's mean weight: one kind
# of source fades out, one stays and one comes in.
SHAPES = ((1.4, 1.0, 0.6), (1.0, 1.0, 1.0), (0.6, 1.0, 1.4))


def ranked(rows: DataFrame, order: Column, name: str) -> DataFrame:
    """Add each row's place in the order, from 0. Sorted parts are counted first, so no task holds all rows."""
    rows = settle(rows.orderBy(order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    before = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    # One row for each part of the sort.
    before = before.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return rows.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(name, F.col("_before") + F.col("_id") % (1 << 33)).drop("_id", "_part", "_before")


def shared_targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: the words of all sources, shared by ``weight``, at most ``max_passes`` times ``size`` each.

    What a source can't give is shared again until no target is too high. Each round fixes the
    sources that reach their limit at the current level of words for a unit of weight.
    """
    limit = F.col("size") * max_passes
    total = sources.agg(F.sum("size")).first()[0] or 0
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        used, weight = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - used) / weight if weight else level
        if new <= level:
            return sources.withColumn("target", F.when(full, limit.cast("double")).otherwise(F.col("weight") * level))
        level = new


def segments(schedule: Column) -> Column:
    """Pieces (t, w, dt, dw, done) of a schedule, an array of (time, weight); ``done`` is the area before."""
    empty = F.array().cast("array<struct<t:double,w:double,dt:double,dw:double,done:double>>")

    def step(found: Column, i: Column) -> Column:
        a, b, last = F.get(schedule, i), F.get(schedule, i + 1), F.element_at(found, -1)
        done = F.when(F.size(found) == 0, 0.0).otherwise(last["done"] + last["dt"] * (last["w"] + last["dw"] / 2))
        piece = F.struct(a["time"].alias("t"), a["weight"].alias("w"), (b["time"] - a["time"]).alias("dt"), (b["weight"] - a["weight"]).alias("dw"), done.alias("done"))
        return F.concat(found, F.array(piece))

    return F.aggregate(F.sequence(F.lit(0), F.size(schedule) - 2), empty, step)


def due(pieces: Column, share: Column) -> Column:
    """The time at which the area under the schedule reaches ``share`` of the whole."""
    last = F.element_at(pieces, -1)

    def solved(p: Column) -> Column:
        # Solves w x + dw x^2 / 2 = rest for the part x of the piece.
        root = F.sqrt(F.greatest(p["w"] * p["w"] + 2 * p["dw"] * p["rest"], F.lit(0.0)))
        x = F.when(p["w"] + root > 0, 2 * p["rest"] / (p["w"] + root)).otherwise(0.0)
        return p["t"] + p["dt"] * F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))

    def within(area: Column) -> Column:
        piece = F.coalesce(F.element_at(F.filter(pieces, lambda p: p["done"] <= area), -1), F.get(pieces, F.lit(0)))
        rest = bound(piece, lambda p: F.struct(p["t"], p["w"], p["dt"], p["dw"], F.when(p["dt"] > 0, (area - p["done"]) / p["dt"]).otherwise(0.0).alias("rest")))
        return bound(rest, solved)

    return bound(share * (last["done"] + last["dt"] * (last["w"] + last["dw"] / 2)), within)


def placed(docs: DataFrame) -> DataFrame:
    """Add ``start``: the words of the source's documents before each one, in an order set by hashes.

    Sources are cut into buckets, so a large one is spread over many tasks.
    """
    many = docs.groupBy("source").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("buckets"))
    cut = docs.join(many, docs["source"].eqNullSafe(many["source"])).drop(many["source"])
    cut = cut.withColumn("bucket", F.pmod(F.xxhash64("id", F.lit(1)), F.col("buckets")))
    sums = cut.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    # One row for each bucket of a source.
    before = sums.select("source", "bucket", (F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("id"), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = cut["source"].eqNullSafe(before["source"]) & (cut["bucket"] == before["bucket"])
    return cut.join(before, same).select(cut["id"], cut["source"], "size", (F.col("before") + F.col("inside")).alias("start"))


def scheduled(docs: DataFrame, schedules: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target and ``passes``.

    ``schedules`` has one row per source: source, weight (its share of all words) and schedule, an
    array of (time, weight) from time 0 to 1 of which only the shape counts. ``passes`` are structs
    (position, words): when each reading of the document is due, and how many of its words it
    takes. The last document of a source's last pass is cut where the target is reached. Size
    counts words between ASCII white space; null and empty texts have none and are never due.
    A null source is a source. Sources without a schedule take no part and are left out.
    """
    sized = settle(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sums = sized.groupBy("source").agg(F.sum("size").alias("size"))
    known = sums.join(schedules.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = settle(shared_targets(settle(known), max_passes).select("source", F.col("size").alias("source_size"), "target", segments(F.col("schedule")).alias("pieces")))
    rows = placed(sized)
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    demand = F.round("target").cast("long")

    def one(number: Column) -> Column:
        first = number * F.col("source_size") + F.col("start")
        words = F.greatest(F.least(demand - first, F.col("size")), F.lit(0))
        return F.struct(due(F.col("pieces"), first / F.greatest(demand, F.lit(1))).alias("position"), words.alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), one), lambda p: p["words"] > 0)
    return settle(rows.select("id", "source", "size", "source_size", "target", passes.alias("passes")))


def mix(docs: DataFrame, schedules: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_passes: int = MAX_PASSES) -> DataFrame:
    """position, id, source and words of every reading, in the order of training."""
    due_passes = scheduled(docs, schedules, id_col, text_col, source_col, max_passes).select("id", "source", F.explode("passes").alias("pass"))
    return due_passes.select("pass.position", "id", "source", "pass.words").orderBy("position", "id", "words")


def alternating_schedules(docs: DataFrame) -> DataFrame:
    """Schedules for the sources of ``docs`` in code-point order, null last: weights 5, 2, 1 and again."""
    sources = ranked(docs.select("source").distinct(), F.col("source").asc_nulls_last(), "place")
    turn = (F.col("place") % len(WEIGHTS)).cast("int")
    shapes = F.array(*[F.array(*[F.struct(F.lit(t / 2).alias("time"), F.lit(w).alias("weight")) for t, w in enumerate(s)]) for s in SHAPES])
    return sources.select("source", F.get(F.array(*map(F.lit, WEIGHTS)), turn).alias("weight"), F.get(shapes, turn).alias("schedule"))


def run_curriculum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, in the order of its first reading."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    rows = scheduled(docs, alternating_schedules(docs)).withColumn("first_position", F.get("passes", F.lit(0))["position"])
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    return rows.orderBy(F.col("first_position").asc_nulls_last(), "id").select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "first_position")

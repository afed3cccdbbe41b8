"""Secrets in texts, judged by who else holds them.

Patterns find passwords, access keys, hexadecimal keys and other random-looking tokens. Each
value is then counted over the whole corpus by distinct repositories and owners. A value that
many owners hold is a copied example; one that a single owner holds looks live, in however many
of the owner's repositories it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import numbered, read, settle
from eventlens.llm.spans import matches

# Kind, pattern, group of the value, and its least length. Runs that are too short are left out by
# the pattern where that cannot change later matches.
ASSIGN = ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = ("access", r"AKIA[A-Z0-9]{16,}", 0, 20)
HEX = ("hex", r"[0-9a-f]{24,}", 0, 24)
BASE = (ASSIGN, ACCESS, HEX)
# Long tokens with a lower-case letter, a capital and a digit; they count only if one owner holds them.
TOKEN = ("token", r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}", 0, 24)
KINDS = (*BASE, TOKEN)
EXAMPLE_OWNERS = 3  # a value with at least as many owners is a copied example


def _found(text: Column, number: int) -> Column:
    """Matches of one kind as (start, kind, end, hash of the value)."""
    _, pattern, group, least = KINDS[number]
    enough = F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.transform(enough, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"], F.xxhash64(m["value"]).alias("value")))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, spans, n_live, n_examples and live_repositories.

    ``spans`` are structs (start, kind, end, value) in code points; ``kind`` is a place in
    ``KINDS`` and ``value`` a hash, so no secret is copied. The owner is the part of the
    repository's name before the first slash. Null texts have no spans; a null repository counts
    as one owner. Random-looking tokens are spans only when a single owner holds them.
    ``live_repositories`` is the largest number of repositories that share one of the live values.
    """
    text = F.col("text")
    plain = numbered(docs, "row").select("row", F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"))
    found = settle(plain.select("row", "id", "repository", F.concat(*[_found(text, i) for i in range(len(KINDS))]).alias("all")))
    each = found.where(F.size("all") > 0).select("row", "repository", F.explode("all").alias("span"))
    # Copies within a repository fold into one row before owners are counted.
    held = each.groupBy(F.col("span.value").alias("value"), "repository").agg(F.count("*").alias("n"))
    owners = held.groupBy("value").agg(F.countDistinct(F.substring_index("repository", "/", 1)).alias("owners"), F.count("*").alias("repositories"))
    judged = each.join(owners, F.col("span.value") == owners["value"])
    live = F.col("owners") == 1
    rows = judged.groupBy("row").agg(
        F.collect_list(F.when((F.col("span.kind") < len(BASE)) | live, F.col("span"))).alias("spans"),
        F.count_if(live).alias("n_live"),
        F.count_if(F.col("owners") >= EXAMPLE_OWNERS).alias("n_examples"),
        F.max(F.when(live, F.col("repositories"))).alias("live_repositories"),
    )
    none = F.filter("all", lambda s: F.lit(False))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_examples", "live_repositories")]
    return found.join(rows, "row", "left").select("id", F.coalesce("spans", none).alias("spans"), *counts)


def count_of_kind(number: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with how many look live and how many are copied examples."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    counts = [count_of_kind(i).alias(f"n_{k[0]}") for i, k in enumerate(BASE)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"), "n_live", "n_examples")

"""Ingest parsers: delimited text and web access-log lines into typed rows.

Fields are taken by position; nothing is inferred. A line that does not fit the schema is
not an error: it is returned in a separate *rejects* DataFrame with its ``arrival_seq`` and
a reason, so a job can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.space import strip_space

REJECT_COLS = ["arrival_seq", "line", "reason"]


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def parse_activity_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``minute,user_id,view_type,event_uuid`` lines (trimmed fields, extras ignored).

    Returns ``(accepted, rejected)``.
    """
    parts = F.split(F.col("line"), ",", -1)
    f = [strip_space(_field(parts, i)) for i in range(4)]
    minute = F.try_to_timestamp(f[0], F.lit("yyyy-MM-dd HH:mm"))
    user = F.when(f[1].rlike("^[+-]?[0-9]+$"), f[1].try_cast("bigint"))
    reason = (
        F.when(F.col("line").isNull() | (F.size(parts) < 4), "fewer than 4 fields")
        .when(minute.isNull(), "bad minute")
        .when(user.isNull(), "bad user id")
        .when(f[2] == "", "empty view type")
        .when(f[3] == "", "empty event uuid")
    )
    parsed = lines.select(
        "line", "arrival_seq", minute.alias("event_minute"), user.alias("user_id"),
        f[2].alias("view_type"), f[3].alias("event_uuid"), reason.alias("reason"),
    )
    accepted = parsed.where(F.col("reason").isNull()).select("event_minute", "user_id", "view_type", "event_uuid", "arrival_seq")
    rejected = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLS)
    return accepted, rejected


def parse_access_log(lines: DataFrame, time_format: str = "dd/MM/yyyy:HH:mm:ss", more: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split web access-log lines on single spaces; fields 0, 2, 3, 5, 6 are ip, user, time, method, url.

    Trailing white space (carriage returns included) is removed first; the zone field is
    ignored and times are read as UTC. ``more`` names further fields by their place; they are null
    where a line is too short. Returns ``(accepted, rejected)``.
    """
    more = more or {}
    clean = F.regexp_replace(F.col("line"), "[ \\t\\n\\r\\f\\x0B]+$", "")
    parts = F.split(clean, " ", -1)
    ts = F.try_to_timestamp(_field(parts, 3), F.lit(time_format))
    reason = (
        F.when(F.col("line").isNull() | (F.size(parts) < 7), "fewer than 7 fields")
        .when(ts.isNull(), "bad time")
    )
    parsed = lines.select(
        "line", "arrival_seq", _field(parts, 0).alias("ip"), _field(parts, 2).alias("user_name"),
        ts.alias("ts"), _field(parts, 5).alias("method"), _field(parts, 6).alias("url"), reason.alias("reason"),
        *[F.get(parts, F.lit(i)).alias(n) for n, i in more.items()],
    )
    accepted = parsed.where(F.col("reason").isNull()).select("ip", "user_name", "ts", "method", "url", "arrival_seq", *more)
    rejected = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLS)
    return accepted, rejected


def parse_delimited(lines: DataFrame, schema: list[tuple[str, str]], sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split lines on ``sep``, trim each field and cast by position to ``schema`` ``[(name, type)]``.

    Empty fields become null, but stay empty text in string columns. A line with fewer fields than the schema, or a non-empty field
    that does not cast, is rejected. Extra fields are ignored; other input columns pass through.
    """
    parts = F.split(F.col("line"), sep, -1)
    names = [n for n, _ in schema]
    staged = lines.select("*", *[
        (strip_space(_field(parts, i)) if t == "string" else F.nullif(strip_space(_field(parts, i)), F.lit(""))).alias(f"_f{i}")
        for i, (_, t) in enumerate(schema)
    ])
    typed = [F.col(f"_f{i}") if t == "string" else F.expr(f"try_cast(`_f{i}` AS {t})") for i, (_, t) in enumerate(schema)]
    bad = F.lit(False)
    for i, (_, t) in enumerate(schema):
        if t != "string":
            bad = bad | (F.col(f"_f{i}").isNotNull() & typed[i].isNull())
    reason = F.when(F.col("line").isNull() | (F.size(parts) < len(schema)), "too few fields").when(bad, "bad value")
    passthrough = [c for c in lines.columns if c != "line" and c not in names]
    out = staged.select("line", *passthrough, reason.alias("reason"), *[v.alias(n) for v, n in zip(typed, names)])
    accepted = out.where(F.col("reason").isNull()).select(*names, *passthrough)
    keep = [c for c in ("arrival_seq",) if c in names or c in passthrough]
    rejected = out.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return accepted, rejected

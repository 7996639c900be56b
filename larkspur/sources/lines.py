"""Turning raw text lines into typed rows.

Feeds are headerless comma-separated lines without quoting; web server logs
are space-separated.  Parsing is one ``select`` of built-in string
functions, so it runs inside generated code on the executors.  A line that
does not fit its layout is *bad*: with ``on_error="drop"`` it is left out
(and can be collected with :func:`bad_lines`), with ``on_error="fail"``
the job stops with an error naming the line's ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.columns import plain_integer

LONG, INT, TEXT, SKIP = "long", "int", "text", "skip"


@dataclass(frozen=True)
class Layout:
    """Field names and kinds of a comma-separated feed, in order."""

    topic: str
    fields: tuple[tuple[str, str], ...]
    time_field: str = "epoch_s"

    @property
    def width(self) -> int:
        return len(self.fields)


# The four feed layouts: field order as the producers write them, epoch
# seconds last.  The order feed's third field is a transaction id that the
# typed table does not keep.
BEHAVIOR = Layout("behavior", (("user_id", LONG), ("item_id", LONG), ("category_id", INT),
                               ("behavior", TEXT), ("epoch_s", LONG)))
AD_CLICK = Layout("adclick", (("user_id", LONG), ("ad_id", LONG), ("province", TEXT),
                              ("city", TEXT), ("epoch_s", LONG)))
LOGIN = Layout("login", (("user_id", LONG), ("ip", TEXT), ("event_type", TEXT),
                         ("epoch_s", LONG)))
ORDER = Layout("order", (("order_id", LONG), ("event_type", TEXT), ("tx_id", SKIP),
                         ("epoch_s", LONG)))

LAYOUTS = {layout.topic: layout for layout in (BEHAVIOR, AD_CLICK, LOGIN, ORDER)}


def _fields(line: Column, layout: Layout) -> tuple[list[Column], Column]:
    parts = F.split(line, ",", -1)
    cols, ok = [], F.size(parts) >= layout.width
    for i, (name, kind) in enumerate(layout.fields):
        raw = F.trim(F.get(parts, i))
        if kind == SKIP:
            continue
        if kind in (LONG, INT):
            value = plain_integer(raw, 64 if kind == LONG else 32)
            ok = ok & value.isNotNull()
        else:
            value = raw
        cols.append(value.alias(name))
    return cols, F.coalesce(ok, F.lit(False))


def _typed(cols: list[Column], layout: Layout) -> list[Column]:
    out = []
    for c, (name, kind) in zip(cols, [f for f in layout.fields if f[1] != SKIP]):
        if name == layout.time_field:
            out.append(F.timestamp_seconds(F.col(name)).alias("ts"))
        else:
            out.append(F.col(name))
    return out


def _fail_on_bad(df: DataFrame, ok: str, what: str) -> DataFrame:
    err = F.raise_error(F.concat(F.lit(f"bad {what} line at seq "), F.col("seq").cast("string")))
    return df.withColumn(ok, F.when(F.col(ok), F.lit(True)).otherwise(err))


def parse_lines(lines: DataFrame, layout: Layout, *keep: str) -> DataFrame:
    """Typed fields of feed lines with an ``_ok`` flag, after ``seq`` and the columns to ``keep``."""
    cols, ok = _fields(F.col("line"), layout)
    parsed = lines.select("seq", *keep, *cols, ok.alias("_ok"))
    return parsed.select("seq", *keep, *_typed(cols, layout), "_ok")


def ingest_lines(lines: DataFrame, layout: Layout, on_error: str = "drop") -> DataFrame:
    """Typed rows from feed lines of one topic (``seq, topic, line``).

    Fields are split on commas, trimmed of spaces and converted; numbers
    must be plain base-10 integers in range (a sign is allowed).  Extra
    fields are ignored.  Output: ``seq``, the layout's kept fields with the
    epoch field as ``ts``.
    """
    parsed = parse_lines(lines.where(F.col("topic") == layout.topic), layout)
    if on_error == "fail":
        parsed = _fail_on_bad(parsed, "_ok", layout.topic)
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.where("_ok").drop("_ok")


def bad_lines(lines: DataFrame, layouts=tuple(LAYOUTS.values())) -> DataFrame:
    """Feed lines that their topic's layout rejects, and lines of unknown topics."""
    verdict = F.lit(False)
    for layout in layouts:
        _, ok = _fields(F.col("line"), layout)
        verdict = F.when(F.col("topic") == layout.topic, ok).otherwise(verdict)
    return lines.where(~verdict).select("seq", "topic", "line")


ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def parse_access_log(lines: DataFrame, *keep: str) -> DataFrame:
    """Fields of space-separated web server log lines, with an ``_ok`` flag,
    after ``seq``, ``server`` and the columns to ``keep``.

    Fields 0, 2, 3, 5 and 6 are address, user, time, method and URL; two
    spaces make an empty field and extra fields are ignored.  A line is bad
    with fewer than seven fields or a time that is not a real calendar time
    (read as UTC; the session zone is pinned to UTC by the jobs).
    """
    parts = F.split(F.col("line"), " ", -1)
    ts = F.try_to_timestamp(F.get(parts, 3), F.lit(ACCESS_TIME_FORMAT))
    ok = F.coalesce((F.size(parts) >= 7) & ts.isNotNull(), F.lit(False))
    return lines.select("seq", "server", *keep, F.get(parts, 0).alias("ip"),
                        F.get(parts, 2).alias("user_id"), ts.alias("ts"),
                        F.get(parts, 5).alias("method"), F.get(parts, 6).alias("url"),
                        ok.alias("_ok"))


def ingest_access_log(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed requests: ``seq, server, ip, user_id, ts, method, url``."""
    parsed = parse_access_log(lines)
    if on_error == "fail":
        parsed = _fail_on_bad(parsed, "_ok", "access log")
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.where("_ok").drop("_ok")

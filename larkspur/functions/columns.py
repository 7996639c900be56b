"""Scalar Column expressions.

Everything here is a composition of ``pyspark.sql.functions`` built-ins, so it
stays inside whole-stage code generation; none of it is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col, n: int) -> Column:
    """Integer division rounded towards minus infinity (``long``)."""
    c = _c(col).cast("long")
    return exact_div(c - F.pmod(c, F.lit(n)), F.lit(n))


def exact_div(number: Column, by: Column) -> Column:
    """Division of longs that never passes through a double, which is exact
    to 2^53 only; rounds towards zero."""
    return F.call_function("div", number, by)


def event_ts(epoch_s="epoch_s") -> Column:
    """Epoch seconds to an event-time instant."""
    return F.timestamp_seconds(_c(epoch_s))


def utc_day(epoch_s="epoch_s", unit_per_day: int = SECONDS_PER_DAY) -> Column:
    """UTC calendar day of an epoch number, independent of the session zone.

    ``unit_per_day`` is 86,400 for epoch seconds and 86,400,000 for epoch
    milliseconds.
    """
    return F.date_from_unix_date(floor_div(epoch_s, unit_per_day).cast("int"))


def hour_end(epoch_s="epoch_s") -> Column:
    """End of the tumbling UTC hour ``[start, start + 1 h)`` holding a time."""
    start = floor_div(epoch_s, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    return F.timestamp_seconds(start + SECONDS_PER_HOUR)


def is_exactly(col, value: str) -> Column:
    """Case-sensitive equality that is false (never null) on null input."""
    return F.coalesce(_c(col) == F.lit(value), F.lit(False))


def is_view(behavior="behavior", value: str = "pv") -> Column:
    """A page view: the behaviour without surrounding spaces equals ``pv``.

    Case matters, so ``PV`` is not a view while `` pv`` and ``pv `` are.
    """
    return is_exactly(F.trim(_c(behavior)), value)


def plain_integer(col, bits: int = 64) -> Column:
    """A trimmed field as a whole number, or null when it is not one.

    Accepts an optional sign and ASCII digits only, so ``1.5``, ``u7`` and an
    empty field are null, and so is a value outside the ``bits``-wide signed
    range.
    """
    c = _c(col)
    target = "bigint" if bits == 64 else "int"
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(target))


def bitmap_offset(user_id="user_id", bits: int = 1 << 29, seed: int = 61) -> Column:
    """Offset of an id in a ``bits``-wide bitmap.

    The hash runs over the decimal text of the id: ``h = 0``, then for each
    character ``c`` in order ``h = (h * seed + code(c)) mod bits``.  ``bits``
    must be a power of two up to 2^31, which keeps every step inside a
    ``long``.  Id 0 gives 48 and id 42 gives 3,222.
    """
    if bits <= 0 or bits & (bits - 1) or bits > (1 << 31):
        raise ValueError("bits must be a power of two no larger than 2^31")
    text = _c(user_id).cast("string")
    chars = F.split(text, "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * seed + F.ascii(ch).cast("long"), F.lit(bits).cast("long")))


def utc_text(ts, pattern: str) -> Column:
    """Format an instant as text; jobs pin the session zone to UTC first."""
    return F.date_format(_c(ts), pattern)

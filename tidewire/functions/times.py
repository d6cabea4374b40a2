"""Time conversions that give the same answer in every session time zone.

Epoch numbers are UTC seconds.  Text times carry no zone; the caller names the
fixed offset they were written in (``+08:00`` for the news and click feeds).
Wall-clock results are computed by arithmetic on epoch seconds, so neither
``spark.sql.session.timeZone`` nor daylight saving can change them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_OFFSET = "+08:00"

LOCAL_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOCAL_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_T_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
ISO_T_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_seconds(offset: str) -> int:
    """``+08:00`` -> 28800."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def local_text_to_epoch(text: Column | str, offset: str = FEED_OFFSET,
                        formats: tuple[tuple[str, str], ...] = ((LOCAL_TEXT_FORMAT, LOCAL_TEXT_PATTERN),)) -> Column:
    """Epoch seconds of local wall-clock text written at ``offset``.

    Only text that matches one of ``formats`` exactly, and names a real
    instant, parses; anything else is NULL.
    """
    c = _col(text)
    result = None
    for fmt, pattern in formats:
        ts = F.try_to_timestamp(F.concat(c, F.lit(" " + offset)), F.lit(fmt + " XXX"))
        parsed = F.when(c.rlike(pattern), F.unix_seconds(ts))
        result = parsed if result is None else F.coalesce(result, parsed)
    return result


def _known(seconds: Column) -> Column:
    """The epoch seconds, or NULL outside years 1 to 9999; such numbers are other units or errors."""
    return F.when((seconds >= F.lit(-62135596800)) & (seconds <= F.lit(253402300799)), seconds)


def epoch_to_wall(seconds: Column | str, offset: str = "+00:00") -> Column:
    """TIMESTAMP_NTZ showing the wall-clock time at ``offset`` of epoch seconds; NULL outside years 1 to 9999."""
    s = _known(_known(_col(seconds)) + F.lit(offset_seconds(offset)))
    return F.timestamp_add("SECOND", s, F.expr(_EPOCH_NTZ))


def epoch_to_instant(seconds: Column | str) -> Column:
    """TIMESTAMP (an instant) of epoch seconds; NULL outside years 1 to 9999."""
    return F.timestamp_seconds(_known(_col(seconds)))


def floor_to(seconds: Column | str, width: int, offset: str = "+00:00") -> Column:
    """Start, in epoch seconds, of the ``width``-second window holding ``seconds``.

    Windows are aligned to wall-clock time at ``offset``, so one-day windows
    start at local midnight.
    """
    s = _col(seconds)
    shift = offset_seconds(offset)
    return s - F.pmod(s + F.lit(shift), F.lit(width))


def local_date(seconds: Column | str, offset: str = FEED_OFFSET) -> Column:
    """The calendar date at ``offset`` of epoch seconds; NULL outside years 1 to 9999."""
    s = _known(_known(_col(seconds)) + F.lit(offset_seconds(offset)))
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def hh_mm(seconds: Column | str, offset: str = FEED_OFFSET) -> Column:
    """``HH:mm`` wall-clock text at ``offset``; NULL for NULL seconds."""
    s = _col(seconds)
    day_seconds = F.pmod(s + F.lit(offset_seconds(offset)), F.lit(86400))
    return F.when(s.isNotNull(), F.format_string("%02d:%02d", (day_seconds / 3600).cast("int"),
                                                 ((day_seconds % 3600) / 60).cast("int")))


def duration_hms(seconds: Column | str) -> Column:
    """``HH:mm:ss`` of a non-negative duration; hours may exceed 23; NULL if negative."""
    s = _col(seconds)
    return F.when(s >= 0, F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60))


def integer_mean(values: Column | str) -> Column:
    """Mean of non-NULL integers as BIGINT, truncated toward zero; NULL if none.

    A two-part aggregate (sum and count), so it combines map-side like any
    other partial aggregate.
    """
    v = _col(values)
    total, n = F.sum(v), F.count(v)
    return F.when(n > 0, trunc_div(total, n))


def trunc_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def text_date(c: Column | str) -> Column:
    """DATE of ``yyyy-MM-dd`` text; other or impossible text is NULL."""
    return F.when(_col(c).rlike(DATE_PATTERN), F.try_to_date(_col(c), "yyyy-MM-dd"))

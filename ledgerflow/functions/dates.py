"""Date and time expressions over the written ``Transaction_Date`` text.

Three readings of the same text are used, each for its own stage:

* :func:`event_time` - the strict timestamp used to sort exports; the caller
  decides whether an unreadable value fails the job (:func:`require_event_time`).
* :func:`routing_date` - the calendar date as written, used by ingest to pick
  the landing day; it accepts the same five spellings and rejects non-dates.
* :func:`sale_date` - the curated date: the trimmed text must begin with an
  ISO ``yyyy-[m]m-[d]d`` date, alone or followed by a space or ``T``.

All are built from regular expressions and ``try_make_timestamp_ntz``, so they
stay in the JVM, never depend on the session time zone, and yield null rather
than raise on impossible dates such as 2024-02-30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five accepted spellings of an event time; offsets are ignored, the time
# is taken as written.
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
ISO_T_OFFSET = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:Z|[+-]\d{2}:?\d{2})\z"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
COMPACT_DATE = r"^(\d{4})(\d{2})(\d{2})\z"

# Routing accepts an ISO date with any time and optional offset after it.
ROUTING_ISO = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)

# The curated date: yyyy-[m]m-[d]d alone or followed by a space or 'T' and anything.
SALE_DATE_PREFIX = r"(?s)^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T].*)?\z"
PADDED_SALE_DATE = r"^\d{4}-\d{2}-\d{2}(?:[ T]|\z)"

# Day_of_Week values flagged as weekend: 6 and 7, Friday and Saturday, with
# Sunday numbered 1.
WEEKEND_DAYS = (6, 7)


def _digits(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def _ts(y: Column, m: Column, d: Column, hh=None, mi=None, ss=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, m, d, hh if hh is not None else zero, mi if mi is not None else zero,
        ss if ss is not None else zero,
    )


def _iso_day(c: Column) -> tuple[Column, Column, Column]:
    return _digits(c, 1, 4), _digits(c, 6, 2), _digits(c, 9, 2)


def _us_day(c: Column) -> tuple[Column, Column, Column]:
    month, day, year = (F.split_part(c, F.lit("/"), F.lit(k)).try_cast("int") for k in (1, 2, 3))
    return year, month, day


def _compact_day(c: Column) -> tuple[Column, Column, Column]:
    return _digits(c, 1, 4), _digits(c, 5, 2), _digits(c, 7, 2)


# Each spelling is matched by one regular expression; its numbers are then taken
# by their places, as matching anew for every number costs ten times as much.
def _spelled_time(c: Column) -> Column:
    """Timestamp of text in one of the five spellings, else null."""
    return (
        F.when(c.rlike(ISO_DATETIME) | c.rlike(ISO_T_OFFSET), _ts(*_iso_day(c), _digits(c, 12, 2), _digits(c, 15, 2), _digits(c, 18, 2)))
        .when(c.rlike(ISO_DATE), _ts(*_iso_day(c)))
        .when(c.rlike(US_DATE), _ts(*_us_day(c)))
        .when(c.rlike(COMPACT_DATE), _ts(*_compact_day(c)))
    )


def event_time(c: Column | str) -> Column:
    """Event timestamp (timestamp_ntz) as written; null for null, empty or unreadable text."""
    c = F.col(c) if isinstance(c, str) else c
    return _spelled_time(c)


def require_event_time(c: Column | str) -> Column:
    """Like :func:`event_time`, but any non-empty unreadable text fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    unreadable = F.raise_error(F.concat(F.lit("unreadable Transaction_Date: "), c)).cast("timestamp_ntz")
    return F.when(c != "", F.coalesce(_spelled_time(c), unreadable))


def routing_date(c: Column | str) -> Column:
    """The calendar date as written, from ISO (any time/offset), M/d/yyyy or yyyyMMdd text."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.rlike(ROUTING_ISO), _ts(*_iso_day(c)))
        .when(c.rlike(US_DATE), _ts(*_us_day(c)))
        .when(c.rlike(COMPACT_DATE), _ts(*_compact_day(c)))
    ).cast("date")


def sale_date(c: Column | str) -> Column:
    """The curated date: trimmed text starting with a real yyyy-[m]m-[d]d date, else null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    short = [F.regexp_extract(t, SALE_DATE_PREFIX, k).try_cast("int") for k in (1, 2, 3)]
    return F.when(t.rlike(PADDED_SALE_DATE), _ts(*_iso_day(t))).when(t.rlike(SALE_DATE_PREFIX), _ts(*short)).cast("date")


def has_written_time(c: Column | str) -> Column:
    """True when the text is written with a time: ``yyyy-MM-dd HH:mm:ss`` or ISO 'T' with offset."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(ISO_DATETIME) | c.rlike(ISO_T_OFFSET)


def day_of_week(d: Column | str) -> Column:
    """1 = Sunday ... 7 = Saturday; null without a date."""
    return F.dayofweek(d)


def is_weekend(dow: Column | str, weekend_days=WEEKEND_DAYS) -> Column:
    """1 when the day of week is one of ``weekend_days``, else 0 (also for a null day)."""
    dow = F.col(dow) if isinstance(dow, str) else dow
    return F.when(dow.isin(*weekend_days), 1).otherwise(0)


def partition_path(d: Column | str) -> Column:
    """``year=YYYY/month=MM/day=DD`` for a date, zero-padded."""
    return F.concat(
        F.lit("year="), F.date_format(d, "yyyy"),
        F.lit("/month="), F.date_format(d, "MM"),
        F.lit("/day="), F.date_format(d, "dd"),
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a timestamp_ntz as written (no time zone involved)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return day * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def as_instant(ts: Column | str) -> Column:
    """A timestamp_ntz's wall-clock time as an instant, read as if it were UTC.

    Streaming watermarks need instants; reading the wall clock as UTC keeps
    windows on whole written hours whatever the session time zone.
    """
    return F.timestamp_seconds(epoch_seconds(ts))


def wall_clock(instant: Column | str) -> Column:
    """Inverse of :func:`as_instant`: the instant's UTC wall-clock time as timestamp_ntz."""
    i = F.col(instant) if isinstance(instant, str) else instant
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(i))

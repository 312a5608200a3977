"""Date and time rules.

Timestamps are wall-clock values (``timestamp_ntz``) in UTC.  Local time at the
carrier is UTC + 7 hours; every "now" is derived from an explicit ``as_of``
timestamp so that reruns are reproducible.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hours from UTC to the carrier's local clock.
LOCAL_OFFSET_HOURS = 7

#: Text shape accepted by :func:`parse_timestamp`: ``yyyy-MM-dd HH:mm:ss`` with
#: an optional fraction of one to six digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def as_timestamp(value: str | _dt.datetime) -> _dt.datetime:
    """Parse a parameter such as ``'2021-11-15 20:00:00'`` on the Python side."""
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def ts_lit(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (folded into the plan as a constant)."""
    return F.lit(as_timestamp(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def local_today(as_of: str | _dt.datetime, offset_hours: int = LOCAL_OFFSET_HOURS) -> _dt.date:
    """The carrier's local calendar date at ``as_of`` (UTC)."""
    return (as_timestamp(as_of) + _dt.timedelta(hours=offset_hours)).date()


def utc_today(as_of: str | _dt.datetime) -> _dt.date:
    return as_timestamp(as_of).date()


def shift_hours(col: Column | str, hours: int | Column) -> Column:
    """``col`` plus ``hours`` hours, keeping the wall-clock type."""
    n = hours if isinstance(hours, Column) else F.lit(int(hours))
    return F.timestamp_add("HOUR", n, _c(col))


def shift_days(col: Column | str, days: int | Column) -> Column:
    """``col`` plus ``days`` days with the time of day kept (unlike ``date_add``)."""
    n = days if isinstance(days, Column) else F.lit(int(days))
    return F.timestamp_add("DAY", n, _c(col))


def local_date(col: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of a UTC timestamp on the carrier's local clock."""
    return F.to_date(shift_hours(col, offset_hours))


def local_between(col: Column | str, first: str | _dt.date, last: str | _dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Whether the local date of a UTC timestamp lies between two dates, both included.

    The bounds are shifted instead of the column, so the filter reaches the scan.
    """
    shift = _dt.timedelta(hours=offset_hours)
    midnight = lambda d: _dt.datetime.combine(as_date(d), _dt.time()) - shift
    return (_c(col) >= ts_lit(midnight(first))) & (_c(col) < ts_lit(midnight(last) + _dt.timedelta(days=1)))


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end``.

    23:59 to 00:01 on the next day is one day, not zero.
    """
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def hour_diff(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (values truncated to the hour)."""
    s, e = _c(start), _c(end)
    return (
        F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * F.lit(24)
        + F.hour(e).cast("bigint")
        - F.hour(s).cast("bigint")
    )


def parse_timestamp(col: Column | str) -> Column:
    """Strict parse of ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text; anything else is NULL.

    Callers that must tell blank from unparseable text use :func:`blank_to_null`
    first and compare the NULLs before and after.
    """
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def reformat_timestamp(
    col: Column | str, src: str = "d-MMM-yyyy H:mm", dst: str = "dd/MM/yy HH.mm"
) -> Column:
    """Rewrite report times such as ``04-Oct-2021 09:05`` as ``04/10/21 09.05``.

    NULL, empty and unparseable values become NULL.
    """
    parsed = F.try_to_timestamp(_c(col), F.lit(src))
    return F.date_format(parsed, dst)


def month_label(col: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    return F.date_format(_c(col), "yyyy-MM")


def truncate_minute(col: Column | str) -> Column:
    """Drop the seconds of a wall-clock timestamp, keeping ``timestamp_ntz``."""
    c = _c(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0)
    )


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truncate_hour(col: Column | str) -> Column:
    """Drop minutes and seconds of a wall-clock timestamp, keeping ``timestamp_ntz``."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))

"""Date parsing and calendar parts that do not depend on locale or session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlens.functions.text import strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"),
                       F.lpad(month.cast("string"), 2, "0"), F.lpad(day.cast("string"), 2, "0"))
    return text.try_cast("date")


def parse_day_month_yy(c, pivot: int = 70) -> Column:
    """Parse ``d/M/yy`` text (one or two digits for day and month).

    A two-digit year below ``pivot`` is 20yy, otherwise 19yy. Returns null when
    the text does not have that shape or names no real date.
    """
    text = strip(c)
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    day = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    yy = F.regexp_extract(text, pattern, 3)
    year = F.when(yy.cast("int") < pivot, yy.cast("int") + 2000).otherwise(yy.cast("int") + 1900)
    return F.when(text.rlike(pattern), _iso_date(year, month.cast("int"), day.cast("int")))


def parse_month_year(c) -> Column:
    """Parse ``MM-yyyy`` or ``MM-yy`` (one- or two-digit month) to the month's first day.

    A two-digit year means 20yy. Returns null when the text has another shape
    or the month is not 1-12.
    """
    text = strip(c)
    pattern = r"^([0-9]{1,2})-([0-9]{4}|[0-9]{2})$"
    month = F.regexp_extract(text, pattern, 1).cast("int")
    yr = F.regexp_extract(text, pattern, 2)
    year = F.when(F.length(yr) == 2, yr.cast("int") + 2000).otherwise(yr.cast("int"))
    return F.when(text.rlike(pattern), _iso_date(year, month, F.lit(1)))


def parse_timestamp(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null if not that shape or not real."""
    text = strip(c)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    return F.when(text.rlike(shape), text.try_cast("timestamp_ntz"))


# Full English weekday names, Sunday first, as numbered by ``weekday_sunday0``.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
# Full English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")


def weekday_sunday0(c) -> Column:
    """Day of week numbered Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(_col(c)) - 1


def weekday_name(c) -> Column:
    """Full English weekday name, unpadded, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(c)))


def month_name(c) -> Column:
    """Full English month name, unpadded, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(c)))


def day_block_week(c) -> Column:
    """Week number counted in 7-day blocks from 1 January: ``(doy - 1) div 7 + 1``."""
    return F.floor((F.dayofyear(_col(c)) - 1) / 7).cast("int") + 1


def first_matching_interval(ts, intervals, pick: str = "latest_start") -> Column:
    """Label of the interval ``(id, label, start_date, end_date)`` containing ``ts``.

    Intervals are a small parameter (a campaign calendar), so the lookup is a
    ``CASE`` expression evaluated inside whole-stage codegen: no join at all.
    Dates are inclusive whole days. On overlap the latest start wins, then
    the lower id; a timestamp in no interval gives null.
    """
    import datetime as _dt

    col = _col(ts)
    ordered = sorted(intervals, key=lambda r: (-r[2].toordinal(), r[0]))
    expr = None
    for _id, label, start, end in ordered:
        lo = _dt.datetime(start.year, start.month, start.day)
        hi = _dt.datetime(end.year, end.month, end.day) + _dt.timedelta(days=1)
        lo_ts = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
        hi_ts = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
        cond = (col >= lo_ts) & (col < hi_ts)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


CALENDAR_PARTS = ("year", "month", "iso_week", "day_block_week", "weekday_num", "weekday_name",
                  "month_name", "hour")


def calendar_parts(c, parts=CALENDAR_PARTS, prefix: str = "") -> dict:
    """Named calendar columns of a date or timestamp, for ``withColumns``.

    Weekday numbers run Sunday = 0 .. Saturday = 6; names are full English,
    unpadded; ``day_block_week`` counts 7-day blocks from 1 January.
    """
    col = _col(c)
    make = {
        "year": lambda: F.year(col), "month": lambda: F.month(col),
        "iso_week": lambda: F.weekofyear(col), "day_block_week": lambda: day_block_week(col),
        "weekday_num": lambda: weekday_sunday0(col), "weekday_name": lambda: weekday_name(col),
        "month_name": lambda: month_name(col), "hour": lambda: F.hour(col),
    }
    return {f"{prefix}{p}": make[p]() for p in parts}

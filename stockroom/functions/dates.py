"""ERP and point-of-sale dates, and the business calendar.

Calendar helpers come in two forms: plain ``datetime.date`` arithmetic for
job parameters (so bounds become literals that Catalyst folds and pushes to
the Parquet scan) and Column expressions for per-row dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ERP blank date, delivered instead of NULL.
ERP_BLANK_DATE = "00.00.0000"
# ERP dates are day.month.year with one- or two-digit day and month.
ERP_DATE_TEXT = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def erp_date(c) -> Column:
    """Parse ``dd.MM.yyyy`` text; blank, ``00.00.0000`` and impossible dates give NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(ERP_DATE_TEXT), F.try_to_date(text, "d.M.yyyy"))


def pos_date(c) -> Column:
    """Point-of-sale integer date ``yyyyMMdd`` to a date (NULL when invalid)."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def feed_date(c, pattern: str = "yyyy-MM-dd") -> Column:
    """Format a date for a feed: ``yyyy/MM/dd``, ``yyyy-MM-dd`` or ``yyyyMMdd``."""
    return F.date_format(_col(c), pattern)


def week_start(c) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c), "week")


def month_first(c) -> Column:
    """The first day of a date's month."""
    return F.trunc(_col(c), "month")


def month_last(c) -> Column:
    return F.last_day(_col(c))


def next_period_start(year, month) -> Column:
    """First day after a balance period (year, month)."""
    return F.add_months(F.make_date(_col(year), _col(month), F.lit(1)), 1)


# ---- parameter arithmetic -------------------------------------------------

def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def last_week(as_of) -> tuple[dt.date, dt.date]:
    """Monday to Sunday of the last complete week: it ends on the last Sunday
    strictly before ``as_of``."""
    d = as_date(as_of)
    sunday = d - dt.timedelta(days=d.weekday() + 1)
    return sunday - dt.timedelta(days=6), sunday


def last_weeks(as_of, weeks: int) -> tuple[dt.date, dt.date]:
    """The ``weeks`` complete Monday-Sunday weeks ending on the last Sunday before ``as_of``."""
    monday, sunday = last_week(as_of)
    return monday - dt.timedelta(days=7 * (weeks - 1)), sunday


def prior_month_end(as_of) -> dt.date:
    """Last day of the month before ``as_of``."""
    d = as_date(as_of)
    return d - dt.timedelta(days=d.day)


def month_start(as_of) -> dt.date:
    """First day of the month of the day before ``as_of`` (so on the 1st it is
    the previous month's first day)."""
    d = as_date(as_of) - dt.timedelta(days=1)
    return d.replace(day=1)


def day_number(d) -> int:
    """A date as the integer ``yyyyMMdd`` used by point-of-sale tables."""
    d = as_date(d)
    return d.year * 10000 + d.month * 100 + d.day


def date_lit(d) -> Column:
    return F.lit(as_date(d))


def timestamp_ntz_lit(d: dt.datetime) -> Column:
    """A literal of type timestamp without time zone (pushes to the scan)."""
    return F.lit(d.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

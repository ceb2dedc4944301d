"""Birth-date parsing and completed-years arithmetic.

Birth dates arrive as ``dd-MM-yyyy`` text.  A day from 29 to 31 past the end
of its month is clamped to the month's last day (``31-04-1990`` is 30 April),
as a lenient calendar resolver would.  Everything else outside the exact
layout is rejected.  Spark's own ``to_date`` is strict about month ends and
throws under ANSI mode, so the date is built from its parts instead, and the
casts stay inside the guarded branch so no input can raise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two-digit day 01-31, two-digit month 01-12 and a four-digit year
# other than 0000, separated by hyphens, nothing before or after.
DOB_PATTERN = r"\A(0[1-9]|[12][0-9]|3[01])-(0[1-9]|1[0-2])-(?!0000)[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_dob(dob: Column | str) -> Column:
    """True when the text has the exact ``dd-MM-yyyy`` layout; null for null."""
    return _col(dob).rlike(DOB_PATTERN)


def birth_date(dob: Column | str) -> Column:
    """The calendar date of a ``dd-MM-yyyy`` text, clamping past month end.

    Null when the text fails :data:`DOB_PATTERN`.  Future dates are kept.
    """
    d = _col(dob)
    day = F.substring(d, 1, 2).try_cast("int")
    month = F.substring(d, 4, 2).try_cast("int")
    year = F.substring(d, 7, 4).try_cast("int")
    first = F.make_date(year, month, F.lit(1))
    clamped = F.least(F.date_add(first, day - 1), F.last_day(first))
    return F.when(is_valid_dob(d), clamped)


def _yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def as_date(as_of: Column | str | _dt.date) -> Column:
    """A date column from a Python date, an ISO date text or a column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.lit(as_of).cast("date")


def completed_years(born: Column | str, as_of: Column | str | _dt.date) -> Column:
    """Completed calendar years from ``born`` to ``as_of``, toward zero.

    ``(yyyymmdd(as_of) - yyyymmdd(born)) / 10000`` truncated: a birthday on
    ``as_of`` counts, a 29 February birth completes its year on 1 March in
    common years, and births after ``as_of`` give 0 within the first year
    and negative ages beyond.
    """
    diff = _yyyymmdd(as_date(as_of)) - _yyyymmdd(_col(born))
    # The quotient is exact to well below one unit, and a cast to int
    # truncates toward zero.
    return (diff / F.lit(10000)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day = F.lit(86_400_000_000)
    # Subtracting the remainder first keeps the division exact.
    days = ((micros - F.pmod(micros, day)) / day).cast("int")
    return F.date_from_unix_date(days)


def minute_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC minute, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))

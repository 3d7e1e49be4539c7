"""Date parsing and calendar arithmetic that never fails on bad input."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date_us_then_iso(text: Column) -> Column:
    """``MM-dd-yyyy`` when the whole text has that form and names a real day,
    else ``yyyy-MM-dd`` on the same terms, else NULL.  Whitespace is not
    stripped, and an impossible date such as month 13 gives NULL."""
    us = F.when(text.rlike(US_DATE), F.try_to_date(text, "MM-dd-yyyy"))
    iso = F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(us, iso)


def epoch_seconds(day: Column) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the start of ``day``."""
    return (F.unix_date(day).cast("bigint") * F.lit(86400)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in this library)."""
    return F.to_date(ts)


def tenure(start: Column, as_of: _dt.date | Column) -> tuple[Column, Column]:
    """Whole days and fractional months from ``start`` to ``as_of``.

    Months are whole when both days are equal or both are month ends;
    otherwise a month counts 31 days and the result is rounded to 8 decimals
    (Spark's ``months_between`` rule)."""
    end = F.lit(as_of) if isinstance(as_of, _dt.date) else as_of
    days = F.datediff(end, start)
    months = F.months_between(end, start, True)
    return days, months


def followups(day: Column) -> dict[str, Column]:
    """Derived dates: 30 days later, a week earlier, the month end and the
    first Monday strictly after ``day``."""
    return {
        "plus_30": F.date_add(day, 30),
        "minus_7": F.date_sub(day, 7),
        "month_end": F.last_day(day),
        "next_monday": F.next_day(day, "Mon"),
    }


def time_parts(ts: Column) -> dict[str, Column]:
    """Calendar and clock fields of a timestamp; ``week`` is the ISO week."""
    return {
        "year": F.year(ts),
        "quarter": F.quarter(ts),
        "month": F.month(ts),
        "week": F.weekofyear(ts),
        "day_of_month": F.dayofmonth(ts),
        "day_of_year": F.dayofyear(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts).cast("int"),
    }


def day_type(dow: Column) -> Column:
    """'Weekend' for Saturday and Sunday, otherwise 'Weekday', as an ordered
    case expression over the three-letter day name."""
    return (F.when(dow == "Sat", "Weekend")
            .when(dow == "Sun", "Weekend")
            .otherwise("Weekday"))

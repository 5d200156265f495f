"""Strict parsing of ``yyyy-MM-dd`` date text.

A value counts as a date only when it is a real calendar date written exactly as
four-digit year, two-digit month and two-digit day. Anything else (impossible
dates, other layouts, padding) gives NULL instead of an error, so invalid rows can
be set aside rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """The date written in ``text``, or NULL when it is not an exact real date.

    The pattern fixes the form, and the cast knows the calendar. Neither needs a
    formatter, which would take most of the time of a pass over the sales lines.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def date_parts(text: Column) -> tuple[Column, Column, Column]:
    """Day of month, month and year of ``text`` as integers; NULL when invalid."""
    d = strict_date(text)
    return F.dayofmonth(d), F.month(d), F.year(d)


def iso_weekday(d: Column) -> Column:
    """ISO weekday of a date, 1 = Monday to 7 = Sunday."""
    return F.weekday(d) + 1

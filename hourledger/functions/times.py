"""Calendar and duration expressions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timezone-naive timestamps, as a decimal."""
    return (end - start).cast("decimal(19,6)")


def month_number(day: Column) -> Column:
    """Return the calendar months since year 0, so that differences count month boundaries."""
    return F.year(day) * 12 + F.month(day) - 1

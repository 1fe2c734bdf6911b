"""Date predicates and window helpers for weekly hospital time series."""

from collections.abc import Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from bedledger.functions.measures import DAYS_PER_WEEK
from bedledger.schemas import WEEK


def is_in_dates(date_col: Column, dates: Iterable[str]) -> Column:
    """Check whether the date is one of the given YYYY-MM-DD dates.

    Dates are passed as strings because Python date objects go through a calendar conversion when
    sent to the JVM, which shifts or rejects dates before 1583.
    """
    return date_col.isin(*(F.lit(date_str).cast("date") for date_str in dates))


def hospital_window(key: str = "hospital") -> WindowSpec:
    """Return a window partitioned by hospital and ordered by week."""
    return Window.partitionBy(key).orderBy(WEEK)


def week_range_window(start: int, end: int, key: str = "hospital") -> WindowSpec:
    """Return a per-key window from week offset `start` to `end`; negative offsets look back."""
    window = Window.partitionBy(key).orderBy(F.unix_date(WEEK))
    return window.rangeBetween(start * DAYS_PER_WEEK, end * DAYS_PER_WEEK)


def value_at_week_offset(
    value: Column | str, offset: int, key: str = "hospital"
) -> Column:
    """Return the key's value exactly `offset` weeks later (earlier if negative), or null."""
    return F.max(value).over(week_range_window(offset, offset, key))

"""Date parsing and reporting-period expressions.

Every function here maps columns to columns and runs inside Spark's
generated code: no Python is evaluated per row.

Two calendars matter for a contribution reconciliation:

* Earnings belong to the calendar quarter of the pay period's last day.
* A contribution payment belongs to the quarter whose payment window
  contains its calendar day.  Windows open on day 29 of a quarter's
  first month and close on day 28 of the next quarter's first month,
  both ends inclusive, so the windows are exactly the calendar quarters
  shifted by ``grace_days`` (28) days.  Subtracting the grace days from
  a payment day therefore lands it in the calendar quarter it counts
  towards, leap years included.

Text is validated strictly before it is parsed, so malformed values give
``null`` (and ``valid = false``) instead of raising mid-query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days between a calendar quarter's start and the opening of its payment window, minus one.
GRACE_DAYS = 28

# Pay period end: four-digit year, one- or two-digit month and day, nothing else.
PERIOD_END_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
PERIOD_END_PATTERN = "yyyy-M-d"

# Payment time: YYYY-MM-DDTHH:MM:SS, literal T, no fraction, no zone.
PAYMENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period_end(c: Column | str) -> Column:
    """Date of a pay period end text, or null when it is not a real ``Y-M-D`` date."""
    c = _col(c)
    return F.when(
        c.rlike(PERIOD_END_SHAPE), F.try_to_date(c, PERIOD_END_PATTERN)
    ).cast("date")


def period_end_is_valid(c: Column | str) -> Column:
    """True when the text is a real ``Y-M-D`` date; false for null or anything else."""
    return F.coalesce(parse_period_end(c).isNotNull(), F.lit(False))


def payment_day(c: Column | str) -> Column:
    """Calendar day of a ``YYYY-MM-DDTHH:MM:SS`` payment text, or null when invalid.

    The day is read from the text itself, so no session time zone can move
    a payment made at 23:59:59 onto the next day.
    """
    c = _col(c)
    return F.when(
        c.rlike(PAYMENT_TIME_SHAPE),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    ).cast("date")


def payment_time_is_valid(c: Column | str) -> Column:
    """True when the text is a real wall-clock ``YYYY-MM-DDTHH:MM:SS`` time."""
    return F.coalesce(payment_day(c).isNotNull(), F.lit(False))


def parse_payment_time(c: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of a payment text, or null when invalid.

    The cast gives null rather than raise, and no zone is applied.
    """
    c = _col(c)
    return F.when(payment_day(c).isNotNull(), c.try_cast("timestamp_ntz"))


def quarter_label(d: Column | str) -> Column:
    """``'Q1'`` .. ``'Q4'`` for the calendar quarter of a date."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def calendar_year(d: Column | str) -> Column:
    """Calendar year of a date as ``bigint``; no financial-year shift."""
    return F.year(_col(d)).cast("bigint")


def calendar_quarter(d: Column | str) -> Column:
    """Calendar quarter label of a date."""
    return quarter_label(d)


def window_anchor(day: Column | str, grace_days: int = GRACE_DAYS) -> Column:
    """The day that falls in the same calendar quarter as the payment window's quarter."""
    return F.date_sub(_col(day), grace_days)


def payment_year(day: Column | str, grace_days: int = GRACE_DAYS) -> Column:
    """Year whose payment window contains the day: 1-28 January counts to the year before."""
    return calendar_year(window_anchor(day, grace_days))


def payment_quarter(day: Column | str, grace_days: int = GRACE_DAYS) -> Column:
    """Quarter whose payment window contains the day."""
    return quarter_label(window_anchor(day, grace_days))


def payment_window_start(day: Column | str, grace_days: int = GRACE_DAYS) -> Column:
    """First day, inclusive, of the payment window containing the day."""
    start_of_quarter = F.trunc(window_anchor(day, grace_days), "quarter")
    return F.date_add(start_of_quarter, grace_days)


def payment_window_end(day: Column | str, grace_days: int = GRACE_DAYS) -> Column:
    """Last day, inclusive, of the payment window containing the day."""
    start_of_quarter = F.trunc(window_anchor(day, grace_days), "quarter")
    return F.date_add(F.add_months(start_of_quarter, 3), grace_days - 1)


def quarter_window_bounds(
    day: Column | str, quarter: int, grace_days: int = GRACE_DAYS
) -> tuple[Column, Column]:
    """Bounds of the payment window of ``quarter`` (1-4) for the day's calendar year.

    For Q4 the window reaches into the next year; a day in the first
    ``grace_days`` days of January is tested against the Q4 window that
    opened in the year before, so each day lies in exactly one window.
    """
    day = _col(day)
    year = F.year(day)
    month = 3 * (quarter - 1) + 1
    if quarter == 4:
        year = year - F.when(
            (F.month(day) == 1) & (F.dayofmonth(day) <= grace_days), 1
        ).otherwise(0)
    start = F.date_add(F.make_date(year, F.lit(month), F.lit(1)), grace_days)
    end = F.date_add(F.add_months(F.make_date(year, F.lit(month), F.lit(1)), 3), grace_days - 1)
    return start, end


def in_payment_window(day: Column | str, quarter: int, grace_days: int = GRACE_DAYS) -> Column:
    """True when the day lies in the quarter's payment window, both ends inclusive."""
    start, end = quarter_window_bounds(day, quarter, grace_days)
    return _col(day).between(start, end)

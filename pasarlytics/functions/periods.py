"""Calendar arithmetic for report periods.

Report parameters (``as_of``, a year, a month, a quarter) are plain Python
values, so the period bounds are computed here once and enter the plan as
literals. Catalyst then pushes a closed date range into the Parquet scan
instead of evaluating ``year(date) = ...`` on every row.
"""

from __future__ import annotations

import calendar
import datetime as dt

Range = tuple[dt.date, dt.date]


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by calendar months, clamping to the last day of the target month.

    31 March 2024 minus one month is 29 February 2024.
    """
    index = day.year * 12 + (day.month - 1) + months
    year, month0 = divmod(index, 12)
    last = calendar.monthrange(year, month0 + 1)[1]
    return dt.date(year, month0 + 1, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_range(year: int, month: int) -> Range:
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, 1), dt.date(year, month, last)


def previous_month(year: int, month: int) -> tuple[int, int]:
    return (year - 1, 12) if month == 1 else (year, month - 1)


def quarter_of(day: dt.date) -> int:
    return (day.month - 1) // 3 + 1


def quarter_range(year: int, quarter: int) -> Range:
    first_month = 3 * (quarter - 1) + 1
    return dt.date(year, first_month, 1), month_range(year, first_month + 2)[1]


def previous_quarter(year: int, quarter: int) -> tuple[int, int]:
    return (year - 1, 4) if quarter == 1 else (year, quarter - 1)


def year_range(year: int) -> Range:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def month_to_date(as_of) -> tuple[Range, Range]:
    """This month up to ``as_of`` and the same stretch of the month before."""
    d = as_date(as_of)
    back = add_months(d, -1)
    return (month_start(d), d), (month_start(back), back)


def day_over_day(as_of) -> tuple[Range, Range]:
    d = as_date(as_of)
    p = d - dt.timedelta(days=1)
    return (d, d), (p, p)


def day_vs_days_ago(as_of, days: int = 30) -> tuple[Range, Range]:
    d = as_date(as_of)
    p = d - dt.timedelta(days=days)
    return (d, d), (p, p)


def day_vs_month_ago(as_of) -> tuple[Range, Range]:
    d = as_date(as_of)
    p = add_months(d, -1)
    return (d, d), (p, p)


def month_over_month(year: int, month: int) -> tuple[Range, Range]:
    return month_range(year, month), month_range(*previous_month(year, month))


def quarter_over_quarter(year: int, quarter: int) -> tuple[Range, Range]:
    return quarter_range(year, quarter), quarter_range(*previous_quarter(year, quarter))


def quarter_limit(year: int, as_of) -> int:
    """Last quarter that yearly quarter totals include.

    For a past or future year it is 4. For the year of ``as_of`` it is the
    quarter of the day one calendar month before ``as_of``: 4 in January
    (that day lies in the previous year's December), and a running quarter
    from its second month on.
    """
    d = as_date(as_of)
    if year != d.year:
        return 4
    return quarter_of(add_months(d, -1))


def completed_quarter_count(year: int, as_of) -> int:
    """How many quarters of ``year`` are finished at ``as_of``."""
    d = as_date(as_of)
    if year < d.year:
        return 4
    if year == d.year:
        return quarter_of(d) - 1
    return 0

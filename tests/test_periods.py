"""Calendar arithmetic of report periods."""

import datetime as dt

from pasarlytics.functions import periods as P

D = dt.date


def test_add_months_clamps_to_month_end():
    assert P.add_months(D(2024, 3, 31), -1) == D(2024, 2, 29)
    assert P.add_months(D(2023, 3, 31), -1) == D(2023, 2, 28)
    assert P.add_months(D(2024, 1, 15), -1) == D(2023, 12, 15)
    assert P.add_months(D(2024, 12, 31), 2) == D(2025, 2, 28)


def test_month_to_date_ranges():
    assert P.month_to_date("2024-03-31") == ((D(2024, 3, 1), D(2024, 3, 31)),
                                             (D(2024, 2, 1), D(2024, 2, 29)))
    assert P.month_to_date(D(2024, 11, 15)) == ((D(2024, 11, 1), D(2024, 11, 15)),
                                                (D(2024, 10, 1), D(2024, 10, 15)))


def test_whole_month_and_quarter_wrap_to_previous_year():
    assert P.month_over_month(2024, 1) == ((D(2024, 1, 1), D(2024, 1, 31)),
                                           (D(2023, 12, 1), D(2023, 12, 31)))
    assert P.quarter_over_quarter(2024, 1) == ((D(2024, 1, 1), D(2024, 3, 31)),
                                               (D(2023, 10, 1), D(2023, 12, 31)))
    assert P.quarter_range(2024, 3) == (D(2024, 7, 1), D(2024, 9, 30))


def test_quarter_limit_of_the_running_year():
    assert P.quarter_limit(2024, D(2024, 11, 15)) == 4
    assert P.quarter_limit(2024, D(2024, 5, 20)) == 2
    assert P.quarter_limit(2024, D(2024, 1, 10)) == 4   # a month back is last December
    assert P.quarter_limit(2023, D(2024, 5, 20)) == 4


def test_completed_quarters():
    assert P.completed_quarter_count(2023, D(2024, 11, 15)) == 4
    assert P.completed_quarter_count(2024, D(2024, 11, 15)) == 3
    assert P.completed_quarter_count(2024, D(2024, 1, 2)) == 0
    assert P.completed_quarter_count(2025, D(2024, 11, 15)) == 0


def test_single_day_comparisons():
    assert P.day_over_day("2024-03-01") == ((D(2024, 3, 1),) * 2, (D(2024, 2, 29),) * 2)
    assert P.day_vs_days_ago("2024-03-31") == ((D(2024, 3, 31),) * 2, (D(2024, 3, 1),) * 2)
    assert P.day_vs_month_ago("2024-03-31") == ((D(2024, 3, 31),) * 2, (D(2024, 2, 29),) * 2)

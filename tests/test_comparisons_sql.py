"""Comparison jobs against independent DuckDB statements (outer joins of two periods)."""

import pytest

from pasarlytics.plans import comparisons as C
from tests.support import assert_same_rows, duck

CASES = [
    (C.run_compare_periods, C.COMPARE_PERIODS_SQL),
    (C.run_income_month_to_date, C.INCOME_MONTH_TO_DATE_SQL),
    (C.run_metric_month_to_date, C.METRIC_MONTH_TO_DATE_SQL),
    (C.run_income_day_over_day, C.INCOME_DAY_OVER_DAY_SQL),
    (C.run_metric_day_over_day, C.METRIC_DAY_OVER_DAY_SQL),
    (C.run_income_vs_30_days_ago, C.INCOME_VS_30_DAYS_AGO_SQL),
    (C.run_income_vs_same_day_last_month, C.INCOME_VS_SAME_DAY_LAST_MONTH_SQL),
    (C.run_income_month_over_month, C.INCOME_MONTH_OVER_MONTH_SQL),
    (C.run_metric_month_over_month, C.METRIC_MONTH_OVER_MONTH_SQL),
    (C.run_income_quarter_over_quarter, C.INCOME_QUARTER_OVER_QUARTER_SQL),
    (C.run_with_total, C.WITH_TOTAL_SQL),
    (C.run_compare_frames, C.COMPARE_FRAMES_SQL),
    (C.run_compare_latest_day, C.COMPARE_LATEST_DAY_SQL),
    (C.run_with_money_total, C.WITH_MONEY_TOTAL_SQL),
    (C.run_months_by_income, C.MONTHS_BY_INCOME_SQL),
    (C.run_accounts_by_combined_income, C.ACCOUNTS_BY_COMBINED_INCOME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_matches_report_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(sql, tables))

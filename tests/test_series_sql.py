"""Series, browse and display jobs against DuckDB statements."""

import pytest

from pasarlytics.plans import display as P
from pasarlytics.plans import series as S
from tests.support import assert_same_rows, duck

CASES = [
    (S.run_income_date_range, S.INCOME_DATE_RANGE_SQL),
    (S.run_income_accounts, S.INCOME_ACCOUNTS_SQL),
    (S.run_metric_types, S.METRIC_TYPES_SQL),
    (S.run_income_years, S.INCOME_YEARS_SQL),
    (S.run_daily_income, S.DAILY_INCOME_SQL),
    (S.run_daily_income_by_account, S.DAILY_INCOME_BY_ACCOUNT_SQL),
    (S.run_metric_series, S.METRIC_SERIES_SQL),
    (S.run_daily_metric_total, S.DAILY_METRIC_TOTAL_SQL),
    (S.run_monthly_income, S.MONTHLY_INCOME_SQL),
    (S.run_quarterly_income, S.QUARTERLY_INCOME_SQL),
    (S.run_income_by_marketplace, S.INCOME_BY_MARKETPLACE_SQL),
    (S.run_completed_quarters, S.COMPLETED_QUARTERS_SQL),
    (S.run_completed_years, S.COMPLETED_YEARS_SQL),
    (S.run_browse_income, S.BROWSE_INCOME_SQL),
    (S.run_browse_metrics, S.BROWSE_METRICS_SQL),
    (S.run_list_stores, S.LIST_STORES_SQL),
    (S.run_stores_by_created, S.STORES_BY_CREATED_SQL),
    (P.run_format_income, P.FORMAT_INCOME_SQL),
    (P.run_format_metrics, P.FORMAT_METRICS_SQL),
    (P.run_parse_money, P.PARSE_MONEY_SQL),
    (P.run_period_labels, P.PERIOD_LABELS_SQL),
    (P.run_coerce_dates, P.COERCE_DATES_SQL),
    (P.run_normalize_date_text, P.NORMALIZE_DATE_TEXT_SQL),
    (P.run_coerce_amounts, P.COERCE_AMOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_matches_report_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(sql, tables))


def test_browse_orders_newest_first(spark, tables_01):
    rows = S.run_browse_income(spark, tables_01).collect()
    for a, b in zip(rows, rows[1:]):
        if a.username == b.username:
            assert a.date >= b.date
        else:
            assert a.username < b.username


def test_list_stores_binary_order(spark, tables_01):
    rows = S.run_list_stores(spark, tables_01).collect()
    keys = [(r.username, r.store_name.encode(), r.account_name.encode()) for r in rows]
    assert keys == sorted(keys)

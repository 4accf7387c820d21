"""Register batch jobs, data checks and reports against DuckDB statements."""

import pytest

from pasarlytics.plans import quality as Q
from pasarlytics.plans import register as R
from pasarlytics.plans import reports as P
from tests.support import assert_same_rows, duck

CASES = [
    (R.run_add_stores, R.ADD_STORES_SQL),
    (R.run_rename_stores, R.RENAME_STORES_SQL),
    (R.run_delete_stores, R.DELETE_STORES_SQL),
    (R.run_store_edit_log, R.STORE_EDIT_LOG_SQL),
    (R.run_store_delete_log, R.STORE_DELETE_LOG_SQL),
    (Q.run_load_check_tables, Q.LOAD_CHECK_TABLES_SQL),
    (Q.run_orphan_income, Q.ORPHAN_INCOME_SQL),
    (Q.run_duplicate_store_ids, Q.DUPLICATE_STORE_IDS_SQL),
    (Q.run_store_activity_summary, Q.STORE_ACTIVITY_SUMMARY_SQL),
    (Q.run_account_daily_scorecard, Q.ACCOUNT_DAILY_SCORECARD_SQL),
    (P.run_overview_report, P.OVERVIEW_REPORT_SQL),
    (P.run_current_month_report, P.CURRENT_MONTH_REPORT_SQL),
    (P.run_monthly_report, P.MONTHLY_REPORT_SQL),
    (P.run_quarterly_report, P.QUARTERLY_REPORT_SQL),
    (P.run_export_report, P.EXPORT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_matches_report_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(sql, tables))

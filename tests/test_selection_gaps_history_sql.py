"""Reports by year and selection, gaps, restatements and load outcomes against DuckDB statements."""

import re

import pytest

from pasarlytics.plans import comparisons as C
from pasarlytics.plans import ingest as I
from pasarlytics.plans import loads as L
from pasarlytics.plans import quality as Q
from pasarlytics.plans import reports as R
from pasarlytics.plans import series as S
from tests.support import assert_same_rows, duck

CASES = [
    (L.run_ingest_status_history, L.INGEST_STATUS_HISTORY_SQL),
    (I.run_restated_months, I.RESTATED_MONTHS_SQL),
    (R.run_yearly_report, R.YEARLY_REPORT_SQL),
    (R.run_overview_for_selection, R.OVERVIEW_FOR_SELECTION_SQL),
    (Q.run_income_gaps, Q.INCOME_GAPS_SQL),
    (S.run_metric_series_overview, S.METRIC_SERIES_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(sql, tables))


@pytest.mark.parametrize("job", [C.run_income_month_over_month, C.run_compare_frames,
                                 C.run_accounts_by_combined_income, R.run_monthly_report])
def test_no_task_holds_a_whole_tenant(spark, tables_01, job):
    """No window over all accounts of a tenant."""
    plan = job(spark, tables_01)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"windowspecdefinition\(username#\d+, (specified|combined)", plan)

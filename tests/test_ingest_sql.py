"""Ingestion jobs against an independent DuckDB decode of the landed files."""

import pytest

from pasarlytics.plans import ingest as I
from tests.support import assert_same_rows, duck

CASES = [
    (I.run_promote_header, I.PROMOTE_HEADER_SQL),
    (I.run_shopee_daily_income, I.SHOPEE_DAILY_INCOME_SQL),
    (I.run_tokopedia_daily_income, I.TOKOPEDIA_DAILY_INCOME_SQL),
    (I.run_tiktok_daily_income, I.TIKTOK_DAILY_INCOME_SQL),
    (I.run_ingest_status, I.INGEST_STATUS_SQL),
    (I.run_ingest_settlements, I.INGEST_SETTLEMENTS_SQL),
    (I.run_ingest_summary, I.INGEST_SUMMARY_SQL),
    (I.run_income_overrides, I.INCOME_OVERRIDES_SQL),
    (I.run_upsert_income, I.UPSERT_INCOME_SQL),
    (I.run_load_settlement_batch, I.LOAD_SETTLEMENT_BATCH_SQL),
    (I.run_backfill_income, I.BACKFILL_INCOME_SQL),
    (I.run_late_settlement_days, I.LATE_SETTLEMENT_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_matches_report_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(sql, tables))

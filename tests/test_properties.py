"""Laws the jobs keep on real table sets: idempotence, tenant isolation, agreement of series."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from pasarlytics.operators import compare, income_merge, series
from pasarlytics.plans import ingest, reports
from pasarlytics.sources.tables import Tables
from tests.support import assert_same_rows


def test_upsert_is_idempotent(spark, tables_01):
    t = Tables(spark, tables_01)
    staged = ingest.batch_of(spark, tables_01).settlements().cache()
    once = income_merge.upsert_income(t.income(), staged).cache()
    twice = income_merge.upsert_income(once, staged)
    assert_same_rows(twice, once.toPandas())
    # Row count is the stored rows plus the new keys.
    new_keys = (income_merge.winning_days(staged).select(*income_merge.DAY_KEY)
                .join(t.income().select(*income_merge.DAY_KEY), income_merge.DAY_KEY, "left_anti"))
    assert once.count() == t.income().count() + new_keys.count()


def test_other_tenants_never_change(spark, tables_01):
    t = Tables(spark, tables_01)
    income = t.income()
    tenant = income.select("username").first()[0]
    staged = ingest.batch_of(spark, tables_01).settlements().where(F.col("username") == tenant)
    merged = income_merge.upsert_income(income, staged).where(F.col("username") != tenant)
    assert_same_rows(merged.select(*income_merge.INCOME_COLUMNS),
                     income.where(F.col("username") != tenant).toPandas())


def test_daily_monthly_quarterly_agree(spark, tables_01):
    income = Tables(spark, tables_01).income()
    daily = series.daily_income(income, "2023-01-01", "2023-12-31") \
        .groupBy("username").agg(F.sum("net_income").alias("d"))
    monthly = series.monthly_income(income, 2023).groupBy("username") \
        .agg(F.sum("net_income").alias("m"))
    quarterly = series.quarterly_income(income, 2023, dt.date(2024, 11, 15)) \
        .groupBy("username").agg(F.sum("net_income").alias("q"))
    rows = daily.join(monthly, "username").join(quarterly, "username").collect()
    assert rows and all(r.d == r.m == r.q for r in rows)


def test_partition_count_never_changes_results(spark, tables_01):
    income = Tables(spark, tables_01).income()
    base = compare.income_month_to_date(income, "2024-11-15").toPandas()
    for n in (1, 3, 17):
        assert_same_rows(compare.income_month_to_date(income.repartition(n), "2024-11-15"),
                         base)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_ranges_reach_the_scan(spark, tables_01):
    plan = _plan(compare.income_month_to_date(Tables(spark, tables_01).income(), "2024-11-15"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2024-11-01)" in plan


def test_report_plans_run_without_python(spark, tables_01):
    t = Tables(spark, tables_01)
    for df in (reports.current_month_report(t.income(), t.metrics(), "2024-11-15"),
               reports.monthly_report(t.income(), t.metrics(), 2024, 10),
               reports.overview_report(t.income(), t.metrics())):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_tenant_filter_equals_filtered_result(spark, tables_01):
    from pasarlytics.plans import comparisons
    from pasarlytics.plans import ingest as ingest_jobs

    tenant = Tables(spark, tables_01).income().select("username").first()[0]
    scoped = Tables(spark, tables_01, tenants=[tenant])
    for job in (comparisons.run_income_month_to_date, ingest_jobs.run_ingest_status,
                reports.run_current_month_report):
        full = job(spark, tables_01).where(F.col("username") == tenant)
        assert_same_rows(job(spark, scoped), full.toPandas())
    plan = _plan(comparisons.run_income_month_to_date(spark, scoped))
    assert f"In(username, [{tenant}])" in plan or "EqualTo(username" in plan

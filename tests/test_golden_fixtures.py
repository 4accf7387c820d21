"""Hand-sized cases: a few invented rows whose comparisons are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pasarlytics import schemas
from pasarlytics.operators import compare, series, totals
from pasarlytics.operators.quality import approx_daily_income_percentiles

AS_OF = dt.date(2024, 3, 31)

# Invented income rows: (username, store_account_id, date, net_income).
INCOME = [
    ("u1", "shopee_a", "2023-12-31", 400), ("u1", "shopee_a", "2024-02-01", 100),
    ("u1", "shopee_a", "2024-02-29", 100), ("u1", "shopee_a", "2024-03-01", 50),
    ("u1", "shopee_a", "2024-03-30", 100), ("u1", "shopee_a", "2024-03-31", 150),
    ("u1", "shopee_z", "2024-03-01", 10), ("u1", "shopee_z", "2024-03-31", -10),
    ("u1", "tiktok_b", "2024-03-31", 80), ("u1", "tokopedia_c", "2024-02-29", -40),
    ("u2", "shopee_a", "2024-03-31", 999),
]


@pytest.fixture(scope="module")
def income(spark):
    rows = [(f"id{i}", u, dt.date.fromisoformat(d), a, a.split("_")[0], a.split("_")[1],
             Decimal(v)) for i, (u, a, d, v) in enumerate(INCOME)]
    return spark.createDataFrame(rows, schemas.INCOME)


def table(df, *cols):
    return {r.store_account_id: tuple(None if r[c] is None else float(r[c]) for c in cols)
            for r in df.where(F.col("username") == "u1").collect()}


VALUES = ("current_value", "previous_value", "diff", "diff_pct")


def test_month_to_date(income):
    assert table(compare.income_month_to_date(income, AS_OF), *VALUES) == {
        "shopee_a": (300, 200, 100, 50), "tiktok_b": (80, 0, 80, 0),
        "tokopedia_c": (0, -40, 40, -100)}


def test_day_over_day(income):
    assert table(compare.income_day_over_day(income, AS_OF), *VALUES) == {
        "shopee_a": (150, 100, 50, 50), "shopee_z": (-10, 0, -10, 0), "tiktok_b": (80, 0, 80, 0)}


def test_thirty_days_ago(income):
    assert table(compare.income_vs_30_days_ago(income, AS_OF), *VALUES) == {
        "shopee_a": (150, 50, 100, 200), "shopee_z": (-10, 10, -20, -200),
        "tiktok_b": (80, 0, 80, 0)}


def test_same_day_last_month(income):
    assert table(compare.income_vs_same_day_last_month(income, AS_OF), *VALUES) == {
        "shopee_a": (150, 100, 50, 50), "shopee_z": (-10, 0, -10, None),
        "tiktok_b": (80, 0, 80, None)}


def test_month_over_month(income):
    assert table(compare.income_month_over_month(income, 2024, 2), *VALUES) == {
        "shopee_a": (200, 0, 200, 0), "tokopedia_c": (-40, 0, -40, 0)}
    # April has no rows, so no tenant qualifies even though March has rows.
    assert compare.income_month_over_month(income, 2024, 4).count() == 0


def test_quarter_over_quarter_with_total(income):
    got = table(compare.income_quarter_over_quarter(income, 2024, 1), *VALUES)
    assert got == {"shopee_a": (500, 400, 100, 25), "shopee_z": (0, 0, 0, None),
                   "tiktok_b": (80, 0, 80, None), "tokopedia_c": (-40, 0, -40, None),
                   "Total": (540, 400, 140, 35)}


def test_total_row_of_month_to_date(income):
    got = table(totals.with_total(compare.income_month_to_date(income, AS_OF)), *VALUES)
    assert got["Total"] == (380, 160, 220, 137.5)


def test_quarter_limit_and_completed_quarters(spark, income):
    assert {r.quarter for r in series.quarterly_income(income, 2024, "2024-05-20").collect()} \
        == {1}
    done = series.completed_quarters(income, "2024-05-20").where("username = 'u1'").collect()
    assert sorted((r.year, r.quarter) for r in done) == [(2023, 1), (2023, 2), (2023, 3),
                                                         (2023, 4), (2024, 1)]


def test_percentiles_within_one_percent_of_rank(spark, tables_01):
    from pasarlytics.sources.tables import Tables

    income = Tables(spark, tables_01).income()
    got = approx_daily_income_percentiles(income).collect()
    daily = (income.groupBy("username", "store_account_id", "date")
             .agg(F.sum("net_income").alias("v"))
             .withColumn("month", F.trunc("date", "month")).toPandas())
    for r in got:
        vals = sorted(daily[(daily.username == r.username) & (daily.month == r.month)].v)
        assert len(vals) == r.n
        tol = max(1, 0.01 * r.n)
        for p, value in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = next(i for i, v in enumerate(vals, 1) if i >= p * r.n)
            ranks = [i for i, v in enumerate(vals, 1) if v == value]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= tol

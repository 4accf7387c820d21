"""Catalog-backed tables and display text."""

from pyspark.sql import functions as F

from pasarlytics.functions import display
from pasarlytics.sources.tables import Tables, read_table


def test_catalog_tables_read_like_parquet(spark, tables_01):
    parquet = Tables(spark, tables_01)
    parquet.income().createOrReplaceTempView("income_days")
    from_catalog = read_table(spark, "catalog:", "income_days")
    assert from_catalog.schema == parquet.income().schema
    assert from_catalog.count() == parquet.income().count()


def test_display_text(spark):
    df = spark.createDataFrame([(1234.5, 1234.5, "Penjualan"), (-1234.0, 1235.5, "Pengunjung")],
                               "amount double, pct double, type string")
    rows = df.select(display.rupiah(F.col("amount").cast("decimal(18,2)")).alias("r"),
                     display.percent_text(F.col("pct")).alias("p"),
                     display.plain_percent_text(F.col("pct")).alias("q"),
                     display.metric_text(F.col("amount").cast("decimal(18,2)"),
                                         F.col("type")).alias("m")).collect()
    assert [tuple(r) for r in rows] == [("Rp1,234", "1,234.50%", "1234.50%", "Rp1,234"),
                                        ("Rp-1,234", "1,235.50%", "1235.50%", "-1,234")]


def test_parse_rupiah_round_trip(spark):
    df = spark.createDataFrame([("Rp1,234",), ("Rp-1,234",), ("Rp1.5",), ("1,000",), ("x",)],
                               "text string")
    got = [r.a for r in df.select(display.parse_rupiah(F.col("text")).alias("a")).collect()]
    assert [None if g is None else int(g) for g in got] == [1234, -1234, None, 1000, None]


def test_parsed_rupiah_equals_amount_rounded_half_even(spark, tables_01):
    from pasarlytics.operators import compare
    from pasarlytics.plans.display import format_income

    comparison = compare.income_month_to_date(Tables(spark, tables_01).income(), "2024-11-15")
    shown = format_income(comparison).join(comparison, ["username", "store_account_id"])
    for text, amount in (("current_text", "current_value"), ("previous_text", "previous_value"),
                         ("diff_text", "diff")):
        bad = shown.where(display.parse_rupiah(F.col(text)) != F.bround(F.col(amount), 0))
        assert bad.count() == 0

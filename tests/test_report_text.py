"""Report tables as text: against a DuckDB statement, and written out by hand for halves, minus signs and zeros."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pasarlytics.functions import display
from pasarlytics.plans import report_text
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("which", ["tables_01", "tables_odd"])
def test_all_tables_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(report_text.run_report_display(spark, tables), duck(report_text.REPORT_DISPLAY_SQL, tables))


def test_percents_are_rounded_as_exact_quotients(spark):
    cases = [("1.00", "800.00", "0.12%"), ("3.00", "800.00", "0.38%"), ("5.35", "200.00", "2.68%"), ("2.01", "200.00", "1.00%"),
             ("-1.00", "800.00", "-0.12%"), ("-0.01", "90000.00", "-0.00%"), ("0.00", "-5.00", "0.00%"), ("7.00", "-7.00", "-100.00%"),
             ("12345.00", "10.00", "123450.00%"), ("99999999999999.99", "0.01", "999999999999999900.00%"), ("5.00", "0.00", None)]
    rows = [(Decimal(diff), Decimal(base), None if text is None else 1.0) for diff, base, text in cases]
    frame = spark.createDataFrame(rows, "diff decimal(38,2), base decimal(38,2), pct double").coalesce(1)
    plain, separated = (display.exact_percent_text(F.col("diff"), F.col("base"), F.col("pct"), F.lit(on)) for on in (False, True))
    found = frame.select(plain, separated).collect()
    assert [row[0] for row in found] == [text for _, _, text in cases]
    assert found[8][1] == "123,450.00%"


def test_each_table_has_its_own_form(spark):
    def table(schema, *rows):
        return spark.createDataFrame([(*row[:-4], *map(Decimal, row[-4:-1]), row[-1]) for row in rows],
                                     f"section string, username string, store_account_id string, {schema}current_value "
                                     "decimal(38,2), previous_value decimal(38,2), diff decimal(38,2), diff_pct double")

    total = "is_total boolean, "
    current = table(total, ("income_mtd", "u", "a", False, "12345.50", "0.50", "12345.00", 2469000.0),
                    ("income_mtd", "u", "Total", True, "12345.50", "0.50", "12345.00", 2469000.0),
                    ("Pengunjung_mtd", "u", "a", False, "0.00", "0.70", "-0.70", -100.0),
                    ("Penjualan_dod", "u", "a", False, "1999.99", "0.00", "1999.99", 0.0),
                    ("income_same_day", "u", "a", False, "-0.30", "0.00", "-0.30", None))
    monthly = table("", ("income_mom", "u", "a", "1.50", "0.10", "1.40", 1400.0), ("monthly", "u", None, "0", "0", "0", None))
    quarterly = table(total, ("qoq", "u", "Total", True, "-2500.50", "-100.00", "-2400.50", 2400.5))
    found = {tuple(row) for row in report_text.report_display(current, monthly, quarterly).collect()}
    assert found == {
        ("current_month", "income_mtd", "u", "a", False, "Rp12,346", "Rp0", "Rp12,345", "2,469,000.00%"),
        ("current_month", "income_mtd", "u", "Total", True, "Rp12,346", "Rp0", "Rp12,345", "2469000.00%"),
        ("current_month", "Pengunjung_mtd", "u", "a", False, "0", "0", "0", "-100.00%"),
        ("current_month", "Penjualan_dod", "u", "a", False, "Rp1,999", "Rp0", "Rp1,999", "0.00%"),
        ("current_month", "income_same_day", "u", "a", False, "Rp-0", "Rp0", "Rp-0", None),
        ("monthly", "income_mom", "u", "a", False, "Rp2", "Rp0", "Rp1", "1,400.00%"),
        ("quarterly", "qoq", "u", "Total", True, "Rp-2,500", "Rp-100", "Rp-2,400", "2,400.50%")}

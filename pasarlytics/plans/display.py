"""Display and text-coercion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.functions import coerce, display
from pasarlytics.operators import compare
from pasarlytics.plans import defaults as D
from pasarlytics.plans.comparisons import INCOME_MONTH_TO_DATE_SQL
from pasarlytics.sources.tables import tables_of


def format_income(comparison: DataFrame) -> DataFrame:
    """A comparison table as display text: rupiah amounts and percent text."""
    return comparison.select(
        "username", "store_account_id",
        display.rupiah(F.col("current_value")).alias("current_text"),
        display.rupiah(F.col("previous_value")).alias("previous_text"),
        display.rupiah(F.col("diff")).alias("diff_text"),
        display.percent_text(F.col("diff_pct")).alias("pct_text"))


def run_format_income(spark: SparkSession, tables_dir: str, as_of=D.REPORT_DATE) -> DataFrame:
    return format_income(compare.income_month_to_date(tables_of(spark, tables_dir).income(), as_of))


def run_format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of each distinct (type, value) entered."""
    values = (tables_of(spark, tables_dir).metrics().where(F.col("value").isNotNull())
              .select("type", "value").distinct())
    return values.withColumn("text", display.metric_text(F.col("value"), F.col("type")))


def run_parse_money(spark: SparkSession, tables_dir: str, as_of=D.REPORT_DATE) -> DataFrame:
    """Rupiah texts of the month-to-date display read back into numbers."""
    shown = run_format_income(spark, tables_dir, as_of)
    texts = (shown.select(F.explode(F.array("current_text", "previous_text", "diff_text"))
                          .alias("text"))
             .where(F.col("text").isNotNull()).distinct())
    return texts.withColumn("amount", display.parse_rupiah(F.col("text")))


def run_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and quarter labels, with and without year, for every income month."""
    months = (tables_of(spark, tables_dir).income().where(F.col("date").isNotNull())
              .select(F.trunc("date", "month").alias("month")).distinct())
    m = F.col("month")
    return months.select("month", display.month_name(m).alias("month_name"),
                         display.month_year(m).alias("month_year"),
                         display.quarter_label(m).alias("quarter_label"),
                         display.quarter_year(m).alias("quarter_year"))


def distinct_cell_texts(sheet_rows: DataFrame) -> DataFrame:
    """Every distinct non-null cell text of the decoded sheets."""
    return (sheet_rows.select(F.explode("cells").alias("text"))
            .where(F.col("text").isNotNull()).distinct())


def run_coerce_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cell text with its money amount, null unless a plain number."""
    texts = distinct_cell_texts(tables_of(spark, tables_dir).sheet_rows())
    return texts.withColumn("amount", coerce.coerce_amount(F.col("text")))


def run_coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cell text with its settlement date, null unless a known layout."""
    texts = distinct_cell_texts(tables_of(spark, tables_dir).sheet_rows())
    return texts.withColumn("date", coerce.settlement_date(F.col("text")))


def run_normalize_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cell text rewritten as MM/dd/yyyy when in a known layout."""
    texts = distinct_cell_texts(tables_of(spark, tables_dir).sheet_rows())
    return texts.withColumn("normalized", coerce.normalize_date_text(F.col("text")))


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statements stating what the display and coercion jobs return.

_CELLS = "SELECT DISTINCT c AS text FROM (SELECT unnest(cells) AS c FROM sheet_rows) WHERE c IS NOT NULL"

FORMAT_INCOME_SQL = f"""
WITH a AS ({INCOME_MONTH_TO_DATE_SQL})
SELECT username, store_account_id,
       'Rp' || format('{{:,}}', CAST(round_even(current_value, 0) AS HUGEINT)) AS current_text,
       'Rp' || format('{{:,}}', CAST(round_even(previous_value, 0) AS HUGEINT)) AS previous_text,
       'Rp' || format('{{:,}}', CAST(round_even(diff, 0) AS HUGEINT)) AS diff_text,
       format('{{:,.2f}}', round_even(diff_pct, 2)) || '%' AS pct_text
FROM a
"""
FORMAT_METRICS_SQL = """
SELECT DISTINCT type, value,
       CASE WHEN type = 'Penjualan' THEN 'Rp' ELSE '' END
         || format('{:,}', CAST(trunc(value) AS BIGINT)) AS text
FROM admin_metrics WHERE value IS NOT NULL
"""
PERIOD_LABELS_SQL = """
SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month,
       strftime(date, '%B') AS month_name, strftime(date, '%B %Y') AS month_year,
       'Q' || quarter(date) AS quarter_label, 'Q' || quarter(date) || ' ' || year(date) AS quarter_year
FROM income_days WHERE date IS NOT NULL
"""
COERCE_DATES_SQL = f"""
SELECT text,
       CASE WHEN regexp_full_match(text,
         '[0-9]{{4}}(-[0-9]{{2}}-[0-9]{{2}}|/[0-9]{{2}}/[0-9]{{2}})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
       THEN CAST(try_strptime(replace(substr(text, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS date
FROM ({_CELLS})
"""
NORMALIZE_DATE_TEXT_SQL = f"""
SELECT text,
       CASE WHEN regexp_full_match(text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
              THEN strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%m/%d/%Y')
            WHEN regexp_full_match(text, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
              THEN strftime(try_strptime(text, '%Y/%m/%d'), '%m/%d/%Y') END AS normalized
FROM ({_CELLS})
"""
COERCE_AMOUNTS_SQL = f"""
SELECT text,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(text AS DECIMAL(18,2)) END AS amount
FROM ({_CELLS})
"""
PARSE_MONEY_SQL = f"""
WITH f AS ({FORMAT_INCOME_SQL}),
t AS (SELECT DISTINCT unnest([current_text, previous_text, diff_text]) AS text FROM f)
SELECT text,
       CASE WHEN regexp_full_match(replace(regexp_replace(text, '^Rp', ''), ',', ''), '-?[0-9]+')
       THEN CAST(replace(regexp_replace(text, '^Rp', ''), ',', '') AS DECIMAL(38,0)) END AS amount
FROM t WHERE text IS NOT NULL
"""

"""Report jobs for every tenant at once.

Each report is a stack of sections with a ``section`` column. Sections that
compare periods share their scans: the current-month report reads income and
metrics once each and computes every comparison's sums in one conditional
aggregate per table; each section is then a projection of that aggregate,
and Spark reuses the aggregate's shuffle for all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.functions import periods
from pasarlytics.operators import compare, series
from pasarlytics.functions.arith import money, percent_change
from pasarlytics.operators.compare import ACCOUNT, ACCOUNT_TYPE
from pasarlytics.operators.tenants import join_tenants
from pasarlytics.operators.totals import with_total
from pasarlytics.plans import defaults as D
from pasarlytics.schemas import MONEY_SUM
from pasarlytics.session import run_dir, work_dir
from pasarlytics.sources.tables import tables_of


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def multi_period_sums(facts: DataFrame, specs: dict[str, tuple], value: str,
                      keys: Sequence[str]) -> DataFrame:
    """One aggregate holding the current/previous sums of several comparisons.

    ``specs`` maps a name to (current range, previous range). For each name
    the result has ``<name>_cur`` and ``<name>_prev`` (sums), ``<name>_n``
    (rows in the current range) and ``<name>_rows`` (rows in either range).
    The scan keeps rows inside any of the ranges.
    """
    def inside(rng):
        return F.col("date").between(F.lit(rng[0]), F.lit(rng[1]))

    any_range = None
    aggs = []
    for name, (cur, prev) in specs.items():
        for rng in (cur, prev):
            any_range = inside(rng) if any_range is None else any_range | inside(rng)
        aggs += [F.sum(F.when(inside(cur), F.col(value))).alias(f"{name}_cur"),
                 F.sum(F.when(inside(prev), F.col(value))).alias(f"{name}_prev"),
                 F.count_if(inside(cur)).alias(f"{name}_n"),
                 F.count_if(inside(cur) | inside(prev)).alias(f"{name}_rows")]
    rows = facts.where(any_range)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(*aggs)


def _sections(sums: DataFrame, keys: Sequence[str], rules: dict[str, dict],
              label=None) -> DataFrame:
    """All comparisons of a multi-period aggregate, one row per key and section.

    Each aggregated row is exploded into one struct per comparison, so every
    section is read from the same aggregate (and the same shuffle); the rules
    of each section then apply per row. ``rules`` maps a comparison name to
    ``keep`` (``either`` or ``current``), ``drop_zero`` and ``zero_base``.
    ``label`` turns the comparison name into the section label (a Column).
    """
    parts = [F.struct(F.lit(name).alias("_name"), F.col(f"{name}_cur").alias("_cur"),
                      F.col(f"{name}_prev").alias("_prev"), F.col(f"{name}_n").alias("_n_cur"),
                      F.col(f"{name}_rows").alias("_rows")) for name in rules]
    rows = (sums.select(*keys, F.explode(F.array(*parts)).alias("_s"))
            .select(*keys, "_s.*").where(F.col("_rows") > 0))
    name = F.col("_name")

    def per_section(pick):
        expr = None
        for n, r in rules.items():
            expr = (F.when(name == n, pick(r)) if expr is None
                    else expr.when(name == n, pick(r)))
        return expr

    keep = per_section(lambda r: (F.col("_n_cur") > 0) if r.get("keep") == "current"
                       else F.lit(True))
    cur, prev = money(F.col("_cur")), money(F.col("_prev"))
    out = (rows.where(keep)
           .select(*keys, name.alias("_name"), cur.alias("current_value"),
                   prev.alias("previous_value"), (cur - prev).cast(MONEY_SUM).alias("diff")))
    both_zero = (F.col("current_value") == 0) & (F.col("previous_value") == 0)
    drop = per_section(lambda r: both_zero if r.get("drop_zero") else F.lit(False))
    pct = per_section(lambda r: percent_change(F.col("diff"), F.col("previous_value"),
                                               r.get("zero_base", "zero")))
    section = label if label is not None else name
    return (out.where(~drop).withColumn("diff_pct", pct)
            .withColumn("section", section).drop("_name"))


def current_month_report(income: DataFrame, metrics: DataFrame, as_of,
                         types: Sequence[str] = D.REPORT_METRICS) -> DataFrame:
    """Eight comparison tables for the month of ``as_of``, each with a total row.

    Sections: income_mtd, income_same_day, and ``<type>_mtd`` / ``<type>_dod``
    for each metric type. Income and metrics are each read and aggregated
    once; totals are per section and tenant, with the percent recomputed from
    the summed amounts.
    """
    mtd = periods.month_to_date(as_of)
    same_day = periods.day_vs_month_ago(as_of)
    dod = periods.day_over_day(as_of)
    inc = multi_period_sums(income, {"mtd": mtd, "same_day": same_day}, "net_income", ACCOUNT)
    met = multi_period_sums(metrics.where(F.col("type").isin(list(types))),
                            {"mtd": mtd, "dod": dod}, "value", ACCOUNT_TYPE)
    income_rows = _sections(
        inc, ACCOUNT,
        {"mtd": {"drop_zero": True}, "same_day": {"keep": "current", "zero_base": "fill"}},
        label=F.concat(F.lit("income_"), F.col("_name")))
    metric_rows = _sections(
        met, ACCOUNT_TYPE, {"mtd": {"drop_zero": True}, "dod": {"drop_zero": True}},
        label=F.concat(F.col("type"), F.lit("_"), F.col("_name"))).drop("type")
    accounts = income_rows.unionByName(metric_rows)
    out = with_total(accounts, group=("section", "username"), zero_base="fill")
    return out.select("section", "username", "store_account_id", "is_total", "current_value",
                      "previous_value", "diff", "diff_pct")


def monthly_report(income: DataFrame, metrics: DataFrame, year: int, month: int,
                   types: Sequence[str] = D.REPORT_METRICS) -> DataFrame:
    """Income per month of ``year``, the month against the one before, and metrics.

    Sections: ``monthly`` (monthly income, comparison columns null),
    ``income_mom`` and one section per metric type (month null). Only tenants
    with income in ``year`` get rows.
    """
    monthly = series.monthly_income(income, year)
    tenants = monthly.select("username").distinct()
    mom = compare.income_month_over_month(income, year, month)
    metric = compare.metric_month_over_month(metrics, year, month, types)
    parts = [
        monthly.withColumn("section", F.lit("monthly"))
        .withColumn("store_account_id", F.lit(None).cast("string")),
        mom.withColumn("section", F.lit("income_mom")),
        metric.withColumn("section", F.col("type")).drop("type"),
    ]
    columns = ["section", "username", "store_account_id", "month", "net_income",
               "current_value", "previous_value", "diff", "diff_pct"]
    return join_tenants(_stack(parts), tenants).select(*_typed(columns))


def quarterly_report(income: DataFrame, year: int, quarter: int, as_of) -> DataFrame:
    """Income per quarter of ``year`` and the chosen quarter against the one before.

    Only finished quarters are offered; for any other quarter the report is
    empty. Only tenants with quarterly income in ``year`` get rows.
    """
    quarterly = series.quarterly_income(income, year, as_of)
    columns = ["section", "username", "store_account_id", "is_total", "quarter", "net_income",
               "current_value", "previous_value", "diff", "diff_pct"]
    tenants = quarterly.select("username").distinct()
    qoq = compare.income_quarter_over_quarter(income, year, quarter)
    parts = [
        quarterly.withColumn("section", F.lit("quarterly"))
        .withColumn("store_account_id", F.lit(None).cast("string"))
        .withColumn("is_total", F.lit(False)),
        qoq.withColumn("section", F.lit("qoq")),
    ]
    out = join_tenants(_stack(parts), tenants).select(*_typed(columns))
    offered = 1 <= quarter <= periods.completed_quarter_count(year, as_of)
    return out if offered else out.where(F.lit(False))


def yearly_report(income: DataFrame, year: int, as_of) -> DataFrame:
    """Income per year up to ``year``, and ``year`` against the one before for each account.

    Only finished years are offered; for any other year the report is empty. Only
    tenants with income in ``year`` get rows.
    """
    current, previous = periods.year_range(year), periods.year_range(year - 1)
    years = (income.where(F.col("date") <= F.lit(current[1]))
             .groupBy("username", F.year("date").alias("year"))
             .agg(F.sum("net_income").cast(MONEY_SUM).alias("net_income")))
    # At most one row per tenant and year on either side.
    yearly = years.join(years.where(F.col("year") == year).select("username"), "username", "left_semi")
    accounts = compare.compare_periods(income, current, previous, zero_base="null",
                                       round_pct="half_even", tenant_guard=True)
    parts = [
        yearly.withColumn("section", F.lit("yearly"))
        .withColumn("store_account_id", F.lit(None).cast("string"))
        .withColumn("is_total", F.lit(False)),
        with_total(accounts, zero_base="null").withColumn("section", F.lit("yoy")),
    ]
    columns = ["section", "username", "store_account_id", "is_total", "year", "net_income",
               "current_value", "previous_value", "diff", "diff_pct"]
    out = _stack(parts).select(*_typed(columns))
    return out if year < periods.as_date(as_of).year else out.where(F.lit(False))


_REPORT_TYPES = {"section": "string", "username": "string", "store_account_id": "string",
                 "is_total": "boolean", "quarter": "int", "year": "int", "month": "date",
                 "net_income": "decimal(38,2)", "current_value": "decimal(38,2)",
                 "previous_value": "decimal(38,2)", "diff": "decimal(38,2)",
                 "diff_pct": "double"}


def _typed(columns):
    return [F.col(c).cast(_REPORT_TYPES[c]).alias(c) for c in columns]


def overview_report(income: DataFrame, metrics: DataFrame,
                    types: Sequence[str] = D.REPORT_METRICS, start=None, end=None,
                    accounts: Sequence[str] | None = None) -> DataFrame:
    """Daily total income, income per account and metric series per tenant.

    The range of every section is the tenant's own first to last income
    date, within ``start`` and ``end`` where given. ``accounts`` selects rows of
    store income and metrics; total income always covers all accounts.

    Income is read and summed once, per account and day; the daily totals and
    the tenants' ranges come from those sums. Metric rows are joined to the
    months of each tenant's range and then kept when their date lies inside it.
    """
    def in_range(df: DataFrame) -> DataFrame:
        for given, beyond in ((start, F.col("date") < F.lit(start)), (end, F.col("date") > F.lit(end))):
            df = df.where(~beyond) if given is not None else df
        return df

    def selected(df: DataFrame) -> DataFrame:
        return df.where(F.col("store_account_id").isin(list(accounts))) if accounts else df

    days = (in_range(income).groupBy("username", "store_account_id", "date")
            .agg(F.sum("net_income").cast(MONEY_SUM).alias("value")))
    total = (days.groupBy("username", "date").agg(F.sum("value").cast(MONEY_SUM).alias("value"))
             .withColumn("store_account_id", F.lit(None).cast("string"))
             .withColumn("section", F.lit("total_income")))
    by_account = selected(days).withColumn("section", F.lit("store_income"))
    bounds = series.income_date_range(days).where(F.col("first_date").isNotNull())
    # One row per tenant and month of its range (tenants x calendar months):
    # joining on (username, month) spreads a hot tenant's metric rows over
    # its months instead of gathering them under one key.
    months = bounds.select(
        "username", "first_date", "last_date",
        F.explode(F.sequence(F.trunc("first_date", "month"), F.trunc("last_date", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    metric = (selected(in_range(metrics.where(F.col("type").isin(list(types)))))
              .withColumn("month", F.trunc("date", "month"))
              .join(months, ["username", "month"])
              .where(F.col("date").between(F.col("first_date"), F.col("last_date")))
              .select(F.col("type").alias("section"), "username", "store_account_id", "date",
                      F.col("value").cast(MONEY_SUM).alias("value"))
              .distinct())
    return _stack([total, by_account, metric]).select(
        "section", "username", "store_account_id", "date", "value")


def overview_for_selection(income: DataFrame, metrics: DataFrame, selected: DataFrame, start, end,
                           types: Sequence[str] = D.REPORT_METRICS) -> DataFrame:
    """The overview of ``start`` to ``end`` for the accounts each tenant selected.

    ``selected`` holds (username, store_account_id) pairs. A tenant without any sees
    all accounts; total income covers all accounts in any case. Metrics show
    only between the tenant's first and last day of income, as income does by itself.
    """
    picked = selected.select("username", "store_account_id").distinct().withColumn("_picked", F.lit(True))
    tenants = (series.income_date_range(income)
               .join(picked.groupBy("username").agg(F.lit(True).alias("_selects")), "username", "left"))

    def shown(rows: DataFrame) -> DataFrame:
        return (join_tenants(rows, tenants, "inner").join(picked, ["username", "store_account_id"], "left")
                .where((F.col("_selects").isNull() | F.col("_picked"))
                       & F.col("date").between(F.col("first_date"), F.col("last_date"))))

    days = series.daily_income_by_account(income, start, end).withColumnRenamed("net_income", "value")
    total = (days.groupBy("username", "date").agg(F.sum("value").cast(MONEY_SUM).alias("value"))
             .withColumn("section", F.lit("total_income"))
             .withColumn("store_account_id", F.lit(None).cast("string")))
    by_type = series.metric_series_overview(metrics, types, start, end).select(
        F.col("type").alias("section"), "username", "store_account_id", "date",
        F.col("value").cast(MONEY_SUM).alias("value"))
    return _stack([total, shown(days).withColumn("section", F.lit("store_income")), shown(by_type)]).select(
        "section", "username", "store_account_id", "date", "value")


def run_overview_for_selection(spark: SparkSession, tables_dir: str, start=D.SELECTION_START,
                               end=D.SELECTION_END, marketplace: str = D.SELECTED_MARKETPLACE) -> DataFrame:
    """The overview of each tenant's accounts on one marketplace."""
    t = tables_of(spark, tables_dir)
    selected = t.income().where(F.col("store_name") == marketplace)
    return overview_for_selection(t.income(), t.metrics(), selected, start, end)


def run_yearly_report(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR,
                      as_of=D.YEAR_REPORT_DATE) -> DataFrame:
    return yearly_report(tables_of(spark, tables_dir).income(), year, as_of)


def run_overview_report(spark: SparkSession, tables_dir: str, start=None, end=None,
                        accounts: Sequence[str] | None = None) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return overview_report(t.income(), t.metrics(), start=start, end=end, accounts=accounts)


def run_current_month_report(spark: SparkSession, tables_dir: str,
                             as_of=D.REPORT_DATE) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return current_month_report(t.income(), t.metrics(), as_of)


def run_monthly_report(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR,
                       month=D.REPORT_MONTH) -> DataFrame:
    t = tables_of(spark, tables_dir)
    return monthly_report(t.income(), t.metrics(), year, month)


def run_quarterly_report(spark: SparkSession, tables_dir: str, year=D.REPORT_YEAR,
                         quarter=D.REPORT_QUARTER, as_of=D.REPORT_DATE) -> DataFrame:
    return quarterly_report(tables_of(spark, tables_dir).income(), year, quarter, as_of)


# ------------------------------------------------------------------ export

EXPORT_COLUMNS = ["dataset", "username", "store_account_id", "date", "amount"]


def export_datasets(income: DataFrame, start, end, as_of,
                    accounts: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The four exported datasets in the common export layout."""
    def shape(df: DataFrame, name: str, amount: str, with_account: bool, with_date: bool):
        return df.select(
            F.lit(name).alias("dataset"), "username",
            F.col("store_account_id") if with_account else F.lit(None).cast("string"),
            F.col("date") if with_date else F.lit(None).cast("date"),
            F.col(amount).cast(MONEY_SUM).alias("amount")).toDF(*EXPORT_COLUMNS)

    return {
        "total_income": shape(series.daily_income(income, start, end), "total_income",
                              "net_income", False, True),
        "store_income": shape(series.daily_income_by_account(income, start, end, accounts),
                              "store_income", "net_income", True, True),
        "monthly_comparison": shape(compare.income_month_to_date(income, as_of),
                                    "monthly_comparison", "current_value", True, False),
        "todays_income": shape(compare.income_vs_30_days_ago(income, as_of), "todays_income",
                               "current_value", True, False),
    }


def export_report(spark: SparkSession, income: DataFrame, out: str, start, end, as_of,
                  accounts: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write each non-empty dataset to ``<out>/<dataset>_<start>_<end>``; return them stacked.

    Each dataset is checkpointed first, so the emptiness check and the write
    read the same computed rows instead of running the aggregation twice.
    """
    s, e = periods.as_date(start).isoformat(), periods.as_date(end).isoformat()
    work_dir(spark)
    written = []
    for name, df in export_datasets(income, start, end, as_of, accounts).items():
        df = df.checkpoint()
        if df.isEmpty():
            continue
        path = f"{out}/{name}_{s}_{e}"
        df.write.mode("overwrite").format(fmt).option("header", "true").save(path)
        written.append(spark.read.schema(df.schema).format(fmt).option("header", "true").load(path))
    if not written:
        return spark.createDataFrame([], export_datasets(income, start, end, as_of, accounts)
                                     ["total_income"].schema)
    return _stack(written)


def run_export_report(spark: SparkSession, tables_dir: str, start=D.EXPORT_START,
                      end=D.EXPORT_END, as_of=dt.date(2024, 10, 31), accounts=None) -> DataFrame:
    return export_report(spark, tables_of(spark, tables_dir).income(), run_dir(spark, "export_report"),
                         start, end, as_of, accounts)


# ------------------------------------------------------------------ DuckDB statements
# DuckDB statements for the reports, stacked from the single-table statements.

def _report_sql():
    from pasarlytics.plans import comparisons as C
    from pasarlytics.plans import series as S

    metrics = D.REPORT_METRICS

    def section(name: str, sql: str, cols: str) -> str:
        return f"SELECT '{name}' AS section, {cols} FROM ({sql})"

    value_cols = "current_value, previous_value, diff, diff_pct"
    total_cols = f"username, store_account_id, is_total, {value_cols}"
    parts = [
        section("income_mtd", C._with_total_sql(C.INCOME_MONTH_TO_DATE_SQL, "fill"), total_cols),
        section("income_same_day",
                C._with_total_sql(C.INCOME_VS_SAME_DAY_LAST_MONTH_SQL, "fill"), total_cols),
    ]
    for t in metrics:
        for name, bounds in (("mtd", C._MTD), ("dod", C._DOD)):
            acc = C._comparison_sql("admin_metrics", "value", *bounds, types=(t,))
            acc = f"SELECT username, store_account_id, {value_cols} FROM ({acc})"
            parts.append(section(f"{t}_{name}", C._with_total_sql(acc, "fill"), total_cols))
    current_month = "\nUNION ALL\n".join(parts)

    tenants = f"SELECT DISTINCT username FROM ({S.MONTHLY_INCOME_SQL})"
    cmp_cols = "username, store_account_id, NULL::DATE AS month, NULL::DECIMAL(38,2) AS net_income"
    monthly_parts = [
        f"""SELECT 'monthly' AS section, username, NULL::VARCHAR AS store_account_id, month,
        net_income, NULL::DECIMAL(38,2) AS current_value, NULL::DECIMAL(38,2) AS previous_value,
        NULL::DECIMAL(38,2) AS diff, NULL::DOUBLE AS diff_pct FROM ({S.MONTHLY_INCOME_SQL})""",
        section("income_mom", C.INCOME_MONTH_OVER_MONTH_SQL, f"{cmp_cols}, {value_cols}"),
    ]
    for t in metrics:
        acc = C._comparison_sql("admin_metrics", "value", *C._MOM, types=(t,))
        monthly_parts.append(section(t, acc, f"{cmp_cols}, {value_cols}"))
    monthly = (f"SELECT * FROM ({' UNION ALL '.join(monthly_parts)}) "
               f"WHERE username IN ({tenants})")

    offered = 1 <= D.REPORT_QUARTER <= periods.completed_quarter_count(D.REPORT_YEAR,
                                                                        D.REPORT_DATE)
    q_tenants = f"SELECT DISTINCT username FROM ({S.QUARTERLY_INCOME_SQL})"
    quarterly = f"""
SELECT * FROM (
  SELECT 'quarterly' AS section, username, NULL::VARCHAR AS store_account_id, FALSE AS is_total,
         quarter, net_income, NULL::DECIMAL(38,2) AS current_value,
         NULL::DECIMAL(38,2) AS previous_value, NULL::DECIMAL(38,2) AS diff,
         NULL::DOUBLE AS diff_pct
  FROM ({S.QUARTERLY_INCOME_SQL})
  UNION ALL
  SELECT 'qoq', username, store_account_id, is_total, NULL::INTEGER, NULL::DECIMAL(38,2),
         {value_cols} FROM ({C.INCOME_QUARTER_OVER_QUARTER_SQL}))
WHERE username IN ({q_tenants}) AND {'TRUE' if offered else 'FALSE'}
"""

    b = f"DATE '{D.EXPORT_START}' AND DATE '{D.EXPORT_END}'"
    export_as_of = dt.date(2024, 10, 31)
    export = f"""
SELECT 'total_income' AS dataset, username, NULL::VARCHAR AS store_account_id, date,
       CAST(SUM(net_income) AS DECIMAL(38,2)) AS amount
FROM income_days WHERE date BETWEEN {b} GROUP BY username, date
UNION ALL
SELECT 'store_income', username, store_account_id, date, CAST(SUM(net_income) AS DECIMAL(38,2))
FROM income_days WHERE date BETWEEN {b} GROUP BY username, store_account_id, date
UNION ALL
SELECT 'monthly_comparison', username, store_account_id, NULL::DATE, current_value
FROM ({C.income_month_to_date_sql(export_as_of)})
UNION ALL
SELECT 'todays_income', username, store_account_id, NULL::DATE, current_value
FROM ({C.income_vs_30_days_ago_sql(export_as_of)})
"""

    types = ", ".join(f"'{t}'" for t in metrics)
    overview = f"""
WITH b AS (SELECT username, MIN(date) AS f, MAX(date) AS l FROM income_days GROUP BY username)
SELECT 'total_income' AS section, username, NULL::VARCHAR AS store_account_id, date,
       CAST(SUM(net_income) AS DECIMAL(38,2)) AS value
FROM income_days GROUP BY username, date
UNION ALL
SELECT 'store_income', username, store_account_id, date, CAST(SUM(net_income) AS DECIMAL(38,2))
FROM income_days GROUP BY username, store_account_id, date
UNION ALL
SELECT DISTINCT m.type, m.username, m.store_account_id, m.date, CAST(m.value AS DECIMAL(38,2))
FROM admin_metrics m JOIN b ON b.username = m.username AND m.date BETWEEN b.f AND b.l
WHERE m.type IN ({types})
"""
    return current_month, monthly, quarterly, export, overview


(CURRENT_MONTH_REPORT_SQL, MONTHLY_REPORT_SQL, QUARTERLY_REPORT_SQL, EXPORT_REPORT_SQL,
 OVERVIEW_REPORT_SQL) = _report_sql()

YEARLY_REPORT_SQL = f"""
WITH years AS (SELECT username, CAST(year(date) AS INTEGER) AS year, SUM(net_income) AS net_income
               FROM income_days WHERE year(date) <= {D.REPORT_YEAR} GROUP BY ALL),
tenants AS (SELECT username FROM years WHERE year = {D.REPORT_YEAR}),
sums AS (SELECT username, store_account_id,
                COALESCE(SUM(net_income) FILTER (year(date) = {D.REPORT_YEAR}), 0) AS c,
                COALESCE(SUM(net_income) FILTER (year(date) = {D.REPORT_YEAR - 1}), 0) AS p
         FROM income_days WHERE year(date) IN ({D.REPORT_YEAR}, {D.REPORT_YEAR - 1})
           AND username IN (SELECT username FROM tenants) GROUP BY ALL)
SELECT 'yearly' AS section, username, NULL AS store_account_id, false AS is_total, year, net_income,
       NULL AS current_value, NULL AS previous_value, NULL AS diff, NULL AS diff_pct
FROM years WHERE username IN (SELECT username FROM tenants)
UNION ALL
SELECT 'yoy', username, store_account_id, false, NULL, NULL, c, p, c - p,
       CASE WHEN p <> 0 THEN round_even(CAST(c - p AS DOUBLE) / CAST(p AS DOUBLE) * 100, 2) END FROM sums
UNION ALL
SELECT 'yoy', username, 'Total', true, NULL, NULL, SUM(c), SUM(p), SUM(c) - SUM(p),
       CASE WHEN SUM(p) <> 0 THEN CAST(SUM(c) - SUM(p) AS DOUBLE) / CAST(SUM(p) AS DOUBLE) * 100 END
FROM sums GROUP BY username"""

OVERVIEW_FOR_SELECTION_SQL = f"""
WITH picked AS (SELECT DISTINCT username, store_account_id FROM income_days
                WHERE store_name = '{D.SELECTED_MARKETPLACE}'),
ranges AS (SELECT username, MIN(date) AS a, MAX(date) AS b FROM income_days GROUP BY username),
days AS (SELECT * FROM income_days WHERE date BETWEEN DATE '{D.SELECTION_START}' AND DATE '{D.SELECTION_END}'),
facts AS (
  SELECT 'store_income' AS section, username, store_account_id, date, SUM(net_income) AS value
  FROM days GROUP BY ALL
  UNION ALL
  SELECT DISTINCT m.type, m.username, m.store_account_id, m.date, m.value
  FROM admin_metrics m JOIN ranges r ON r.username = m.username AND m.date BETWEEN r.a AND r.b
  WHERE m.type IN {D.REPORT_METRICS}
    AND m.date BETWEEN DATE '{D.SELECTION_START}' AND DATE '{D.SELECTION_END}')
SELECT 'total_income' AS section, username, NULL AS store_account_id, date, SUM(net_income) AS value
FROM days GROUP BY username, date
UNION ALL
SELECT f.* FROM facts f
WHERE f.username NOT IN (SELECT username FROM picked)
   OR EXISTS (SELECT 1 FROM picked p WHERE p.username = f.username AND p.store_account_id = f.store_account_id)"""

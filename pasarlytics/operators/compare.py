"""Period-over-period comparisons of a measure per account.

Every comparison sums a measure per key in a current and a previous date
range and derives the difference and percent change. They are all presets of
:func:`compare_periods`, which reads the facts once, keeps only rows inside
either range (a disjunction of two date ranges, pushed into the scan), and
computes both sums with one conditional aggregate. Compared with joining two
separately aggregated periods, that plans one scan and one shuffle instead of
two scans, two shuffles and a sort-merge join; the partial aggregate also
collapses a hot account map-side before anything is shuffled.

Output columns: the key columns, ``current_value``, ``previous_value``,
``diff`` (all DECIMAL(38,2)) and ``diff_pct`` (double).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.functions import periods
from pasarlytics.functions.arith import money, percent_change, round_percent
from pasarlytics.functions.display import month_year
from pasarlytics.operators.tenants import join_tenants
from pasarlytics.operators.totals import with_total
from pasarlytics.schemas import MONEY_SUM

ACCOUNT = ("username", "store_account_id")
ACCOUNT_TYPE = ("username", "store_account_id", "type")
VALUE_COLUMNS = ("current_value", "previous_value", "diff", "diff_pct")


def _in_range(rng: periods.Range):
    return F.col("date").between(F.lit(rng[0]), F.lit(rng[1]))


def period_sums(facts: DataFrame, current: periods.Range, previous: periods.Range,
                value: str, keys: Sequence[str], extra: Sequence = ()) -> DataFrame:
    """Per key: raw conditional sums ``_cur``, ``_prev`` and ``_n_cur`` rows in current."""
    in_cur, in_prev = _in_range(current), _in_range(previous)
    rows = facts.where(in_cur | in_prev)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(
        F.sum(F.when(in_cur, F.col(value))).alias("_cur"),
        F.sum(F.when(in_prev, F.col(value))).alias("_prev"),
        F.count_if(in_cur).alias("_n_cur"),
        *extra,
    )


def finish_comparison(sums: DataFrame, keys: Sequence[str], *, keep: str = "either",
                      drop_zero: bool = False, zero_base: str = "zero",
                      round_pct: str | None = None, tenant_guard: bool = False,
                      extra_columns: Sequence[str] = ()) -> DataFrame:
    """Turn raw period sums into the comparison columns under one preset's rules.

    keep          ``either``: accounts with rows in either period;
                  ``current``: only accounts with rows in the current period.
    drop_zero     drop accounts whose two sums are both 0.
    zero_base     percent policy for a zero previous sum (see ``arith``).
    round_pct     ``half_up``, ``half_even`` or None.
    tenant_guard  only tenants with at least one current row get rows.
    """
    out = sums
    if keep == "current":
        out = out.where(F.col("_n_cur") > 0)
    elif keep != "either":
        raise ValueError(f"unknown keep rule {keep!r}")
    if tenant_guard:
        out = join_tenants(out, sums.where(F.col("_n_cur") > 0).select("username").distinct())
    cur, prev = money(F.col("_cur")), money(F.col("_prev"))
    out = out.select(
        *keys, *extra_columns,
        cur.alias("current_value"),
        prev.alias("previous_value"),
        (cur - prev).cast(MONEY_SUM).alias("diff"),
    )
    if drop_zero:
        out = out.where((F.col("current_value") != 0) | (F.col("previous_value") != 0))
    pct = percent_change(F.col("diff"), F.col("previous_value"), zero_base)
    return out.withColumn("diff_pct", round_percent(pct, round_pct))


def compare_periods(facts: DataFrame, current: periods.Range, previous: periods.Range, *,
                    value: str = "net_income", keys: Sequence[str] = ACCOUNT,
                    keep: str = "either", drop_zero: bool = False, zero_base: str = "zero",
                    round_pct: str | None = None, tenant_guard: bool = False) -> DataFrame:
    """Generic comparison of ``value`` per key between two inclusive date ranges."""
    sums = period_sums(facts, current, previous, value, keys)
    return finish_comparison(sums, keys, keep=keep, drop_zero=drop_zero,
                             zero_base=zero_base, round_pct=round_pct,
                             tenant_guard=tenant_guard)


def _metric_rows(metrics: DataFrame, types: Sequence[str]) -> DataFrame:
    return metrics.where(F.col("type").isin(list(types)))


# ---------------------------------------------------------------- presets

def income_month_to_date(income: DataFrame, as_of) -> DataFrame:
    """This month up to ``as_of`` against the same stretch of last month."""
    cur, prev = periods.month_to_date(as_of)
    return compare_periods(income, cur, prev, drop_zero=True)


def metric_month_to_date(metrics: DataFrame, as_of, types: Sequence[str]) -> DataFrame:
    """Month to date for each metric type, exact type match."""
    cur, prev = periods.month_to_date(as_of)
    return compare_periods(_metric_rows(metrics, types), cur, prev, value="value",
                           keys=ACCOUNT_TYPE, drop_zero=True)


def income_day_over_day(income: DataFrame, as_of) -> DataFrame:
    cur, prev = periods.day_over_day(as_of)
    return compare_periods(income, cur, prev, drop_zero=True)


def metric_day_over_day(metrics: DataFrame, as_of, types: Sequence[str]) -> DataFrame:
    cur, prev = periods.day_over_day(as_of)
    return compare_periods(_metric_rows(metrics, types), cur, prev, value="value",
                           keys=ACCOUNT_TYPE, drop_zero=True)


def income_vs_30_days_ago(income: DataFrame, as_of, days: int = 30) -> DataFrame:
    """``as_of`` against ``days`` earlier, with store and account names.

    Names come from the account's rows on the current day if any, else the
    previous day; the greatest value wins when rows disagree.
    """
    cur, prev = periods.day_vs_days_ago(as_of, days)
    in_cur, in_prev = _in_range(cur), _in_range(prev)
    names = []
    for c in ("store_name", "account_name"):
        names += [F.max(F.when(in_cur, F.col(c))).alias(f"_{c}_cur"),
                  F.max(F.when(in_prev, F.col(c))).alias(f"_{c}_prev")]
    sums = period_sums(income, cur, prev, "net_income", ACCOUNT, extra=names)
    sums = sums.select(
        "*",
        F.coalesce("_store_name_cur", "_store_name_prev").alias("store_name"),
        F.coalesce("_account_name_cur", "_account_name_prev").alias("account_name"),
    )
    return finish_comparison(sums, ACCOUNT, round_pct="half_up",
                             extra_columns=("store_name", "account_name"))


def income_vs_same_day_last_month(income: DataFrame, as_of) -> DataFrame:
    """Accounts trading on ``as_of`` against the same calendar day last month."""
    cur, prev = periods.day_vs_month_ago(as_of)
    return compare_periods(income, cur, prev, keep="current", zero_base="fill")


def income_month_over_month(income: DataFrame, year: int, month: int) -> DataFrame:
    """A whole month against the month before; only tenants trading this month."""
    cur, prev = periods.month_over_month(year, month)
    return compare_periods(income, cur, prev, drop_zero=True, tenant_guard=True)


def metric_month_over_month(metrics: DataFrame, year: int, month: int,
                            types: Sequence[str]) -> DataFrame:
    cur, prev = periods.month_over_month(year, month)
    return compare_periods(_metric_rows(metrics, types), cur, prev, value="value",
                           keys=ACCOUNT_TYPE, drop_zero=True)


def income_quarter_over_quarter(income: DataFrame, year: int, quarter: int) -> DataFrame:
    """A quarter against the one before, with a total row per tenant."""
    cur, prev = periods.quarter_over_quarter(year, quarter)
    accounts = compare_periods(income, cur, prev, zero_base="null", round_pct="half_even")
    return with_total(accounts, zero_base="null")


def compare_frames(income: DataFrame, current: periods.Range,
                   previous: periods.Range) -> DataFrame:
    """Two caller-chosen slices of income, accounts of the current slice only.

    Each tenant's slices are labelled with the month and year of the tenant's
    earliest date in that slice. A total row per tenant closes the table.
    """
    in_cur, in_prev = _in_range(current), _in_range(previous)
    sums = period_sums(income, current, previous, "net_income", ACCOUNT, extra=[
        F.min(F.when(in_cur, F.col("date"))).alias("_first_cur"),
        F.min(F.when(in_prev, F.col("date"))).alias("_first_prev"),
    ])
    labels = sums.groupBy("username").agg(
        month_year(F.min("_first_cur")).alias("current_label"),
        month_year(F.min("_first_prev")).alias("previous_label"))
    accounts = finish_comparison(join_tenants(sums, labels, "inner"), ACCOUNT, keep="current", zero_base="null",
                                 round_pct="half_even",
                                 extra_columns=("current_label", "previous_label"))
    return with_total(accounts, zero_base="null",
                      carry=("current_label", "previous_label"))


def compare_latest_day(income: DataFrame) -> DataFrame:
    """Each tenant's latest income day against the same day one month earlier.

    The latest day per tenant is an aggregate with one row per tenant. From it
    come the two wanted (username, date) pairs per tenant, and income is
    joined to them on both columns: only rows of those days match, and a
    tenant's rows are spread over their dates rather than gathered by tenant.
    """
    latest = (income.where(F.col("date").isNotNull())
              .groupBy("username").agg(F.max("date").alias("day")))
    wanted = (latest.select("username", "day", F.col("day").alias("date"),
                            F.lit(True).alias("_is_cur"))
              .unionByName(latest.select("username", "day",
                                         F.add_months(F.col("day"), -1).alias("date"),
                                         F.lit(False).alias("_is_cur"))))
    rows = income.join(wanted, ["username", "date"])
    in_cur = F.col("_is_cur")
    sums = rows.groupBy("username", "store_account_id", "day").agg(
        F.sum(F.when(in_cur, F.col("net_income"))).alias("_cur"),
        F.sum(F.when(~in_cur, F.col("net_income"))).alias("_prev"),
        F.count_if(in_cur).alias("_n_cur"),
    )
    accounts = finish_comparison(sums, ACCOUNT, keep="current", zero_base="null",
                                 round_pct="half_even", extra_columns=("day",))
    return with_total(accounts, zero_base="null", carry=("day",))

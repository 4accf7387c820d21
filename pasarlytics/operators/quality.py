"""Data checks and store-level summaries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.schemas import MONEY_SUM

NULL_KEY, REPEATED_KEY = "null_key", "repeated_key"

# Key columns that may not be null, per stored table.
KEY_COLUMNS = {
    "income_days": ("username", "date", "store_account_id"),
    "admin_metrics": ("username", "date", "store_account_id"),
    "seller_stores": ("username", "store_account_id"),
}


def null_key(table_name: str):
    cols = KEY_COLUMNS[table_name]
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def split_null_keys(df: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a complete key, quarantined rows with a null key column)."""
    bad = null_key(table_name)
    return df.where(~bad), df.where(bad)


def income_gaps(stores: DataFrame, income: DataFrame, as_of, min_days: int) -> DataFrame:
    """Runs of at least ``min_days`` days without income, per registered account.

    An account is followed from its earliest creation date to ``as_of``. Its days with
    income, with one day before and one after that time, are the borders of its gaps.
    """
    account = ["username", "store_account_id"]
    end = F.lit(as_of).cast("date")
    followed = (stores.groupBy(*account).agg(F.min("store_create_date").alias("_start"))
                .where(F.col("_start") <= end))
    covered = (income.select(*account, "date").distinct().join(followed, account)
               .where(F.col("date").between(F.col("_start"), end)).select(*account, "date"))
    borders = covered.unionByName(followed.select(
        *account, F.explode(F.array(F.date_sub("_start", 1), F.date_add(end, 1))).alias("date")))
    # One row a day at most, so an account's window stays small.
    following = F.lead("date").over(Window.partitionBy(*account).orderBy("date"))
    days = F.datediff("_next", "date") - 1
    return (borders.withColumn("_next", following).where(days >= max(1, min_days))
            .select(*account, F.date_add("date", 1).alias("first_day"),
                    F.date_sub("_next", 1).alias("last_day"), days.cast("int").alias("days")))


def key_check_counts(income: DataFrame, metrics: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows breaking key rules: ``table_name, reason, rows`` with rows > 0.

    ``null_key`` counts rows with a null key column. ``repeated_key`` counts
    every income row whose (username, date, store_account_id) occurs more than
    once among rows with a complete key.
    """
    parts = []
    for name, df in (("income_days", income), ("admin_metrics", metrics),
                     ("seller_stores", stores)):
        parts.append(df.agg(F.count_if(null_key(name)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), F.lit(NULL_KEY).alias("reason"),
                             "rows"))
    keys = list(KEY_COLUMNS["income_days"])
    repeated = (income.where(~null_key("income_days")).groupBy(*keys).count()
                .where(F.col("count") > 1)
                .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"))
                .select(F.lit("income_days").alias("table_name"),
                        F.lit(REPEATED_KEY).alias("reason"), "rows"))
    parts.append(repeated)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "reason", F.col("rows").cast("bigint").alias("rows")) \
        .where(F.col("rows") > 0)


def orphan_income(income: DataFrame, stores: DataFrame) -> DataFrame:
    """Income whose (username, store_account_id) matches no register row exactly.

    Income is summarised per account first (combined map-side), so the anti
    join compares one row per account with the register instead of every
    income row.
    """
    registered = stores.select("username", "store_account_id")
    per_account = (income.groupBy("username", "store_account_id")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                        F.max("date").alias("last_date"),
                        F.sum("net_income").cast(MONEY_SUM).alias("net_income")))
    return per_account.join(registered, ["username", "store_account_id"], "left_anti")


def duplicate_store_ids(stores: DataFrame) -> DataFrame:
    """Register entries of one tenant whose ids are equal ignoring letter case."""
    return (stores.groupBy("username", F.lower("store_account_id").alias("id_lower"))
            .agg(F.array_sort(F.collect_set("store_account_id")).alias("ids"),
                 F.count(F.lit(1)).alias("stores"))
            .where(F.col("stores") > 1))


def store_activity_summary(stores: DataFrame, income: DataFrame) -> DataFrame:
    """Per register row: first and last income day, income days and total income."""
    days = (income.groupBy("username", "store_account_id", "date")
            .agg(F.sum("net_income").alias("_day")))
    per_store = (days.groupBy("username", "store_account_id")
                 .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                      F.count("date").alias("income_days"),
                      F.sum("_day").cast(MONEY_SUM).alias("total_income")))
    return (stores.select("uniqueid", "username", "store_account_id")
            .join(per_store, ["username", "store_account_id"], "left")
            .select("uniqueid", "username", "store_account_id", "first_date", "last_date",
                    F.coalesce("income_days", F.lit(0)).cast("bigint").alias("income_days"),
                    "total_income"))


def account_daily_scorecard(income: DataFrame, metrics: DataFrame,
                            visitors: str = "Pengunjung", orders: str = "Pesanan",
                            sales: str = "Penjualan") -> DataFrame:
    """One row per store and day with income, visitors, orders and sales.

    Both inputs are stacked into one long frame and reduced by a single
    aggregate, so the join of income and metrics costs one shuffle.
    """
    key = ["username", "store_account_id", "date"]
    inc = income.select(*key, F.lit("income").alias("_kind"),
                        F.col("net_income").alias("_v"))
    met = (metrics.where(F.col("type").isin(visitors, orders, sales))
           .select(*key, F.col("type").alias("_kind"), F.col("value").alias("_v")))
    rows = inc.unionByName(met).where(F.col("date").isNotNull()
                                      & F.col("store_account_id").isNotNull())

    def total(kind: str):
        return F.sum(F.when(F.col("_kind") == kind, F.col("_v"))).cast(MONEY_SUM)

    return rows.groupBy(*key).agg(total("income").alias("net_income"),
                                  total(visitors).alias("visitors"),
                                  total(orders).alias("orders"),
                                  total(sales).alias("sales"))


def approx_daily_income_percentiles(income: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of daily store income per tenant and month.

    The quantile sketch is a mergeable aggregate: each task summarises its
    rows and only sketches are shuffled, so a hot tenant never gathers its
    values in one place. Rank error is at most n / ``accuracy``.
    """
    daily = (income.groupBy("username", "store_account_id", "date")
             .agg(F.sum("net_income").alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (daily.groupBy("username", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("username", "month", F.col("n").cast("bigint").alias("n"),
                    F.col("_q")[0].cast(MONEY_SUM).alias("p50"),
                    F.col("_q")[1].cast(MONEY_SUM).alias("p90")))

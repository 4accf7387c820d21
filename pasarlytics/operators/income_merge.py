"""Merge staged daily income into the stored income table.

Staged rows are per (file, day) sums. For each (username, store_account_id,
date) the row of the file with the largest ``file_seq`` wins, so uploads are
applied in upload order however late they arrive. Matched stored rows take
the winning amount and keep their id and names; new keys are inserted with an
id derived from the key. Applying the same staged rows twice changes nothing.

Parquet files cannot be updated in place, so the merge is a join whose output
replaces the touched month partitions of the table (see ``plans.ingest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.functions.ids import stable_id
from pasarlytics.schemas import MONEY, MONEY_SUM

DAY_KEY = ["username", "store_account_id", "date"]
INCOME_COLUMNS = ["uniqueid", "username", "date", "store_account_id", "store_name",
                  "account_name", "net_income"]


def winning_days(staged: DataFrame) -> DataFrame:
    """Per day key, the staged row of the latest file; of equally late ones, that with the last path.

    ``max_by`` is an ordinary aggregate, so the reduction runs partially on
    each map task before the shuffle; a hot key never gathers all its rows.
    """
    best = F.max_by(F.struct("net_income", "store_name", "account_name", "file_seq"),
                    F.struct(*[name for name in ("file_seq", "path") if name in staged.columns]))
    return (staged.groupBy(*DAY_KEY).agg(best.alias("_w"))
            .select(*DAY_KEY,
                    F.col("_w.net_income").cast(MONEY_SUM).alias("net_income"),
                    F.col("_w.store_name").alias("store_name"),
                    F.col("_w.account_name").alias("account_name"),
                    F.col("_w.file_seq").alias("file_seq")))


def upsert_income(income: DataFrame, staged: DataFrame) -> DataFrame:
    """The whole income table after merging ``staged`` day rows.

    One full outer join on the day key does the update and the insert: each
    side is shuffled once, and the staged winners are computed once.
    """
    stored = income.withColumn("_stored", F.lit(True))
    w = winning_days(staged).select(
        *DAY_KEY, F.col("net_income").cast(MONEY).alias("_new"),
        F.col("store_name").alias("_new_store"), F.col("account_name").alias("_new_account"))
    j = stored.join(w, DAY_KEY, "full")
    is_new = F.col("_stored").isNull()
    return j.select(
        F.when(is_new, stable_id("username", "store_account_id", "date"))
        .otherwise(F.col("uniqueid")).alias("uniqueid"),
        "username", "date", "store_account_id",
        F.when(is_new, F.col("_new_store")).otherwise(F.col("store_name")).alias("store_name"),
        F.when(is_new, F.col("_new_account")).otherwise(F.col("account_name"))
        .alias("account_name"),
        F.coalesce(F.col("_new"), F.col("net_income")).alias("net_income"))


def income_overrides(income: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored rows that a batch replaces, with old and new amounts and the winning file."""
    winners = winning_days(staged)
    return (income.join(winners.select(*DAY_KEY, F.col("net_income").alias("new_net_income"),
                                       "file_seq"), DAY_KEY)
            .select("uniqueid", "username", "store_account_id", "date",
                    F.col("net_income").alias("old_net_income"), "new_net_income", "file_seq"))


def restated_months(income: DataFrame, staged: DataFrame) -> DataFrame:
    """Months of each account that merging ``staged`` changes, with income before and after.

    A repeated stored key has all its rows set to the new amount, as the merge does.
    """
    before = income.groupBy(*DAY_KEY).agg(F.sum("net_income").cast(MONEY_SUM).alias("_old"),
                                          F.count(F.lit(1)).alias("_rows"))
    after = winning_days(staged).select(*DAY_KEY, F.col("net_income").alias("_new"))
    new = F.coalesce(F.col("_new") * F.coalesce("_rows", F.lit(1)), F.col("_old")).cast(MONEY_SUM)
    changed = F.col("_old").isNull() | (F.col("_old") != F.col("_after"))
    months = (before.join(after, DAY_KEY, "full").withColumn("_after", new)
              .groupBy("username", "store_account_id", F.trunc("date", "month").alias("month"))
              .agg(F.sum("_old").cast(MONEY_SUM).alias("old_income"),
                   F.sum("_after").cast(MONEY_SUM).alias("new_income"),
                   F.count_if(changed).alias("changed_days")))
    diff = F.col("new_income") - F.coalesce("old_income", F.lit(0))
    return months.where(F.col("changed_days") > 0).select(
        "username", "store_account_id", "month", "old_income", "new_income",
        diff.cast(MONEY_SUM).alias("diff"), "changed_days")


def rebuild_income(staged: DataFrame) -> DataFrame:
    """An income table built from staged rows alone: one row per day key."""
    return (winning_days(staged)
            .select(stable_id("username", "store_account_id", "date").alias("uniqueid"),
                    "username", "store_account_id", "date", "store_name", "account_name",
                    F.col("net_income").cast(MONEY).alias("net_income")))


def income_history(staged: DataFrame) -> DataFrame:
    """Every amount that files gave for a store's day, in upload order, as numbered versions.

    ``staged`` also has ``uploaded_at``. Files that repeat the amount before them
    start no version. A version names its first file and the file that replaced it.
    """
    order = Window.partitionBy(*DAY_KEY).orderBy("file_seq", "path")
    before = F.lag(F.struct("net_income")).over(order)
    versions = staged.withColumn("_before", before).where(
        F.col("_before").isNull() | (F.col("_before.net_income") != F.col("net_income")))
    return versions.select(*DAY_KEY, F.row_number().over(order).alias("version"), F.col("net_income").cast(MONEY_SUM).alias("net_income"),
                           "path", "file_seq", F.col("uploaded_at").alias("recorded_at"),
                           F.lead("file_seq").over(order).alias("replaced_by"))


def income_sums(income: DataFrame) -> DataFrame:
    """Income per tenant and day, per tenant, account and day, and per tenant and month, as ``grain`` and ``start`` say."""
    nobody, month = F.lit(None).cast("string"), F.trunc("date", "month")
    kinds = F.array(*[F.struct(F.lit(grain).alias("grain"), account.alias("store_account_id"), start.alias("start"))
                      for grain, account, start in (("day", nobody, F.col("date")), ("day", F.col("store_account_id"), F.col("date")),
                                                    ("month", nobody, month))])
    return (income.select("username", "net_income", F.inline(kinds))
            .groupBy("grain", "username", "store_account_id", "start").agg(F.sum("net_income").cast(MONEY_SUM).alias("net_income")))

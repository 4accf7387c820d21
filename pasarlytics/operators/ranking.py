"""Rankings that order report charts.

Both rank rows that are already aggregated, one per month or per account. A
tenant may have very many accounts, so those are ranked within bands of amount
and moved up by the number of accounts in lower bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pasarlytics.functions.display import month_name
from pasarlytics.operators.compare import income_month_to_date
from pasarlytics.operators.series import monthly_income
from pasarlytics.schemas import MONEY_SUM


def months_by_income(income: DataFrame, year: int) -> DataFrame:
    """A year's months per tenant ranked by income, lowest first, ties by month."""
    order = Window.partitionBy("username").orderBy("net_income", "month")
    return (monthly_income(income, year)
            .select("username", "month", month_name(F.col("month")).alias("month_label"),
                    "net_income", F.row_number().over(order).alias("rank")))


def accounts_by_combined_income(income: DataFrame, as_of) -> DataFrame:
    """Accounts ranked by month-to-date plus last month's same stretch, ascending."""
    combined = (F.col("current_value") + F.col("previous_value")).cast(MONEY_SUM)
    size = F.col("combined").cast("double")
    # Bands rise with the amount, eight to each factor of e; a tenant has a few hundred at most.
    band = (F.signum(size) * F.floor(F.log1p(F.abs(size)) * 8)).cast("int")
    accounts = (income_month_to_date(income, as_of)
                .select("username", "store_account_id", combined.alias("combined"))
                .withColumn("_band", band))
    lower = Window.partitionBy("username").orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = accounts.groupBy("username", "_band").agg(F.count(F.lit(1)).alias("_n")).select(
        "username", "_band", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"))
    within = Window.partitionBy("username", "_band").orderBy("combined", "store_account_id")
    return (accounts.withColumn("_place", F.row_number().over(within)).join(bands, ["username", "_band"])
            .select("username", "store_account_id", "combined",
                    (F.col("_lower") + F.col("_place")).cast("int").alias("rank")))

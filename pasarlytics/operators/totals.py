"""Total rows for report tables.

A total is an aggregate over an already aggregated table (one row per
account), so it never rescans facts: Spark reuses the account-level
exchange for the second branch of the union. Total rows carry
``is_total = true`` so that nothing ever totals them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.functions.arith import percent_change
from pasarlytics.schemas import MONEY_SUM

TOTAL = "Total"


def with_total(comparison: DataFrame, *, group: Sequence[str] = ("username",),
               zero_base: str = "fill", carry: Sequence[str] = ()) -> DataFrame:
    """Append one ``Total`` row per group to a comparison table.

    The total sums ``current_value``, ``previous_value`` and ``diff``; its
    percent is recomputed from those sums (unrounded) under ``zero_base``.
    Columns in ``carry`` are constant within a group and copied to its total.
    A group without account rows gets no total.
    """
    accounts = comparison.withColumn("is_total", F.lit(False))
    sums = [F.sum(c).cast(MONEY_SUM).alias(c) for c in ("current_value", "previous_value", "diff")]
    totals = (
        comparison.groupBy(*group)
        .agg(*sums, *[F.first(c).alias(c) for c in carry])
        .withColumn("store_account_id", F.lit(TOTAL))
        .withColumn("is_total", F.lit(True))
        .withColumn("diff_pct", percent_change(F.col("diff"), F.col("previous_value"), zero_base))
    )
    columns = [c for c in comparison.columns]
    columns.insert(columns.index("store_account_id") + 1, "is_total")
    return accounts.select(*columns).unionByName(totals.select(*columns))


def with_money_total(table: DataFrame, money_columns: Sequence[str],
                     group: Sequence[str] = ("username",)) -> DataFrame:
    """Append one total row per group summing the money columns.

    Other columns of the total row are null; rows already flagged as totals
    never enter a total.
    """
    detail = table.withColumn("is_total", F.lit(False)) if "is_total" not in table.columns else table
    base = detail.where(~F.col("is_total"))
    totals = (base.groupBy(*group)
              .agg(*[F.sum(c).cast(MONEY_SUM).alias(c) for c in money_columns])
              .withColumn("is_total", F.lit(True)))
    return detail.unionByName(totals, allowMissingColumns=True)

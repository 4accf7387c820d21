"""Join rows with facts about their tenant without gathering a large tenant in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 32


def join_tenants(rows: DataFrame, tenants: DataFrame, how: str = "left_semi") -> DataFrame:
    """Join on ``username``; each tenant's rows are dealt over ``SPREAD`` keys by their account.

    ``tenants`` has one row per tenant, which is repeated for each key.
    """
    dealt = rows.withColumn("_deal", F.pmod(F.xxhash64("store_account_id"), F.lit(SPREAD)).cast("int"))
    copies = tenants.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copies, ["username", "_deal"], how).drop("_deal")

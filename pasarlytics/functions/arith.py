"""Money and percent expressions shared by the comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pasarlytics.schemas import MONEY_SUM

# How a percent change treats a zero base:
#   zero: 0
#   fill: 0 when the difference is 0 too, otherwise null
#   null: null
ZERO_BASE_POLICIES = ("zero", "fill", "null")


def money(c: Column) -> Column:
    """A summed amount as DECIMAL(38,2), 0 when absent."""
    return F.coalesce(c, F.lit(0)).cast(MONEY_SUM)


def percent_change(diff: Column, base: Column, zero_base: str = "zero") -> Column:
    """``diff / base * 100`` as a double over the signed base; never inf or NaN."""
    if zero_base not in ZERO_BASE_POLICIES:
        raise ValueError(f"unknown zero-base policy {zero_base!r}")
    raw = diff.cast("double") / base.cast("double") * F.lit(100.0)
    if zero_base == "zero":
        on_zero = F.lit(0.0)
    elif zero_base == "fill":
        on_zero = F.when(diff == 0, F.lit(0.0))
    else:
        on_zero = F.lit(None).cast("double")
    return F.when(base == 0, on_zero).otherwise(raw)


def round_percent(pct: Column, mode: str | None) -> Column:
    """Round to 2 places: ``half_up`` (away from zero) or ``half_even``."""
    if mode is None:
        return pct
    if mode == "half_up":
        return F.round(pct, 2)
    if mode == "half_even":
        return F.bround(pct, 2)
    raise ValueError(f"unknown rounding mode {mode!r}")

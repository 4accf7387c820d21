"""Display formatting, applied as the last projection of a report.

Numbers stay numeric through every operator; these expressions only turn
finished values into text for people.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rupiah(amount: Column) -> Column:
    """``Rp1,234`` / ``Rp-1,234``: rounded half to even to whole rupiah."""
    return F.concat(F.lit("Rp"), F.format_number(amount, 0))


def percent_text(pct: Column) -> Column:
    """``1,234.50%``: rounded half to even to 2 places with separators."""
    return F.concat(F.format_number(pct, 2), F.lit("%"))


def plain_percent_text(pct: Column) -> Column:
    """``1234.50%``: as :func:`percent_text` without thousands separators."""
    return F.concat(F.regexp_replace(F.format_number(pct, 2), ",", ""), F.lit("%"))


def exact_percent_text(diff: Column, base: Column, pct: Column, separators: Column) -> Column:
    """``diff / base`` in percent as text, rounded half to even to 2 places as an exact quotient.

    Both are amounts of 2 places. A double can lie on the wrong side of a half, so
    the remainder of whole numbers decides. A quotient below zero keeps its minus
    even if it rounds to zero. Where ``base`` is 0, ``pct`` is the percent; null
    gives null.
    """
    parts = F.abs(diff * 100).cast("decimal(32,0)") * F.lit(10_000).cast("decimal(5,0)")
    whole = F.abs(base * 100).cast("decimal(32,0)")
    rest = parts % whole
    below = ((parts - rest) / whole).cast("decimal(32,0)")
    up = (rest * 2 > whole) | ((rest * 2 == whole) & (below % 2 == 1))
    hundredths = F.when(base == 0, F.abs(F.bround(pct, 2) * 100).cast("decimal(32,0)")).otherwise(
        below + F.when(up, 1).otherwise(0))
    units = F.floor(hundredths / 100).cast("decimal(32,0)")
    minus = F.when(F.signum(diff) * F.signum(base) < 0, "-").otherwise("")
    text = F.concat(minus, F.when(separators, F.format_number(units, 0)).otherwise(units.cast("string")),
                    F.lit("."), F.lpad((hundredths % 100).cast("int").cast("string"), 2, "0"), F.lit("%"))
    return F.when(pct.isNotNull(), text)


def metric_text(value: Column, metric_type: Column) -> Column:
    """Metric value truncated toward zero with separators; ``Rp`` only for sales."""
    whole = F.format_number(value.cast("long"), 0)
    return F.when(metric_type == "Penjualan", F.concat(F.lit("Rp"), whole)).otherwise(whole)


def parse_rupiah(text: Column) -> Column:
    """Rupiah display text back to a whole number; null when not of that form."""
    digits = F.regexp_replace(F.regexp_replace(text, r"^Rp", ""), ",", "")
    return F.when(digits.rlike(r"^-?[0-9]+\z"), digits.try_cast("decimal(38,0)"))


def month_name(month: Column) -> Column:
    """English month name, like ``March``."""
    return F.date_format(month, "MMMM")


def month_year(month: Column) -> Column:
    """Month name and year, like ``March 2024``."""
    return F.date_format(month, "MMMM yyyy")


def quarter_label(day: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def quarter_year(day: Column) -> Column:
    return F.concat(quarter_label(day), F.lit(" "), F.date_format(day, "yyyy"))

"""Turn settlement cell text into typed values.

Workbook cells arrive as text. Marketplaces export amounts as plain decimals
and dates in four layouts; anything else is treated as unreadable. All of
this is expressed with regular expressions and ``try_`` casts, so a bad cell
becomes null inside whole-stage codegen instead of failing an ANSI job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pasarlytics.schemas import MONEY

# Single amounts before they are summed.
AMOUNT = "decimal(30,10)"

# Settlement amounts: an optional minus, digits, and optionally a point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# General numeric text: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The four date layouts marketplaces export, with two-digit fields:
# yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyy/MM/dd, yyyy/MM/dd HH:mm:ss.
SETTLEMENT_DATE = (
    r"^[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2})"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def plain_decimal(text: Column) -> Column:
    """A settlement amount: the number when the text is a plain decimal, else null.

    Digits beyond a cent are kept, for amounts are rounded only after they are summed.
    """
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(AMOUNT))


def coerce_amount(text: Column) -> Column:
    """Numeric text to DECIMAL(18,2), rounded half up; anything else null.

    ``1.000`` is 1; ``1,000``, ``Rp5``, ``IDR 5000``, ``-``, spaces, ``inf``
    and ``nan`` are null, and so are values that do not fit DECIMAL(18,2).
    """
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast(MONEY))


def settlement_date(text: Column, formats: Sequence[str] | None = None) -> Column:
    """The calendar date of a settlement date cell, or null when unreadable.

    By default the four marketplace layouts are accepted, with two-digit
    fields and nothing around them. ``formats`` replaces them with other
    Spark datetime patterns, tried in order. The date part is taken as
    written, with no time-zone shift; impossible dates such as 2024-02-30
    are null.
    """
    if formats:
        return F.coalesce(*[F.try_to_date(text, f) for f in formats])
    day = F.regexp_replace(F.substring(text, 1, 10), "/", "-")
    return F.when(text.rlike(SETTLEMENT_DATE), F.try_to_date(day, "yyyy-MM-dd"))


def is_blank_cell(text: Column) -> Column:
    """A cell that counts as absent: null or the empty string."""
    return text.isNull() | (text == "")


# Two layouts that normalise to month/day/year text: a date-time with dashes
# and colons, or a date with slashes; fields may have one or two digits.
_DASHED_DATETIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
_SLASHED_DATE = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"


def normalize_date_text(text: Column) -> Column:
    """``Y-m-d H:M:S`` or ``Y/m/d`` text as ``MM/dd/yyyy``; anything else null."""
    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(text, pattern, idx)

    def as_date(pattern: str) -> Column:
        iso = F.concat_ws("-", part(pattern, 1), F.lpad(part(pattern, 2), 2, "0"),
                          F.lpad(part(pattern, 3), 2, "0"))
        return F.try_to_date(iso, "yyyy-MM-dd")

    time_ok = (
        (part(_DASHED_DATETIME, 4).cast("int") <= 23)
        & (part(_DASHED_DATETIME, 5).cast("int") <= 59)
        & (part(_DASHED_DATETIME, 6).cast("int") <= 59)
    )
    day = (
        F.when(text.rlike(_DASHED_DATETIME) & time_ok, as_date(_DASHED_DATETIME))
        .when(text.rlike(_SLASHED_DATE), as_date(_SLASHED_DATE))
    )
    return F.date_format(day, "MM/dd/yyyy")

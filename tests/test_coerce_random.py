"""Text coercion against plain Python versions on many generated strings."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from pasarlytics.functions.coerce import coerce_amount, normalize_date_text, settlement_date


def _texts(seed: int, n: int = 3000) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = rng.choice(["2024", "2023", "1999", "20245", "24"])
        m = rng.choice(["01", "02", "12", "13", "2", "00"])
        d = rng.choice(["01", "29", "30", "31", "7", "00"])
        t = rng.choice(["", " 00:00:00", " 23:59:59", " 24:00:00", " 9:05:01", " 12:60:00",
                        " 10:15"])
        sep = rng.choice(["-", "/", "."])
        s = f"{y}{sep}{m}{sep}{d}{t}"
        out.append(rng.choice([s, " " + s, s + " ", s]))
        num = rng.choice(["1", "-12", "+3", "1.5", ".25", "1.005", "1e3", "2E-2", "1,000",
                          "Rp5", "-", "", "1.", "12345678901234567.99", "inf", "nan", " 7"])
        out.append(num)
    return out


def _py_date(text: str):
    m = re.fullmatch(r"(\d{4})([-/])(\d{2})\2(\d{2})( ([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?",
                     text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(3)), int(m.group(4)))
    except ValueError:
        return None


def _py_amount(text: str):
    if not re.fullmatch(r"[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?", text):
        return None
    try:
        v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def _py_normalized(text: str):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", text)
    n = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", text)
    try:
        if m:
            h, mi, s = int(m.group(4)), int(m.group(5)), int(m.group(6))
            if h > 23 or mi > 59 or s > 59:
                return None
            day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        elif n:
            day = dt.date(int(n.group(1)), int(n.group(2)), int(n.group(3)))
        else:
            return None
    except ValueError:
        return None
    return day.strftime("%m/%d/%Y")


def test_coercions_match_python(spark):
    texts = sorted(set(_texts(5)))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", settlement_date(F.col("text")).alias("d"),
                     coerce_amount(F.col("text")).alias("a"),
                     normalize_date_text(F.col("text")).alias("n")).collect()
    for r in rows:
        assert r.d == _py_date(r.text), r.text
        assert r.a == _py_amount(r.text), r.text
        assert r.n == _py_normalized(r.text), r.text

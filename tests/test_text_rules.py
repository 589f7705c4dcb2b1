"""The text rules checked against plain-Python statements of the same rules,
on generated strings (made up for the test, odd ones included)."""

from __future__ import annotations

import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from pyspark.sql import functions as F

from eventpulse.functions.text import (
    WS_CHARS,
    is_blank,
    parse_cents,
    parse_int,
    round_half_away,
    strip_ws,
    truncate_int,
)

PIECES = ["", " ", "\t", "　", "\xa0", "\x1c", "+", "-", "0", "7", "12", "3.7", ".5", "5.",
          "1e2", "E-3", "e", "n/a", "nan", "inf", "1,5", "--2", "٣", "1_0", "99999999999",
          "2.675", "0.125", "-0.004999"]


def py_strip(s):
    return s.strip(WS_CHARS)


def py_int(s, bits=32):
    t = py_strip(s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_cents(s):
    t = py_strip(s)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    if not math.isfinite(float(t)):
        return None
    if abs(float(t)) >= 10 ** 15:
        return float(t) * 100
    return int(Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * 100)


def py_truncate(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return None
    v = int(Decimal(s).to_integral_value(rounding="ROUND_DOWN"))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def test_text_rules_agree_with_python(spark):
    draw = random.Random(11)
    values = ["".join(draw.choices(PIECES, k=draw.randint(1, 4))) for _ in range(3000)]
    values += [*PIECES, None, "1e17", "-1e300", "1e309", "9.9e15", "12345678901234567890.5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        strip_ws("s").alias("strip"), is_blank("s").alias("blank"), parse_int("s").alias("i"),
        parse_int("s", "long").alias("l"), parse_cents("s").alias("c"),
        truncate_int("s").alias("t")).collect()
    for v, r in zip(values, rows):
        s = v if v is not None else ""
        assert r.strip == (None if v is None else py_strip(v)), v
        assert r.blank == (py_strip(s) == ""), v
        assert r.i == (py_int(v) if v is not None else None), v
        assert r.l == (py_int(v, 64) if v is not None else None), v
        cents = py_cents(v) if v is not None else None
        assert r.c == cents or math.isclose(r.c, cents, rel_tol=1e-15), v
        assert r.t == py_truncate(v), v


def test_exact_rounding_of_means(spark):
    draw = random.Random(12)
    pairs = [(draw.randint(-10 ** 12, 10 ** 12), draw.randint(1, 10 ** 6)) for _ in range(500)]
    pairs += [(sign * (2 * half + 1), 2) for half in range(20) for sign in (1, -1)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r.m for r in df.select(round_half_away(F.col("s"), F.col("n"), 2).alias("m")).collect()]
    for (s, n), m in zip(pairs, got):
        q = (Decimal(s) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert m == float(q) / 100.0 and not math.isnan(m)


def test_exported_numbers_have_plain_digits(spark):
    from eventpulse.plans.export import delimited_line, plain_digits
    numbers = [1.5, -10.0, 0.13, 0.0, 1e7, -12345678.25, 1.2e15, 123456789012345680.0, 1e-4, -2.5e-7, 1e300]
    rows = spark.createDataFrame([(value,) for value in numbers], "value double").select("value", plain_digits(F.col("value").cast("string")).alias("text"))
    for value, text in rows.collect():
        assert re.fullmatch(r"-?[0-9]+\.[0-9]+", text) and float(text) == value
    assert {r.text for r in rows.where("abs(value) in (1e7, 1e-4)").collect()} == {"10000000.0", "0.0001"}
    line = spark.createDataFrame([("1.0E7 a\nb", 3, None)], "label string, n int, none double").select(delimited_line(["label", "n", "none"]))
    assert line.first()[0] == "1.0E7 a\nb\t3\t"

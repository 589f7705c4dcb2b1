"""Column expressions for reading numbers, dates and blanks out of text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; none of them raises on bad input (ANSI mode stays on). White space is
trimmed with ``trim`` and, only where needed, ``btrim`` over the full Unicode
set; numbers are checked with short ASCII patterns on the trimmed text before
any cast, which keeps the per-row cost low on wide scans.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts (none lies above U+3000):
# the ASCII controls, the information separators, NEL, NBSP and the Unicode
# space separators.
WS_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Exact decimal type for rounding measures to two places. Larger values go
# through a double, which has no such places at their size.
CENTS_DECIMAL = "decimal(18,2)"
# Doubles hold every whole number below this.
EXACT_WHOLE = 2 ** 53


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode included).

    Spaces go first with the cheap ``trim``; the full character set is only
    scanned when an edge character of what remains is still white space,
    which is rare in practice and costs a set lookup to detect."""
    t = F.trim(col(c))
    chars = [F.lit(ch) for ch in WS_CHARS]
    edge = F.substring(t, 1, 1).isin(*chars) | F.substring(t, -1, 1).isin(*chars)
    return F.when(edge, F.btrim(t, F.lit(WS_CHARS))).otherwise(t)


def is_blank(c: Column | str) -> Column:
    """NULL, empty or white space only. Never NULL itself.

    Text that is blank starts with white space once spaces are trimmed, so
    the full character set is only scanned for such text."""
    t = F.trim(F.coalesce(col(c), F.lit("")))
    first_ws = F.substring(t, 1, 1).isin(*[F.lit(ch) for ch in WS_CHARS])
    return (t == "") | (first_ws & (F.btrim(t, F.lit(WS_CHARS)) == ""))


def is_empty(c: Column | str) -> Column:
    """NULL or exactly ''. White space is not empty."""
    return F.coalesce(col(c), F.lit("")) == ""


def parse_int(c: Column | str, type_name: str = "int", stripped: bool = False) -> Column:
    """The value of integer text, NULL for anything else or outside ``type_name``.

    The cast only sees text the pattern accepted: a failing cast is far more
    expensive than the pattern test."""
    s = col(c) if stripped else strip_ws(c)
    return F.when(F.coalesce(s.rlike(INTEGER), F.lit(False)), s.try_cast(type_name))


def parse_finite_double(c: Column | str) -> Column:
    """The value of decimal text as a double, NULL unless finite."""
    s = strip_ws(c)
    d = s.try_cast("double")
    return F.when(F.coalesce(s.rlike(_DECIMAL), F.lit(False)) & ~F.isnan(d)
                  & (F.abs(d) < F.lit(float("inf"))), d)


def parse_cents(c: Column | str, stripped: bool = False) -> Column:
    """Decimal text rounded to two places, halves away from zero, as a whole
    number of hundredths in a double. NULL unless the text is a finite number.

    The text is rounded as a decimal, so the result is exact below 2**53, and
    so are sums of such values. Larger ones keep a double's precision and can
    be summed without overflow; from 1.79e306 on, a value counts as that."""
    s = col(c) if stripped else strip_ws(c)
    cents = (s.try_cast(CENTS_DECIMAL) * 100).try_cast("long").cast("double")
    most = F.lit(sys.float_info.max)
    value = parse_finite_double(s)
    large = F.when(value.isNotNull(), F.greatest(F.least(value * 100, most), -most))
    return F.when(F.coalesce(s.rlike(_DECIMAL), F.lit(False)), F.coalesce(cents, large))


def truncate_int(c: Column | str) -> Column:
    """Plain decimal text (optional sign, digits, optional point and digits; no
    spaces or exponent) truncated toward zero to an int; NULL otherwise or when
    outside the int range."""
    c = col(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(F.coalesce(c.rlike(_PLAIN_DECIMAL), F.lit(False)), whole.try_cast("int"))


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs; NULL when ``b`` is 0."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def round_half_away(total: Column, n: Column, places: int = 0) -> Column:
    """``total / n`` rounded half away from zero, in exact integer arithmetic.

    ``total`` is a long sum of values already scaled by ``10**places`` and
    ``n`` their count; the result is a double carrying ``places`` decimals.
    NULL when ``n`` is 0.
    """
    q = F.signum(total).cast("long") * int_div(F.abs(total) * 2 + n, n * 2)
    scaled = F.when(n > 0, q).cast("double")
    return scaled / F.lit(10.0 ** places) if places else scaled


def mean_of_cents(total: Column, n: Column) -> Column:
    """Mean of ``n`` values from the sum of their hundredths, rounded to two
    places, halves away from zero. Exact while the sum is below 2**53."""
    exact = round_half_away(F.when(F.abs(total) < EXACT_WHOLE, total).cast("long"), n, 2)
    return F.coalesce(exact, total / F.nullif(n, F.lit(0)) / 100)


def cents_to_double(c: Column | str) -> Column:
    return col(c).cast("double") / F.lit(100.0)


def coalesce_blank(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(""))

"""Exact decimal arithmetic with half-up rounding, and number parsing.

Spark divides decimals to a fixed number of places before any final rounding,
which can round twice (12.344999... -> 12.345000 -> 12.35).  The helpers here
keep the quotient in integers and round once, half away from zero, so shares,
means and unit conversions match hand arithmetic on the stored values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INT = "decimal(38,0)"


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def integral_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for non-negative integral decimals (no rounding)."""
    a = a.cast(_WIDE_INT)
    b = b.cast(_WIDE_INT)
    return ((a - a % b) / b).cast(_WIDE_INT)


def div_half_up(num, den, dp: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``dp`` places.

    ``num`` and ``den`` must hold integral values (counts, or decimals scaled
    to integers with ``unscaled``).  NULL when either side is NULL or ``den``
    is 0.  Computed as ``(2*|n|*10^dp + |d|) div (2*|d|)`` with the sign put
    back, so nothing is rounded before the last step.
    """
    n = _c(num).cast(_WIDE_INT)
    d = _c(den).cast(_WIDE_INT)
    p = 10 ** dp
    an, ad = F.abs(n), F.abs(d)
    q = integral_div(an * F.lit(2 * p) + ad, ad * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / F.lit(p)).cast(f"decimal(38,{dp})")
    return F.when(d != 0, value)


def unscaled(col, scale: int) -> Column:
    """A decimal with ``scale`` places as the integer ``col * 10^scale``."""
    return (_c(col) * F.lit(10 ** scale)).cast(_WIDE_INT)


def pct_half_up(part, whole, dp: int) -> Column:
    """``100 * part / whole`` for integral counts, half-up to ``dp`` places."""
    return div_half_up(_c(part).cast(_WIDE_INT) * F.lit(100), whole, dp)


def mean_half_up(total, count, scale: int, dp: int) -> Column:
    """Mean from a decimal ``total`` with ``scale`` places and a row ``count``."""
    return div_half_up(unscaled(total, scale), _c(count).cast(_WIDE_INT) * F.lit(10 ** scale), dp)


def per_unit(count, unit: int, dp: int) -> Column:
    """A count expressed in ``unit`` (1e6 for millions), half-up to ``dp``."""
    return div_half_up(count, F.lit(unit), dp)


def to_decimal(col, precision: int, scale: int) -> Column:
    """Double or text to decimal, half-up on the shortest printed form.

    A double converts through its shortest decimal representation, so 2.675
    becomes 2.68 at 2 places.  Values that do not fit become NULL.
    """
    return _c(col).try_cast(f"decimal({precision},{scale})")


def nan_to_null(col) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)


def parse_number(text, integral: bool = False) -> Column:
    """Parse text such as ``1,234``, `` 123.0`` or ``2010.0``.

    Commas are removed and surrounding whitespace ignored; text that is not a
    plain number (``<10,000``, ``n/a``, empty) gives NULL.  With ``integral``
    the value is truncated toward zero to a bigint.
    """
    cleaned = F.regexp_replace(F.regexp_replace(_c(text), ",", ""), r"^\s+|\s+$", "")
    ok = cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    num = F.when(ok, cleaned.try_cast("decimal(38,6)"))
    if integral:
        return F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num)).try_cast("bigint")
    return num


def year_of(text) -> Column:
    """Integer part of a trimmed year text (``2010.0`` and `` 2010`` give 2010)."""
    return parse_number(text, integral=True).try_cast("int")


def share_to_count(total, pct) -> Column:
    """Truncated ``total * pct / 100``; NULL if either is NULL or zero.

    The product is exact and only the result is cut, so no digit of the share
    is rounded away.
    """
    t = _c(total).cast("decimal(18,0)")
    p = to_decimal(pct, 19, 16)
    hundredfold = F.floor(t * p).cast("decimal(38,0)")
    count = (hundredfold - hundredfold % F.lit(100)) / F.lit(100)
    return F.when((t != 0) & (p != 0), count.try_cast("bigint"))


def millions_to_count(millions) -> Column:
    """``millions * 1,000,000`` truncated to an integer, via the printed value."""
    m = to_decimal(millions, 28, 16)
    return F.floor(m * F.lit(1_000_000)).try_cast("bigint")

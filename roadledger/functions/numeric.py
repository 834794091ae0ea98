"""Conversion of numeric text and the rates the analyses report.

Rates are computed as doubles and rounded by the exact binary value of the
double, halves away from zero. Spark's ``round`` on a double rounds the
shortest decimal rendering instead (so 0.145, stored as 0.14499999999999999,
becomes 0.15); :func:`round_half_away` decides halves from the exact value by
an error-free product, all in Column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(text: Column | str) -> Column:
    """Text with outer spaces removed; null when that leaves nothing."""
    t = F.trim(_col(text))
    return F.when(t != "", t)


def conform_number(text: Column | str, sql_type: str) -> Column:
    """Numeric text as ``sql_type``: trimmed, null when null or blank, null when not a number.

    Decimal targets round half up, as a cast to a narrower decimal does.
    """
    return blank_to_null(text).try_cast(sql_type)


def fails_conformance(text: Column | str, sql_type: str) -> Column:
    """True when the text is present and non-blank but is not a ``sql_type`` number."""
    t = blank_to_null(text)
    return t.isNotNull() & t.try_cast(sql_type).isNull()


_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _two_product_error(a: Column, b: float) -> tuple[Column, Column]:
    """Product ``p = fl(a*b)`` and its exact rounding error ``a*b - p`` (Dekker)."""
    p = a * F.lit(b)
    t = a * F.lit(_SPLITTER)
    a_hi = t - (t - a)
    a_lo = a - a_hi
    tb = b * _SPLITTER
    b_hi = tb - (tb - b)
    b_lo = b - b_hi
    err = (((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo)) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    return p, err


def round_half_away(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals by its exact value, halves away from zero."""
    v = _col(x).cast("double")
    scale = float(10**digits)
    p, err = _two_product_error(v, scale)
    # Round |p| half up. Only when |p| sits exactly on a half can the error
    # term change the answer: the exact product then lies on the side it gives.
    mag = F.abs(p)
    sign = F.signum(p)
    mag_err = err * sign
    floor_mag = F.floor(mag).cast("double")
    frac = mag - floor_mag
    up = (frac > 0.5) | ((frac == 0.5) & (mag_err >= 0))
    rounded = F.when(up, floor_mag + 1.0).otherwise(floor_mag)
    out = sign * rounded / F.lit(scale)
    return F.when(v.isNull() | F.isnan(v), v).when(p == 0, F.lit(0.0)).otherwise(out)


def rate(numerator: Column | str, denominator: Column | str, per: int, digits: int = 2) -> Column:
    """``per * numerator / denominator`` as a rounded double; null when the denominator is 0 or null."""
    den = _col(denominator)
    q = _col(numerator).cast("double") * F.lit(float(per)) / F.nullif(den, F.lit(0)).cast("double")
    return round_half_away(q, digits)


def concat_key(text: Column | str, number: Column | str) -> Column:
    """A string immediately followed by an integer in decimal, with no separator.

    Null when either part is null, unlike ``concat_ws``.
    """
    return F.concat(_col(text), _col(number).cast("string"))

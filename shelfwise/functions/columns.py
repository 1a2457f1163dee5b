"""Column expressions used throughout the library.

Money and percentages are decimals, and the reports round them half away from
zero. Spark's decimal division keeps only six fractional digits once the
result precision passes 38, which can round twice. The helpers here divide
with integer arithmetic on the unscaled values instead, so every rounded
ratio and every threshold test is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of ids, codes, flags and names.
PAD_CHARS = " \t"

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim leading and trailing blanks and tabs."""
    return F.trim(_col(c), F.lit(PAD_CHARS))


def clean_id(c) -> Column:
    """Trim blanks and tabs, then upper-case: the matching form of ids and codes."""
    return F.upper(clean_text(c))


def idiv(n, d) -> Column:
    """Integer division truncating toward zero; null when d is 0 or null.

    The guard matters: with ANSI mode on, Spark's div raises on a zero divisor.
    """
    n, d = _col(n), _col(d)
    return F.when(d != 0, F.call_function("div", n, d))


def _unscaled(c: Column, scale: int) -> Column:
    """c * 10**scale as an integral wide decimal (c must have at most `scale` digits)."""
    return (c * F.lit(10**scale)).cast(_WIDE)


def ratio_round(n, d, out_scale: int = 2, in_scale: int = 2, times: int = 1, out_type: str | None = None) -> Column:
    """Exact times * n / d rounded to out_scale places, halves away from zero.

    n and d may be integers or decimals with at most in_scale fractional
    digits. Returns null when d is 0 or null, or when the result does not fit out_type,
    so that one odd row does not end a load.
    """
    nu = _unscaled(_col(n), in_scale) * F.lit(times)
    du = _unscaled(_col(d), in_scale)
    an, ad = F.abs(nu), F.abs(du)
    step = F.lit(2 * 10**out_scale)
    q = idiv(an * step + ad, ad * F.lit(2)).cast(_WIDE)
    negative = (nu < 0) != (du < 0)
    signed = F.when(negative & (nu != 0), -q).otherwise(q)
    val = (signed / F.lit(10**out_scale)).cast(f"decimal(38,{out_scale})")
    out = F.when(du != 0, val)
    return out.try_cast(out_type) if out_type else out


def frac_cmp(n, d, op: str, k) -> Column:
    """Exact test of (n / d) <op> k for decimal or integer n, d and a constant k.

    Null when d is 0 or null, so that a rule with no defined ratio does not match.
    """
    n, d = _col(n), _col(d)
    k = F.lit(Decimal(str(k)))
    sign = F.when(d > 0, F.lit(1)).when(d < 0, F.lit(-1))
    left = n * sign
    right = k * F.abs(d)
    ops = {
        "<": left < right,
        "<=": left <= right,
        ">": left > right,
        ">=": left >= right,
        "=": left == right,
    }
    return F.when(d != 0, ops[op])


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_midnight_seconds(d) -> Column:
    """Epoch seconds of 00:00 UTC on date d."""
    return F.unix_date(_col(d)).cast("long") * F.lit(86400)

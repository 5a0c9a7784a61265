"""Scalar Column helpers: rounding, guarded ratios, caps, flags and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """floor(x * 10^d + 0.5) / 10^d as a double: halves always go up (-2.5 -> -2)."""
    scale = float(10**digits)
    x = _col(c)
    if digits == 0:
        return F.floor(x + F.lit(0.5)).cast("double")
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Rounding with halves away from zero (SQL ROUND), as a double."""
    return F.round(_col(c), digits).cast("double")


def safe_ratio(num: Column | str, den: Column | str, when_zero: float | None = 1.0) -> Column:
    """num / den, or ``when_zero`` where den is 0."""
    n, d = _col(num), _col(den)
    fallback = F.lit(when_zero).cast("double")
    return F.when(d == 0, fallback).otherwise(n / d)


def cap(c: Column | str, maximum: float) -> Column:
    """The value, or ``maximum`` where it is greater (nulls stay null)."""
    x = _col(c)
    return F.when(x > F.lit(float(maximum)), F.lit(float(maximum))).otherwise(x)


def floor_nonpositive(c: Column | str, value: float = 1.0) -> Column:
    """The value, or ``value`` where it is zero or negative."""
    x = _col(c)
    return F.when(x <= 0, F.lit(float(value))).otherwise(x)


def clamp(c: Column | str, lower: Column | str, upper: Column | str) -> Column:
    """``upper`` where c >= upper, ``lower`` where c <= lower, else c."""
    x, lo, up = _col(c), _col(lower), _col(upper)
    return F.when(x >= up, up).when(x <= lo, lo).otherwise(x)


def flag_code(c: Column | str, yes: str = "Y") -> Column:
    """1 when the flag equals ``yes`` exactly, else 0 (variants and nulls give 0)."""
    return F.when(_col(c) == F.lit(yes), F.lit(1)).otherwise(F.lit(0))


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def name_key(c: Column | str) -> Column:
    """Case- and blank-insensitive matching key: stripped and lower-cased."""
    return F.lower(strip_white(c))


def words(c: Column | str) -> Column:
    """Words of a text: stripped, split at runs of white space, no empty words."""
    stripped = strip_white(c)
    return F.when(stripped.isNull(), F.lit(None)).otherwise(
        F.filter(F.split(stripped, r"(?U)\s+"), lambda w: w != F.lit(""))
    )


def composite_key(first: Column | str, second: Column | str, sep: str = "_") -> Column:
    """``first``, ``sep`` and ``second`` joined as they are; null if either is null."""
    return F.concat(_col(first), F.lit(sep), _col(second))


def key_part(key: Column | str, index: int, sep: str = "_") -> Column:
    """Text before (index 0) or after (index 1) the first ``sep`` of a key."""
    k = _col(key)
    pos = F.instr(k, sep)
    if index == 0:
        return F.when(pos > 0, F.substring(k, F.lit(1), pos - 1)).otherwise(k)
    return F.when(pos > 0, F.substring(k, pos + 1, F.length(k)))


def half_away_integer_mean(total: Column | str, count: Column | str) -> Column:
    """Mean of whole numbers rounded to a whole number, halves away from zero.

    Works on the exact integer sum, so ties are decided exactly rather than by the
    last bits of a floating-point average.
    """
    s = _col(total).cast("double")
    n = _col(count).cast("double")
    up = F.floor((F.lit(2.0) * s + n) / (F.lit(2.0) * n))
    down = -F.floor((F.lit(-2.0) * s + n) / (F.lit(2.0) * n))
    return F.when(s >= 0, up).otherwise(down).cast("double")

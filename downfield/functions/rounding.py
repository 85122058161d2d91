"""Exact rounding of ratios and of means of already rounded values.

Rates in the stats table are ratios of integers rounded half away from zero. Doing that with
doubles lets binary error decide ties, and a mean of rounded rates lands on a tie often. The
helpers here work on decimals with integral division, so results are exact, independent of row
order, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_ratio(num: Column | str, den: Column | str, scale: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    ``num`` is integral, or a decimal with ``num_scale`` fractional digits; ``den`` is integral.
    Null when either side is null or ``den`` is 0.
    """
    n = _col(num).cast(f"decimal(28,{num_scale})")
    d = F.nullif(_col(den).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    p = 10**scale
    # floor((2*|n|*p + d) / (2*d)) is |n/d| rounded half up at `scale` decimals. SQL `div` is an
    # exact integral quotient, and every literal is a narrow decimal so no digits are trimmed.
    twice = F.abs(n) * F.lit(2 * p).cast("decimal(7,0)") + d
    quotient = F.call_function("div", twice, d * F.lit(2).cast("decimal(1,0)"))
    magnitude = quotient.cast("double") / F.lit(float(p))
    return F.when((n < 0) & (magnitude > 0), -magnitude).otherwise(magnitude)


def scaled_units(col: Column | str, scale: int) -> Column:
    """A value stored rounded to ``scale`` decimals as an exact count of 10^-scale units; null
    for null, NaN or infinite values (which have no decimal form)."""
    return F.round(_col(col) * F.lit(10**scale)).try_cast("decimal(28,0)")


def scaled_sum(col: Column | str, scale: int) -> Column:
    """Sum of values stored rounded to ``scale`` decimals, as an exact count of 10^-scale units
    (decimal(38, 0)); nulls are skipped and an all-null input gives null."""
    return F.sum(scaled_units(col, scale))


def mean_of_rounded(col: Column | str, stored_scale: int, out_scale: int) -> Column:
    """Unweighted mean of values stored rounded to ``stored_scale`` decimals, taken as exact
    decimals, skipping nulls, rounded half away from zero to ``out_scale``; null with no values."""
    units = scaled_units(col, stored_scale)
    return round_ratio(F.sum(units), F.count(units) * F.lit(10**stored_scale), out_scale)


def exact_mean(col: Column | str, out_scale: int) -> Column:
    """Mean of a double column taken as the decimal each value prints as (up to 9 fractional
    digits), skipping nulls, rounded half away from zero to ``out_scale``; null with no values.
    NaN and infinite values have no decimal form; with any of them the mean is that of doubles."""
    value = _col(col).try_cast("decimal(28,9)")
    exact = round_ratio(F.sum(value), F.count(value), out_scale, num_scale=9)
    odd = F.isnan(_col(col)) | (F.abs(_col(col)) == float("inf"))
    return F.when(F.bool_or(odd), F.avg(col)).otherwise(exact)

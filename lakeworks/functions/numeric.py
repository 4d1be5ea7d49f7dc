"""Exact money arithmetic and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: str | Column, scale: int = 2) -> Column:
    """A double taken as an exact number with ``scale`` decimals, as a long
    count of 10^-scale units (2.675 with scale 2 is 268: the decimal reading,
    rounded half up, not the binary one)."""
    return (_col(c).cast(f"decimal(38,{scale})") * (10 ** scale)).cast("long")


def round_ratio_half_away(num: str | Column, den: str | Column, scale: int = 2,
                          precision: int = 12) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, computed
    on integers so no intermediate rounding can move a half.

    ``num`` and ``den`` are integral (for example a sum of cents and a count);
    the result is a ``decimal(precision, scale)``.  Null when ``den`` is 0."""
    n, d = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    units = F.call_function("div", F.abs(n) * (10 ** scale) * 2 + d, F.nullif(d * 2, F.lit(0)))
    signed = F.when(n < 0, -units).otherwise(units).cast("decimal(38,0)")
    return (signed / (10 ** scale)).cast(f"decimal({precision},{scale})")


def mean_of_cents(cents_sum: str | Column, count: str | Column, cents_scale: int = 2,
                  scale: int = 2, precision: int = 12) -> Column:
    """Mean of values given as a sum of 10^-cents_scale units over ``count``
    values, rounded half away from zero to ``scale`` places."""
    return round_ratio_half_away(_col(cents_sum), _col(count) * (10 ** cents_scale), scale, precision)


def safe_ratio(num: str | Column, den: str | Column, default=None,
               scale: int | None = None) -> Column:
    """Zero-guarded division: ``default`` (null if not given) when the
    denominator is 0 or null; optionally rounded half up to ``scale``."""
    out = F.try_divide(_col(num), _col(den))
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    if scale is not None:
        out = F.round(out, scale)
    return out


def percent_half_up(num: str | Column, den: str | Column, scale: int = 2,
                    precision: int = 5) -> Column:
    """100 x num / den for non-negative integral inputs, rounded half up to
    ``scale`` places, as a decimal; null when ``den`` is 0."""
    return round_ratio_half_away(_col(num) * 100, den, scale, precision)


def format_percent(c: str | Column, scale: int = 1) -> Column:
    """Render a percentage as text with ``scale`` decimals and a trailing
    ``%`` (38.4 becomes '38.4%')."""
    return F.concat(_col(c).cast(f"decimal(38,{scale})").cast("string"), F.lit("%"))


def apply_threshold(probability: str | Column, t: float = 0.5, positive_index: int = 1) -> Column:
    """1 when the positive-class element of a probability vector (or array)
    is strictly above ``t``, else 0."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(_col(probability))
    return F.when(arr[positive_index] > t, F.lit(1)).otherwise(F.lit(0))

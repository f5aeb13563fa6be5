"""Small column builders: day counts, rounding rules, ratios and scaling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")  # text carries no time zone of this machine
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def whole_days(start, end) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("DAY", as_col(start), as_col(end))


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def numpy_round2(c) -> Column:
    """Round to 2 places the NumPy way: ``rint(x * 100) / 100`` (half to even)."""
    return F.rint(as_col(c) * 100.0) / 100.0


def half_up(c, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double."""
    return F.round(as_col(c).cast("decimal(38,10)"), places).cast("double")


def minmax_scaled(c, window: Window | None = None) -> Column:
    """Min-max scaling over ``window`` (the whole frame by default); 0.5 when constant."""
    w = window if window is not None else Window.partitionBy()
    x = as_col(c)
    lo = F.min(x).over(w)
    hi = F.max(x).over(w)
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))

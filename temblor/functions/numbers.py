"""Numeric helpers with the rounding and NaN rules of the serving queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_like_numeric(x: Column, places: int = 2) -> Column:
    """Round as a cast to a SQL ``numeric`` does: keep 15 significant digits, then round
    to ``places`` decimals with halves away from zero. NaN stays NaN.

    Plain ``round`` on the double 1.135 sees 1.13499999999999989 and gives 1.13; this
    gives 1.14, as the mean of 1.13 and 1.14 should.
    """
    decimal = F.format_string("%.15g", x).try_cast(f"decimal(38,{places})")
    return F.when(F.isnan(x), F.lit(float("nan"))).otherwise(decimal.cast("double"))


def finite_or_nan(x: Column) -> Column:
    """Magnitudes that are neither null nor NaN."""
    return x.isNotNull() & ~F.isnan(x)

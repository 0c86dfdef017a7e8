"""Rounding helpers with the rule spelled out at each call site.

Money is kept as decimal so that sums are exact; these helpers make the
rounding rule explicit rather than relying on a cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(c: Column, places: int, precision: int) -> Column:
    """Round half to even and cast to decimal(precision, places)."""
    return F.bround(c, places).cast(f"decimal({precision},{places})")


def half_up(c: Column, places: int, precision: int) -> Column:
    """Round half away from zero and cast to decimal(precision, places)."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def half_up_if_fits(c: Column, places: int, precision: int) -> Column:
    """As half_up, but null for a value that the type cannot hold."""
    return F.round(c, places).try_cast(f"decimal({precision},{places})")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

"""Growth arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_ratio(current: Column, base: Column) -> Column:
    """(current - base) / base as a fraction; NULL when base is 0 or either side is NULL."""
    return F.try_divide(current.cast("double") - base.cast("double"), base.cast("double"))


def below_cap_any(cap: int, *metrics: Column) -> Column:
    """True when at least one non-NULL metric is below ``cap``; NULL-only rows fail."""
    return F.least(*metrics) < F.lit(cap)

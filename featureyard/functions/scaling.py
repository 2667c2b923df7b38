"""Min-max scaling with fixed bounds, keeping training and serving consistent without sharing fitted state."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Bounds(NamedTuple):
    lo: float
    hi: float

    def scale(self, value: Column) -> Column:
        """Scale ``[lo, hi]`` to ``[0, 1]``, clipping out-of-range values and preserving nulls."""
        scaled = (value - float(self.lo)) / float(self.hi - self.lo)
        return F.when(scaled < 0, 0.0).when(scaled > 1, 1.0).otherwise(scaled)

    def unscale(self, scaled: Column) -> Column:
        return scaled * float(self.hi - self.lo) + float(self.lo)


def to_decimal_year(date: Column) -> Column:
    """Convert a date to ``year + month/12 + day/365``, the time encoding used by the price models."""
    return F.year(date) + F.month(date) / 12.0 + F.dayofmonth(date) / 365.0

"""Exact percentages and least-squares projections used by the share queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_up(num: Column, den: Column) -> Column:
    """100 * num / den rounded half up to two decimals, computed on the exact fraction.

    Integer arithmetic avoids the binary rounding of a double at ties: floor((20000 num + den) /
    (2 den)) is the half-up rounded number of hundredths. NULL when den is 0 or NULL.
    """
    scaled = F.lit(20000).cast("long") * num + den
    twice = F.lit(2).cast("long") * den
    hundredths = (scaled - F.pmod(scaled, twice)) / twice
    return F.when(den > 0, hundredths / F.lit(100.0))


def pct(num: Column, den: Column) -> Column:
    """Unrounded 100 * num / den as a double; NULL when den is 0."""
    return F.when(den > 0, F.lit(100.0) * num / den)

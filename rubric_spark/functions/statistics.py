"""Significance tests as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# This many terms gives about 12 digits of accuracy, using the series below this z and the continued fraction above it.
_TERMS, _SERIES_UP_TO = 60, 3.0


def two_proportion_z(
    hits: Column, n: Column, other_hits: Column, other_n: Column
) -> Column:
    """Return the pooled z-statistic for the first proportion minus the second, or 0 if there is no variance."""
    pooled = F.try_divide(hits + other_hits, n + other_n)
    one = F.lit(1)
    std_error = F.sqrt(
        pooled * (1 - pooled) * (F.try_divide(one, n) + F.try_divide(one, other_n))
    )
    return F.coalesce(
        F.try_divide(
            F.try_divide(hits, n) - F.try_divide(other_hits, other_n), std_error
        ),
        F.lit(0.0),
    )


def normal_upper_tail(z: Column) -> Column:
    """Return the standard normal survival function, ``P(Z > z)``. Remains accurate far into the tail."""
    abs_z = F.abs(z)
    terms = F.sequence(F.lit(_TERMS), F.lit(1))
    density = F.exp(-abs_z * abs_z / 2) / math.sqrt(2 * math.pi)
    series = F.aggregate(
        terms, F.lit(1.0), lambda acc, term: 1 + acc * abs_z * abs_z / (2 * term + 1)
    )
    continued_fraction = F.aggregate(terms, abs_z, lambda acc, term: abs_z + term / acc)
    tail = F.when(abs_z < _SERIES_UP_TO, 0.5 - density * abs_z * series).otherwise(
        density / continued_fraction
    )
    return F.when(z >= 0, tail).otherwise(1 - tail)

"""Statistical tests as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: P-values below this are given as 0.
SMALLEST_P = 1e-300
_SHIFT = 16


def _log_gamma_ratio(a: Column) -> Column:
    """log of gamma(a + 1/2) / gamma(a), from its series for large numbers.

    Smaller numbers are first raised by ``_SHIFT`` with the recurrence of gamma.
    """
    up = a + _SHIFT
    series = F.lit(1.0)
    # Coefficients of the series in 1 / a.
    for power, c in enumerate((-1 / 8, 1 / 128, 5 / 1024, -21 / 32768, -399 / 262144, 869 / 4194304), 1):
        series = series + F.lit(c) / F.pow(up, F.lit(float(power)))
    steps = F.lit(0.0)
    for k in range(_SHIFT):
        steps = steps + F.log((a + k) / (a + k + 0.5))
    return F.log(up) / 2 + F.log(series) + steps


def _beta_fraction(a: Column, b: Column, x: Column, turns: Column) -> Column:
    """The continued fraction of the incomplete beta function, evaluated from its front."""
    first = 1 / (1 - (a + b) * x / (a + 1))
    start = F.struct(F.lit(1.0).alias("c"), first.alias("d"), first.alias("h"))

    def turn(s: Column, m: Column) -> Column:
        even = m * (b - m) * x / ((a - 1 + 2 * m) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 1 + 2 * m))
        d1, c1 = 1 / (1 + even * s["d"]), 1 + even / s["c"]
        d2, c2 = 1 / (1 + odd * d1), 1 + odd / c1
        return F.struct(c2.alias("c"), d2.alias("d"), (s["h"] * d1 * c1 * d2 * c2).alias("h"))

    return F.aggregate(F.sequence(F.lit(1), turns), start, turn)["h"]


def student_t_p_value(t: Column, degrees: Column) -> Column:
    """Two-sided tail probability of Student's t distribution.

    It is the incomplete beta function at ``degrees / (degrees + t²)``, taken
    from the side where its continued fraction converges fast. The number of
    turns it needs grows with the square root of the degrees of freedom.
    """
    half = degrees / 2
    square = t * t
    x, rest = degrees / (degrees + square), square / (degrees + square)
    other_side = x >= (half + 1) / (half + 2.5)
    a = F.when(other_side, 0.5).otherwise(half)
    b = F.when(other_side, half).otherwise(0.5)
    at = F.when(other_side, rest).otherwise(x)
    turns = (F.lit(60) + 4 * F.sqrt(degrees)).cast("int")
    front = F.exp(_log_gamma_ratio(half) - math.log(math.pi) / 2
                  - half * F.log1p(square / degrees) + F.log(rest) / 2)
    tail = front * _beta_fraction(a, b, at, turns) / a
    p = F.when(other_side, 1 - tail).otherwise(tail)
    p = F.when(p < SMALLEST_P, 0.0).otherwise(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
    return F.when(t == 0, 1.0).when(t.isNotNull() & degrees.isNotNull(), p)

"""Statistics as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Steps of the continued fraction below: enough for 1e-12 up to thousands of degrees of freedom.
FRACTION_STEPS = 30


def _half_step_gamma_ratio(a: Column) -> Column:
    """gamma(a + 1/2) / gamma(a) for a of 1/2 or more, from its series at a + 10."""
    z = a + 10
    series = F.sqrt(z) * F.exp(-1 / (8 * z) + 1 / (192 * z ** 3) - 1 / (640 * z ** 5) + 17 / (14336 * z ** 7))
    for i in range(10):
        series = series * ((a + i) / (a + i + 0.5))
    return series


def _beta_tail(x: Column, a: Column, b: Column, scale: Column) -> Column:
    """The regularised incomplete beta function for x below (a + 1) / (a + b + 2); `scale` is 1 / beta(a, b)."""
    def step(inner: Column, m: Column) -> Column:
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return 1 + even / (1 + odd / inner)

    # The fraction is evaluated from its last step to its first.
    steps = F.sequence(F.lit(FRACTION_STEPS), F.lit(1), F.lit(-1))
    inner = F.aggregate(steps, F.lit(1.0), lambda acc, m: step(acc, m.cast("double")))
    whole = 1 - (a + b) * x / (a + 1) / inner
    return scale * F.pow(x, a) * F.pow(1 - x, b) / (a * whole)


def two_sided_t(t: Column, df: Column) -> Column:
    """How likely Student's t is at least this far from 0, for 1 degree of freedom or more."""
    a, half = df / 2, F.lit(0.5)
    x = df / (df + t * t)
    scale = _half_step_gamma_ratio(a) / math.sqrt(math.pi)
    return F.when(x < (a + 1) / (a + 2.5), _beta_tail(x, a, half, scale)).otherwise(1 - _beta_tail(t * t / (df + t * t), half, a, scale))


def with_step_up_adjustment(df: DataFrame, p: str, name: str, family: list[str]) -> DataFrame:
    """Adds the Benjamini-Hochberg adjustment of the p-values in column `p` within each family; nulls take no part.

    One sort per family: from the greatest p-value down, the least p * n / rank so far.
    """
    falling = Window.partitionBy(*family).orderBy(F.desc_nulls_last(p))
    rank = F.count(p).over(Window.partitionBy(*family)) - F.row_number().over(falling) + 1
    scaled = df.withColumn(name, F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), F.col(p) * F.count(p).over(Window.partitionBy(*family)) / rank)))
    return scaled.withColumn(name, F.when(F.col(p).isNotNull(), F.min(name).over(falling)))

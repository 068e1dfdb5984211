"""Upper-tail probability of the chi-square distribution for whole degrees of freedom.

With ``h = x / 2`` the tail is a finite sum of terms ``exp(-h) h^j / Gamma(j + 1)``:
over ``j = 0, 1, ...`` below half an even number of degrees, and over halves
``j = 1/2, 3/2, ...`` for an odd number, where ``erfc(sqrt(h))`` is added.
Terms are formed from logarithms, so large statistics do not overflow.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from glyphdraw.functions.shipping import ship_by_value

ship_by_value(__name__)


def chi_square_sf(statistic: float, degrees: int) -> float:
    """``P(X >= statistic)`` for a chi-square variable with ``degrees`` degrees of freedom."""
    if statistic is None or degrees is None or degrees <= 0 or math.isnan(statistic):
        return float("nan")
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    odd = degrees % 2
    powers = (i + odd / 2 for i in range(degrees // 2))
    terms = math.fsum(math.exp(j * math.log(half) - half - math.lgamma(j + 1)) for j in powers)
    return min(1.0, terms + (math.erfc(math.sqrt(half)) if odd else 0.0))


@F.pandas_udf(DoubleType())
def _sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi_square_sf(float(s), int(d)) if pd.notna(s) and pd.notna(d) else None for s, d in zip(stat, dof)], dtype="float64")


def chi_square_p_value(statistic: Column, degrees: Column) -> Column:
    """Column form of :func:`chi_square_sf` (evaluated on executors)."""
    return _sf_udf(statistic, degrees)

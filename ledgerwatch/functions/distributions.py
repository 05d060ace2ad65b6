"""Tail probabilities for tests of significance, which Spark SQL does not offer.

Both go back to the incomplete gamma function. They run on the few rows of a finished
report, a batch at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

CLOSE = 1e-15


def gamma_shares(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of a gamma distribution with a positive ``shape`` that lie below and above each ``x``.

    Below the mean a power series gives the lower share, above it a continued fraction
    the upper one, so that the small share of the two is always exact.
    """
    lower, upper = np.zeros(len(x)), np.ones(len(x))
    height = np.exp(shape * np.log(np.maximum(x, 1e-300)) - x - np.array([math.lgamma(a) for a in shape]))
    low = (x > 0) & (x < shape + 1)
    if low.any():
        a, z = shape[low], x[low]
        term = total = 1 / a
        while (term > total * CLOSE).any():
            a = a + 1
            term = term * z / a
            total = total + term
        lower[low] = height[low] * total
        upper[low] = 1 - lower[low]
    high = x >= shape + 1
    if high.any():
        # Successive convergents p / q, scaled so that the newest q is 1.
        a, z = shape[high], x[high]
        before_p, before_q, k = np.zeros(len(a)), 1 / (z + 1 - a), 0
        p = before_q
        while True:
            k += 1
            by, of = k * (a - k), z + 2 * k + 1 - a
            new_p, new_q = of * p + by * before_p, of + by * before_q
            before_p, before_q, old, p = p / new_q, 1 / new_q, p, new_p / new_q
            if (np.abs(p - old) <= CLOSE * 10 * np.abs(p)).all():
                break
        upper[high] = height[high] * p
        lower[high] = 1 - upper[high]
    return lower, upper


@pandas_udf(DoubleType())
def poisson_at_least(count: pd.Series, mean: pd.Series) -> pd.Series:
    """Chance that a Poisson variable with this mean is ``count`` or more."""
    out = np.ones(len(count))
    some = (count > 0).to_numpy()
    out[some] = gamma_shares(count[some].to_numpy(float), mean[some].to_numpy(float))[0]
    return pd.Series(out)


@pandas_udf(DoubleType())
def chi_square_at_least(value: pd.Series, degrees: pd.Series) -> pd.Series:
    """Chance that a chi-square variable with these degrees of freedom is ``value`` or more; null for a null."""
    out = np.full(len(value), np.nan)
    some = (value.notna() & (degrees > 0)).to_numpy()
    out[some] = gamma_shares(degrees[some].to_numpy(float) / 2, value[some].to_numpy(float) / 2)[1]
    return pd.Series(out)

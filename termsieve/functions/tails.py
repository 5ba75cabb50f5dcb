"""Pandas UDFs for tail probabilities that have no built-in Spark function."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

MIN_P_VALUE = 1e-300

_STIRLING_THRESHOLD = 64
_LOG_FACTORIALS = np.array([math.lgamma(x + 1) for x in range(_STIRLING_THRESHOLD + 1)])


def _stirling_correction(x: np.ndarray) -> np.ndarray:
    return (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x


def _log_falling_factorial(x: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Compute ``log(x! / (x - k)!)``, avoiding cancellation between two large log-factorials.

    Uses Stirling's series for factors above 64 and a lookup table for the rest.
    """
    upper = np.maximum(x, _STIRLING_THRESHOLD)
    lower = np.maximum(x - k, _STIRLING_THRESHOLD)
    delta = upper - lower
    stirling = delta * (np.log(upper) - 1) + (lower + 0.5) * np.log1p(delta / lower)
    tabulated = [
        _LOG_FACTORIALS[np.minimum(y, _STIRLING_THRESHOLD).astype(int)]
        for y in (x, x - k)
    ]
    return (
        stirling
        + (_stirling_correction(upper) - _stirling_correction(lower))
        + (tabulated[0] - tabulated[1])
    )


def _hypergeometric_tail(
    a: pd.Series, f_t: pd.Series, n_c: pd.Series, n: pd.Series
) -> pd.Series:
    k, total = a.to_numpy(float), n.to_numpy(float)
    min_margin, max_margin = np.sort([f_t.to_numpy(float), n_c.to_numpy(float)], axis=0)
    log_pmf = (
        _log_falling_factorial(min_margin, k)
        - _log_falling_factorial(k, k)
        + _log_falling_factorial(max_margin, k)
        + _log_falling_factorial(total - max_margin, min_margin - k)
        - _log_falling_factorial(total, min_margin)
    )
    summand, series = np.ones(len(k)), np.ones(len(k))
    while (summand > 1e-17 * series).any():
        summand *= (
            (min_margin - k)
            * (max_margin - k)
            / ((k + 1) * (total - min_margin - max_margin + k + 1))
        )
        series += summand
        k = k + 1
    return pd.Series(np.clip(np.exp(log_pmf) * series, MIN_P_VALUE, 1.0))


def fisher_p_value(a: str, f_t: str, n_c: str, n: str) -> Column:
    """Return the one-sided p-value of Fisher's exact test.

    This is the probability that a sample of ``n_c`` out of ``n`` documents includes at least ``a``
    of the ``f_t`` documents containing a term. The hypergeometric tail is summed directly, so this
    is intended for small expected counts.
    """
    return pandas_udf(_hypergeometric_tail, "double")(a, f_t, n_c, n)


def _chi_square_tail(chi2: pd.Series) -> pd.Series:
    """Compute ``erfc(sqrt(chi2 / 2))`` by series near zero and by continued fraction elsewhere."""
    x = np.sqrt(chi2.to_numpy(float) / 2)
    x_small = np.minimum(x, 2)
    x_large = np.maximum(x, 2)
    series, fraction = np.ones(len(x)), x_large
    for step in range(60, 0, -1):
        series = 1 + series * 2 * x_small * x_small / (2 * step + 1)
        fraction = x_large + step / 2 / fraction
    gaussian = np.exp(-x * x) / math.sqrt(math.pi)
    tail = np.where(x < 2, 1 - 2 * x_small * gaussian * series, gaussian / fraction)
    return pd.Series(np.maximum(tail, MIN_P_VALUE))


def chi_square_p_value(chi2: Column | str) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with one degree of freedom."""
    return pandas_udf(_chi_square_tail, "double")(chi2)

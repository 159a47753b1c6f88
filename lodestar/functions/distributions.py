"""Upper-tail probabilities of Student's t, F and chi-square as vectorised pandas UDFs.

Test statistics are aggregated on the cluster; these UDFs turn the few resulting rows into p-values
without collecting them. A tail is integrated numerically: after a change of variable the densities are
smooth bells of known place and width, on which Gauss-Legendre panels are exact to about ten digits.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

NODES, WEIGHTS = np.polynomial.legendre.leggauss(20)
PANELS = 200
REACH = 40.0
"""Widths of a bell beyond which nothing of it is left in double precision."""


def integral(log_density: Callable[[np.ndarray], np.ndarray], start: float, end: float) -> float:
    """The integral of exp(log_density) from start to end."""
    if end <= start:
        return 0.0
    half = (end - start) / PANELS / 2
    middles = start + half * (2 * np.arange(PANELS) + 1)
    with np.errstate(divide="ignore"):
        return float(half * (np.exp(log_density(middles[:, None] + half * NODES)) @ WEIGHTS).sum())


def _times_log(power: float, x: np.ndarray) -> np.ndarray:
    """power * log(x), and 0 for a power of 0 wherever x lies."""
    return power * np.log(x) if power else np.zeros_like(x)


def beta_share(a: float, b: float, odds: float) -> float:
    """Share of a beta distribution with a, b >= 1/2 below x, for odds = x / (1 - x).

    With x = sin(u) squared the density is a bell over the angle u, about 1 / (2 sqrt(a + b)) wide.
    """
    end, mode, width = math.atan(math.sqrt(odds)), math.atan2(math.sqrt(2 * a - 1), math.sqrt(2 * b - 1)), 0.5 / math.sqrt(a + b)
    scale = math.log(2) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return integral(lambda u: scale + _times_log(2 * a - 1, np.sin(u)) + _times_log(2 * b - 1, np.cos(u)),
                    max(0.0, min(mode, end) - REACH * width), min(end, mode + REACH * width))


def t_two_sided_p(t: float, df: float) -> float:
    """Probability of a Student's t at least as far from 0; df must be 1 or more."""
    return 1.0 if t == 0 else beta_share(df / 2, 0.5, df / (t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """Probability of an F value of f or more."""
    return 1.0 if f <= 0 else beta_share(d2 / 2, d1 / 2, d2 / (d1 * f))


def chi2_upper_p(x: float, k: float) -> float:
    """Probability of a chi-square value of x or more. Its square root is nearly normal, with a width below 1."""
    if x <= 0:
        return 1.0
    start, mode = math.sqrt(x), math.sqrt(max(k - 1, 0.0))
    scale = (1 - k / 2) * math.log(2) - math.lgamma(k / 2)
    return integral(lambda u: scale + _times_log(k - 1, u) - u * u / 2, max(start, mode - REACH), max(start, mode) + REACH)


def _vectorise(tail: Callable[..., float], statistic: pd.Series, *degrees: pd.Series) -> pd.Series:
    """The tail for every row; null where the statistic isn't a number or a degree of freedom isn't positive."""
    return pd.Series([tail(x, *of) if np.isfinite(x) and all(d > 0 for d in of) else None for x, *of in zip(statistic, *degrees)], dtype="float64")


@pandas_udf(DoubleType())
def _t_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_two_sided_p, t, df)


@pandas_udf(DoubleType())
def _f_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vectorise(f_upper_p, f, d1, d2)


@pandas_udf(DoubleType())
def _chi2_p(x: pd.Series, k: pd.Series) -> pd.Series:
    return _vectorise(chi2_upper_p, x, k)


def t_test_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t."""
    return _t_p(t.cast("double"), df.cast("double"))


def f_test_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail p-value of the F distribution."""
    return _f_p(f.cast("double"), d1.cast("double"), d2.cast("double"))


def chi2_test_p(x: Column, k: Column) -> Column:
    """Upper-tail p-value of chi-square."""
    return _chi2_p(x.cast("double"), k.cast("double"))

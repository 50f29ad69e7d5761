"""Binomial quantiles for percentile bootstrap intervals of a rate.

The probabilities are summed over a window of twelve standard deviations
around the mean, about sqrt(n) terms; what lies outside is far below double
precision.  numpy, pandas and the standard library only, so the module can be
shipped to workers by value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def binomial_quantile(n: int, p: float, q: float) -> int:
    """Smallest k with P(X <= k) >= q for X ~ Binomial(n, p)."""
    if n <= 0 or p <= 0.0:
        return 0
    if p >= 1.0:
        return n
    reach = 12 * math.sqrt(n * p * (1 - p)) + 40
    low, high = max(0, math.floor(n * p - reach)), min(n, math.ceil(n * p + reach))
    k = np.arange(low, high, dtype=float)
    growth = np.log((n - k) / (k + 1)) + math.log(p) - math.log1p(-p)
    logpmf = np.concatenate([[0.0], np.cumsum(growth)])
    pmf = np.exp(logpmf - logpmf.max())
    cdf = np.cumsum(pmf) / pmf.sum()
    return low + int(np.searchsorted(cdf, q - 1e-12))


def interval_frame(pdf: pd.DataFrame, lo_q: float, hi_q: float) -> pd.DataFrame:
    out = pdf.copy()
    n = out["n"].astype("int64")
    s = out["successes"].astype("int64")
    out["rate"] = s / n
    lows, highs = [], []
    for ni, si in zip(n.tolist(), s.tolist()):
        p = si / ni if ni else 0.0
        lows.append(binomial_quantile(ni, p, lo_q) / ni if ni else None)
        highs.append(binomial_quantile(ni, p, hi_q) / ni if ni else None)
    out["lower"] = lows
    out["upper"] = highs
    return out

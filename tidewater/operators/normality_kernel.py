"""Shapiro-Wilk W and p-value for one sample (Royston's approximation).

Coefficients follow Royston (1992, 1995, Algorithm AS R94): polynomial
approximations for the two largest weights, normal scores for the rest, and
a normalising transformation of W for the p-value (separate forms for
4 <= n <= 11 and n >= 12; exact for n = 3).  Valid for 3 <= n <= 5000.

Only numpy, pandas and the standard library are used, so the module can be
shipped to Python workers by value.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

_STD = NormalDist()

# Royston's polynomial coefficients (lowest power first).
C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
C6 = [-0.4803, -0.082676, 0.0030302]
G = [-2.273, 0.459]


def _poly(c: list[float], x: float) -> float:
    return sum(ci * x ** i for i, ci in enumerate(c))


def shapiro_wilk(values: np.ndarray) -> tuple[float | None, float | None]:
    x = np.sort(np.asarray(values, dtype=float))
    x = x[np.isfinite(x)]
    n = len(x)
    if n < 3 or n > 5000 or x[-1] - x[0] <= 0:
        return None, None
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = np.array([_STD.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        summ2 = float(m @ m)
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a_n = m[-1] / ssumm2 + _poly(C1, rsn)
        a = np.empty(n)
        if n > 5:
            a_n1 = m[-2] / ssumm2 + _poly(C2, rsn)
            eps = (summ2 - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
            a[2:n - 2] = m[2:n - 2] / math.sqrt(eps)
            a[0], a[1], a[-2], a[-1] = -a_n, -a_n1, a_n1, a_n
        else:
            eps = (summ2 - 2 * m[-1] ** 2) / (1 - 2 * a_n ** 2)
            a[1:n - 1] = m[1:n - 1] / math.sqrt(eps)
            a[0], a[-1] = -a_n, a_n
    centered = x - x.mean()
    w = float((a @ x) ** 2 / (centered @ centered))
    w = min(w, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    w1 = math.log(1.0 - w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(G, n)
        if w1 >= gamma or gamma - w1 <= 0:
            return w, 1e-99
        y = -math.log(gamma - w1)
        mu = _poly(C3, n)
        sigma = math.exp(_poly(C4, n))
    else:
        ln = math.log(n)
        y = w1
        mu = _poly(C5, ln)
        sigma = math.exp(_poly(C6, ln))
    if y == -math.inf:
        return w, 1.0
    z = (y - mu) / sigma
    return w, 1.0 - _STD.cdf(z)


def test_group(alpha: float, by: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(pdf["value"].to_numpy(dtype=float))
        n = int(np.isfinite(pdf["value"].to_numpy(dtype=float)).sum())
        return pd.DataFrame([{
            **{name: pdf[name].iloc[0] for name in by}, "n": n, "w": w, "p_value": p,
            "normal": None if p is None else bool(p >= alpha)}])

    return run

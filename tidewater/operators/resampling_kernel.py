"""Percentile bounds of a resampled mean, from the sums of many small random blocks of rows.

This module only uses numpy, pandas and the standard library so that it can
be shipped to Python workers by value.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd


def resampled_means(sums: np.ndarray, counts: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """Means of ``resamples`` draws of the blocks, each block as often as a Poisson number of mean 1 says."""
    draw, means, per_step = np.random.default_rng(seed), [], 100
    for done in range(0, resamples, per_step):
        weights = draw.poisson(1.0, (min(per_step, resamples - done), len(sums))).astype(float)
        size = weights @ counts
        means.append((weights @ sums)[size > 0] / size[size > 0])
    return np.concatenate(means)


def interval_group(by: list[str], level: float, resamples: int, seed: int):
    def run(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        counts, totals = blocks["n"].to_numpy(dtype=float), blocks["total"].to_numpy()
        low, high = blocks["low"].min(), blocks["high"].max()
        mean = low if low == high else float(totals.sum() / counts.sum())
        row = {**{name: blocks[name].iloc[0] for name in by}, "n": int(counts.sum()), "mean": mean, "lower": mean, "upper": mean}
        if low < high:
            own_seed = zlib.crc32("|".join([str(seed), *(str(row[name]) for name in by)]).encode())
            # Distances from the mean keep all digits of a small spread around a large mean.
            away = resampled_means(totals - counts * mean, counts, resamples, own_seed)
            lower, upper = np.quantile(away, [(1 - level) / 2, (1 + level) / 2])
            row.update(lower=mean + min(lower, 0.0), upper=mean + max(upper, 0.0))
        return pd.DataFrame([row])

    return run

"""One round of k-means over a part of the points, in numpy.

This module only uses numpy and pandas so that it can be shipped to Python
workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def _squared_gaps(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every centre to every point; ``x`` has a row for each feature."""
    return np.stack([sum((axis - at) ** 2 for axis, at in zip(x, centre)) for centre in centres])


def next_centres(cols: list[str], chosen: list[np.ndarray]):
    """For each start, the point that is drawn first: ``wait`` is its draw over its weight and squared distance to the nearest chosen centre."""
    def run(batches):
        for batch in batches:
            x, weight = np.ascontiguousarray(batch[cols].to_numpy().T), batch["_weight"].to_numpy()
            for start, centres in enumerate(chosen):
                share = weight * _squared_gaps(x, centres).min(axis=0) if len(centres) else weight
                wait = np.divide(batch[f"_draw_{start}"].to_numpy(), share, out=np.full(len(batch), np.inf), where=share > 0)
                first = wait.argmin()
                if np.isfinite(wait[first]):
                    yield batch.iloc[[first]][cols].assign(start=start, wait=wait[first])

    return run


def nearest_sums(cols: list[str], centres: dict[int, np.ndarray]):
    """For several sets of centres at once: weight, squared distance and weighted sums of the points nearest to each."""
    def run(batches):
        totals = {search: np.zeros((len(cols) + 2, len(c))) for search, c in centres.items()}
        for batch in batches:
            x, weight = np.ascontiguousarray(batch[cols].to_numpy().T), batch["_weight"].to_numpy()
            for search, of_search in centres.items():
                gaps = _squared_gaps(x, of_search)
                near = gaps.argmin(axis=0)
                for total, amount in zip(totals[search], (1.0, gaps.min(axis=0), *x)):
                    total += np.bincount(near, weight * amount, len(of_search))
        sums = pd.DataFrame(np.concatenate([total.T for total in totals.values()]), columns=["_weight", "_d2", *cols])
        yield sums.assign(search=np.repeat(list(totals), [total.shape[1] for total in totals.values()]),
                          cluster=np.concatenate([np.arange(total.shape[1]) for total in totals.values()]))

    return run

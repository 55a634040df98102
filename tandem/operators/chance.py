"""How often items would meet in baskets by chance, given how wide baskets and how common items are.

Every basket holds every item with a probability of its own, independently. These
probabilities keep both totals: over the items they sum to the width of the basket, over
the baskets to the support of the item. Of all such tables the one with the greatest
entropy has the form ``p = xy / (1 + xy)`` with one factor for each basket and one for
each item. Baskets of one width share their factor, so the model is as small as the
number of different widths plus the number of items, whatever the number of baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log-factor of items that all baskets hold; each round of such forced items and baskets gets half of the one before.
_FORCED = 1e12


def _probability(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``xy / (1 + xy)`` from log-factors; one row per ``x``."""
    return 1 / (1 + np.exp(-np.clip(x[:, None] + y[None, :], -700, 700)))


def _fit_side(x: np.ndarray, y: np.ndarray, weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """New log-factors ``x`` for which each row's weighted probabilities sum to its total, by guarded Newton steps."""
    low, high = np.full(len(x), -750.0) - y.max(), np.full(len(x), 750.0) - y.min()
    for _ in range(100):
        p = _probability(x, y)
        off = p @ weights - totals
        if np.all(np.abs(off) <= 1e-12 * totals):
            break
        low, high = np.where(off < 0, x, low), np.where(off > 0, x, high)
        slope = (p * (1 - p)) @ weights
        step = x - np.divide(off, slope, out=np.full(len(x), np.inf), where=slope > 0)
        x = np.where((step > low) & (step < high), step, (low + high) / 2)
    return x


def fit_totals(widths: np.ndarray, baskets: np.ndarray, supports: np.ndarray, tolerance: float = 1e-7, most_rounds: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Log-factors of each width and each item, so that all sums are within ``tolerance`` (relative) of their totals.

    ``baskets`` counts the baskets of each width. Items that all baskets hold, and baskets
    that hold all items, are certain; they are set first and taken out of the rest.
    """
    x, y = np.zeros(len(widths)), np.zeros(len(supports))
    width, support = widths.astype(float), supports.astype(float)
    open_x, open_y, forced = np.ones(len(x), dtype=bool), np.ones(len(y), dtype=bool), _FORCED
    while open_x.any() and open_y.any() and forced > 1e3:
        n, k = baskets[open_x].sum(), open_y.sum()
        full, none = open_y & (support >= n), open_y & (support <= 0)
        if full.any() or none.any():
            y[full], y[none] = forced, -forced
            width[open_x] -= full.sum()
            open_y &= ~(full | none)
        else:
            full, none = open_x & (width >= k), open_x & (width <= 0)
            if not (full.any() or none.any()):
                break
            x[full], x[none] = forced, -forced
            support[open_y] -= baskets[full].sum()
            open_x &= ~(full | none)
        forced /= 2
    if open_x.any() and open_y.any():
        a, b, counts = np.zeros(open_x.sum()), np.zeros(open_y.sum()), baskets[open_x].astype(float)
        for _ in range(most_rounds):
            b = _fit_side(b, a, counts, support[open_y])
            if np.all(np.abs(_probability(a, b).sum(axis=1) - width[open_x]) <= tolerance * width[open_x]):
                break
            a = _fit_side(a, b, np.ones(len(b)), width[open_x])
        x[open_x], y[open_y] = a, b
    return x, y


def chance_of_pairs(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (``item_1, item_2, support``) with ``expected``, ``std_dev`` and ``ratio`` under the chance model.

    ``items`` holds the distinct ``(basket_id, item)`` of all baskets. The driver gets the
    support of every item and the number of baskets of every width, never a basket.
    """
    widths = items.groupBy("basket_id").agg(F.count("*").alias("width")).groupBy("width").agg(F.count("*").alias("n")).orderBy("width").toPandas()
    supports = items.groupBy("item").agg(F.count("*").alias("support")).orderBy("item").toPandas()
    baskets = widths["n"].to_numpy()
    x, y = fit_totals(widths["width"].to_numpy(), baskets, supports["support"].to_numpy())
    model = items.sparkSession.sparkContext.broadcast((x, baskets, pd.Series(y, index=supports["item"], dtype=float)))

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, baskets, factors = model.value
        for batch in batches:
            for begin in range(0, len(batch), 2048):
                part = batch.iloc[begin : begin + 2048]
                first, second = (_probability(x, factors.loc[part[c]].to_numpy()) for c in ("item_1", "item_2"))
                both = first * second
                expected = baskets @ both
                yield part.assign(expected=expected, std_dev=np.sqrt(baskets @ (both * (1 - both))), ratio=part["support"].to_numpy() / expected)

    return pairs.select("item_1", "item_2", "support").mapInPandas(
        expect, "item_1 string, item_2 string, support long, expected double, std_dev double, ratio double"
    )

"""Condition reports against DuckDB SQL, and the chance model against its own definition."""

import itertools
import os

import numpy as np
import pytest
from tandem.operators.chance import _probability, chance_of_pairs, fit_totals


def test_chance_model_keeps_both_totals():
    rng = np.random.default_rng(6)
    held = rng.random((400, 30)) < np.linspace(0.02, 0.9, 30) * rng.uniform(0.2, 1.1, (400, 1))
    held[:, 29] = True  # an item that all baskets hold
    held[0] = True  # a basket that holds all items
    widths, baskets = np.unique(held.sum(axis=1), return_counts=True)
    x, y = fit_totals(widths, baskets, held.sum(axis=0))
    p = _probability(x, y)
    assert np.allclose(p.sum(axis=1), widths, rtol=1e-6) and np.allclose(baskets @ p, held.sum(axis=0), rtol=1e-6)
    assert np.allclose(p[:, 29], 1) and np.allclose(p[-1], 1)


def test_pairs_beyond_chance(spark):
    rng = np.random.default_rng(1)
    rows = [(i, c) for i in range(300) for c in "abcdefgh" if rng.random() < 0.3]
    rows += [(i, c) for i in range(0, 300, 3) for c in "yz"]  # two items that always come together
    items = spark.createDataFrame(rows, "basket_id long, item string").distinct()
    held = {i: {c for j, c in rows if j == i} for i, _ in rows}
    support = {(a, b): sum({a, b} <= s for s in held.values()) for a, b in itertools.combinations("abcdefghyz", 2)}
    pairs = spark.createDataFrame([(*k, n) for k, n in support.items()], "item_1 string, item_2 string, support long")
    found = {(r["item_1"], r["item_2"]): r for r in chance_of_pairs(items, pairs).collect()}
    assert set(found) == set(support) and found["y", "z"]["ratio"] > 2
    assert all(abs(r["support"] - r["expected"]) < 5 * r["std_dev"] for k, r in found.items() if k != ("y", "z"))
    # Over all pairs, expected numbers add up to what the widths and supports leave: the model is fitted to both.
    widths, baskets = np.unique([len(s) for s in held.values()], return_counts=True)
    supports = {c: sum(c in s for s in held.values()) for c in sorted("abcdefghyz")}
    x, y = fit_totals(widths, baskets, np.array(list(supports.values())))
    p = dict(zip(supports, _probability(x, y).T))
    assert all(np.isclose(r["expected"], baskets @ (p[a] * p[b])) for (a, b), r in found.items())

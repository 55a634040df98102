"""Mixing sources: targets by stepwise sharing, and the pieces of the mix against the texts they come from."""

import random
from collections import Counter, defaultdict

import pytest

from tandem.llm.mixture import _slots, mix_sources, source_targets


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share by weight, stop sources at their limit, and share what is left again until none is above it."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 5, None: 7}, {"Z": 10, "a": 0, "é": 90, "b": 3}, {"a": 5}, {None: 0},
])
def test_targets_equal_stepwise_sharing(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_with_whole_pieces(spark):
    rng = random.Random(6)
    docs = [(i, rng.choice(["a", "a", "a", "b", None]), " ".join(f"{i}.{j}" for j in range(rng.choice([1, 30, 300])))) for i in range(400)]
    docs += [(900, "a", None), (901, "b", ""), (902, "empty", " \n"), (903, "b", "long " * 20_000)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, text string, block int")
    mix = mix_sources(table, block_words=64).collect()
    assert Counter(map(tuple, mix)) == Counter(map(tuple, mix_sources(table.repartition(5), block_words=64).collect()))
    words = {i: (t or "").split() for i, _, t in docs}
    taken, by_source, blocks = Counter(), Counter(), defaultdict(int)
    for r in mix:
        assert r["text"].split(" ") == words[r["doc_id"]][r["first_word"] : r["first_word"] + r["n_words"]]
        taken[r["doc_id"]] += r["n_words"]
        by_source[r["source"]] += r["n_words"]
        blocks[r["source"], r["slot"]] += r["n_words"]
    assert all(n <= 2 * len(words[i]) for i, n in taken.items())
    assert max(blocks.values()) <= 64
    sizes = Counter({s: 0 for _, s, _ in docs})
    for i, s, _ in docs:
        sizes[s] += len(words[i])
    for source, target in plain_targets(sizes).items():
        assert abs(by_source[source] - target) <= 64


def test_shards_are_drawn_for_each_slot_alone(spark):
    plan = spark.createDataFrame([("a", 0, 3000, 3000.0)], "source string, source_no int, source_size long, target double")
    rows = _slots(plan, block_words=10, shards=1000, seed=7).collect()
    assert sorted(r["slot"] for r in rows) == list(range(300)) and sum(r["take"] for r in rows) == 3000
    # 300 slots drawn over 1000 shards fill 259 of them on average, with a deviation of 6.
    assert 235 <= len({r["shard"] for r in rows}) <= 283


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "a", None)], "doc_id long, source string, text string")
    assert mix_sources(table).count() == 0
    assert mix_sources(table.limit(0)).count() == 0

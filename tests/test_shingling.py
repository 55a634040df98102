"""Shingles hashed from whole batches of texts, against the same shingles cut one by one."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from tandem.functions.shingling import distinct_hashes, md5_hashes

TEXTS = ["", None, "abcdefgh", "abcdefghi", "aaaaaaaaaaaaaaaaaaaa", "não é só uma história", "漢字かな交じり文の短い例です", "😷 𝒳 mixed 😷 𝒳 mixed " * 9, "plain words " * 3000]


def _cut(text, k, compat):
    text = text or ""
    return [text[i : i + k] for i in range(len(text) - k + 1)] + ([text[: k - 1]] if compat and len(text) >= k - 1 else [])


@pytest.mark.parametrize("k, compat", [(9, False), (9, True), (1, False), (3, True), (13, False), (20, False)])
def test_batches_give_the_hashes_of_single_shingles(k, compat):
    values, sizes = md5_hashes(pa.array(TEXTS), k, compat)
    want = [[int(hashlib.md5(s.encode()).hexdigest()[:8], 16) for s in _cut(t, k, compat)] for t in TEXTS]
    assert [part.tolist() for part in np.split(values, np.cumsum(sizes)[:-1])] == want


@pytest.mark.parametrize("k, compat", [(9, False), (9, True), (2, False)])
def test_distinct_hashes_are_equal_for_equal_shingles_alone(k, compat):
    values, sizes = distinct_hashes(pa.array(TEXTS), k, compat)
    cut = [set(_cut(t, k, compat)) for t in TEXTS]
    assert sizes.tolist() == [len(s) for s in cut]
    assert np.unique(values).size == len(set().union(*cut))
    alone, _ = distinct_hashes(pa.array(TEXTS[-2:-1]), k, compat)
    assert alone.tolist() == values[sizes[:-2].sum() : sizes[:-1].sum()].tolist()

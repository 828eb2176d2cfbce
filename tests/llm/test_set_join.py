"""The exact Jaccard join against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from luxrank.llm import set_join
from luxrank.llm.set_join import SizeBands, bitmaps, jaccard_groups, part_keys
from tests.llm.rows import ODD_TEXTS, documents, sentence, words


def _sets(texts, n):
    found = [words(text) for text in texts]
    return [{tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set() for w in found]


def _groups(sets, percent):
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and part[i] != part[j] and 100 * len(a & b) >= percent * len(a | b):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    return part


def _copies(rng, length, copies, changes):
    """Copies of a text in which up to some words are replaced, added or left out."""
    original = sentence(rng.randrange(10_000), length).split()
    for _ in range(copies):
        copy = list(original)
        for _ in range(rng.randrange(changes + 1)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = [f"new{rng.randrange(10**9)}"] * rng.randrange(2)
        yield " ".join(copy)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_all_pairs(spark, size, percent, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_TEXTS", 20)  # tiles and groups are split into several blocks
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", 4_000)
    rng = random.Random(size)
    texts = [*ODD_TEXTS, *(sentence(i, 60) for i in range(20))]
    for length, changes in ((12, 2), (30, 3), (150, 8), (400, 14)):
        texts.extend(_copies(rng, length, 40, changes))
    rng.shuffle(texts)
    sets = _sets(texts, size)
    expected = _groups(sets, percent)
    assert len(set(expected)) < len(texts) - 40
    found = jaccard_groups(documents(spark, texts), words=size, percent=percent).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])


def test_similar_sets_always_share_a_part():
    rng = np.random.default_rng(7)
    bands = SizeBands(90)
    for size in (10, 11, 19, 20, 60, 333, 2_000):
        for _ in range(30):
            differences = size // 10
            whole = rng.integers(0, 1 << 64, size, dtype=np.uint64)
            less = rng.permutation(whole)[differences:]  # the largest difference that 90 % allows
            keys = []
            for values in (whole, less):
                rows, band = bands.entries(np.array([len(values)]))
                for b in band:
                    keys.append(set(part_keys(np.sort(values), np.array([0, len(values)]), bands, np.array([b]))[0].tolist()))
                assert set(rows.tolist()) == {0}
            assert any(a & b for i, a in enumerate(keys) for b in keys[:i])


def test_differing_bits_never_exceed_differing_shingles():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    for kept in (300, 290, 200, 10):
        both = np.concatenate([values, values[:kept]])
        a, b = bitmaps(both, np.array([0, 300, 300 + kept]), np.array([256, 256])).reshape(2, -1)
        assert np.bitwise_count(a ^ b).sum() <= 300 - kept


def test_repeated_rows_and_no_rows(spark):
    twice = documents(spark, ["a b c d", "A  b c d", "e f", None])
    found = jaccard_groups(twice.unionByName(twice), words=3, percent=90).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(
        [(0, 2, 0), (1, 2, 0), (2, 1, 2), (3, 0, 3)] * 2
    )
    assert jaccard_groups(twice.limit(0)).count() == 0
    with pytest.raises(ValueError):
        jaccard_groups(twice, percent=40)

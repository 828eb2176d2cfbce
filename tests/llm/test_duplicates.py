"""Exact and near duplicates against plain restatements over all pairs."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from luxrank.llm.components import connected_components
from luxrank.llm.exact_dedup import exact_duplicates
from luxrank.llm.near_dedup import links_between, near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, sentence, words


def test_exact_groups(spark):
    texts = [*ODD_TEXTS, "same  text", "same\ttext", "same text!", *["copy"] * 40]
    found = {r.doc_id: r for r in exact_duplicates(documents(spark, texts)).collect()}
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        key = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(hashlib.sha256(key.encode()).hexdigest(), []).append(i)
    for group in groups.values():
        for i in group:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(group), len(group), i == min(group))


def test_exact_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id int, text string")
    found = exact_duplicates(rows).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]
    assert exact_duplicates(rows.limit(0)).count() == 0


def test_exact_groups_replace_columns_of_their_names(spark):
    rows = spark.createDataFrame([(1, "a", "x", 7), (2, "b", "y", 8), (3, "b", "z", 9)], "doc_id int, text string, kept string, keep_id int")
    found = exact_duplicates(rows)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept"]
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1, True), (2, 2, 2, True), (3, 2, 2, False)]


def _sets(texts, n):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set())
    return sets


def _components(sets, percent):
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and part[i] != part[j] and 100 * len(a & b) >= percent * len(a | b):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    return part


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_groups_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = [*ODD_TEXTS, *(sentence(i, 60) for i in range(20))]
    for base in range(3):  # groups without a centre: every copy changes words of its own
        original = sentence(100 + base, 150).split()
        for _ in range(40):
            copy = list(original)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = _sets(texts, size)
    expected = _components(sets, percent)
    for row in near_duplicates(documents(spark, texts), words=size, percent=percent).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
        assert row.kept == (expected[row.doc_id] == row.doc_id)


def test_links_between_joins_components_across_rows():
    import pyarrow as pa

    sets = pa.array([list(range(100)), list(range(5, 105)), list(range(10, 110)), list(range(500, 600))])
    a, b = links_between(sets, np.array([0, 1, 2, 3]), 90)
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == {frozenset({0, 1}), frozenset({1, 2})}


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}

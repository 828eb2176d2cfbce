"""Importance resampling against a plain restatement on small texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from luxrank.llm.importance import NO_HEAD, Head, frequent_features, importance_draw
from tests.llm.rows import LOWER, ODD_TEXTS, documents, sentence

BUCKETS = 50


def _features(text, max_words):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(found[i : i + n]) for n in range(1, max_words + 1) for i in range(len(found) - n + 1)]
    return [zlib.crc32(run.encode()) % BUCKETS for run in runs], len(found)


def _expected(texts, target, max_words, percent):
    source, wanted = (Counter(b for t in group for b in _features(t, max_words)[0]) for group in (texts, target))
    s, t = sum(source.values()), sum(wanted.values())
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (s + BUCKETS) / ((source[b] + 1) * (t + BUCKETS)))) for b in range(BUCKETS)
    ]
    rows = {}
    for i, text in enumerate(texts):
        buckets, words = _features(text, max_words)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words]
    eligible = sorted((i for i in rows if rows[i][4] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(eligible[: len(eligible) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row[:4]) for i, row in rows.items()}


@pytest.mark.parametrize("max_words,head", [(1, None), (1, NO_HEAD), (3, None), (2, NO_HEAD)])
def test_draw_equals_plain_restatement(spark, max_words, head):
    texts = [*ODD_TEXTS, *(sentence(i, 15 + i % 30, 60) + " Größe, naïve-É" for i in range(60))]
    target = [None, "", *(sentence(i, 40, 12) for i in range(5))]
    items = spark.createDataFrame([(str(i), text) for i, text in enumerate(target)], "item_id string, text string")
    found = importance_draw(documents(spark, texts), items, 30, max_words, BUCKETS, seed=7, head=head).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == _expected(texts, target, max_words, 30)


def test_head_is_bounded_and_holds_frequent_runs(spark):
    docs = documents(spark, ["a b a b c", "a b", "c d"] * 3)
    head = frequent_features(docs, "doc_id", "text", 2, features=3)
    assert isinstance(head, Head) and len(head.hashes) == 3
    assert set(head.crcs.tolist()) == {zlib.crc32(w) for w in (b"a", b"b", b"a b")}
    assert np.all(np.diff(head.hashes.astype(object)) > 0)


def test_no_documents_and_repeated_rows(spark):
    items = spark.createDataFrame([("x", "a b")], "item_id string, text string")
    docs = documents(spark, [sentence(1, 30)] * 2)
    assert importance_draw(docs.limit(0), items).count() == 0
    ranks = [r.rank for r in importance_draw(docs.unionByName(docs), items.limit(0), percent=100).collect()]
    assert sorted(ranks) == [1, 2, 3, 4]

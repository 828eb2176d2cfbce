"""Benchmark windows in documents against a search for every window."""

from __future__ import annotations

import re

from luxrank.llm.decontaminate import benchmark_overlap
from tests.llm.rows import LOWER, ODD_TEXTS, documents, sentence

PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _expected(text, items):
    own = PATTERN.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for name, item in items:
        w = PATTERN.findall((item or "").translate(LOWER))
        size = min(len(w), 10)
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(own) - size + 1 if size else 0):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return len(own), len(hit), sorted(found)


def test_windows_and_short_items(spark):
    long_item = sentence(5, 40)
    items = [("a", long_item), ("b", "Short item"), ("c", None), ("d", "?!"), ("e", long_item), ("f", "one"), ("10", "w1 w1 w1")]
    middle = " ".join(long_item.split()[12:25])
    texts = [*ODD_TEXTS, f"x {middle} y", f"{long_item}, {long_item}", "a short, ITEM here", middle[:-6], "short", "w1 w1 w1 w1", "item"]
    table = spark.createDataFrame(items, "item_id string, text string")
    for index_words in (1 << 21, 0):  # as an index in every task, and as a table
        found = benchmark_overlap(documents(spark, texts), table, index_words=index_words, keep=("lang", "letter")).collect()
        assert sorted(row.doc_id for row in found) == list(range(len(texts)))
        for row in found:
            assert (row.n_words, row.n_hit, row["items"]) == _expected(texts[row.doc_id], items)
            assert (row.lang, row.letter) == ("en" if row.doc_id % 3 else None, 1)


def test_repeated_rows_and_a_passage_in_most_texts(spark):
    passage = sentence(7, 12)
    items = [("x", passage), ("y", f"{passage} more"), ("z", sentence(8, 50))]
    texts = [f"{i} {passage}" if i % 3 else sentence(i, 30) for i in range(60)]
    table = spark.createDataFrame(items, "item_id string, text string")
    twice = documents(spark, texts).union(documents(spark, texts))
    for index_words in (1 << 21, 0):
        found = benchmark_overlap(twice, table, index_words=index_words).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(
            (i, *_expected(text, items)) for i, text in enumerate(texts) for _ in range(2)
        )


def test_empty_tables(spark):
    table = spark.createDataFrame([], "item_id string, text string")
    for index_words in (1 << 21, -1):
        found = benchmark_overlap(documents(spark, ["a b", None]), table, index_words=index_words).collect()
        assert sorted((r.n_words, r.n_hit, r["items"]) for r in found) == [(0, 0, []), (2, 0, [])]

"""Phrase mining against a plain restatement on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from luxrank.llm.collocations import collocations
from luxrank.llm import collocations as module
from tests.llm.rows import LOWER, ODD_TEXTS, documents


def _expected(rows, min_count, max_words, top):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            for k in range(1, max_words + 1):
                count[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    result = {}
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            if any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    return result


def _texts(rng, n):
    words = [*"abcdefgh", "É", "größe", "New", "york", "\x01x", "it's"]
    for _ in range(n):
        text = ""
        for _ in range(rng.randrange(80)):
            text += rng.choice(["New York City hall ", "a b, c ", "É größe\t", *(w + rng.choice("  \t.\n,!") for w in words)])
        yield text


def test_collocations_equal_plain_restatement(spark, monkeypatch):
    monkeypatch.setattr(module, "COUNTED_PLACES", 500)
    monkeypatch.setattr(module, "ROW_PLACES", 20)
    texts = [*ODD_TEXTS, "a b" * 3, "...", *_texts(random.Random(5), 150)]
    docs = documents(spark, texts)
    rows = [("en" if i % 3 else None, text) for i, text in enumerate(texts)]
    for min_count, max_words, top in ((10, 5, 40), (3, 3, 1_000), (10_000, 5, 10)):
        found = collocations(docs, min_count, max_words, top).collect()
        assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == _expected(rows, min_count, max_words, top)


def test_full_bit_table_changes_nothing(spark, monkeypatch):
    docs = documents(spark, list(_texts(random.Random(6), 60)))
    expected = collocations(docs, 5).collect()
    monkeypatch.setattr(module.BitTable, "keep", lambda self, ids: ids)  # as if every bit were set
    assert collocations(docs, 5).collect() == expected and expected


def test_no_rows(spark):
    assert collocations(documents(spark, ["a"]).limit(0)).count() == 0


def test_places_part_pieces_and_texts():
    part = pa.record_batch([pa.array(["a b. c", None, "b c"]), pa.array([1, 1, 1])], ["text", "language_key"])
    places = module.phrase_places(part)[0]
    assert (places == 0).tolist() == [False, False, True, False, True, False, False]
    assert np.flatnonzero(module.longer(places)).tolist() == [0, 5]


def test_relation_keeps_neighbours(monkeypatch):
    monkeypatch.setattr(module, "ROW_PLACES", 4)
    places = np.array([0, 1, 2, 0, 0, 3, 0, 4, 5, 6, 7, 8, 0, 9, 1], np.uint64)
    assert module._relation(places)["places"].to_pylist() == [[1, 2, 0], [4, 5, 6, 7, 8, 0], [9, 1, 0]]
    assert module._relation(places[:0]).num_rows == module._relation(places[3:7]).num_rows == 0

"""Classifiers by held-out accuracy on labelled texts, the language model against direct counting."""

from __future__ import annotations

import collections
import math
import os
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from luxrank.llm import language_id, language_model, quality, toxicity
from luxrank.llm.frames import labelled_sample, map_text
from luxrank.llm.mapped_arrays import map_array
from luxrank.llm.words import prefix_sums
from tests.llm.rows import ODD_TEXTS, documents, sentence, words


def _held_out(scored, labels, column):
    return scored.where("held_out").join(labels, "doc_id").select("predicted", column).collect()


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = _held_out(toxicity.toxicity_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "toxic")
    caught = sum(r.predicted and r.toxic for r in rows)
    assert caught >= 0.65 * sum(r.toxic for r in rows)
    assert caught >= 0.8 * sum(r.predicted for r in rows)


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = _held_out(quality.quality_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)


def test_language_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language_id.document_languages(spark, folder).where("held_out")
    rows = found.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


@pytest.mark.parametrize("kind", ["toxicity", "quality", "language"])
def test_odd_texts_get_a_score(spark, kind):
    docs = documents(spark, ODD_TEXTS)
    if kind == "toxicity":
        found = toxicity.score(docs, toxicity.fit(docs.selectExpr("*", "doc_id % 2 AS label")))
    elif kind == "quality":
        found = quality.score(docs, quality.fit(docs.selectExpr("*", "int(doc_id % 2) AS label")))
    else:
        hashes = language_id.vocabulary(language_id.piece_file())
        found = language_id.predict(docs, hashes, *language_id.fit(docs, hashes))
        unknown = {r.doc_id for r in found.where("lang_pred = 'und'").collect()}
        assert unknown == {0, 1, 2, 8}
    scores = [r.score for r in found.collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)


def test_nothing_learned(spark):
    docs, none = documents(spark, ["a"]), documents(spark, ["a"]).limit(0)
    labelled = none.selectExpr("*", "1 AS label")
    assert toxicity.score(docs, toxicity.fit(labelled)).first().score == 0.5
    assert quality.score(docs, quality.fit(labelled)).first().score == 0.5
    hashes = language_id.vocabulary(language_id.piece_file())
    assert language_id.predict(docs, hashes, *language_id.fit(none, hashes)).first().lang_pred == "und"


def test_long_words_are_summed_over_all_segmentations():
    long = "ภาษาไทยไม่เว้นวรรค".encode()
    known = {long, long[:15], long[9:33], b"ab", b"abab"}
    pieces = language_id.Pieces(language_id.hashed(known))
    chances = np.random.default_rng(1).random((len(pieces.hashes) + 1, 2)) / 1000
    texts = [(long * 20).decode(), "ab" * 300, "abab", "b"]
    letters, bounds, number, _ = language_id.distinct_words(pa.array(texts))
    found = language_id.word_likelihoods(letters, bounds, pieces, chances)[number]
    for text, logs in zip(texts, found):
        word = text.encode()
        sums = prefix_sums(np.frombuffer(word, np.uint8))
        forward = [(Fraction(1), Fraction(1))]
        for end in range(1, len(word) + 1):
            ways = [n for n in range(1, end + 1) if n == 1 or word[end - n : end] in known]
            rows = [chances[pieces.at(sums, np.array([end - n]), n)[0]] for n in ways]
            forward.append(tuple(sum(forward[end - n][i] * Fraction(row[i]) for n, row in zip(ways, rows)) for i in (0, 1)))
        expected = [math.log(x.numerator) - math.log(x.denominator) for x in forward[-1]]
        assert np.allclose(logs, expected, rtol=1e-9)


def test_language_model_equals_direct_counting(spark):
    texts = [*ODD_TEXTS[:9], *(sentence(i, 80, 60) for i in range(40))]
    training, end = texts[::2], "</s>"
    model = language_model.train(documents(spark, texts).where("doc_id % 2 = 0"))
    tokens, pairs = collections.Counter(), collections.Counter()
    for text in training:
        w = [*words(text), end]
        tokens.update(w)
        pairs.update(zip([end, *w], w))
    ahead = collections.Counter(w for _, w in pairs)
    assert (model.tokens, model.words, model.bigrams) == (sum(tokens.values()), len(tokens), len(pairs))
    cut, word_cut = model.discounts, model.word_discounts
    freed = sum(word_cut[min(n, 3)] for n in ahead.values()) / len(pairs)
    weight = collections.Counter()
    for (head, _), n in pairs.items():
        weight[head] += cut[min(n, 3)] / tokens[head]

    def chance(head, word):
        lower = max(ahead[word] - word_cut[min(ahead[word], 3)], 0) / len(pairs) + freed / (len(tokens) + 1)
        n = pairs[head, word]
        return max(n - cut[min(n, 3)], 0) / tokens[head] + weight[head] * lower if tokens[head] else lower

    for row in language_model.score(documents(spark, texts), model).collect():
        w = [*words(texts[row.doc_id]), end]
        assert (row.n_tokens, row.n_known) == (len(w), sum(tokens[x] > 0 for x in w))
        assert math.isclose(row.score, sum(math.log10(chance(h, x)) for h, x in zip([end, *w], w)), rel_tol=1e-9)


def test_bigrams_of_a_frequent_word_are_spread(spark, monkeypatch):
    docs = documents(spark, [" ".join(f"the w{i * 50 + j}" for j in range(50)) for i in range(8)])
    whole = language_model.train(docs)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 1000)
    model = language_model.train(docs)
    sizes = [len(map_array(model.folder, f"bigrams-{i}")) for i in range(1 << model.bits)]
    assert sum(sizes) == model.bigrams == whole.bigrams and max(sizes) < 0.4 * model.bigrams
    one, many = ({r.doc_id: r.score for r in language_model.score(docs, m).collect()} for m in (whole, model))
    assert one == pytest.approx(many)


def test_labelled_sample_replaces_a_label_column(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "doc_id int, text string, label string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None)], "doc_id int, toxic int")
    assert [(r.doc_id, r.text, r.label) for r in labelled_sample(docs, labels, "doc_id", "toxic", 10).collect()] == [(1, "a", 1)]


def test_only_buckets_with_content_are_sent():
    assert list(language_model._runs(np.array([2, 2, 7, 1 << 40]))) == [(2, 0, 2), (7, 2, 3), (1 << 40, 3, 4)]
    assert list(language_model._runs(np.zeros(0, np.int64))) == []


def test_counts_keep_their_value_in_the_smallest_type():
    for largest, size in ((200, 1), (1 << 15, 2), (1 << 31, 4), (1 << 40, 8)):
        counts = language_model._narrow(np.array([1, largest]))
        assert counts.itemsize == size and counts.tolist() == [1, largest]


def test_language_sample_is_bounded_whatever_repeats(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_TRAINING_ROWS", 100)
    pieces = language_id.vocabulary(language_id.piece_file())
    docs = spark.range(2000).selectExpr("id AS doc_id", "'same words' AS text", "'en' AS lang")
    sizes = []
    monkeypatch.setattr(language_id, "map_text", lambda df, *rest: sizes.append(df.count()) or map_text(df, *rest))
    assert language_id.fit(docs, pieces)[0] == ["en"] and 0 < sizes[0] < 200

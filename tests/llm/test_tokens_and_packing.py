"""Token files as an exact round trip, and packings that fill sequences without gaps."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from luxrank.llm import packing, token_files
from luxrank.llm.packing import best_fit_decreasing, document_pieces, lower_bound, pack_pieces
from luxrank.llm.token_files import read_token_files, write_token_files
from luxrank.llm.token_ids import WordTokenizer, tokenizer_json
from luxrank.session import scratch_path
from tests.llm.rows import ODD_TEXTS, documents, sentence

TEXTS = [*ODD_TEXTS, "It's <|endoftext|> we're, I'LL. end.'s", *(sentence(i, 50 * i) for i in range(30))]


def _ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [e.ids for e in tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aB.,'s tÄé́Σ \x1c1!<|>\n", max_size=30), max_size=5))
def test_word_tokenizer_equals_the_library(texts):
    import pyarrow as pa

    ids, bounds = WordTokenizer(tokenizer_json()).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == _ids(texts)


def test_dictionary_sample_is_bounded(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(token_files, "SAMPLE_ROWS", 20)
    monkeypatch.setattr(token_files.zstandard, "train_dictionary", lambda size, samples: sizes.append(len(samples)) or
                        token_files.zstandard.ZstdCompressionDict(b"".join(samples)))
    for docs in (documents(spark, [None] * 1000), documents(spark, ["a"] * 1000).selectExpr("1 AS doc_id", "string(null) AS text")):
        token_files.train_dictionary(docs, "doc_id", "text", tokenizer_json(), 2, "<u2")
    assert 0 < sizes[0] <= 40 and sizes[1] <= 40


def test_token_files_round_trip(spark):
    path = scratch_path(spark, "token-files-test")
    write_token_files(documents(spark, TEXTS), path, tokenizer_json(), end_id=2)
    expected, start = [], 0
    for i, ids in enumerate(_ids(TEXTS)):
        expected.append((i, start, len(ids) + 1, [*ids, 2]))
        start += len(ids) + 1
    assert sorted(tuple(r) for r in read_token_files(spark, path).collect()) == expected


def test_pieces_and_sequences(spark):
    pieces = pack_pieces(document_pieces(documents(spark, TEXTS), tokenizer_json(), 0, capacity=256), 256, partition_pieces=40)
    rows = pieces.collect()
    sums = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    expected = {}
    for i, ids in enumerate(_ids(TEXTS)):
        for n, start in enumerate(range(0, len(ids) + 1, 256)):
            part = np.array([*ids, 0][start : start + 256], "<u4")
            expected[i, n] = (start, len(part), zlib.crc32(part.tobytes()))
    assert sums == expected and len(rows) == len(expected)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_best_fit_meets_its_bound_from_above(lengths):
    lengths = np.array(lengths)
    bins, offsets, used = best_fit_decreasing(lengths, 50)
    assert lower_bound(lengths, 50) <= used == len(set(bins.tolist()))
    assert np.bincount(bins, lengths).max() <= 50


def test_lower_bound_sees_large_pieces():
    assert lower_bound(np.array([26, 26, 26]), 50) == 3
    assert lower_bound(np.array([40, 40, 15, 15]), 50) == 3


def test_exchanges_save_sequences(spark, monkeypatch):
    lengths = np.random.default_rng(5).integers(20, 70, 400).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id int, length bigint")

    def sequences():
        rows = pack_pieces(pieces, 100, partition_pieces=40).collect()
        assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
        return len({r.sequence_id for r in rows})

    exchanged = sequences()
    monkeypatch.setattr(packing, "lower_bound", lambda lengths, capacity: 1 << 40)  # nothing is open, so nothing is exchanged
    assert exchanged < sequences()


def test_no_pieces(spark):
    assert pack_pieces(spark.createDataFrame([], "doc_id int, length bigint")).count() == 0

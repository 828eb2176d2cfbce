"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to write it as pieces,
which a forward pass computes in logarithms, so a word may have any length; a
text's language is the one under which its words are likeliest. Equal words of
a batch are scored once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.frames import hash_remainder, map_text, type_of
from luxrank.llm.words import (
    LETTERS_AND_DIGITS,
    prefix_sums,
    span_hashes,
    text_buffer,
    word_spans,
)
from luxrank.sources.tables import load_table

# Documents used for fitting.
MAX_TRAINING_ROWS = 20_000
UNKNOWN = "und"
_SMOOTHING = 0.1
# Bytes of distinct words that are scored at once; a longer word comes alone.
_BLOCK = 1 << 18


class Vocabulary(NamedTuple):
    """The sorted hashes of all pieces, and the lengths in bytes that pieces have."""

    hashes: np.ndarray
    sizes: list[int]


def hashed(pieces: set[bytes]) -> Vocabulary:
    """The vocabulary of these pieces and of every single byte."""
    chosen = sorted(pieces.union(bytes([i]) for i in range(256)) - {b""})
    ends = np.cumsum([len(p) for p in chosen])
    data = np.frombuffer(b"".join(chosen), np.uint8)
    hashes = np.unique(span_hashes(prefix_sums(data), np.append(0, ends[:-1]), ends))
    return Vocabulary(hashes, sorted({len(p) for p in chosen}))


def vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model, and every single byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = set()
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            pieces.add(model.id_to_piece(i).replace("▁", "").encode())
    return hashed(pieces)


class Pieces:
    """Finds vocabulary pieces in words by their hashes."""

    def __init__(self, known: Vocabulary):
        self.hashes, self.sizes = known
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def at(self, sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """The number of the piece that begins at each place, or the vocabulary size for none."""
        wanted = span_hashes(sums, starts, starts + length)
        found = np.full(len(starts), len(self.hashes))
        likely = np.flatnonzero(self.maybe[wanted >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.hashes, wanted[likely]), len(self.hashes) - 1)
        same = self.hashes[number] == wanted[likely]
        found[likely[same]] = number[same]
        return found


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' bytes and bounds, longest first, and the word number and text of every word."""
    data, offsets = text_buffer(texts)
    hashes, begins, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part, starts, ends, at in word_spans(data, offsets, LETTERS_AND_DIGITS):
        hashes.append(span_hashes(prefix_sums(part), starts, ends))
        begins.append(starts + at)
        sizes.append(ends - starts)
    begin, size = np.concatenate(begins), np.concatenate(sizes)
    _, first, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    order = np.argsort(-size[first], kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    first = first[order]
    bounds = np.append(0, np.cumsum(size[first]))
    letters = data[np.repeat(begin[first] - bounds[:-1], size[first]) + np.arange(bounds[-1])]
    return letters, bounds, rank[number], np.searchsorted(offsets, begin, side="right") - 1


def word_likelihoods(letters: np.ndarray, bounds: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word under each language; words come longest first.

    ``chances`` has a row for each piece and one of zeros, and a column for
    each language.
    """
    result = np.empty((len(bounds) - 1, chances.shape[1]))
    logs = np.log(chances[:-1])
    block = 0
    while block < len(result):
        stop = max(block + 1, int(np.searchsorted(bounds, bounds[block] + _BLOCK, side="right")) - 1)
        own = bounds[block : stop + 1]
        sums, starts, lengths = prefix_sums(letters[own[0] : own[-1]]), own[:-1] - own[0], np.diff(own)
        # A word has a row for each place in it, and one for its end.
        rows = starts + np.arange(len(starts))
        forward = np.zeros((int(own[-1] - own[0]) + len(starts), chances.shape[1]))
        done, longest = 0, int(lengths[0])
        while done < longest:
            width = max(1, _BLOCK // int(np.searchsorted(-lengths, -done, side="left")))
            ends = np.arange(done + 1, min(done + width, longest) + 1)
            reach = np.searchsorted(-lengths, -ends, side="right")
            edges = np.append(0, np.cumsum(reach))
            word, end = np.arange(edges[-1]) - np.repeat(edges[:-1], reach), np.repeat(ends, reach)
            places, sources, found = [], [], []
            for size in pieces.sizes:
                place = np.arange(np.searchsorted(end, size), len(end))
                piece = pieces.at(sums, starts[word[place]] + end[place] - size, size)
                used = np.flatnonzero(piece < len(pieces.hashes))
                place = place[used]
                places.append(place)
                sources.append(rows[word[place]] + end[place] - size)
                found.append(piece[used])
            place = np.concatenate(places)
            order = np.argsort(place, kind="stable")
            source, piece = np.concatenate(sources)[order], np.concatenate(found)[order]
            # Every byte is a piece, so one ends at every place.
            first = np.searchsorted(place[order], np.arange(len(end) + 1))
            for at, n, edge in zip(ends.tolist(), reach.tolist(), edges.tolist()):
                a, b = first[edge], first[edge + n]
                ways = forward[source[a:b]] + logs[piece[a:b]]
                forward[rows[:n] + at] = np.logaddexp.reduceat(ways, first[edge : edge + n] - a)
            done = int(ends[-1])
        result[block:stop] = forward[rows + lengths]
        block = stop
    return result


def fit(
    documents: DataFrame,
    known_pieces: Vocabulary,
    text_column: str = "text",
    label_column: str = "lang",
    id_column: str = "doc_id",
) -> tuple:
    """The languages, sorted, and the chance of each piece in each of them.

    A piece's chance is its share of all places in the language's words where
    a piece of the vocabulary stands. Fitting uses about ``MAX_TRAINING_ROWS``
    documents at most, chosen by a hash of id and text, so that copies of a text
    are not chosen together.
    """
    known = documents.where(F.col(text_column).isNotNull() & F.col(label_column).isNotNull())
    share = min(1.0, MAX_TRAINING_ROWS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 20)) < int(share * (1 << 20)))
    shared = documents.sparkSession.sparkContext.broadcast(known_pieces)

    def count(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        labels = part.column("label").to_pylist()
        for label in sorted(set(labels)):
            texts = part.column("text").filter(pa.array([x == label for x in labels]))
            letters, bounds, number, _ = distinct_words(texts)
            weight, lengths, sums = np.bincount(number, minlength=len(bounds) - 1), np.diff(bounds), prefix_sums(letters)
            word = np.repeat(np.arange(len(lengths)), lengths)
            room = bounds[1:][word] - np.arange(len(letters))
            totals = np.zeros(len(pieces.hashes) + 1)
            for size in pieces.sizes:
                place = np.flatnonzero(room >= size)
                totals += np.bincount(pieces.at(sums, place, size), weight[word[place]], minlength=len(totals))
            used = np.flatnonzero(totals[:-1])
            yield pa.record_batch([pa.array([label] * len(used), pa.string()), used, totals[used]], ["label", "piece", "n"])

    rows = (
        map_text(sample.withColumn("label", F.col(label_column).cast("string")), text_column, text_column, count,
                 "label string, piece bigint, n double", ("label",))
        .groupBy("label", "piece").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["label"].unique())
    chances = np.full((len(known_pieces.hashes) + 1, len(languages)), _SMOOTHING)
    for i, language in enumerate(languages):
        own = rows[rows["label"] == language]
        chances[own["piece"].to_numpy(np.int64), i] += own["n"].to_numpy()
    chances[-1] = 0
    return languages, chances / chances.sum(axis=0)


def has_letter(text_column: str) -> Column:
    """Whether a text has a letter; false for a null text."""
    return F.coalesce(F.col(text_column).cast("string").rlike(r"\p{L}"), F.lit(False))


def predict(
    documents: DataFrame,
    known_pieces: Vocabulary,
    languages: list[str],
    chances: np.ndarray,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The likeliest language of each text, and its share among all, as ``lang_pred`` and ``score``.

    A null text, a text without a letter, and every text when no language was
    learned get ``und`` with score 0. Columns named in ``keep`` are passed on.
    """
    shared = documents.sparkSession.sparkContext.broadcast((known_pieces, chances))
    ready: list[Pieces] = []

    def score(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ready or ready.append(Pieces(shared.value[0]))
        letters, bounds, number, text = distinct_words(part.column("text"))
        total = np.zeros((part.num_rows, len(languages)))
        if len(number):
            words = word_likelihoods(letters, bounds, ready[0], shared.value[1])[number]
            for i in range(len(languages)):
                total[:, i] = np.bincount(text, words[:, i], minlength=part.num_rows)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = pa.array(languages, pa.string()).take(pa.array(best))
        yield pa.record_batch(
            [part.column("id"), *(part.column(c) for c in keep), part.column("letter"), names, score],
            [id_column, *keep, "letter", "lang_pred", "score"],
        )

    passed = "".join(f"`{c}` {type_of(documents, c)}, " for c in keep)
    marked = documents.withColumn("letter", has_letter(text_column))
    if languages:
        marked = map_text(marked, id_column, text_column, score,
                          f"{id_column} {type_of(documents, id_column)}, {passed}letter boolean, lang_pred string, score double",
                          (*keep, "letter"))
    else:
        marked = marked.select(id_column, *keep, F.lit(False).alias("letter"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return marked.select(
        id_column,
        *keep,
        F.when(F.col("letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letter"), F.col("score")).otherwise(0.0).alias("score"),
    )


def piece_file(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizer files (``TOKENIZER_DIR`` if none is given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from those outside the held-out quarter."""
    documents = load_table(spark, folder, "documents")
    held_out = hash_remainder("doc_id", 4) == 2
    pieces = vocabulary(piece_file())
    languages, chances = fit(documents.where(~held_out), pieces)
    return predict(documents, pieces, languages, chances).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )

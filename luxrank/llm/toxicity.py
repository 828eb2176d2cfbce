"""Toxicity scores from FTRL-proximal logistic regression over hashed word features.

A text's features are its words, word pairs, pairs with one word between them,
and word stems (abusive words also occur with changed endings), hashed into
2**bits slots and counted once per text. L1 keeps nearly all weights at zero,
so the model is a short list of slots that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.frames import hash_remainder, labelled_sample, map_text, type_of
from luxrank.llm.words import LETTERS_AND_DIGITS, join_hashes, text_batches, word_and_stem_hashes
from luxrank.sources.tables import load_table

BITS = 20
STEMS = (4, 5, 6)
PASSES = 3
# Labelled documents used for fitting, and how many a separately fitted part has.
MAX_TRAINING_ROWS = 24_000
PART_ROWS = 4_000
# Text whose features are built at once while fitting.
FEATURE_BYTES = 1 << 19


def features(texts: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts, and the text that each belongs to."""
    (words, *stems), bounds = word_and_stem_hashes(texts, LETTERS_AND_DIGITS, STEMS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    kinds, owners = [words, *(s + np.uint64(k + 1) for k, s in enumerate(stems))], [text] * (1 + len(stems))
    for gap in (1, 2):
        inside = text[gap:] == text[:-gap]
        kinds.append(join_hashes(words[:-gap][inside], words[gap:][inside]) + np.uint64(gap))
        owners.append(text[gap:][inside])
    return (np.concatenate(kinds) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owners)


class Ftrl:
    """Per-coordinate FTRL-proximal updates for binary features."""

    def __init__(self, bits: int = BITS, rate: float = 3.0, l1: float = 4.0, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z = np.zeros(1 << bits)
        self.n = np.zeros(1 << bits)

    def weights(self, slots: np.ndarray) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        active = np.maximum(np.abs(z) - self.l1, 0.0) * np.sign(z)
        return -active / ((1.0 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, slots: np.ndarray, label: int) -> None:
        w, n = self.weights(slots), self.n[slots]
        error = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        step = (np.sqrt(n + error * error) - np.sqrt(n)) / self.rate
        self.z[slots] += error - step * w
        self.n[slots] = n + error * error


def distinct_features(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct feature slots, found for a few hundred KB of text at a time."""
    found: list[np.ndarray] = []
    for part in text_batches(pa.record_batch([texts], ["text"]), "text", FEATURE_BYTES):
        slots, owner = features(part.column("text"))
        keys = np.unique((owner << BITS) | slots)
        each = np.split(keys & ((1 << BITS) - 1), np.searchsorted(keys >> BITS, np.arange(1, part.num_rows)))
        found.extend(slots.astype(np.int32) for slots in each)
    return found


def fit(sample: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fit on labelled texts (column ``label``, 0 or 1) and return the nonzero weights.

    The sample is dealt into parts by a hash of the id. Each part fits its own
    model over a few passes in a fixed order, and a slot's weight is its mean
    over the parts. Columns: ``slot`` and ``weight``.
    """
    parts = max(1, min(sample.count(), MAX_TRAINING_ROWS) // PART_ROWS)

    def fit_part(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        labels = table["label"].to_pylist()
        examples = distinct_features(table["text"].combine_chunks()) if labels else []
        model = Ftrl()
        for _ in range(PASSES):
            for slots, label in zip(examples, labels):
                model.learn(slots, label)
        used = np.flatnonzero(model.z)
        weights = model.weights(used)
        kept = weights != 0
        return pa.table({"slot": used[kept], "weight": weights[kept] / parts})

    return (
        sample.select(
            F.pmod(F.xxhash64(id_column, F.lit("part")), F.lit(parts)).alias("part"),
            F.xxhash64(id_column).alias("id"),
            F.col(text_column).alias("text"),
            "label",
        )
        .groupBy("part")
        .applyInArrow(fit_part, "slot bigint, weight double")
        .groupBy("slot")
        .agg(F.sum("weight").alias("weight"))
    )


def score(documents: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that each text is toxic, as ``score``; null and empty texts score 0.5 or less.

    The weights are at most one per slot, so they fit every task.
    """
    rows = weights.toPandas()
    dense = np.zeros(1 << BITS, dtype=np.float32)
    dense[rows["slot"].to_numpy(np.int64)] = rows["weight"].to_numpy(np.float32)
    slots = np.flatnonzero(dense)
    shared = documents.sparkSession.sparkContext.broadcast((slots, dense[slots]))
    table: list[np.ndarray] = []

    def score_part(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not table:
            table.append(np.zeros(1 << BITS, dtype=np.float32))
            table[0][shared.value[0]] = shared.value[1]
        found, owner = features(part.column("text"))
        hit = np.flatnonzero(table[0][found])
        keys = np.unique((owner[hit] << BITS) | found[hit])
        margin = np.bincount(keys >> BITS, table[0][keys & ((1 << BITS) - 1)], minlength=part.num_rows)
        yield pa.record_batch([part.column("id"), 1 / (1 + np.exp(-np.clip(margin, -30, 30)))], [id_column, "score"])

    return map_text(
        documents, id_column, text_column, score_part, f"{id_column} {type_of(documents, id_column)}, score double"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from the labelled ones outside the held-out third."""
    documents = load_table(spark, folder, "documents")
    held_out = hash_remainder("doc_id", 3) == 1
    labels = load_table(spark, folder, "labels").where(~held_out)
    weights = fit(labelled_sample(documents, labels, "doc_id", "toxic", MAX_TRAINING_ROWS))
    return score(documents, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )

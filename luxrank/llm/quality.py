"""Quality scores from regularised quadratic discriminant analysis of text statistics.

Each text is described by a few shares and rates of its bytes and words, put
on logit or log scales so that a class is roughly normal. Each class has its
own mean and shrunken covariance; the score follows from the difference of the
two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.frames import hash_remainder, labelled_sample, map_text, type_of
from luxrank.llm.words import NOT_SPACE, text_buffer, word_hashes
from luxrank.sources.tables import load_table

# Labelled documents used for fitting.
MAX_TRAINING_ROWS = 100_000
# Weight of the pooled diagonal covariance in each class covariance.
SHRINKAGE = 0.05


def _kinds() -> np.ndarray:
    """Byte kinds: 0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line end, 6 sentence mark, 7 symbol."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[33:127] = 7
    kinds[[ord(c) for c in ".,;:'-"]] = 6
    kinds[ord("a") : ord("z") + 1] = 1
    kinds[ord("A") : ord("Z") + 1] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    kinds[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 4
    kinds[0x0A] = 5
    return kinds


_KINDS = _kinds()
STATISTICS = 10


def statistics(texts: pa.Array) -> np.ndarray:
    """The transformed statistics of each text, one row per text; an empty text has defined ones too."""
    data, offsets = text_buffer(texts)
    first, kinds = int(offsets[0]), _KINDS[data[offsets[0] : offsets[-1]]]
    counts = np.empty((len(texts), 8))
    for kind in range(8):
        places = np.flatnonzero(kinds == kind)
        counts[:, kind] = np.diff(np.searchsorted(places, offsets - first))
    size = counts.sum(axis=1)
    words, bounds = word_hashes(texts, NOT_SPACE)
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), n_words)
    repeats = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole - part + 0.5))

    return np.column_stack(
        [
            np.log1p(size),
            np.log((size + 1) / (n_words + 1)),
            share(counts[:, 2], size),
            share(counts[:, 3], size),
            share(counts[:, 5], size),
            share(counts[:, 6], size),
            share(counts[:, 7], size),
            share(counts[:, 7], counts[:, 7] + n_words),
            share(repeats, n_words),
            share(counts[:, 0], size),
        ]
    )


def fit(sample: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> dict[int, tuple]:
    """Per label: log prior, mean, inverse Cholesky factor and log determinant.

    Tasks send only sums of the statistics and of their products.
    """
    size = STATISTICS

    def sums(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, labels = statistics(part.column("text")), part.column("label").to_numpy()
        found = [label for label in (0, 1) if (labels == label).any()]
        moments = []
        for label in found:
            x = np.column_stack([np.ones((labels == label).sum()), rows[labels == label]])
            moments.append((x.T @ x).ravel().tolist())
        places = [list(range((size + 1) ** 2))] * len(found)
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(places, pa.list_(pa.int32())), pa.array(moments, pa.list_(pa.float64()))], ["label", "place", "moment"])

    totals = (
        map_text(sample, id_column, text_column, sums, "label int, place array<int>, moment array<double>", ("label",))
        .select("label", F.explode(F.arrays_zip("place", "moment")).alias("m"))
        .groupBy("label", "m.place")
        .agg(F.sum("m.moment").alias("moment"))
        .toPandas()
    )
    classes, pooled = {}, np.zeros(size)
    for label, part in totals.groupby("label"):
        m = part.sort_values("place")["moment"].to_numpy().reshape(size + 1, size + 1)
        mean = m[0, 1:] / m[0, 0]
        classes[int(label)] = (m[0, 0], mean, m[1:, 1:] / m[0, 0] - np.outer(mean, mean))
        pooled += m[0, 0] * np.diag(classes[int(label)][2])
    count = sum(c[0] for c in classes.values())
    model = {}
    for label, (n, mean, covariance) in classes.items():
        shrink = min(1.0, SHRINKAGE + size / n)
        covariance = (1 - shrink) * covariance + shrink * np.diag(pooled / count + 1e-3)
        factor = np.linalg.cholesky(covariance)
        model[label] = (np.log(n / count), mean, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum())
    return model


def score(documents: DataFrame, model: dict[int, tuple], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability of label 1 for each text, as ``score``.

    With only one label in the model every text gets that label's certainty;
    with none, 0.5.
    """

    def score_part(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = statistics(part.column("text"))
        density = {0: np.full(len(rows), -np.inf), 1: np.full(len(rows), -np.inf)}
        for label, (prior, mean, whiten, log_det) in model.items():
            density[label] = prior - 0.5 * (((rows - mean) @ whiten.T) ** 2).sum(axis=1) - 0.5 * log_det
        if model:
            value = 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))
        else:
            value = np.full(len(rows), 0.5)
        yield pa.record_batch([part.column("id"), value], [id_column, "score"])

    return map_text(
        documents, id_column, text_column, score_part, f"{id_column} {type_of(documents, id_column)}, score double"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learning from the labelled ones outside the held-out fifth."""
    documents = load_table(spark, folder, "documents")
    held_out = hash_remainder("doc_id", 5) == 0
    labels = load_table(spark, folder, "labels").where(~held_out)
    model = fit(labelled_sample(documents, labels, "doc_id", "quality", MAX_TRAINING_ROWS))
    return score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )

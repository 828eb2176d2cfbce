"""Drawing documents that resemble a target set: importance resampling on hashed n-grams.

Every run of consecutive words is a feature, and the CRC-32 of its text picks one
of a fixed number of buckets. A bucket that is fuller in the target texts than in
the documents has a positive gain; a document's weight is the mean gain of its
features. Noise that depends on the id alone is added to the weight (the Gumbel
trick), so the highest scores are a draw without replacement in proportion to
the importance weights.

The vocabulary has a head and a tail. Features that are frequent in a sample have
their CRC broadcast, in a table of bounded size: for words it is also the state
from which the CRC of a longer run continues. The CRC of any other feature is
computed where it occurs. The sample therefore decides what is looked up and what
is computed, never a result, and bucket totals count every feature of all texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.frames import map_text, type_of
from luxrank.llm.words import LETTERS_AND_DIGITS, join_hashes, words_in_place
from luxrank.operators.scoring import number_rows
from luxrank.session import write_and_read
from luxrank.sources.tables import load_table

# Frequent features whose CRC is broadcast (12 bytes each), and documents they are chosen from.
HEAD_FEATURES = 1 << 17
HEAD_DOCUMENTS = 20_000


class Head:
    """The CRC-32 of frequent features, found by their hash."""

    def __init__(self, hashes: np.ndarray, crcs: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.crcs = hashes[order], crcs[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The CRCs of some features, and which of them are unknown."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint32), np.ones(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.crcs[place], self.hashes[place] != hashes


NO_HEAD = Head(np.zeros(0, np.uint64), np.zeros(0, np.uint32))


def feature_crcs(texts: pa.Array, max_words: int, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, hash and CRC-32 of every run of 1 to ``max_words`` words, one array per length.

    The CRC is that of the run's lower-case UTF-8 text with one space between words.
    """
    data, starts, ends, words, bounds = words_in_place(texts, LETTERS_AND_DIGITS)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    hashes, crcs = words, np.zeros(len(words), np.uint32)
    for length in range(1, max_words + 1):
        last = length - 1  # the run that starts at word i ends with word i + last
        count = max(len(words) - last, 0)
        whole = owner[:count] == owner[last:] if count else np.zeros(0, bool)
        before = crcs[:count]
        if length > 1:
            hashes = join_hashes(hashes[:count], words[last:]) if count else hashes[:0]
        crcs, unknown = head.find(hashes)
        tail, first, which = np.unique(hashes[unknown & whole], return_index=True, return_inverse=True)
        at = np.flatnonzero(unknown & whole)
        direct = np.zeros(len(tail), np.uint32)
        for i, run in enumerate(at[first].tolist()):
            word = data[starts[run + last] : ends[run + last]].tobytes().lower()
            direct[i] = zlib.crc32(b" " + word, int(before[run])) if last else zlib.crc32(word)
        crcs[at] = direct[which]
        yield owner[:count][whole], hashes[whole], crcs[whole]


def frequent_features(
    documents: DataFrame, id_column: str, text_column: str, max_words: int,
    features: int = HEAD_FEATURES, sample_rows: int = HEAD_DOCUMENTS,
) -> Head:
    """The most frequent features of a sample of the documents."""
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, hashes, crcs in feature_crcs(part.column("text"), max_words, NO_HEAD):
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([found.view(np.int64), crcs[first].astype(np.int64), n], ["hash", "crc", "n"])

    counted = map_text(sample, id_column, text_column, count, "hash bigint, crc bigint, n bigint")
    top = (
        counted.groupBy("hash", "crc").agg(F.sum("n").alias("n")).where("n > 1")
        .orderBy(F.desc("n"), "hash").limit(features).toPandas()
    )
    return Head(top["hash"].to_numpy(np.int64).view(np.uint64), top["crc"].to_numpy(np.int64).astype(np.uint32))


def bucket_totals(
    texts: DataFrame, id_column: str, text_column: str, max_words: int, buckets: int, head: Head
) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def count(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for _, _, crcs in feature_crcs(part.column("text"), max_words, shared.value):
            n += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(n)
        yield pa.record_batch([used, n[used]], ["bucket", "n"])

    rows = map_text(texts, id_column, text_column, count, "bucket bigint, n bigint")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(buckets, np.int64)
    totals[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    buckets = len(source)
    above = (target + 1.0) * float(source.sum() + buckets)
    below = (source + 1.0) * float(target.sum() + buckets)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def importance_draw(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    max_words: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_id_column: str = "item_id",
    head: Head | None = None,
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, the likelier the more they resemble the target.

    Returns one row per document: the id, ``n_features``, ``weight``, ``score``
    and ``rank`` (1, 2, 3, ... by falling score, ties by smaller id; null if not
    drawn). Words are runs of letters and digits, A-Z in lower case. Null texts
    have no features and weigh 0. Repeated rows each take part; a null id draws
    its noise as an empty one and comes last among ties.
    """
    head = frequent_features(documents, id_column, text_column, max_words) if head is None else head
    totals = [
        bucket_totals(texts, ids, text_column, max_words, buckets, head)
        for texts, ids in ((documents, id_column), (target, target_id_column))
    ]
    shared = documents.sparkSession.sparkContext.broadcast((head, bucket_gains(*totals)))

    def weigh(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known, gains = shared.value
        n, words, total = (np.zeros(part.num_rows, np.int64) for _ in range(3))
        for length, (owner, _, crcs) in enumerate(feature_crcs(part.column("text"), max_words, known)):
            count = np.bincount(owner, minlength=part.num_rows)
            sums = np.append(0, np.cumsum(gains[crcs % np.uint32(buckets)]))
            ends = np.cumsum(count)
            total += sums[ends] - sums[ends - count]
            n += count
            words = words if length else count
        yield pa.record_batch([part.column("id"), n, words, total // np.maximum(n, 1)], ["id", "n_features", "words", "weight"])

    weighed = map_text(
        documents, id_column, text_column, weigh,
        f"id {type_of(documents, id_column)}, n_features bigint, words bigint, weight bigint",
    )
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = write_and_read(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")
    eligible = F.col("words") >= min_words
    count = scored.where(eligible).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("id")]
    ranked = number_rows(scored.where(eligible), order, "rank")
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= count, F.col("rank")).alias("rank")).unionByName(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance_draw(
        load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"), max_words=1, seed=2024
    )

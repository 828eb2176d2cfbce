"""Frequent phrases whose words belong together, mined length by length.

The occurrences of phrases are kept as a relation: the phrase that starts at each
place of the texts, in order, with an empty place between pieces. A phrase one
word longer occurs where two phrases stand at neighbouring places, so joining the
sorted relation with itself, shifted by one place, gives all its occurrences.
They are counted in groups, and only those of frequent phrases are written as the
relation for the next length, since no phrase is more frequent than its parts.

The frequent phrases reach the tasks as a bit table of fixed size, whatever
their number. A rare phrase that shares a bit with a frequent one stays in the
relation and is dropped by the next exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from luxrank.llm.frames import map_text
from luxrank.llm.words import IN_PHRASE, PHRASE_ENDS, join_hashes, words_in_place
from luxrank.session import write_and_read
from luxrank.sources.tables import load_table

# Bits of the table of frequent phrases (8 MB).
TABLE_BITS = 1 << 26
# Places of the relation that are counted together.
COUNTED_PLACES = 1 << 20
# Places in a row of the relation; a longer run of neighbouring phrases is one row.
ROW_PLACES = 256
# Parts in which a language's phrases are ranked before the best of each are ranked together.
RANK_PARTS = 64
NO_LANGUAGE = "und"


def phrase_places(part: pa.RecordBatch) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """The word at each place of the texts, and the words themselves.

    A place is a 64-bit id of word and language, or 0 between two pieces. The
    words come as their bytes, starts, ends, ids and text numbers.
    """
    data, starts, ends, hashes, bounds = words_in_place(part.column("text"), IN_PHRASE)
    owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
    language = part.column("language_key").to_numpy().view(np.uint64)
    ids = np.maximum(join_hashes(hashes, language[owner]), np.uint64(1))
    piece = np.searchsorted(np.flatnonzero(PHRASE_ENDS[data]), starts)
    gap = np.zeros(len(ids), np.int64)
    gap[1:] = (piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])
    places = np.zeros(len(ids) + int(gap.sum()), np.uint64)
    places[np.arange(len(ids)) + np.cumsum(gap)] = ids
    return places, (data, starts, ends, ids, owner)


def longer(places: np.ndarray) -> np.ndarray:
    """The phrase one word longer that starts at each place, or 0 where there is none."""
    found = np.zeros(len(places), np.uint64)
    at = np.flatnonzero((places[:-1] != 0) & (places[1:] != 0))
    found[at] = np.maximum(join_hashes(places[at], places[at + 1]), np.uint64(1))
    return found


class BitTable:
    """A table of fixed size with a bit set for each of some ids."""

    def __init__(self, ids: DataFrame):
        """``ids`` has a column ``id``; only the words of the table that have a bit set are collected."""
        word = F.col("id").bitwiseAND(F.lit(TABLE_BITS - 1))
        rows = (
            ids.select(F.shiftright(word, 5).alias("word"), F.expr("shiftleft(1L, CAST(id & 31 AS INT))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
        )
        self.table = np.zeros(TABLE_BITS >> 5, np.uint32)
        self.table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)

    def keep(self, ids: np.ndarray) -> np.ndarray:
        """The ids, with 0 in place of those whose bit is not set."""
        words = self.table[((ids & np.uint64(TABLE_BITS - 1)) >> np.uint64(5)).astype(np.int64)]
        return np.where((words >> (ids & np.uint64(31)).astype(np.uint32)) & np.uint32(1), ids, np.uint64(0))


def _relation(places: np.ndarray) -> pa.RecordBatch:
    """The relation's rows: runs of neighbouring phrases, each followed by a 0, many to a row."""
    used = np.concatenate([[False], places != 0, [False]])
    used[1:-1] &= used[:-2] | used[2:]  # a phrase without a neighbour gets no longer
    keep = np.flatnonzero(used[1:] | used[:-1])
    places = np.where(used[1:], np.append(places, np.uint64(0)), np.uint64(0))[keep]
    ends = np.flatnonzero(places == 0) + 1
    last = np.append(np.diff(ends // ROW_PLACES) > 0, True)[: len(ends)]
    bounds = pa.array(np.append(0, ends[last]).astype(np.int32))
    return pa.record_batch([pa.ListArray.from_arrays(bounds, pa.array(places.view(np.int64)))], ["places"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The relation's places in parts of bounded size, cut between rows; a longer row comes alone."""
    for batch in batches:
        places = batch.column(0).flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(batch.column(0).value_lengths().to_numpy())
        start = 0
        while start < len(places):
            fit = int(np.searchsorted(ends, start + COUNTED_PLACES, side="right")) - 1
            end = int(ends[fit]) if fit >= 0 and ends[fit] > start else int(ends[fit + 1])
            yield places[start:end]
            start = end


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for places in _parts(batches):
        found = longer(places)
        at = np.flatnonzero(found)
        _, first, n = np.unique(found[at], return_index=True, return_counts=True)
        at = at[first]
        yield pa.record_batch([places[at].view(np.int64), places[at + 1].view(np.int64), n], ["head", "rest", "n"])


def _add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        head, rest = (batch.column(c).to_numpy().view(np.uint64) for c in ("head", "rest"))
        ids = np.maximum(join_hashes(head, rest), np.uint64(1))
        yield pa.record_batch([ids.view(np.int64), *batch.columns], ["id", "head", "rest", "a"])


def frequent_phrases(
    df: DataFrame, min_count: int, max_words: int, id_column: str, text_column: str, language_column: str
) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``max_words`` words with ``min_count`` occurrences, and each language's words in all.

    The first table has the columns ``lang``, ``phrase``, ``words`` and ``a``, the
    second one ``lang`` and ``n``.
    """
    spark = df.sparkSession
    language = F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE))
    texts = df.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        language.alias("language"), F.xxhash64(language).alias("language_key"),
    )

    def count_words(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, (data, starts, ends, ids, owner) = phrase_places(part)
        found, first, n = np.unique(ids, return_index=True, return_counts=True)
        words = [data[s:e].tobytes().lower() for s, e in zip(starts[first].tolist(), ends[first].tolist())]
        yield pa.record_batch(
            [found.view(np.int64), part.column("language").take(pa.array(owner[first])), pa.array(words, pa.string()), n],
            ["id", "lang", "word", "n"],
        )

    # The row without a word counts all words of a language.
    counted = map_text(
        texts, "id", "text", count_words, "id bigint, lang string, word string, n bigint", ("language", "language_key")
    )
    either = F.explode(F.array(F.struct("id", "word"), F.struct(F.lit(0).cast("long").alias("id"), F.lit(None).cast("string").alias("word"))))
    vocabulary = write_and_read(
        counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
        .select("lang", "n", either.alias("of")).groupBy("lang", "of.id", "of.word").agg(F.sum("n").alias("a"))
        .where((F.col("a") >= min_count) | F.col("word").isNull()),
        "vocabulary",
    )
    totals = vocabulary.where("word IS NULL").select("lang", F.col("a").alias("n"))
    frequent = vocabulary.where("word IS NOT NULL").select(
        "id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.lit(1).alias("words"), "a"
    )
    known = spark.sparkContext.broadcast(BitTable(frequent))

    def first_relation(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield _relation(known.value.keep(phrase_places(part)[0]))

    relation = write_and_read(
        map_text(texts, "id", "text", first_relation, "places array<bigint>", ("language_key",)), "occurrences"
    )
    found = [frequent]
    for words in range(2, max_words + 1):
        pairs = relation.mapInArrow(_count_pairs, "head bigint, rest bigint, n bigint")
        repeated = pairs.groupBy("head", "rest").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
        shorter = found[-1]
        heads = shorter.select(F.col("id").alias("head"), "lang", "phrase")
        rests = shorter.select(F.col("id").alias("rest"), "last")
        frequent = write_and_read(
            repeated.mapInArrow(_add_ids, "id bigint, head bigint, rest bigint, a bigint")
            .join(heads, "head").join(rests, "rest")
            .select("id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", F.lit(words).alias("words"), "a"),
            "frequent-phrases",
        )
        if frequent.isEmpty():
            break
        found.append(frequent)
        if words < max_words:
            relation = write_and_read(_extended(relation, frequent), "occurrences")
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases.select("lang", "phrase", "words", "a"), totals


def _extended(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrences of the frequent phrases that are one word longer than those of the relation."""
    known = relation.sparkSession.sparkContext.broadcast(BitTable(frequent))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places in _parts(batches):
            yield _relation(known.value.keep(longer(places)))

    return relation.mapInArrow(extend, "places array<bigint>")


def _words(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("parts", start, length), " ")


def _best_cuts(candidates: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each candidate with its lowest-scoring cut into two phrases; among equal scores the shortest first part."""
    counts = phrases.select("lang", "phrase", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    # Whole numbers of 38 digits hold the products.
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(16, 0)) AS DECIMAL(38, 0)) "
                   "DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = (
        cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
        .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(F.broadcast(totals), "lang")  # one row per language
        .withColumn("score", score)
    )
    return (
        scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def _inside_longer(candidates: DataFrame) -> DataFrame:
    """For each phrase inside a longer candidate: the most occurrences of such a candidate."""
    spans = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> "
        "transform(sequence(1, words - size + 1), start -> array_join(slice(parts, start, size), ' '))))"
    )
    return (
        candidates.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )


def collocations(
    df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2_000,
    absorb_percent: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Each language's phrases of 2 to ``max_words`` words that occur together far more often than by chance.

    Texts are parted at punctuation and line ends; A-Z count as lower case. The
    score of a phrase that occurs ``a`` times is 1000 a n / (l r), rounded down,
    at the cut into two parts (with ``l`` and ``r`` occurrences) where it is
    lowest; ``n`` are all words of the language. Phrases inside a longer frequent
    one with at least ``absorb_percent`` % of their occurrences are left out. Returns
    the first ``top`` of each language by score, occurrences and phrase. Null
    texts have no words, and a null language is ``und``. Repeated rows count each time.
    """
    phrases, totals = frequent_phrases(df, min_count, max_words, id_column, text_column, language_column)
    candidates = phrases.where("words > 1").withColumn("parts", F.split("phrase", " ", -1))
    longest = _inside_longer(candidates)
    kept = (
        candidates.join(longest, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < absorb_percent * F.col("a")))
    )
    scored = _best_cuts(kept, phrases, totals)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of each language in the documents."""
    return collocations(load_table(spark, folder, "documents"))

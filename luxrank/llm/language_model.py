"""Interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped by workers.

Counting packs each task's distinct bigrams into arrays, dealt out by the hash
of both words, so that Spark moves a few rows of packed counts instead of a row
for every word, and a frequent word's bigrams are spread over all tasks. A
merging task adds them up and writes its share of the bigrams as arrays sorted
by hash. A second merge, fed straight from the first, does the same for the
words. Only buckets with content are sent, so there are never more rows than
bigrams.
Scoring looks every bigram up in these arrays; no task holds the whole model
in its own memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.frames import hash_remainder, map_text, type_of
from luxrank.llm.mapped_arrays import map_array, save_array
from luxrank.llm.words import NOT_SPACE, join_hashes, word_hashes
from luxrank.session import scratch_path
from luxrank.sources.tables import load_table

# The end of a text; it also stands before a text's first word.
END = np.uint64(0x5BF0_3635_DCE2_1D4B)
# Text that one merging task is responsible for.
BUCKET_BYTES = 1 << 24
# Words take fewer buckets than bigrams: a power of two less.
WORD_BITS_LESS = 2
_PACKED = "bucket int, heads binary, runs binary, tails binary, counts binary"


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's word hashes with an end after them, the token before each, and the texts' bounds."""
    words, bounds = word_hashes(texts, NOT_SPACE)
    tokens = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = END
    return before, tokens, bounds


def _add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values[order], first, axis=0) if len(keys) else values


def _bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


def _runs(buckets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each bucket that occurs in sorted bucket numbers, with where its run begins and ends."""
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    return zip(buckets[first].tolist(), first.tolist(), [*first[1:].tolist(), len(buckets)])


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest unsigned type that holds them all."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more, from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = (float(n) for n in counts)
    if min(n1, n2, n3, n4) == 0:
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


@dataclass(frozen=True)
class LanguageModel:
    """Where the sorted arrays are, and the totals that turn counts into probabilities."""

    folder: str
    bits: int
    tokens: int  # in the training texts
    words: int  # distinct ones, the end included
    bigrams: int  # distinct ones
    discounts: np.ndarray  # of bigram counts
    word_discounts: np.ndarray  # of the numbers of distinct words before a word
    freed: float  # share of the lower order's probability that its discounts free

    @property
    def word_bits(self) -> int:
        return max(0, self.bits - WORD_BITS_LESS)


def train(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LanguageModel:
    """Count all texts and write the model's arrays under the shared checkpoint folder."""
    size = documents.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    bits = max(0, int(size // BUCKET_BYTES).bit_length())
    word_bits = max(0, bits - WORD_BITS_LESS)
    folder = scratch_path(documents.sparkSession, "language-model")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def count(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        before, tokens, _ = token_stream(part.column("text"))
        order = np.lexsort((tokens, before))
        before, tokens = before[order], tokens[order]
        first = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (tokens[1:] != tokens[:-1])))
        counts = np.diff(np.append(first, len(order))).astype(np.uint32)
        before, tokens = before[first], tokens[first]
        dealt = _bucket(join_hashes(before, tokens), bits)
        order = np.argsort(dealt, kind="stable")
        before, tokens, counts = before[order], tokens[order], counts[order]
        rows = []
        for bucket, a, b in _runs(dealt[order]):
            heads, runs = np.unique(before[a:b], return_counts=True)
            packed = (heads, runs.astype(np.uint32), tokens[a:b], counts[a:b])
            rows.append((bucket, *(x.tobytes() for x in packed)))
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", "heads", "runs", "tails", "counts"]).cast(
            pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("heads", "runs", "tails", "counts"))])
        )

    def merge_bigrams(table: pa.Table) -> pa.Table:
        heads, runs, tails, counts = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in (("heads", np.uint64), ("runs", np.uint32), ("tails", np.uint64), ("counts", np.uint32))
        )
        heads = np.repeat(heads, runs)
        keys = join_hashes(heads, tails)
        order = np.argsort(keys)
        first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        counts = np.add.reduceat(counts[order], first, dtype=np.int64)
        order = order[first]
        heads, tails, keys = heads[order], tails[order], keys[order]
        bucket = table["bucket"][0].as_py()
        save_array(folder, f"bigrams-{bucket}", keys)
        save_array(folder, f"bigram-counts-{bucket}", _narrow(counts))
        # Of each word: its count, how many words follow it once, twice and more often, and how many precede it.
        kind = np.minimum(counts, 3)
        after = np.column_stack([counts, kind == 1, kind == 2, kind == 3, np.zeros_like(counts)])
        words, values = _add_up(heads, after)
        preceded, times = np.unique(tails, return_counts=True)
        ahead = np.zeros((len(preceded), 5), dtype=np.int64)
        ahead[:, 4] = times
        words, values = _add_up(np.concatenate([words, preceded]), np.concatenate([values, ahead]))
        occurs = [int((counts == n).sum()) for n in range(1, 5)]
        rows = [(i, words[a:b].tobytes(), _narrow(values[a:b]).T.tobytes()) for i, a, b in _runs(_bucket(words, word_bits))]
        return pa.table(
            {
                "bucket": pa.array([r[0] for r in rows], pa.int32()),
                "words": pa.array([r[1] for r in rows], pa.binary()),
                "sums": pa.array([r[2] for r in rows], pa.binary()),
                "occurs": pa.array([occurs, *([[0] * 4] * (len(rows) - 1))], pa.list_(pa.int64())),
            }
        )

    def merge_words(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
        sums = [
            np.frombuffer(x, f"u{len(x) // (5 * len(own))}").reshape(5, -1).T.astype(np.int64)
            for own, x in zip(words, table["sums"].to_pylist())
        ]
        keys, values = _add_up(np.concatenate(words), np.concatenate(sums))
        bucket = table["bucket"][0].as_py()
        save_array(folder, f"words-{bucket}", keys)
        save_array(folder, f"word-sums-{bucket}", values)
        word_occurs = [int((values[:, 4] == n).sum()) for n in range(1, 5)]
        occurs = np.sum(table["occurs"].to_pylist(), axis=0).tolist()
        totals = [len(keys), int(values[:, 0].sum()), int(values[:, 4].sum()), *word_occurs, *occurs]
        return pa.table({"totals": pa.array([totals], pa.list_(pa.int64()))})

    packed = map_text(documents, id_column, text_column, count, _PACKED)
    merged = packed.groupBy("bucket").applyInArrow(merge_bigrams, "bucket int, words binary, sums binary, occurs array<bigint>")
    totals = merged.groupBy("bucket").applyInArrow(merge_words, "totals array<bigint>").collect()
    total = np.array([row.totals for row in totals], dtype=np.int64).reshape(-1, 11).sum(axis=0)
    words, tokens, bigrams = (int(n) for n in total[:3])
    word_discounts = _discounts(total[3:7])
    kinds = np.array([total[3], total[4], words - total[3] - total[4]])
    freed = float(kinds @ word_discounts[1:]) / bigrams if bigrams else 1.0
    return LanguageModel(folder, bits, tokens, words, bigrams, _discounts(total[7:]), word_discounts, freed)


class MappedModel:
    """Looks bigrams and words up in the memory-mapped arrays."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._arrays: dict[str, np.ndarray | None] = {}

    def _array(self, name: str) -> np.ndarray | None:
        if name not in self._arrays:
            try:
                self._arrays[name] = map_array(self.model.folder, name)
            except FileNotFoundError:  # no training word fell into this bucket
                self._arrays[name] = None
        return self._arrays[name]

    def _look_up(self, kind: str, values: str, keys: np.ndarray, bits: int, width: tuple[int, ...]) -> np.ndarray:
        """The stored values of each key; zero for an unknown one."""
        found = np.zeros((len(keys), *width), dtype=np.int64)
        order = np.argsort(keys)
        for bucket, a, b in _runs(_bucket(keys[order], bits)):
            known = self._array(f"{kind}-{bucket}")
            if known is not None:
                own = order[a:b]
                place = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                same = known[place] == keys[own]
                found[own[same]] = self._array(f"{values}-{bucket}")[place[same]]
        return found

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, and log10 probability under add-one counts and under the model."""
        m = self.model
        before, tokens, bounds = token_stream(texts)
        words, number = np.unique(tokens, return_inverse=True)
        sums = self._look_up("words", "word-sums", words, m.word_bits, (5,))
        count, once, twice, more, ahead = sums.T.astype(float)
        base = np.log10((count + 1) / (m.tokens + m.words + 1))
        spread = m.word_discounts
        lower = np.maximum(ahead - spread[np.minimum(ahead, 3).astype(int)], 0) / max(m.bigrams, 1) + m.freed / (m.words + 1)
        weight = np.where(count > 0, (m.discounts[1] * once + m.discounts[2] * twice + m.discounts[3] * more) / np.maximum(count, 1), 1.0)
        keys = join_hashes(before, tokens)
        pairs = self._look_up("bigrams", "bigram-counts", keys, m.bits, ())
        head = np.searchsorted(words, before)
        kept = np.maximum(pairs - m.discounts[np.minimum(pairs, 3)], 0) / np.maximum(count[head], 1)
        chance = np.log10(kept + weight[head] * lower[number])
        add = lambda x: np.add.reduceat(x, bounds[:-1]) if len(texts) else np.zeros(0)
        return np.diff(bounds), add((count > 0)[number].astype(np.int64)), add(base[number]), add(chance)


def score(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all texts: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    A null or empty text is its end alone. The perplexity of a text is
    ``10 ** (-score / n_tokens)``.
    """
    ready: list[MappedModel] = []

    def score_part(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ready or ready.append(MappedModel(model))
        tokens, known, base, chance = ready[0].score(part.column("text"))
        yield pa.record_batch(
            [part.column("id"), tokens, known, np.full(len(tokens), model.tokens), base, chance],
            [id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    schema = (
        f"{id_column} {type_of(documents, id_column)}, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double, score double"
    )
    return map_text(documents, id_column, text_column, score_part, schema)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of those outside the held-out seventh."""
    documents = load_table(spark, folder, "documents")
    held_out = hash_remainder("doc_id", 7) == 2
    model = train(documents.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

"""Benchmark passages in documents, by a prefix-filtered containment join.

A window is a run of consecutive benchmark words. A document contains it only
if it has the window's rarest word, so that word alone (the prefix of the set,
in order of rarity) leads to candidates. Where it stands in the window gives
the only place at which the window could begin; a place that would cross the
document's bounds is dropped, and the others are compared with the window.

A benchmark below a checked size is sent to the tasks as an index of word
hashes. A larger one stays a table: its windows and the documents' candidates
are joined on the rarest word and the whole window. Both give the same results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.collocations import BitTable
from luxrank.llm.frames import map_text, type_of
from luxrank.llm.words import LETTERS_AND_DIGITS, join_hashes, word_hashes
from luxrank.session import write_and_read
from luxrank.sources.tables import load_table

WINDOW_WORDS = 10
# Largest benchmark, in words, that is indexed as a whole and sent to the tasks (about 100 MB).
INDEX_WORDS = 1 << 21
# Words are counted in this many slots (2 MB), so the counts have the same size for any vocabulary.
SLOT_BITS = 18


class WindowIndex:
    """Windows of benchmark items, found by their rarest word."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, items: np.ndarray, frequency: np.ndarray, window: int):
        counts = np.diff(bounds)
        windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        item = np.repeat(np.arange(len(counts)), windows)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.words = words
        self.start = bounds[item] + nth
        self.length = np.minimum(counts[item], window)
        steps = np.minimum(np.arange(window), self.length[:, None] - 1)
        self.offset = np.argmin(frequency[self.start[:, None] + steps], axis=1) if len(item) else nth
        keys = words[self.start + self.offset]
        order = np.argsort(keys, kind="stable")
        self.start, self.length, self.offset = self.start[order], self.length[order], self.offset[order]
        self.item = items[item[order]]
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.keys >> np.uint64(48)] = True

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and item of every window occurrence in the texts' words."""
        at = np.flatnonzero(self.maybe[words >> np.uint64(48)])
        key = np.minimum(np.searchsorted(self.keys, words[at]), max(len(self.keys) - 1, 0))
        same = self.keys[key] == words[at] if len(self.keys) else np.zeros(len(at), dtype=bool)
        at, key = at[same], key[same]
        n = self.first[key + 1] - self.first[key]
        window = np.repeat(self.first[key] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        at = np.repeat(at, n)
        text = np.searchsorted(bounds, at, side="right") - 1
        begin = at - self.offset[window]
        inside = (begin >= bounds[text]) & (begin + self.length[window] <= bounds[text + 1])
        begin, window = begin[inside], window[inside]
        for step in range(int(self.length.max(initial=0))):
            short = step >= self.length[window]
            i = np.where(short, 0, step)
            match = words[begin + i] == self.words[self.start[window] + i]
            begin, window = begin[match], window[match]
        return begin, self.length[window], self.item[window]


def _rarity(documents: DataFrame, id_column: str, text_column: str) -> np.ndarray:
    """How often the words of each slot occur in all documents; a word occurs at most that often."""

    def count(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, _ = word_hashes(part.column("text"), LETTERS_AND_DIGITS)
        counts = np.bincount(_slots(words), minlength=1 << SLOT_BITS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([used, counts[used]], ["slot", "n"])

    rows = (
        map_text(documents, id_column, text_column, count, "slot bigint, n bigint")
        .groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    )
    totals = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    totals[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return totals


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _lists(values: pa.Array, owners: np.ndarray, n: int) -> pa.ListArray:
    """The values as one list for each of ``n`` owners, in whose order they come."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)), values)


def _item_words(benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """The items that have words, with the hashes of their words."""

    def split(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, bounds = word_hashes(part.column("text"), LETTERS_AND_DIGITS)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.view(np.int64)))
        yield pa.record_batch([part.column("id"), lists], ["item", "words"]).filter(pa.array(np.diff(bounds) > 0))

    named = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.col(text_column).alias("text"))
    return write_and_read(map_text(named, "item", "text", split, "item string, words array<bigint>"), "benchmark-words")


def _runs(words: np.ndarray, bounds: np.ndarray, length: int, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``length`` words inside a text begins, and its rarest word."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    begin = np.flatnonzero(np.arange(len(words)) + length <= ends)
    count, rarest = rarity[_slots(words)], begin
    for step in range(1, length):
        rarest = np.where(count[begin + step] < count[rarest], begin + step, rarest)
    return begin, words[rarest]


def _run_hashes(words: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    return join_hashes(*(words[begin + step] for step in range(length)))


def _overlap_by_index(
    documents: DataFrame, items: DataFrame, rarity: np.ndarray, id_column: str, text_column: str, window: int, keep: tuple[str, ...]
) -> DataFrame:
    """``benchmark_overlap`` with the words of all items in every task."""
    rows = items.toPandas()
    words = np.concatenate([np.zeros(0, np.int64), *rows["words"]]).astype(np.int64).view(np.uint64)
    bounds = np.cumsum([0, *map(len, rows["words"])])
    index = WindowIndex(words, bounds, rows["item"].to_numpy(object), rarity[_slots(words)], window)
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def match(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, bounds = word_hashes(part.column("text"), LETTERS_AND_DIGITS)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        items: list[set] = [set() for _ in range(part.num_rows)]
        begin, length, names = shared.value.find(words, bounds)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + length, -1)
        for text, name in zip((np.searchsorted(bounds, begin, side="right") - 1).tolist(), names):
            items[text].add(name)
        hits = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])[bounds]
        yield pa.record_batch(
            [
                part.column("id"),
                *(part.column(c) for c in keep),
                np.diff(bounds),
                np.diff(hits),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ],
            [id_column, *keep, "n_words", "n_hit", "items"],
        )

    schema = f"{_passed(documents, (id_column, *keep))}n_words bigint, n_hit bigint, items array<string>"
    return map_text(documents, id_column, text_column, match, schema, keep)


def _passed(documents: DataFrame, columns: tuple[str, ...]) -> str:
    return "".join(f"`{c}` {type_of(documents, c)}, " for c in columns)


def _overlap_by_join(
    documents: DataFrame, items: DataFrame, rarity: np.ndarray, id_column: str, text_column: str, window: int, keep: tuple[str, ...]
) -> DataFrame:
    """``benchmark_overlap`` with the items' windows as a table of any size.

    Two bit tables of fixed size hold back the runs of a document that are no
    window. The others are joined on both the rarest word and the whole run, so
    a frequent word is spread over as many keys as it has windows.
    """
    context = documents.sparkSession.sparkContext
    counts = context.broadcast(rarity)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            words = lists.flatten().to_numpy().view(np.uint64)
            bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            for length in range(1, window + 1):
                begin, word = _runs(words, bounds, length, counts.value)
                item = np.searchsorted(bounds, begin, side="right") - 1
                whole = np.ones(len(item), bool) if length == window else np.diff(bounds)[item] == length
                run = _run_hashes(words, begin[whole], length)
                yield pa.record_batch(
                    [
                        word[whole].view(np.int64),
                        run.view(np.int64),
                        np.full(len(run), length, np.int32),
                        batch.column("item").take(pa.array(item[whole])),
                    ],
                    ["word", "run", "length", "item"],
                )

    windows = write_and_read(
        items.mapInArrow(cut, "word bigint, run bigint, length int, item string").distinct(), "benchmark-windows"
    )
    lengths = [row.length for row in windows.select("length").distinct().collect()]
    rare = context.broadcast(BitTable(windows.select(F.col("word").alias("id"))))
    known = context.broadcast(BitTable(windows.select(F.col("run").alias("id"))))

    def candidates(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, bounds = word_hashes(part.column("text"), LETTERS_AND_DIGITS)
        found = [np.zeros((0, 4), np.int64)]
        for length in lengths:
            begin, word = _runs(words, bounds, length, counts.value)
            likely = rare.value.keep(word) != 0
            begin, word = begin[likely], word[likely]
            run = _run_hashes(words, begin, length)
            likely = known.value.keep(run) != 0
            begin, word, run = begin[likely], word[likely], run[likely]
            found.append(np.column_stack([begin, np.full(len(begin), length), word.view(np.int64), run.view(np.int64)]))
        rows = np.concatenate(found)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        text = np.searchsorted(bounds, rows[:, 0], side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["begin", "length", "word", "run"])
        yield pa.record_batch(
            [part.column("id"), *(part.column(c) for c in keep), np.diff(bounds), _lists(runs, text, part.num_rows)],
            [id_column, *keep, "n_words", "_runs"],
        )

    schema = (
        f"{_passed(documents, (id_column, *keep))}n_words bigint, "
        "_runs array<struct<begin: bigint, length: bigint, word: bigint, run: bigint>>"
    )
    rows = write_and_read(
        map_text(documents, id_column, text_column, candidates, schema, keep).withColumn("_row", F.monotonically_increasing_id()),
        "window-candidates",
    )
    hits = write_and_read(
        rows.select("_row", F.inline("_runs")).join(windows.select("word", "run").distinct(), ["word", "run"], "left_semi"),
        "window-hits",
    )
    covered = (
        hits.select("_row", F.explode(F.sequence("begin", F.col("begin") + F.col("length") - 1)).alias("place"))
        .distinct().groupBy("_row").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    named = (
        hits.select("_row", "word", "run").distinct().join(windows.drop("length"), ["word", "run"])
        .groupBy("_row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    return rows.join(covered.join(named, "_row"), "_row", "left").select(
        id_column,
        *keep,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    window: int = WINDOW_WORDS,
    index_words: int = INDEX_WORDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Which words of each document stand inside a benchmark window.

    Words are runs of letters, digits and non-ASCII characters, without regard
    to the case of A-Z. An item shorter than a window is one window; texts and
    items without words match nothing, null ones included, and a null item id
    is an empty one. Rows with the same id stay apart. Returns, per document,
    ``n_words``, ``n_hit`` and ``items`` (the sorted, distinct ids of the
    items, as text). Columns named in ``keep`` are passed on.

    ``index_words`` is the largest benchmark that is held in every task.
    """
    items = _item_words(benchmark, item_column, text_column)
    # Eight bytes of an item's name take as much room as a word.
    size = items.agg(F.sum(F.size("words") + F.length("item") / 8)).first()[0] or 0
    method = _overlap_by_index if size <= index_words else _overlap_by_join
    return method(documents, items, _rarity(documents, id_column, text_column), id_column, text_column, window, keep)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which items."""
    found = benchmark_overlap(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

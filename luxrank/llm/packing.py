"""Packing documents into training sequences: best-fit decreasing with certified bin counts.

Pieces are dealt into partitions of bounded size and packed there. Dual
feasible functions give a lower bound for each partition's number of
sequences; a partition that meets it is proven optimal. The others exchange
their pieces and are packed again, for as long as that saves a sequence.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.frames import map_text, type_of
from luxrank.llm.token_ids import WordTokenizer, tokenizer_json
from luxrank.session import write_and_read
from luxrank.sources.tables import load_table

SEQUENCE_TOKENS = 2048
PARTITION_PIECES = 1 << 13


def document_pieces(
    documents: DataFrame,
    definition: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize all texts, append the end id, and cut those longer than a sequence into pieces.

    Returns the id, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids_crc32``. A null or empty text is one piece with
    the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    ready: list[WordTokenizer] = []

    def cut(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ready or ready.append(WordTokenizer(shared.value))
        ids, bounds = ready[0].encode(part.column("text"))
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        bounds = bounds + np.arange(len(bounds))
        pieces = (np.diff(bounds) + capacity - 1) // capacity
        owner = np.repeat(np.arange(part.num_rows), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        length = np.minimum(np.diff(bounds)[owner] - start, capacity)
        first = bounds[owner] + start
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
        yield pa.record_batch(
            [part.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()), start, length, pa.array(sums, pa.int64())],
            [id_column, "piece", "start", "length", "ids_crc32"],
        )

    schema = f"{id_column} {type_of(documents, id_column)}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_text(documents, id_column, text_column, cut, schema)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that the pieces need at least.

    For each threshold t up to half the capacity, a piece over capacity - t
    counts as a whole sequence and one under t as nothing. These maps are dual
    feasible: what fits into a sequence still fits afterwards.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    t = np.arange(capacity // 2 + 1)
    pieces, tokens = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * np.arange(capacity + 1)))
    large = pieces[-1] - pieces[capacity - t + 1]
    middle = tokens[capacity - t + 1] - tokens[t]
    return int(np.max(large + -(-middle // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each piece's sequence and offset, and the number of sequences.

    Bins are kept by the room left in them, and a bit set tells which amounts
    of room exist, so the fullest bin that fits is found in one step.
    """
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets, used


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Place pieces (column ``length``, 1 to ``capacity``) into as few sequences as possible.

    Adds ``sequence_id`` and ``offset``; a sequence is filled from 0 without
    gaps. All other columns are passed on.
    """
    names = pieces.columns
    fields = ", ".join(f"`{c}` {type_of(pieces, c)}" for c in names)
    schema = f"{fields}, part bigint, sequence_id bigint, offset bigint, bins bigint, bound bigint"

    def packed(rows: DataFrame, turn: int) -> DataFrame:
        """Deal rows into partitions by a hash of the turn and pack each."""
        parts = max(1, -(-rows.count() // partition_pieces))

        def pack(table: pa.Table) -> pa.Table:
            table = table.sort_by([(c, "ascending") for c in names])
            part, n = table["part"][0].as_py(), table.num_rows
            lengths = table["length"].to_numpy()
            bins, offsets, used = best_fit_decreasing(lengths, capacity)
            number = (turn << 52) + (part << 24) + bins
            bound = lower_bound(lengths, capacity)
            table = table.select([*names, "part"])
            for name, column in (("sequence_id", number), ("offset", offsets), ("bins", np.full(n, used)), ("bound", np.full(n, bound))):
                table = table.append_column(name, pa.array(column, pa.int64()))
            return table

        dealt = rows.select(*names, F.pmod(F.xxhash64(*names, F.lit(turn)), F.lit(parts)).alias("part"))
        return write_and_read(dealt.groupBy("part").applyInArrow(pack, schema), "packed")

    def sequences(rows: DataFrame) -> int:
        return rows.groupBy("part").agg(F.max("bins").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    done, latest = [], packed(pieces, 0)
    for turn in itertools.count(1):
        gap = F.col("bins") > F.col("bound")
        gaps = latest.where(gap).select("part").distinct().limit(2).count()
        if gaps == 1:  # it exchanges pieces with a certified partition, if there is one
            partner = latest.where(~gap).agg(F.min("part")).first()[0]
            gaps, gap = (0, gap) if partner is None else (2, gap | (F.col("part") == partner))
        if not gaps:
            break
        again = packed(latest.where(gap), turn)
        if sequences(again) >= sequences(latest.where(gap)):
            break
        done.append(latest.where(~gap))
        latest = again
    for part in done:
        latest = latest.union(part)
    return latest.select(*names, "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    pieces = document_pieces(load_table(spark, folder, "documents"), tokenizer_json(), end_id=0)
    return pack_pieces(write_and_read(pieces, "pieces"))

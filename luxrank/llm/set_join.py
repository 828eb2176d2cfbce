"""Texts whose word shingle sets overlap enough: an exact Jaccard join.

Sets that can be similar have similar sizes, so texts are dealt to size bands.
In a band the range of shingle hashes is cut into one part more than two similar
sets can have differences: in at least one part both hold exactly the same
shingles. Texts that agree in a part form a tile, and only they are compared.

In a tile each text has a bitmap in which every shingle flips one bit. Bits that
differ between two bitmaps each stand for at least one shingle that only one
text has, so their number bounds the overlap from above. Only texts that may be
linked by that bound go on to the exact intersection of their sorted sets.

Tiles and the groups of texts that may be linked are compared in blocks of
bounded size, and a comparison returns what joins its texts, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.components import connected_components
from luxrank.llm.frames import map_text, type_of
from luxrank.llm.groups import map_groups
from luxrank.llm.near_dedup import shingles
from luxrank.llm.words import join_hashes, mix, text_buffer
from luxrank.session import broadcast_if_small, write_and_read
from luxrank.sources.tables import load_table

# Texts of a tile, and bytes of their bitmaps, that a task compares at once.
BLOCK_TEXTS = 1 << 13
BLOCK_BITMAP_BYTES = 1 << 24
# Shingles of possibly linked texts that a task compares at once (16 MB).
BLOCK_SHINGLES = 1 << 21
# Text of small groups whose shingles are found together.
CHUNK_BYTES = 4 << 20


class SizeBands:
    """Bands of set sizes, and how the sets of each are cut into parts.

    The smaller of two similar sets lies in some band, the other one in the same
    band or the next. ``differences`` is the most shingles that only one of them
    can have.
    """

    def __init__(self, percent: int):
        limits = [1]
        while limits[-1] < 1 << 40:
            limits.append(-(-limits[-1] * max(140, -(-10_000 // percent)) // 100))
        self.percent = percent
        self.limits = np.array(limits, dtype=np.int64)
        differences = (self.limits[1:] - 1) * (100 - percent) // percent
        # Sets may agree in empty parts alone only if both have more of these than are spare.
        self.spare = differences // 8
        self.parts = np.where(differences > 0, differences + 1 + self.spare, 0)
        self.bits = np.maximum(64, 1 << np.ceil(np.log2(self.limits[1:])).astype(np.int64))

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and bands: each non-empty set's own band, and the one below if it can have a partner there."""
        rows = np.flatnonzero(sizes > 0)
        own = np.searchsorted(self.limits, sizes[rows], side="right") - 1
        below = 100 * (self.limits[own] - 1) >= self.percent * sizes[rows]
        return np.append(rows, rows[below]), np.append(own, own[below] - 1)


def take_lists(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of some rows, one after another, and their bounds."""
    counts = np.diff(bounds)[rows]
    taken = np.append(0, np.cumsum(counts))
    return values[np.repeat(bounds[rows] - taken[:-1], counts) + np.arange(taken[-1])], taken


def part_keys(found: np.ndarray, bounds: np.ndarray, bands: SizeBands, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each part of each set, equal where two sets of a band hold the same in it.

    Empty parts get a key only in sets that have more of them than the band has to spare.
    """
    parts = bands.parts[band]
    first = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(band)), np.diff(bounds))
    cut = parts > 0
    inside = cut[owner]
    found, owner = found[inside], owner[inside]
    part = ((found >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
    edges = np.searchsorted(first[owner] + part.astype(np.int64), np.arange(parts.sum() + 1))
    sums = np.append(np.uint64(0), np.cumsum(mix(found), dtype=np.uint64))
    holder = np.repeat(np.arange(len(band)), parts)
    empty = edges[1:] == edges[:-1]
    many = np.bincount(holder[empty], minlength=len(band)) > bands.spare[band]
    keep = ~empty | many[holder]
    nth = (np.arange(len(holder)) - first[holder]).astype(np.uint64)
    keys = join_hashes(sums[edges[1:]] - sums[edges[:-1]], band[holder].astype(np.uint64), nth)
    return keys[keep], np.append(0, np.cumsum(np.bincount(holder[keep], minlength=len(band))))


def bitmaps(found: np.ndarray, bounds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """A bitmap of the given length for each set, all in one array of bytes; each shingle flips one bit."""
    owner = np.repeat(np.arange(len(bits)), np.diff(bounds))
    place = (mix(found + np.uint64(1)) & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    flips = np.bincount((np.cumsum(bits) - bits)[owner] + place, minlength=bits.sum())
    return np.packbits((flips & 1).astype(np.uint8))


def connect(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of rows that join all rows linked directly or by a chain.

    ``similar`` tells which of some rows are linked with a given row. Rows that
    have been reached are not compared with each other again.
    """
    pairs, rest = [], np.arange(count)
    while len(rest) > 1:
        seed, rest = int(rest[0]), rest[1:]
        reached = [seed]
        while reached and len(rest):
            linked = similar(reached.pop(), rest)
            found = rest[linked].tolist()
            pairs.extend((seed, other) for other in found)
            reached.extend(found)
            rest = rest[~linked]
    return pairs


def may_link(sizes: np.ndarray, maps: np.ndarray, percent: int, row: int, rest: np.ndarray) -> np.ndarray:
    """Which of some rows can be similar to a row, by set sizes and differing bits."""
    both = sizes[rest] + sizes[row]
    differing = np.bitwise_count(maps[rest] ^ maps[row]).sum(axis=1, dtype=np.int64)
    smaller = np.minimum(sizes[rest], sizes[row])
    return (np.maximum(differing, both - 2 * smaller) * (100 + percent)) <= both * (100 - percent)


def _pairs(ids: pa.Array, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    rows = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.record_batch([ids.take(pa.array(rows[:, 0])), ids.take(pa.array(rows[:, 1]))], ["a", "b"])


def in_blocks(member: str, blocks: Column) -> list[Column]:
    """Columns ``x`` and ``y``: a row for each pair of blocks that a member is compared in."""
    own = F.pmod(F.xxhash64(member), blocks)
    pair = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))
    )
    return [F.inline(pair)]


def jaccard_groups(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of each row under an exact Jaccard join of shingle sets.

    Two texts are linked when the intersection of their sets of ``words``-word
    shingles is at least ``percent`` % (50 to 100) of the union. A text with
    fewer words has one shingle of all of them; null texts and texts without
    words have none and are linked with nothing. Returns one row per input row:
    the id, ``n_shingles`` and ``component_id``, the smallest id reachable
    through links. Rows that share an id are linked as one.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    bands = SizeBands(percent)
    id_type = type_of(df, id_column)

    def signatures(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, bounds = shingles(part.column("text"), words)
        sizes = np.diff(bounds)
        rows, band = bands.entries(sizes)
        sets, limits = take_lists(found, bounds, rows)
        keys, key_bounds = part_keys(sets, limits, bands, band)
        bits = bands.bits[band]
        offsets = np.append(0, np.cumsum(bits // 8)).astype(np.int32)
        maps = pa.Array.from_buffers(
            pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(bitmaps(sets, limits, bits))]
        )
        none = np.flatnonzero(sizes == 0)
        own = np.arange(len(rows)) < len(sizes) - len(none)
        sums = []
        for salt in (1, 2):
            total = np.append(np.uint64(0), np.cumsum(mix(found + np.uint64(salt)), dtype=np.uint64))
            sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
        ids = part.column("id")
        yield pa.record_batch(
            [ids.take(pa.array(rows)), sizes[rows], sums[0][rows], sums[1][rows], own, band.astype(np.int32), maps,
             pa.ListArray.from_arrays(pa.array(key_bounds.astype(np.int32)), pa.array(keys.view(np.int64)))],
            ["id", "n", "set_a", "set_b", "own", "band", "bits", "keys"],
        )
        if len(none):
            nothing = np.zeros(len(none), np.int64)
            yield pa.record_batch(
                [ids.take(pa.array(none)), nothing, nothing, nothing, np.ones(len(none), bool), nothing.astype(np.int32),
                 pa.nulls(len(none), pa.binary()), pa.nulls(len(none), pa.list_(pa.int64()))],
                ["id", "n", "set_a", "set_b", "own", "band", "bits", "keys"],
            )

    signed = write_and_read(
        map_text(df, id_column, text_column, signatures,
                 f"id {id_type}, n bigint, set_a bigint, set_b bigint, own boolean, band int, bits binary, keys array<bigint>"),
        "set-signatures",
    )
    same_set = ["n", "set_a", "set_b"]
    # Equal sets are one from here on: copies of a text cost nothing further.
    classes = write_and_read(
        signed.where("size(keys) > 0 AND id IS NOT NULL").groupBy(*same_set, "band")
        .agg(F.min("id").alias("member"), F.first(F.struct("bits", "keys")).alias("of"))
        .select("member", "n", "band", "of.bits", "of.keys"),
        "set-classes",
    )
    entries = classes.select("member", "band", F.explode("keys").alias("tile"))
    repeated = write_and_read(entries.groupBy("tile").count().where("count > 1").select("tile"), "repeated-tiles")
    shared = write_and_read(entries.join(broadcast_if_small(repeated, 40), "tile"), "tile-members")
    marks = [F.bit_xor(F.xxhash64("member", F.lit(i))).alias(f"mark_{i}") for i in (0, 1)]
    # Tiles of the same texts would repeat the same comparisons.
    tiles = write_and_read(
        shared.groupBy("tile").agg(F.count(F.lit(1)).alias("size"), F.min("band").alias("band"), *marks)
        .groupBy("size", "band", "mark_0", "mark_1").agg(F.min("tile").alias("tile"))
        .select("tile", "size"),
        "tiles",
    )
    size = F.col("size")
    blocks = F.ceil(F.greatest(size / BLOCK_TEXTS, size * F.length("bits") / BLOCK_BITMAP_BYTES)).cast("int")
    in_tiles = (
        shared.join(tiles, "tile")
        .join(classes.select("member", "band", "n", "bits"), ["member", "band"])
        .select("member", "n", "bits", "tile", *in_blocks("member", blocks))
    )

    def compare_bits(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = batch.column("n").to_numpy()
        maps = batch.column("bits")
        offsets = np.frombuffer(maps.buffers()[1], np.int32)[maps.offset : maps.offset + len(maps) + 1]
        data = np.frombuffer(maps.buffers()[2], np.uint8)
        pairs: list[tuple[int, int]] = []
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            block = data[offsets[start] : offsets[end]].reshape(end - start, -1).view(np.uint64)
            own = sizes[start:end]
            found = connect(end - start, lambda row, rest: may_link(own, block, percent, row, rest))
            pairs.extend((start + a, start + b) for a, b in found)
        yield _pairs(batch.column("member"), pairs)

    edge_type = f"a {id_type}, b {id_type}"
    possible = connected_components(map_groups(in_tiles, ["tile", "x", "y"], compare_bits, edge_type))
    placed = write_and_read(
        possible.select(F.col("node").alias("member"), F.col("component").alias("root"))
        .unionByName(possible.select(F.col("component").alias("member"), F.col("component").alias("root")).distinct())
        .join(classes.select("member", "n").distinct(), "member")
        .withColumn("cluster", F.xxhash64("root")),
        "possible-links",
    )
    totals = placed.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = write_and_read(
        placed.join(totals, "cluster").select(F.col("member").alias("id"), "cluster", *in_blocks("member", F.col("blocks"))),
        "compared-texts",
    )
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(
        broadcast_if_small(dealt, 64), "id"
    )

    def compare_sets(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        offsets = text_buffer(batch.column("text"))[1]
        pairs: list[tuple[int, int]] = []
        while len(starts) > 1:  # whole groups of a few MB of text at once
            last = max(int(np.searchsorted(offsets[starts], offsets[starts[0]] + CHUNK_BYTES, side="right")) - 1, 1)
            first = int(starts[0])
            found, bounds = shingles(batch.column("text").slice(first, starts[last] - first), words)
            for start, end in zip((starts[:last] - first).tolist(), (starts[1 : last + 1] - first).tolist()):
                sets = found[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
                pairs.extend((first + start + a, first + start + b) for a, b in linked_sets(*sets, percent))
            starts = starts[last:]
        yield _pairs(batch.column("id"), pairs)

    links = map_groups(texts, ["cluster", "x", "y"], compare_sets, edge_type)
    reached = connected_components(links)
    ids = signed.where("own").select("id", *same_set)
    members = signed.where("own AND n > 0").groupBy(*same_set).agg(F.min("id").alias("member"))
    groups = write_and_read(
        members.join(reached, F.col("member") == F.col("node"), "left")
        .select(*same_set, F.coalesce("component", "member").alias("component")),
        "set-groups",
    )
    return ids.join(groups, same_set, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def linked_sets(found: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of rows that join all sorted sets linked by their exact overlap, directly or by a chain."""
    sizes = np.diff(bounds)
    width = max(64, 1 << int(sizes.max(initial=1)).bit_length())
    maps = bitmaps(found, bounds, np.full(len(sizes), width)).reshape(len(sizes), -1).view(np.uint64)

    def similar(row: int, rest: np.ndarray) -> np.ndarray:
        linked = may_link(sizes, maps, percent, row, rest)
        near = rest[linked]
        if len(near):
            own = found[bounds[row] : bounds[row + 1]]
            others, limits = take_lists(found, bounds, near)
            place = np.minimum(np.searchsorted(own, others), len(own) - 1)
            common = np.add.reduceat(own[place] == others, limits[:-1], dtype=np.int64)
            linked[linked] = common * (100 + percent) >= (sizes[near] + sizes[row]) * percent
        return linked

    return connect(len(sizes), similar)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 90 %."""
    return jaccard_groups(load_table(spark, folder, "documents"), words=3, percent=90)

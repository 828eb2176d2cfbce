"""Near duplicates by MinHash, banding, exact verification and connected components.

A text's set holds the hashes of its distinct word shingles. Universal hash
functions give one minimum each, and bands of minima give bucket keys: with the
defaults, two sets at the threshold miss every common bucket with probability
4e-7. Texts with the same set are treated as one from the start, so copies
cost nothing further.

Buckets are not expanded into pairs. First each member is compared with one
member of its bucket, which is another one in each band. That joins most of a
group. Where members of common buckets are still in several components, their
sets are held against each other in blocks of bounded size, and only links that
join components are returned. No such link is lost this way, and the others
would not change the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.components import connected_components
from luxrank.llm.frames import map_text, type_of
from luxrank.llm.words import NOT_SPACE, join_hashes, mix, word_hashes
from luxrank.session import write_and_read
from luxrank.sources.tables import load_table

BANDS = 20
BAND_ROWS = 4
# Shingles of a cluster that a task compares with each other at once (16 MB).
BLOCK_SHINGLES = 1 << 21


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, in order, and where each text's begin.

    A text with fewer words than a shingle has one shingle of all its words;
    a text without words has none.
    """
    hashes, bounds = word_hashes(texts, NOT_SPACE)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    n = max(len(hashes) - words + 1, 0)
    whole = np.flatnonzero(owner[:n] == owner[words - 1 :]) if n else np.zeros(0, np.int64)
    found, owners = join_hashes(*(hashes[whole + i] for i in range(words))), owner[whole]
    for length in range(1, words):
        short = np.flatnonzero(counts == length)
        found = np.append(found, join_hashes(*(hashes[bounds[short] + i] for i in range(length))))
        owners = np.append(owners, short)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[first], np.searchsorted(owners[first], np.arange(len(texts) + 1))


def band_keys(found: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A bucket key for each text that has shingles, and each band."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    starts = bounds[:-1][np.diff(bounds) > 0]
    keys = []
    for band in range(bands):
        minima = []
        for i in range(band * rows, (band + 1) * rows):
            values = found * (seeds[2 * i] | np.uint64(1)) + seeds[2 * i + 1]
            minima.append(np.minimum.reduceat(values >> np.uint64(16), starts))
        keys.append(join_hashes(*minima, np.full(len(starts), band, np.uint64)))
    return np.column_stack(keys)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def links_between(sets: pa.ListArray, components: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the components of some sets: pairs of row numbers.

    Each row outside the largest component is held against all rows at once.
    Components that a link joins are one from then on.
    """
    _, part = np.unique(components, return_inverse=True)
    shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    bounds = np.append(0, np.cumsum(sets.value_lengths().to_numpy()))
    size, inside = np.diff(bounds), np.zeros(len(shingle) + 1, dtype=bool)
    links: list[tuple[int, int]] = []
    for row in np.flatnonzero(part != np.bincount(part).argmax()).tolist():
        own = shingle[bounds[row] : bounds[row + 1]]
        inside[own] = True
        common = np.add.reduceat(inside[shingle], bounds[:-1], dtype=np.int64)
        inside[own] = False
        similar = np.flatnonzero((common * (100 + percent) >= (size + size[row]) * percent) & (part != part[row]))
        for other in similar.tolist():
            if part[other] != part[row]:
                links.append((row, other))
                part[part == part[other]] = part[row]
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def near_duplicates(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """The near-duplicate group of each row.

    Two texts are linked when the intersection of their shingle sets is at
    least ``percent`` % of the union. Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id reachable through links)
    and ``kept`` (the id is its component's). Null texts and texts without
    words are linked with nothing. Rows that share an id are linked as one.
    """

    def signatures(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, bounds = shingles(part.column("text"), words)
        n = np.diff(bounds)
        keys = np.where(n > 0, bands, 0)
        bucket = band_keys(found, bounds, bands, band_rows).ravel() if len(found) else np.zeros(0, np.uint64)
        sums = []
        for salt in (1, 2):
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(found + np.uint64(salt)), dtype=np.uint64)])
            sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
        yield pa.record_batch(
            [part.column("id"), n, *sums, _lists(bucket, np.append(0, np.cumsum(keys)))],
            ["id", "n", "set_a", "set_b", "buckets"],
        )

    def sets(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([part.column("id"), _lists(*shingles(part.column("text"), words))], ["id", "shingles"])

    id_type = type_of(df, id_column)
    signed = write_and_read(
        map_text(df, id_column, text_column, signatures,
                 f"id {id_type}, n bigint, set_a bigint, set_b bigint, buckets array<bigint>"),
        "signatures",
    )
    same_set = ["n", "set_a", "set_b"]
    classes = write_and_read(
        signed.where("n > 0").groupBy(*same_set).agg(F.min("id").alias("member"), F.first("buckets").alias("buckets")),
        "set-classes",
    )
    entries = classes.select("member", "n", F.explode("buckets").alias("bucket"))
    centres = write_and_read(
        entries.groupBy("bucket")
        .agg(F.min(F.struct(F.xxhash64("member", "bucket"), "member")).alias("centre"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .select("bucket", F.col("centre.member").alias("centre")),
        "bucket-centres",
    )
    members = write_and_read(entries.join(centres, "bucket"), "bucket-members")
    content = write_and_read(
        map_text(
            df.join(members.select(F.col("member").alias(id_column)).distinct(), id_column, "left_semi"),
            id_column, text_column, sets, f"id {id_type}, shingles array<bigint>",
        ),
        "shingle-sets",
    )

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        left = content.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
        right = content.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
        common = F.size(F.array_intersect("set_a", "set_b"))
        both = F.size("set_a") + F.size("set_b")
        return (
            pairs.distinct().join(left, "a").join(right, "b")
            .where(common * (100 + percent) >= both * percent)
            .select("a", "b")
        )

    stars = members.where("member <> centre").select(F.col("member").alias("a"), F.col("centre").alias("b"))
    links = write_and_read(linked(stars), "star-links")
    reached = connected_components(links)
    rooted = write_and_read(
        members.select("member", "n").distinct()
        .join(reached, F.col("member") == F.col("node"), "left")
        .select("member", "n", F.coalesce("component", "member").alias("component")),
        "rooted-members",
    )
    roots = rooted.select("member", "component")
    # Linked texts count as one node here, so only components that share buckets remain.
    clusters = connected_components(
        stars.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    )
    placed = write_and_read(
        rooted.join(clusters.toDF("component", "cluster"), "component", "left")
        .select("member", "n", F.coalesce("cluster", "component").alias("cluster"), "component"),
        "placed-members",
    )
    # The two members of a cluster of two have been compared already.
    split = write_and_read(
        placed.groupBy("cluster")
        .agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count(F.lit(1)).alias("size"), F.sum("n").alias("total"))
        .where("a <> b AND size > 2")
        .select("cluster", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")),
        "split-clusters",
    )
    own = F.pmod(F.xxhash64("member"), F.col("blocks"))
    dealt = (
        placed.join(split, "cluster")
        .select("member", "cluster", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.col("member").alias("id"), "cluster", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )

    def compare(table: pa.Table) -> pa.Table:
        a, b = links_between(table["shingles"].combine_chunks(), table["component"].to_numpy(), percent)
        return pa.table({"a": table["component"].take(pa.array(a)), "b": table["component"].take(pa.array(b))})

    late = write_and_read(
        dealt.join(content, "id").groupBy("cluster", "x", "y").applyInArrow(compare, f"a {id_type}, b {id_type}"),
        "late-links",
    )
    ids = classes.join(reached, F.col("member") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "member").alias("component")
    )
    if not late.isEmpty():
        joined = connected_components(late).toDF("component", "joined")
        ids = ids.join(joined, "component", "left").withColumn("component", F.coalesce("joined", "component"))
    groups = write_and_read(ids.select(*same_set, "component"), "set-groups")
    return signed.join(groups, same_set, "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents on three-word shingles at 85 % similarity."""
    return near_duplicates(load_table(spark, folder, "documents"), words=3, percent=85)

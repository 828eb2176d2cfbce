"""Main text of web pages: page furniture is what the pages of a host repeat.

Markup settles part of the question: text in an article element is the
article, and menus, footers, adverts and the like are labelled as such. The
rest is judged by repetition. A host's pages are put into one suffix array,
in which each suffix of a page's token stream is named by its first tokens,
found by doubling: the name of 2k tokens joins two names of k tokens. Suffixes
of distinct pages with equal names are neighbours in the array and share a long
substring. A block that such substrings cover is boilerplate and goes; unique
runs stay.

The array is never sorted in one place: grouping by host and name finds the
same neighbours, and a host may have any number of pages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.frames import map_text, type_of
from luxrank.llm.html_blocks import ARTICLE, FURNITURE, OPEN, page_blocks
from luxrank.llm.words import NOT_SPACE, join_hashes, word_hashes
from luxrank.session import write_and_read
from luxrank.sources.tables import load_table

# Doublings of the suffix names: a repeated run has at least 2**3 tokens.
DOUBLINGS = 3


def suffix_names(tokens: np.ndarray, owner: np.ndarray, doublings: int = DOUBLINGS) -> tuple[np.ndarray, np.ndarray]:
    """Where a run of ``2**doublings`` tokens of one page begins, and the runs' names."""
    names, start, size = tokens, np.arange(len(tokens)), 1
    for _ in range(doublings):
        names = join_hashes(names[:-size], names[size:]) if len(names) > size else names[:0]
        size *= 2
    start = start[: len(names)]
    inside = owner[start] == owner[start + size - 1]
    return start[inside], names[inside]


def _parse(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Blocks of each page, and the suffixes of what stands outside its article."""
    pages = [page_blocks(html) if html else [] for html in part.column("text").to_pylist()]
    outside = [(i, text, kind) for i, page in enumerate(pages) for text, kind in page if kind != ARTICLE]
    tokens, bounds = word_hashes(pa.array([text for _, text, _ in outside], pa.large_string()), NOT_SPACE)
    owner = np.repeat(np.array([i for i, _, _ in outside], dtype=np.int64), np.diff(bounds))
    start, names = suffix_names(tokens, owner)
    first = np.searchsorted(owner, np.arange(len(pages) + 1))
    runs = np.searchsorted(owner[start], np.arange(len(pages) + 1)).astype(np.int32)
    # Where each undecided block's tokens stand in its page's stream; -1 for blocks of the article.
    places = iter(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
    blocks = []
    for i, page in enumerate(pages):
        found = []
        for text, kind in page:
            a, b = next(places) if kind != ARTICLE else (-1, -1)
            if kind != FURNITURE:
                found.append({"text": text, "first": a - first[i], "size": b - a if kind == OPEN else -1})
        blocks.append(found)
    identity = [
        int.from_bytes(hashlib.blake2b("\n".join(text for text, _ in page).encode(), digest_size=8).digest(), "big", signed=True)
        for page in pages
    ]
    yield pa.record_batch(
        [
            part.column("id"),
            part.column("url"),
            pa.array(identity, pa.int64()),
            pa.array(blocks, pa.list_(pa.struct([("text", pa.string()), ("first", pa.int64()), ("size", pa.int64())]))),
            pa.ListArray.from_arrays(pa.array(runs), pa.array(start - first[owner[start]], pa.int64())),
            pa.ListArray.from_arrays(pa.array(runs), pa.array(names.view(np.int64))),
        ],
        ["id", "url", "identity", "blocks", "starts", "names"],
    )


def main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The main text of each page as ``text``: its blocks, in page order, joined by line ends.

    Inside a block, character references are decoded and white space is single
    spaces. A null or empty page has an empty text. Pages with equal text count
    as one page, so copies of an article do not make it boilerplate. A page
    whose URL names no host belongs to a host without a name.
    """
    id_type = type_of(pages, id_column)
    parsed = map_text(
        pages.withColumn("url", F.col(url_column).cast("string")), id_column, html_column, _parse,
        f"id {id_type}, url string, identity bigint, blocks array<struct<text: string, first: bigint, size: bigint>>, "
        "starts array<bigint>, names array<bigint>",
        ("url",),
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    parsed = write_and_read(
        parsed.withColumn("host", host).withColumn("row", F.monotonically_increasing_id()), "page-blocks"
    )
    suffixes = parsed.select("row", "host", "identity", F.explode(F.arrays_zip("starts", "names")).alias("suffix"))
    repeated = write_and_read(
        suffixes.groupBy("host", F.col("suffix.names").alias("name"))
        .agg(F.min("identity").alias("a"), F.max("identity").alias("b"))
        .where("a <> b")
        .select("host", "name"),
        "repeated-runs",
    )
    undecided = F.exists("blocks", lambda block: block["size"] >= 0)
    open_pages = parsed.where(undecided)
    run = F.sequence(F.col("start"), F.col("start") + (1 << DOUBLINGS) - 1)
    covered = (
        open_pages.select("row", "host", F.explode(F.arrays_zip("starts", "names")).alias("suffix"))
        .select("row", "host", F.col("suffix.starts").alias("start"), F.col("suffix.names").alias("name"))
        .join(repeated, ["host", "name"])
        .groupBy("row")
        .agg(F.array_distinct(F.flatten(F.collect_list(run))).alias("covered"))
    )

    def unique(block):
        """A block of the article, or one that repeated runs do not cover for the greater part."""
        inside = F.filter("covered", lambda i: (i >= block["first"]) & (i < block["first"] + block["size"]))
        return (block["size"] < 0) | F.col("covered").isNull() | (F.size(inside) * 2 < block["size"])

    settled = parsed.where(~undecided).select("id", "url", "blocks")
    judged = open_pages.join(covered, "row", "left").select("id", "url", F.filter("blocks", unique).alias("blocks"))
    return settled.union(judged).select(
        F.col("id").alias(id_column),
        F.col("url").alias(url_column),
        F.array_join(F.transform("blocks", lambda block: block["text"]), "\n").alias("text"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length."""
    return main_text(load_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))

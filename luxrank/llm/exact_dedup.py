"""Exact duplicates by progressive refinement, with SQL functions only.

Texts are first grouped by length and by a hash of their beginning, which are
a few bytes a row. Only texts that share both with another one are hashed in
full. Which those are is told by a bitmap of fixed size, so it can be sent to
every task and the texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.session import write_and_read
from luxrank.sources.tables import load_table

PREFIX_CHARACTERS = 64
# Bits of the bitmap of repeated beginnings: 2 MB. With so many repeated
# beginnings that the bitmap fills up, more texts are hashed in full; the
# result stays the same.
BITMAP_BITS = 1 << 24
_BUCKET_BITS = 1 << 15  # bits that one bitmap value of Spark holds


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(size: str, prefix: str) -> Column:
    return F.pmod(F.xxhash64(size, prefix), F.lit(BITMAP_BITS))


def exact_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the rows with equal normalized texts.

    Returns every row with all columns but the text, and ``keep_id`` (the
    smallest id of the group), ``group_size`` and ``kept``, which replace any
    columns of these names. One row of each
    group is kept, also when rows repeat the smallest id. Null and empty texts
    are equal. Rows without an id count as last.
    """
    others = [c for c in df.columns if c != text_column]
    shaped = df.select(
        F.struct(*others).alias("row"),
        F.col(id_column).alias("id"),
        normalized(F.col(text_column)).alias("text"),
    ).select("*", F.length("text").alias("size"), F.xxhash64(F.left("text", F.lit(PREFIX_CHARACTERS))).alias("prefix"))
    slot = _slot("size", "prefix")
    repeated = (
        shaped.groupBy("size", "prefix")
        .count()
        .where("count > 1")
        .groupBy(F.floor(slot / _BUCKET_BITS).alias("bucket"))
        .agg(F.bitmap_construct_agg(slot % _BUCKET_BITS).alias("bitmap"))
    )
    place = slot % _BUCKET_BITS
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    survives = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = shaped.withColumn("bucket", F.floor(slot / _BUCKET_BITS)).join(F.broadcast(repeated), "bucket", "left")
    hashed = write_and_read(
        marked.select(
            "row",
            "id",
            F.monotonically_increasing_id().alias("number"),
            F.when(survives, F.unhex(F.sha2("text", 256))).alias("digest"),
        ),
        "text-digests",
    )
    groups = write_and_read(
        hashed.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.col("id").isNull().alias("last"), "id", "number")).alias("first"),
            F.count(F.lit(1)).alias("group_size"),
        )
        .where("group_size > 1"),
        "text-groups",
    )
    joined = hashed.where("digest IS NOT NULL").join(groups, "digest", "left").select(
        "row",
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.number") == F.col("number"), F.lit(True)).alias("kept"),
    )
    # Texts without a digest are the only ones of their kind and need no join.
    alone = hashed.where("digest IS NULL").select("row", "id", F.lit(1).cast("long"), F.lit(True))
    own = [F.col(f"row.`{c}`") for c in others if c not in ("keep_id", "group_size", "kept")]
    return joined.union(alone).select(*own, "keep_id", "group_size", "kept")


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, with the digest of every text."""
    documents = load_table(spark, folder, "documents")
    digests = documents.select("doc_id", "text", F.sha2(normalized(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(digests).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


# The same result as SQL.
TEXT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""

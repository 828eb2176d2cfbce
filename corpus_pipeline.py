"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the input tables. It returns the documents it keeps, with all their
columns; the last one returns where each piece of a document lies in the
training sequences. Between stages the documents are written as Parquet, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.decontaminate import benchmark_overlap
from luxrank.llm.exact_dedup import exact_duplicates
from luxrank.llm.language_id import UNKNOWN, fit, has_letter, piece_file, predict, vocabulary
from luxrank.llm.near_dedup import near_duplicates
from luxrank.llm.packing import document_pieces, pack_pieces
from luxrank.llm.token_ids import tokenizer_json
from luxrank.session import write_and_read
from luxrank.sources.tables import load_table


# A language must be likelier than all others together.
MIN_LANGUAGE_SCORE = 0.5


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value, beside its id and text, so that no column names clash."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def _numbered(docs: DataFrame) -> DataFrame:
    """Whole rows with a number each, written so that the numbers stay the same; ids may repeat."""
    return write_and_read(
        docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents"
    )


def identify_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Collection[str] | None = None, min_score: float = MIN_LANGUAGE_SCORE
) -> DataFrame:
    """Keep the documents that are surely in one of the wanted languages, by default any that is learned.

    A document without a ``lang`` gets the one found. Without labels to learn
    languages from, every text with a letter stays as it is.
    """
    pieces = vocabulary(piece_file())
    languages, chances = fit(docs, pieces)
    if not languages:
        return docs.where(has_letter("text"))
    found = predict(_whole_rows(docs), pieces, languages, chances, keep=("row",))
    sure = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)
    if wanted is not None:
        sure &= F.col("lang_pred").isin(*wanted)
    language = F.coalesce("row.lang", F.col("lang_pred").cast(docs.schema["lang"].dataType))
    return found.where(sure).select(*(language.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id."""
    rows = _numbered(docs)
    groups = exact_duplicates(rows.select("number", "row.doc_id", "row.text"))
    return rows.join(groups.where(~F.col("kept")), "number", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select("number", "row.text"), id_column="number")
    return rows.join(groups.where(~F.col("kept")), "number", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that repeat no passage of the benchmark."""
    found = benchmark_overlap(_whole_rows(docs), load_table(spark, sf_dir, "benchmark"), keep=("row",))
    return found.where("n_hit = 0").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document into training sequences."""
    return pack_pieces(write_and_read(document_pieces(docs, tokenizer_json(), end_id=0), "pieces"))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Running numpy code over the text column of a DataFrame, in bounded parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luxrank.llm.words import text_batches


def map_text(
    df: DataFrame,
    id_column: str,
    text_column: str,
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Apply a function to record batches of the columns ``id`` and ``text``.

    Only these columns (and ``extra`` ones, under their own names) leave the
    scan. A batch holds about 8 MB of text at most, or one longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_batches(batch, "text"):
                yield from function(part)

    chosen = df.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), *extra
    )
    return chosen.mapInArrow(run, schema)


def hash_remainder(id_column: str, parts: int) -> Column:
    """The remainder of the CRC-32 of an id's text, which deals documents into folds; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")), F.lit(0)) % parts


def type_of(df: DataFrame, column: str) -> str:
    """The SQL name of a column's type, for output schemas."""
    return df.schema[column].dataType.simpleString()


def labelled_sample(
    documents: DataFrame, labels: DataFrame, id_column: str, label_column: str, max_rows: int
) -> DataFrame:
    """About ``max_rows`` labelled documents at most, with their label as ``label`` in place of any such column.

    Labels are sampled by a hash of the id, so the choice does not depend on
    the layout of the data. An id labelled more than once takes its largest
    label; null labels are ignored. The sampled labels have a bounded size, so
    they are broadcast and the documents are not shuffled.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = (
        known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < int(share * (1 << 20)))
        .groupBy(id_column)
        .agg(F.max(F.col(label_column).cast("int")).alias("label"))
    )
    return documents.drop("label").join(F.broadcast(chosen), id_column)

"""Token id files with a shared zstandard dictionary, readable document by document.

Documents are written in ascending order of their ids. A file row is a block:
the documents' ids, their token counts, the place of each compressed document
in the payload, and the hash of the dictionary that all of them share. Each
document is compressed by itself, so one short document can be read without
its neighbours. Blocks are kept in Parquet, which any store of the cluster
can hold.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luxrank.llm.frames import map_text, type_of
from luxrank.llm.token_ids import WordTokenizer, tokenizer_json
from luxrank.session import scratch_path
from luxrank.sources.tables import load_table

DICTIONARY_BYTES = 1 << 16
# Documents that the dictionary is trained on, on average (twice as many at most), and the ids used of each.
SAMPLE_ROWS = 1_000
SAMPLE_IDS = 4_096


def _with_end(ids: np.ndarray, end_id: int, width: str) -> bytes:
    return np.append(ids, np.uint32(end_id)).astype(width).tobytes()


def train_dictionary(
    documents: DataFrame, id_column: str, text_column: str, definition: str, end_id: int, width: str
) -> bytes:
    """A dictionary trained on the serialized ids of a bounded sample of documents.

    Documents are chosen by a hash of id and text, so copies of a text and
    documents without one are chosen one by one.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 20)) < int(share * (1 << 20)))

    def serialize(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, bounds = WordTokenizer(definition).encode(part.column("text"))
        rows = [_with_end(ids[a:b][:SAMPLE_IDS], end_id, width) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch([pa.array(rows, pa.binary())], ["ids"])

    rows = map_text(sample, text_column, text_column, serialize, "ids binary").limit(2 * SAMPLE_ROWS).collect()
    samples = [bytes(row.ids) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to train on: the samples themselves are the dictionary
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(
    documents: DataFrame,
    path: str,
    definition: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize all texts, append the end id to each, and write them under a new folder.

    A null text is empty and has the end id alone. Documents without an id
    come first; repeated ids stay separate documents, next to each other.
    """
    spark = documents.sparkSession
    width = "<u2" if max(end_id, *WordTokenizer(definition).vocabulary_range()) < 1 << 16 else "<u4"
    dictionary = train_dictionary(documents, id_column, text_column, definition, end_id, width)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, width, bytearray(dictionary))], "dictionary string, width string, content binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((definition, dictionary))
    state: dict = {}

    def pack(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in state:
            state["tokenizer"] = WordTokenizer(shared.value[0])
            state["zstd"] = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared.value[1]))
        task = TaskContext.get().taskAttemptId()
        if state.get("task") != task:
            state.update(task=task, tokens=0)
        ids, bounds = state["tokenizer"].encode(part.column("text"))
        frames = [state["zstd"].compress(_with_end(ids[a:b], end_id, width)) for a, b in zip(bounds[:-1], bounds[1:])]
        counts = np.diff(bounds) + 1
        yield pa.record_batch(
            [
                pa.array([TaskContext.get().partitionId()], pa.int32()),
                pa.array([state["tokens"]], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), part.column("id")),
                pa.array([counts], pa.list_(pa.int64())),
                pa.array([np.cumsum([0, *map(len, frames)])], pa.list_(pa.int64())),
                pa.array([b"".join(frames)], pa.binary()),
                pa.array([digest]),
            ],
            ["part", "start", "ids", "counts", "offsets", "payload", "dictionary"],
        )
        state["tokens"] += int(counts.sum())

    ordered = documents.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    schema = (
        f"part int, start bigint, ids array<{type_of(documents, id_column)}>, counts array<bigint>, "
        "offsets array<bigint>, payload binary, dictionary string"
    )
    map_text(ordered, id_column, text_column, pack, schema).write.parquet(f"{path}/blocks")


def read_token_files(
    spark: SparkSession,
    path: str,
    column: str = "ids array<bigint>",
    value: Callable[[np.ndarray], object] = np.ndarray.tolist,
) -> DataFrame:
    """Every document of a folder: ``id``, ``start`` (ids before it), ``n_tokens``, and its ids.

    ``value`` turns a document's ids (unsigned 32-bit) into the last column,
    whose name and type ``column`` gives, so that a digest or a count need not
    carry all ids through Spark.
    """
    digest, width, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary in {path} is damaged")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written partition, whose order is that of the document ids.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    before, total = {}, 0
    for part, n in sorted(parts.collect()):
        before[part], total = total, total + n
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    name, kind = column.split(" ", 1)
    shared = spark.sparkContext.broadcast(bytes(dictionary))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, ids, counts, offsets, payload, used = (c[row] for c in batch.columns)
                if used.as_py() != digest:
                    raise ValueError(f"a block in {path} was written with another dictionary")
                content, places = memoryview(payload.as_buffer()), offsets.as_py()
                values = [
                    value(np.frombuffer(zstd.decompress(content[a:b]), width).astype("<u4"))
                    for a, b in zip(places[:-1], places[1:])
                ]
                sizes = counts.values.to_numpy()
                starts = before[part.as_py()] + start.as_py() + np.cumsum(sizes) - sizes
                yield pa.record_batch([ids.values, starts, sizes, pa.array(values)], ["id", "start", "n_tokens", name])

    return blocks.mapInArrow(unpack, f"id {id_type}, start bigint, n_tokens bigint, {name} {kind}")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids, read them back, and list each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(load_table(spark, folder, "documents"), path, tokenizer_json(), end_id=2)
    return read_token_files(spark, path, "ids_crc32 bigint", zlib.crc32).withColumnRenamed("id", "doc_id")

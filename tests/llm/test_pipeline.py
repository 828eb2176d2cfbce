"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from luxrank.session import scratch_path, write_and_read
from tests.llm.rows import documents, sentence


def test_each_stage_drops_what_it_should(spark):
    original = sentence(3, 300).split()
    near = " ".join([*original[:-1], "changed"])
    passage = sentence(7, 20)
    texts = ["123 !", None, " ".join(original), " ".join(original), near, f"before {passage} after", sentence(8, 3000), sentence(9, 50)]
    folder = scratch_path(spark, "pipeline-test")
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = documents(spark, texts)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = write_and_read(stage(spark, docs, folder), "stage")
        assert docs.columns == before
        kept.append({r.doc_id for r in docs.collect()})
    one = min(kept[2])  # either of the near duplicates may stay
    assert one in (2, 4)
    assert kept == [{2, 3, 4, 5, 6, 7}, {2, 4, 5, 6, 7}, {one, 5, 6, 7}, {one, 6, 7}]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {one, 6, 7} and max(r.offset + r.length for r in packed) <= 2048


def test_unlabelled_documents_stay(spark):
    docs = documents(spark, ["123 !", None, "", "a clean text", "été"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4}


def test_the_language_found_decides(spark):
    # Made-up texts in two languages, some of them without a label.
    texts = ["the cat and the dog", "the dog with the bone", "le chat et le chien", "le chien avec un os", "the cat with the bone", "un chat et un os"]
    labels = ["en", "en", "fr", "fr", None, None]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(zip(texts, labels))], "doc_id int, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in found} == {0: "en", 1: "en", 2: "fr", 3: "fr", 4: "en", 5: "fr"}
    english = corpus_pipeline.identify_language(spark, docs, "", wanted=["en"])
    assert {r.doc_id for r in english.collect()} == {0, 1, 4}
    assert corpus_pipeline.identify_language(spark, docs, "", min_score=1.1).count() == 0

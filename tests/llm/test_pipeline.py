from pyspark.sql import functions as F

import corpus_pipeline
from matchline.llm.common import documents


def test_stages_keep_the_columns_and_only_remove(spark, sf):
    docs = documents(spark, sf)
    first, size = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf).persist()
        assert docs.columns == first
        assert 0.5 * size < docs.count() <= size, name
        size = docs.count()
    packed = corpus_pipeline.packed(spark, docs, sf)
    assert packed.select("doc_id").distinct().count() == size


def test_odd_and_empty_tables(spark, make_docs, odd_pairs):
    for pairs in (odd_pairs, []):
        docs = make_docs(pairs)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "").persist()
        assert docs.count() >= bool(pairs)


def test_documents_without_language_labels_stay(spark, make_docs):
    docs = make_docs([(i, f"text number {i}") for i in range(20)]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identified(spark, docs, "").count() == 20

"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

import random

import corpus_pipeline


def test_without_toxic_labels_nothing_is_dropped(spark, scratch_dir):
    docs = spark.createDataFrame([(i, f"a clean text about {i}") for i in range(20)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch_dir).count() == 20


def test_one_row_of_each_near_group_stays(spark, scratch_dir):
    random.seed(8)
    one, other, third = (" ".join(f"w{random.randrange(10**6)}" for _ in range(800)) for _ in range(3))
    rows = [(1, one), (1, one + " a"), (2, one + " b"), (2, other), (None, other + " c"), (3, other + " d"), (None, third), (None, third + " e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, scratch_dir).collect()]
    assert len(kept) == 3
    assert sorted((str(i), text[:20]) for i, text in kept) == sorted([("1", one[:20]), ("2", other[:20]), ("None", third[:20])])

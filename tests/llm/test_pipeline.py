import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_its_promise(spark, folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    sf_dir = os.path.join(root, folder)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("target", F.lit("kept"))
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).cache()
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] > 0.5 * left[0]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert last.count() == left[-1] and last.select("shard", "slot").distinct().count() == left[-1]


def test_stages_take_empty_tables(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    sf_dir = os.path.join(root, "sf0.001")
    empty = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf_dir).count() == 0


def test_one_row_of_each_class_stays(spark):
    text = "one two three four five six"
    rows = [(4, text), (4, text), (None, text), (7, text.upper()), (None, "other words"), (None, "other words"),
            (9, "alone"), (9, "alone"), (1, "..."), (1, "..."), (2, "..."), (None, None), (None, None), (3, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (4, text), (None, "other words"), (9, "alone"), (1, "..."), (2, "..."), (None, None), (3, "é")]))

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.filter("piece = 0").count() == counts[-1]


def test_whole_run(spark, data_root):
    pieces = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert pieces.filter("offset + length > 1024 OR size(ids) <> length").isEmpty()
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert not whole.isEmpty() and whole.filter("n <> end").isEmpty()

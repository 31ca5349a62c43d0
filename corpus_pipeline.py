"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
landed tables. All but the last return the columns of ``documents``. ``run`` stores each
stage's result in the shared work folder, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafline.llm import fingerprints, jaccard_join, mixing, packing, quality, repeats
from rafline.llm.tables import read
from rafline.settings import run_dir

PASSAGE_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality.keep_good(docs, read(spark, data_dir, "labels"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates.

    Documents without words, or without an id, have no duplicates. Rows that share an id stay or go together.
    At this threshold, hash ranges hold so few shingles that one common line would make
    candidates of unrelated documents; bands of smallest hashes pick the candidates instead.
    """
    classes = jaccard_join.similar_documents(docs, make_keys=fingerprints.band_keys)
    return docs.join(classes.filter("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of 50 words or more that occur elsewhere, and documents that held nothing else."""
    rest = repeats.remove_repeats(docs, PASSAGE_WORDS, "words", whole=True).filter("n_removed = 0 OR trim(kept_text) <> ''")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return rest.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents so that small sources gain weight, and shuffle them."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their place in training sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = read(spark, data_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage{i}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

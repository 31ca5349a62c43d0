"""The corpus jobs: each applies one operator to a whole table of ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafline.llm import fingerprints, html_text, jaccard_join, mixing, packing, quality, repeats, sharding, token_files, topk, toxicity
from rafline.llm.tables import read
from rafline.settings import run_dir


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles overlap by 90 % or more."""
    return jaccard_join.similar_documents(read(spark, data_dir, "documents"), width=3, percent=90)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be toxic, learned from the labelled ones."""
    return toxicity.score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be good text, learned from the labelled ones."""
    return quality.score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned, in random order."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a uniform shuffle into 16 shards of equal row counts."""
    rows = sharding.shard_evenly(read(spark, data_dir, "documents"), 16)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], keep_ids=False)
    return packing.pack(pieces)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 400-byte strings that occur elsewhere."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, before and after its last third is replaced."""
    return fingerprints.edit_response(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return topk.nearest(read(spark, data_dir, "embeddings"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, written to compressed files in order of ids and read back."""
    folder = run_dir(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents"), token_files.vocabulary_path(os.environ["TOKENIZER_DIR"]), folder)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

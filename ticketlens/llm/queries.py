"""The corpus operators applied to the whole documents table of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import near_duplicates as near
from ticketlens.llm import training_order as order
from ticketlens.llm import fingerprints, language_id, language_model, long_repeats, mixing, personal_data, quality, secrets, segmentation
from ticketlens.session import new_run_dir


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def line_first_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return quality.measure_quality(documents(spark, base))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate component of every document, over sets of four-word shingles."""
    return near.near_duplicates(documents(spark, base), words=4, percent=80)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts and spans."""
    return secrets.secret_digest(documents(spark, base))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.mix_sources(documents(spark, base)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts and spans."""
    return personal_data.personal_data_digest(documents(spark, base))


def paragraph_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, with their likeness."""
    return fingerprints.edited_fingerprints(documents(spark, base))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, base)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model, keep=[held_out.alias("held_out")])


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """Every token sequence of the corpus in training order, read back from the shards written for it."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    path = new_run_dir(spark, "training-order")
    order.write_training_order(documents(spark, base), ranks, path)
    return order.read_training_order(spark, path)


def sampled_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """Two different sampled SentencePiece segmentations of every document."""
    return segmentation.sample_segmentations(documents(spark, base), piece_model())


def long_repeat_removal(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a hash of the rest."""
    return long_repeats.remove_long_repeats(documents(spark, base)).drop("kept")


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """How probable every document is, by a language model learnt from six sevenths of them."""
    docs = documents(spark, base)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    trie = language_model.train_model(docs.where(~held_out))
    return language_model.score_texts(docs, trie, [held_out.alias("held_out"), F.lit(trie.tokens).cast("long").alias("train_tokens")]).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

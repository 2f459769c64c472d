"""From raw documents to sampled token sequences, in stages that are each stored before the next.

A stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last return the columns of
`documents`. `run` stores every stage in the shared folder, so a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import mixing, near_duplicates, personal_data, quality, queries, segmentation
from ticketlens.session import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are mostly made of them."""
    return quality.clean_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def personal_data_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def segment_sampling(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document."""
    return segmentation.sample_segmentations(docs, queries.piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicate_removal),
    ("personal data", personal_data_masking),
    ("source mixing", source_mixing),
    ("segmentation", segment_sampling),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

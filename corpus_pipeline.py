"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and gets what the one before it
kept; ``data_dir`` holds the labels that rules and scores are fitted on.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.llm import near_duplicates, packing, personal_data, quality, toxicity
from marketpulse.llm.common import documents, labels, stored
from marketpulse.llm.encoders import Vocabulary


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.drop_rejected(docs, labels(spark, data_dir))


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops toxic documents."""
    return toxicity.drop_toxic(docs, labels(spark, data_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of at most 2048."""
    return packing.pack(docs, Vocabulary.load(spark, "byte_bpe_50k.tiktoken", described_by="byte_bpe_50k.json"), 2048)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

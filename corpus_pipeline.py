"""Prepares a document table for language-model training, stage by stage.

STAGES lists (name, function).  Each function takes the session, the documents that its
predecessor kept and the folder of the input tables, and returns a DataFrame; ``run`` writes
each result as Parquet to shared storage and hands the written table on.  All stages but the
last keep the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonflow.llm import bpe, mixing, personal_data, quality, simhash
from seasonflow.llm.staging import write_once
from seasonflow.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like trusted text in their language."""
    return quality.keep_fluent(docs, data_dir)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-copies."""
    return simhash.keep_one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs, bpe.read_ranks(bpe.rank_file()))


STAGES = [
    ("quality", drop_junk),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), name)
    return docs

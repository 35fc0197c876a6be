"""Turning raw documents into shuffled training shards.

``run(spark, folder)`` takes ``folder/documents.parquet`` through the stages:
drop low quality, keep one of each group of near duplicates, drop documents with
benchmark passages, mix the sources to their weights, and shuffle into shards.
Every stage works on what the one before kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.decontamination import without_benchmark_passages
from courtside.llm.mixing import mixed_documents
from courtside.llm.near_duplicates import without_near_duplicates
from courtside.llm.quality_classifier import without_low_quality
from courtside.llm.queries import table
from courtside.llm.scratch import saved
from courtside.llm.sharding import shuffled_shards


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_low_quality(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    mixed = mixed_documents(docs, weights=(5, 2, 1))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else mixed


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shuffled_shards(docs, shards=16).select("row.*", "shard", "slot")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

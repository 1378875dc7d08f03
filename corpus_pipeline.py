"""From raw documents to packed training sequences, one saved table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.kneser_ney import classify_quality
from ridecast.llm.mixing import training_order
from ridecast.llm.ngram_join import ngram_jaccard_groups
from ridecast.llm.packing import pack_documents
from ridecast.llm.quality_rules import judge_quality
from ridecast.llm.scratch import Scratch


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlike trusted texts of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return classify_quality(docs, labels).where("accepted").select(docs.columns)


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules take to be bad."""
    return judge_quality(docs).where("accepted").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all rows without an id.

    Rows that share an id but not their text are documents of their own, so no text is lost by a repeated id.
    """
    keyed = docs.withColumn("key_", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = ngram_jaccard_groups(keyed, "key_", words=5, percent=80).select("key_", "component_id").distinct()
    ids = keyed.select("key_", "doc_id").distinct()
    first = ids.join(groups, "key_").groupBy("component_id").agg(F.min(F.struct("doc_id", "key_")).alias("first"))
    kept = keyed.join(first.select("first.key_"), "key_", "left_semi").dropDuplicates(["key_"])
    return kept.unionByName(keyed.where("key_ is null")).select(docs.columns)


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; documents come, and come again, in the order of training."""
    return training_order(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_fluent),
    ("quality rules", keep_well_formed),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", order_for_training),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads the table that the one before has written."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs

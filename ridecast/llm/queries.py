"""The corpus operators applied to the stored text tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.attention_scores import score_texts
from ridecast.llm.html_text import extract_texts
from ridecast.llm.mixing import mix_sources
from ridecast.llm.neighbours import nearest_neighbours
from ridecast.llm.ngram_join import ngram_jaccard_groups
from ridecast.llm.packing import pack_documents
from ridecast.llm.phrases import mine_phrases
from ridecast.llm.quality_rules import judge_quality
from ridecast.llm.url_filter import judge_urls
from ridecast.llm.vector_join import link_vectors
from ridecast.llm.whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sets of 4-word n-grams that are at least 85% alike."""
    return ngram_jaccard_groups(_table(spark, data_dir, "documents"), words=4, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the base limits and the voted quality rules."""
    judged = judge_quality(_table(spark, data_dir, "documents"), carry=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("accepted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document, in the order of training."""
    return mix_sources(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url; a page's outcome is the quality label of the document that its url numbers."""
    pages, labels = _table(spark, data_dir, "pages").select("page_id", "url"), _table(spark, data_dir, "labels")
    number = F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1) as long)")
    numbered = pages.select("page_id", number.alias("doc_id")).where("doc_id is not null")
    outcomes = numbered.join(labels, "doc_id").select("page_id", F.col("quality").alias("good"))
    return judge_urls(pages, outcomes)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under an attention model and under word frequencies, both learnt from six sevenths."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return score_texts(_table(spark, data_dir, "documents"), tokenizer)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product found for every 20th embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most strikingly."""
    return mine_phrases(_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, with unit variance on each."""
    return whiten(_table(spark, data_dir, "embeddings"))

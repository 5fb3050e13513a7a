"""Prepares a corpus for training: poor texts go, then near copies, then passages
that repeat; sources are mixed to their weights, and the mix is tokenised.

`run(spark, path)` reads `path`/documents.parquet (doc_id, text, lang, source,
n_chars) and labels.parquet (doc_id, quality). Each stage takes the documents
that the one before wrote and returns documents; the last adds their tokens."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentframe.llm import bpe, mixing, near_duplicates, quality, repeated_words
from talentframe.llm.common import Steps


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules don't reject. Those without an id stay."""
    scores = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = scores.where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, by
    five-word shingles, and one of several equal rows. Those without an id stay."""
    steps = Steps(spark)
    groups = near_duplicates.near_duplicate_groups(docs, steps)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    # Stored, so that Spark knows how few they mostly are.
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = steps.keep(repeated.join(copies, "doc_id", "left_anti"), "repeated-ids")
    single = docs.join(copies.union(repeated), "doc_id", "left_anti").select(docs.columns)
    return single.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct())


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of 13 words that an earlier one has. Those of
    which nothing is left go; texts that were empty before stay."""
    cut = repeated_words.remove_repeats(docs, Steps(spark))
    cut = cut.where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's weight asks for, in shards."""
    return mixing.mix(docs, Steps(spark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds `token_ids`, and `decoded`, the text that they give back."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_ENDS), decoded="decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated-passage removal", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised corpus. Every stage's documents are written as Parquet
    under the shared checkpoint folder and read again by the next."""
    docs, steps = spark.read.parquet(f"{sf_dir}/documents.parquet"), Steps(spark)
    for name, stage in STAGES:
        docs = steps.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

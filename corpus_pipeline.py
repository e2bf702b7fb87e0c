"""Preparation of a training corpus: filter, deduplicate, decontaminate, encode.

Each stage takes what the one before kept, stored as Parquet, and the folder of the tables.  Null
texts count as empty and fail the quality rules, of repeated rows one stays, and an empty table
gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, decontamination, linedup, quality, simhash
from touchline.llm.text import spaced_words
from touchline.sources.tables import cut_lineage, ship_package


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.filter_quality(docs)


#: A document goes when line dedup leaves it fewer words than this, or a smaller share of its words.
LEAST_WORDS, LEAST_SHARE = 50, 0.2


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has.

    What is left of a copy with a few changed lines is no document any more: one that lost a passage
    and has under 50 words left, or under a fifth of its words, goes.
    """
    count = lambda: F.size(spaced_words(F.col("text")))
    cleaned = linedup.drop_repeated_lines(docs.withColumn("_words", count()), removed="_removed")
    left = cleaned.where((F.col("_removed") == 0) | (count() >= F.greatest(F.lit(LEAST_WORDS), LEAST_SHARE * F.col("_words"))))
    n_chars = F.when(F.col("_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.decode_ids(bpe.encode_text(docs, vocabulary), vocabulary)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("byte-pair encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Corpus jobs of the form ``job(spark, data_dir) -> DataFrame`` over ``documents`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import balltree, bpe, decontamination, langid, linedup, lm, negatives, quality, sharding, simhash, toxicity, whitening
from touchline.sources.tables import ship_package


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every whole text, and whether the quality rules keep the document."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"), keep_text=False)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"counts.{c}" for c in counts], "verdict.base_failed", "verdict.kept")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and from which items."""
    judged = decontamination.judge_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of equal row counts."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_text(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    both = bpe.decode_ids(encoded, vocabulary)
    return both.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                       _sha256(F.array_join("token_ids", ",")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = langid.learn_languages(docs.where(~_held_out(5, 0)))
    found = docs.select("doc_id", _held_out(5, 0).alias("held_out"), langid.predict_language(model, docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from up to 40,000 of the labelled ones outside one fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~_held_out(5, 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = toxicity.learn_toxicity(toxicity.labelled_sample(docs, labels, "doc_id"))
    scored = docs.select("doc_id", _held_out(5, 0).alias("held_out"), toxicity.toxicity_score(model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier document has."""
    cleaned = linedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "removed_lines", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = lm.score_texts(docs, docs.where(~_held_out(7, 2)))
    return scored.withColumn("held_out", _held_out(7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 directions in which they vary most, each with variance one."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def hard_negative_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, rows of other labels that score nearly as high as its own label's best.

    Every seventh row counts under the next label, so that some anchors have wrongly labelled rows near them.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)


def most_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings most similar to every hundredth one."""
    return balltree.most_similar(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

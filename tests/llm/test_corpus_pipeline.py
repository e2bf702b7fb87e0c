"""The stages of the corpus pipeline one after the other, on texts made up here."""

from __future__ import annotations

import os

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F
from touchline.sources.tables import ship_package

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def made_up_lines(seed: int, n: int) -> list[str]:
    draw = np.random.default_rng(seed)
    word = lambda: "".join(draw.choice(list("abdegiklmnorstu"), int(draw.integers(3, 9))))
    return [" ".join(word() for _ in range(15)) for _ in range(n)]


def test_stages_keep_one_of_each_group_and_no_remnants(spark, tmp_path):
    ship_package(spark)
    item = " ".join(made_up_lines(900, 2))
    texts = []
    for i in range(60):
        lines = made_up_lines(i, 12)
        texts.append("\n".join(lines))
        if i % 3 == 0:  # near copies with a changed word, and an exact one
            for k in (2, 7):
                changed = [*lines[:k], lines[k] + " changed", *lines[k + 1 :]]
                texts.append("\n".join(changed))
            texts.append("\n".join(lines))
    marked = len(texts)
    texts += [f"{chr(10).join(made_up_lines(500, 5))}\n{item}", "too short", "", None]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    kept, after = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.cut_lineage(stage(spark, kept, str(tmp_path)), name.replace(" ", "-"))
        after[name] = {r.doc_id for r in kept.select("doc_id").collect()}
        assert name == "byte-pair encoding" or kept.columns == docs.columns
    firsts = {texts.index(t) for t in {("\n".join(made_up_lines(i, 12))) for i in range(60)}}
    assert after["quality rules"] == set(range(marked + 1))
    assert after["near dedup"] == firsts | {marked} and after["byte-pair encoding"] == firsts
    assert kept.where(~F.col("restored") | (F.col("n_tokens") < 50)).count() == 0


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

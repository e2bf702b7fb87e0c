"""Finding and removing documents that contain passages of a benchmark.

The benchmark's windows of consecutive normalised words form a hash set that is broadcast in
blocks of a fixed size.  Every window of every document is looked up by a hash of some of its words, and each hit
is verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import count_plain_words, plain_words
from touchline.sources.tables import cut_lineage

WIDTH = 13
#: Windows in one broadcast; a larger benchmark is scanned for in several blocks.
BLOCK_WINDOWS = 500_000


def _window_key(words: Column, at: Column, length: int) -> Column:
    """Hash of up to five words spread over the window of ``length`` words from ``at``."""
    places = sorted({i * (length - 1) // 4 for i in range(5)})
    return F.xxhash64(F.lit(length), *[F.get(words, at + i) for i in places])


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      width: int = WIDTH) -> DataFrame:
    """Distinct windows ``(key, length, words, items)`` of a benchmark.

    An item of fewer than ``width`` words, but not none, is one window.  ``items`` are the
    sorted ids, as strings, of the items that hold the window; a null id is not listed.
    """
    words = benchmark.select(F.col(item_id).cast("string").alias("item"), plain_words(F.col(text)).alias("w"))
    cut = words.where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(width)))
    windows = cut.select(
        "item", "length",
        F.explode(F.expr("transform(sequence(1, size(w) - length + 1), i -> slice(w, i, length))")).alias("words"),
    )
    merged = windows.groupBy("length", "words").agg(F.sort_array(F.collect_set("item")).alias("items"))
    key = F.lit(None).cast("bigint")
    for n in range(1, width + 1):
        key = F.when(F.col("length") == n, _window_key(F.col("words"), F.lit(0), n)).otherwise(key)
    return merged.select(key.alias("key"), "length", "words", "items")


def _text_key(text: str) -> Column:
    return F.xxhash64(F.col(text))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", width: int = WIDTH,
                   block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document that holds a benchmark window.

    Columns: ``doc_id``, ``text_key`` (hash of the text, which tells rows with the same id
    apart), ``n_words``, ``n_hit`` (words inside any occurrence), ``spans`` (array of word
    position and length, sorted) and ``items`` (sorted ids of the items found).
    """
    windows = cut_lineage(benchmark_windows(benchmark, item_id, item_text, width), "benchmark-windows")
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # at most `width` numbers
    n_blocks = max(1, -(-windows.count() // block_windows))
    words = docs.select(F.col(doc_id).alias("doc_id"), _text_key(text).alias("text_key"),
                        plain_words(F.col(text)).alias("w")).withColumn("n_words", F.size("w"))
    # Exploding a plain column and reading words by position keeps the scan in generated code.
    # The outer form spares a filter on the array's size, for which texts would be cut twice.
    seen = words.select("*", F.posexplode_outer("w").alias("at", "word"))
    keys = [_window_key(F.col("w"), F.col("at"), n) for n in lengths or [width]]
    seen = seen.select("*", keys[0].alias("k") if len(keys) == 1 else F.explode_outer(F.array(*keys)).alias("k"))
    found = None
    for b in range(n_blocks):
        block = windows.where(F.pmod("key", F.lit(n_blocks)) == b)
        hits = seen.join(
            F.broadcast(block),
            (F.col("k") == block["key"]) & (F.slice("w", F.col("at") + 1, block["length"]) == block["words"]),
        ).select("doc_id", "text_key", "n_words", F.struct("at", block["length"]).alias("span"), "items")
        found = hits if found is None else found.unionAll(hits)
    per_doc = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    n_hit = F.expr(
        "aggregate(spans, struct(0 AS upto, 0 AS n), (a, s) -> struct(greatest(a.upto, s.at + s.length) AS upto,"
        " a.n + greatest(0, s.at + s.length - greatest(a.upto, s.at)) AS n)).n"
    )
    return per_doc.select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), "spans", "items")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def judge_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        **options) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, items, contaminated``.

    A null or empty text has no words and is clean; with an empty benchmark all are clean.
    Repeated rows are judged alike.
    """
    hits = benchmark_hits(docs, benchmark, doc_id, text, **options).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("n_hit").alias("_hit"),
        F.col("items").alias("_items"))
    counted = docs.select(F.col(doc_id).alias("doc_id"), _text_key(text).alias("text_key"),
                          count_plain_words(F.col(text)).alias("n_words"))
    n_hit = F.coalesce("_hit", F.lit(0)).cast("bigint")
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with the same columns."""
    bad = cut_lineage(
        benchmark_hits(docs, benchmark, doc_id, text, **options)
        .where(is_contaminated(F.col("n_hit"), F.col("n_words")))
        .select(F.col("doc_id").alias("_bad_id"), F.col("text_key").alias("_bad_key")),
        "contaminated",
    )
    return docs.join(bad, docs[doc_id].eqNullSafe(F.col("_bad_id")) & (_text_key(text) == F.col("_bad_key")), "left_anti")

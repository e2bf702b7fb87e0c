"""Quality rules whose limits follow the corpus: outliers of their own language and source.

Counts are taken from each whole text.  Per language and source, quantile sketches of a few
ratios give the usual range; a document far outside of it is rejected.  Small groups borrow
the merged sketches of their language, and small languages those of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.llm.text import spaced_words
from touchline.sources.tables import cut_lineage

#: A group with fewer judged documents uses the limits of its language, then of the corpus.
MIN_GROUP = 200
#: Distance from the quartiles, in spreads, at which a value becomes an outlier.
FENCE = 6.0

#: Ratio -> (smallest spread that counts as usual variation, judge low values too).
RATIOS = {
    "symbol_share": (0.01, False),
    "dup_line_share": (0.1, False),
    "repeat_share": (0.1, False),
    "word_length": (0.5, True),
}


def with_text_counts(docs: DataFrame, text: str = "text", into: str = "counts") -> DataFrame:
    """Add the struct ``into`` of counts over each whole text.

    Fields: ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_lines``
    (lines with a word); ``n_dup_lines`` (those equal to an earlier one);
    ``n_repeat_words`` (words in three-word windows that occur twice or more in the text).
    A null or empty text has zeros.  Other columns stay as they are.
    """
    n = F.size("_w")
    step1 = docs.withColumn("_w", spaced_words(F.col(text))).withColumn(
        "_h",
        F.when(n < 3, F.array().cast("array<bigint>")).otherwise(
            F.expr("transform(slice(_w, 1, size(_w) - 2), (x, i) -> xxhash64(x, _w[i + 1], _w[i + 2]))")
        ),
    )
    # Windows are sorted by hash only where one repeats; equal neighbours are repeats.
    step2 = step1.withColumn(
        "_s",
        F.when(
            F.size(F.array_distinct("_h")) < F.size("_h"),
            F.expr("sort_array(transform(_h, (x, i) -> struct(x AS h, i AS i)))"),
        ),
    ).withColumn(
        "_r",
        F.expr(
            "sort_array(transform(filter(_s, (x, i) -> (i > 0 AND _s[greatest(i - 1, 0)].h = x.h)"
            " OR (i < size(_s) - 1 AND _s[least(i + 1, size(_s) - 1)].h = x.h)), x -> x.i))"
        ),
    )
    covered = F.expr(
        "aggregate(transform(_r, (x, i) -> CASE WHEN i < size(_r) - 1"
        " THEN least(3, _r[least(i + 1, size(_r) - 1)] - x) ELSE 3 END), 0L, (a, x) -> a + x)"
    )
    lines = step2.withColumn(
        "_l",
        F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    )
    long = "bigint"
    counts = F.struct(
        n.cast(long).alias("n_words"),
        F.char_length(F.array_join("_w", "")).cast(long).alias("word_chars"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[#*$%&|<>]")).cast(long).alias("n_symbols"),
        F.size("_l").cast(long).alias("n_lines"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast(long).alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast(long).alias("n_repeat_words"),
    )
    return lines.withColumn(into, counts).drop("_w", "_h", "_s", "_r", "_l")


def fails_base_rules(counts: Column) -> Column:
    """Under 50 words, or over half of the words in repeated three-word windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _ratios(counts: Column) -> dict[str, Column]:
    words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "symbol_share": counts["n_symbols"] / F.greatest(counts["word_chars"], F.lit(1)),
        "dup_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeat_share": counts["n_repeat_words"] / words,
        "word_length": counts["word_chars"] / words,
    }


def adaptive_limits(counted: DataFrame, lang: str = "lang", source: str = "source",
                    min_group: int = MIN_GROUP, fence: float = FENCE) -> DataFrame:
    """Limits per language and source: ``lang, source, n, <ratio>_low, <ratio>_high``.

    ``counted`` has the struct ``counts``.  Sketches are merged from source to language to
    corpus, so the table is read once.  Documents that fail the base rules are left out.
    Null is a language and a source of its own.
    """
    ratios = _ratios(F.col("counts"))
    judged = counted.where(~fails_base_rules(F.col("counts")))
    groups = cut_lineage(
        judged.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(c.cast("double")).alias(k) for k, c in ratios.items()]
        ),
        "quality-sketches",
    )

    def merged(grouped: GroupedData, tag: str) -> DataFrame:
        sketches = [F.kll_merge_agg_double(k).alias(f"{k}_{tag}") for k in ratios]
        return grouped.agg(F.sum("n").alias(f"n_{tag}"), *sketches)

    by_lang = merged(groups.groupBy(F.col("lang").alias("of_lang")), "lang")
    corpus = merged(groups.groupBy(), "all")
    both = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(corpus))
    limits = []
    for k, (least, low_too) in RATIOS.items():
        sketch = (F.when(F.col("n") >= min_group, F.col(k))
                  .when(F.col("n_lang") >= min_group, F.col(f"{k}_lang")).otherwise(F.col(f"{k}_all")))
        q = [F.kll_sketch_get_quantile_double(sketch, F.lit(x)) for x in (0.25, 0.75)]
        spread = F.greatest(q[1] - q[0], F.lit(least))
        limits += [(q[0] - fence * spread if low_too else F.lit(float("-inf"))).alias(f"{k}_low"),
                   (q[1] + fence * spread).alias(f"{k}_high")]
    return both.select("lang", "source", "n", *limits)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  keep_text: bool = True, min_group: int = MIN_GROUP, fence: float = FENCE) -> DataFrame:
    """``docs`` with the structs ``counts`` and ``verdict (base_failed, kept)``.

    ``kept`` is false for documents that fail the base rules and for outliers of their
    language and source.  Every row is returned once, repeated rows too; columns of ``docs``
    with the names ``counts`` or ``verdict`` are replaced.  With
    ``keep_text=False`` the text is left out, which makes the stored stage small.
    """
    kept_columns = [c for c in docs.columns if (keep_text or c != text) and c not in ("counts", "verdict")]
    counted = cut_lineage(with_text_counts(docs, text).select(*kept_columns, "counts"), "quality-counts")
    limits = adaptive_limits(counted, lang, source, min_group, fence)
    limits = limits.select(*[F.col(c).alias(f"_limit_{c}") for c in limits.columns])
    usual = F.lit(True)
    for k, c in _ratios(F.col("counts")).items():
        usual &= c.between(F.col(f"_limit_{k}_low"), F.col(f"_limit_{k}_high"))
    failed = fails_base_rules(F.col("counts"))
    joined = counted.join(
        limits, counted[lang].eqNullSafe(F.col("_limit_lang")) & counted[source].eqNullSafe(F.col("_limit_source")), "left"
    )
    verdict = F.struct(failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(False))).alias("kept"))
    return joined.select(*kept_columns, "counts", verdict.alias("verdict"))


def filter_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with the same columns."""
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # names that nothing here uses
    needed = [f"c{docs.columns.index(c)}" for c in (text, lang, source)]
    kept = judge_quality(numbered, *needed, **options).where("verdict.kept")
    return kept.select(*numbered.columns).toDF(*docs.columns)

"""Language identification with Bloom filters that answer for all languages at once.

Every slot of the filter holds one bit per language, so looking a letter trigram up gives the
set of languages that use it.  A text gets the language that most of its trigrams belong to,
after taking off the hits that the filter's fill would give by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
HASHES = 3
#: The filter has 2**LEAST_BITS slots or more, so that it takes at most this share of foreign trigrams for a language's own.
LEAST_BITS, CHANCE = 18, 0.01
#: A language uses a trigram if its rate there is this share of the highest rate anywhere.
OWN_SHARE = 0.3
#: Trigrams seen less often in a language don't count for it.
LEAST_SEEN = 3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of a batch's texts, and each text's number of them.

    Letters are lower-cased; what lies between words counts as one space, also at both ends.
    A trigram is a number made of three code points, with a letter in the middle.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _letters()[codes]
    of_text = np.repeat(np.arange(len(texts) + 1), [1, *(len(t) + 1 for t in lowered)][: len(texts) + 1])
    codes = np.where(letter, codes, 32)
    kept = letter | np.concatenate([[True], letter[:-1]])
    codes, letter, of_text = codes[kept], letter[kept], of_text[kept]
    middle = np.flatnonzero(letter)
    grams = (codes[middle - 1] << 42) | (codes[middle] << 21) | codes[middle + 1]
    return grams, np.bincount(of_text[middle] - 1, minlength=len(texts))[: len(texts)]


def slot_bits(trigrams: int) -> int:
    """Binary logarithm of the slots needed by a language with so many distinct trigrams."""
    fill = CHANCE ** (1 / HASHES)
    return max(LEAST_BITS, math.ceil(math.log2(HASHES * max(trigrams, 1) / -math.log1p(-fill))))


def _slots(grams: np.ndarray, seed: int, bits: int) -> np.ndarray:
    x = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(64 - bits)).astype(np.int64)


def trigram_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, gram, n``: how often each language's texts use each letter trigram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, texts = np.array(batch["lang"].to_pylist(), object), np.array(batch["text"].to_pylist(), object)
            for name in sorted(set(languages)):
                grams, n = np.unique(letter_trigrams(texts[languages == name].tolist())[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams, "n": n.astype(np.int64)})

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.mapInArrow(count, "lang string, gram bigint, n bigint")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilter:
    """Bit-sliced Bloom filters: ``bits[word][slot]`` holds the bits of 63 languages."""

    def __init__(self, languages: list[str], bits: np.ndarray):
        self.languages, self.bits, self.slot_bits = languages, bits, bits.shape[1].bit_length() - 1
        fill = [((bits[i // 63] >> (i % 63)) & 1).mean() for i in range(len(languages))]
        self.by_chance = np.minimum(np.array(fill) ** HASHES, 0.99)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and share of the trigrams that are its own (0 to 1) of each text."""
        grams, counts = letter_trigrams(texts)
        if not self.languages or not len(grams):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found = self.bits[:, _slots(grams, 0, self.slot_bits)]
        for seed in range(1, HASHES):
            found &= self.bits[:, _slots(grams, seed, self.slot_bits)]
        some = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[some]
        shares = np.zeros((len(self.languages), len(texts)))
        for i, chance in enumerate(self.by_chance):
            hits = np.add.reduceat((found[i // 63] >> (i % 63)) & 1, starts)
            shares[i, some] = np.clip((hits / counts[some] - chance) / (1 - chance), 0, 1)
        best = shares.argmax(0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), counts.tolist())], shares.max(0)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Build the filter from all labelled rows of ``docs``, sized for the language with the most trigrams."""
    counts = trigram_counts(docs, text, lang).where(F.col("n") >= LEAST_SEEN)
    sums = counts.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    totals, size = {r.lang: r.n for r in sums}, slot_bits(max((r.distinct for r in sums), default=0))
    languages = sorted(totals)
    if not languages:
        return LanguageFilter([], np.zeros((1, 1 << size), np.int64))
    about = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, F.struct(F.lit(i).alias("i"), F.lit(float(totals[k])).alias("total")))])
    rated = counts.select("gram", about[F.col("lang")]["i"].alias("i"), (F.col("n") / about[F.col("lang")]["total"]).alias("rate"))
    highest = rated.groupBy("gram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("i", "rate")).alias("rates"))
    own = highest.select("gram", F.explode("rates").alias("r"), "top").where(F.col("r.rate") >= OWN_SHARE * F.col("top"))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, i = np.asarray(batch["gram"]), np.asarray(batch["i"])
            for seed in range(HASHES):
                yield pa.RecordBatch.from_pydict({"word": i // 63, "slot": _slots(grams, seed, size), "bits": np.int64(1) << (i % 63).astype(np.int64)})

    filled = own.select("gram", F.col("r.i").cast("bigint").alias("i")).mapInArrow(slots, "word bigint, slot bigint, bits bigint")
    table = filled.groupBy("word", "slot").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most one row a slot
    bits = np.zeros((-(-len(languages) // 63), 1 << size), np.int64)
    bits[np.asarray(table["word"]), np.asarray(table["slot"])] = np.asarray(table["bits"])
    return LanguageFilter(languages, bits)


def predict_language(model: LanguageFilter, docs: DataFrame, text: str = "text") -> Column:
    """Struct ``(lang, score)`` for a text column of ``docs``; ``und`` and 0 without letters or for null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for at in range(0, len(texts), 256):
            found, score = shared.value.predict(texts[at : at + 256].to_pylist())
            langs += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(F.col(text))

"""Near-duplicate groups by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.hashing import hash_slices
from touchline.sources.tables import cut_lineage

SHINGLE = 3
MAX_BITS = 3
#: Texts hashed together.
BATCH = 256


def _joined_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch, A-Z in lower case, each with one space behind it.

    Returns the bytes, where each word starts and ends in them, and each text's word count.
    """
    raw = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b" ".join([*raw, b""]).lower(), np.uint8)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    behind = ~solid & np.concatenate([[False], solid[:-1]])  # the first space after each word
    kept = solid | behind
    ends = np.flatnonzero(behind[kept])
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    words = np.diff(np.cumsum(behind)[text_ends - 1], prepend=0)
    return np.where(behind, np.uint8(32), data)[kept], starts, ends, words


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per run of ``counts`` hashes, the bits set in over half of them; 0 for an empty run."""
    # Eight bytes at a time are summed within one number, in blocks too short for a carry.
    runs = counts[counts > 0]
    blocks = -(-runs // 255)
    first = np.cumsum(blocks) - blocks
    inside = np.arange(blocks.sum()) - np.repeat(first, blocks)
    cuts = np.repeat(np.cumsum(runs) - runs, blocks) + 255 * inside
    out, found = np.zeros(len(counts), np.uint64), np.zeros(len(runs), np.uint64)
    for bit in range(8 if len(runs) else 0):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        per_byte = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        for byte in range(8):
            found |= (2 * per_byte[:, byte] > runs).astype(np.uint64) << np.uint64(8 * byte + bit)
    out[counts > 0] = found
    return out


def fingerprints(texts: pa.StringArray, shingle: int = SHINGLE) -> np.ndarray:
    """The SimHash fingerprint of every text of a batch, as ``uint64``."""
    data, starts, ends, words = _joined_words(texts)
    # The shingle from each word; a text of fewer words is one shingle.
    shingles = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    first_word = np.repeat(np.cumsum(words) - words, shingles)
    first = first_word + np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = first + np.repeat(np.minimum(words, shingle) - 1, shingles)
    return _majority_bits(hash_slices(data, starts[first], ends[last] - starts[first]), shingles)


def simhash(text: str | Column, shingle: int = SHINGLE) -> Column:
    """64-bit fingerprint of the word shingles of a text, as a signed ``bigint``.

    A-Z count as lower case and words lie between ASCII white space.  A bit is set if it is
    set in over half of the shingles' hashes, repeats included.  A text of fewer words is one
    shingle; a text without words, or null, has fingerprint 0.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        blocks = [texts[i : i + BATCH] for i in range(0, len(texts), BATCH)]
        return pa.array(np.concatenate([fingerprints(b, shingle) for b in blocks]).view(np.int64))

    return F.arrow_udf(of_batch, "bigint")(text)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in one to three bits.

    ``prints`` has the distinct values ``fingerprint``.  Of two 32-bit halves, one differs by
    at most one bit.  Each half is indexed whole, and with one bit left out at a time: values
    with that bit clear meet those with it set.  Every pair found is verified.
    """
    halves = [F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF)]

    def variants(bit_set: bool) -> DataFrame:
        keys = []
        for h, half in enumerate(halves):
            keys.append(half + (h << 40))
            for bit in range(32):
                there = half.bitwiseAND(1 << bit) != 0
                rest = half.bitwiseAND(0xFFFFFFFF ^ (1 << bit)) + ((h << 40) + ((bit + 1) << 33))
                keys.append(F.when(there if bit_set else ~there, rest))
        return prints.select("fingerprint", F.explode(F.array_compact(F.array(*keys))).alias("key"))

    a, b = variants(False).withColumnRenamed("fingerprint", "a"), variants(True).withColumnRenamed("fingerprint", "b")
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes the variants to be as small as the values they come from, and would broadcast all of them.
    return a.join(b.hint("merge"), "key").where(differ.between(1, MAX_BITS)).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_key, fingerprint, group, component_id``.

    Documents whose fingerprints differ in at most three bits are linked, and so are equal
    ones; a group holds all that links reach.  ``component_id`` is its smallest id (null ids
    don't count), ``group`` its smallest fingerprint.  ``text_key`` tells apart rows that
    share an id.  Texts without words form one group.
    """
    of_docs = cut_lineage(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                    simhash(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    # Exact copies share a fingerprint, so only distinct ones are searched and linked.
    prints = cut_lineage(of_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    reached = connected_components(fingerprint_links(prints.select("fingerprint")))
    grouped = cut_lineage(
        prints.join(reached, prints["fingerprint"] == reached["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")), "grouped-fingerprints")
    firsts = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return of_docs.join(grouped.join(firsts, "group").drop("first_id"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicate_groups(docs, doc_id, text, shingle)
    stay = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group").agg(
        F.min(F.struct("doc_id", "text_key")).alias("row"))
    stay = cut_lineage(stay.select(F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key")), "kept-documents")
    keyed = docs.withColumn("_text_key", F.xxhash64(F.col(text)))
    rows = keyed.join(stay, keyed[doc_id].eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
    return rows.dropDuplicates([doc_id, "_text_key"]).select(*docs.columns)

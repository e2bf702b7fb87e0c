"""Removal of passages of lines that occur in several documents, or twice in one.

Texts are cut into chunks of lines where a rolling hash over the hashes of neighbouring lines is
smallest, so that a passage is cut alike wherever it stands, and any passage of a least number of
words holds a whole chunk.  Chunks that occur only once, nearly all of most texts, are left alone.
Around the others the text is compared line by line: for every line the shortest passage that
starts there and the shortest that ends there.  Together these cover a repeated passage from its
first line to its last, whatever stands around it.  Longer lines are compared alone too, as a
passage may be put together from several documents.  Of equal pieces the first stays; the others
go after a comparison of bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import cut_lineage

#: Repeated lines in a row with fewer words are not removed.
LEAST_PASSAGE = 30
#: Words of a chunk, at least.  A window of as many words before it decides where it starts, so that
#: both fit into the shortest passage.  Lines with fewer words are not compared alone.
LEAST_CHUNK = LEAST_PASSAGE // 2
#: Words of 64 bits that mark which documents hold an original, or which chunks occur twice.
MARK_WORDS = 1 << 20
#: Multiplier of the rolling hash, and the bits it keeps.
STEP, BITS = 0x9E3779B97F4A7C15, (1 << 64) - 1

#: Scripts written without spaces; two of their characters count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")


def line_size(line: str) -> int:
    """Words of a line; at least 1 unless it is blank."""
    words = len(line.split())
    return words if line.isascii() else words + len(_UNSPACED.findall(line)) // 2


def line_chunks(words: list[tuple[int, int]], hashes: list[int]) -> list[tuple[int, int, int]]:
    """Chunks as first line, line after the last, and rolling hash.

    ``words`` numbers the lines that are not blank, with their sizes.  From each of them the shortest
    run of lines with enough words is hashed.  Of the runs that start within a window of as many
    words the one with the smallest hash is a chunk.
    """
    runs, total, rolling, end = [], 0, 0, 0
    for k, (line, size) in enumerate(words):
        while end < len(words) and total < LEAST_CHUNK:
            for i in range(words[end - 1][0] + 1 if end > k else words[end][0], words[end][0] + 1):
                rolling = (rolling * STEP + hashes[i]) & BITS
            total += words[end][1]
            end += 1
        if total < LEAST_CHUNK:
            break
        last = words[end - 1][0]
        runs.append(((rolling ^ rolling >> 31) * STEP & BITS, line, last + 1))
        total -= size
        # The line, and blank ones up to the next, leave the rolling hash.
        for i in range(line, words[k + 1][0] if end > k + 1 else last + 1):
            rolling = (rolling - hashes[i] * pow(STEP, last - i, 1 << 64)) & BITS
    chosen, total, end = set(), 0, 0
    for k in range(len(runs)):
        while end < len(runs) and total < LEAST_CHUNK:
            total += words[end][1]
            end += 1
        if total < LEAST_CHUNK:
            break
        chosen.add(min(runs[k:end]))
        total -= words[k][1]
    return sorted((a, b, h) for h, a, b in chosen)


def _outline(text: str | None) -> tuple[list[tuple[int, int]], bytes, list[tuple[int, int, int]]]:
    """Sizes of the lines that are not blank, hashes of all lines, and the chunks."""
    lines = (text or "").split("\n")
    hashes = b"".join(xxhash.xxh64_digest(line.encode()) for line in lines)
    words = [(i, n) for i, line in enumerate(lines) if (n := line_size(line))]
    return words, hashes, line_chunks(words, np.frombuffer(hashes, ">u8").tolist())


def line_pieces(text: str | None, repeated: Callable[[np.ndarray], np.ndarray]) -> list[tuple[int, int, int]]:
    """Pieces to compare: first line, number of lines, and hash of their bytes.

    Each holds a chunk that is ``repeated``.  No piece starts or ends with a line without words.
    """
    words, hashes, chunks = _outline(text)
    if not chunks or not (twice := repeated(np.array([h for *_, h in chunks], np.uint64))).any():
        return []
    # From each line on, the nearest end of a repeated chunk.
    near, nearest = [0] * (len(hashes) // 8), len(hashes)
    ends = {a: b for (a, b, _), t in zip(chunks, twice) if t}
    for i in range(len(near) - 1, -1, -1):
        near[i] = nearest = min(nearest, ends.get(i, nearest))
    runs = {(i, i + 1) for i, n in words if n >= LEAST_CHUNK}
    first = started = total = 0
    for last, n in words:
        total += n
        while total - words[first][1] >= LEAST_PASSAGE:
            total -= words[first][1]
            first += 1
        if total >= LEAST_PASSAGE:
            # The shortest passage that ends here, and those from earlier lines that had too few words until now.
            runs.update((words[k][0], last + 1) for k in range(min(started, first), first + 1))
            started = first + 1
    return [(a, b - a, xxhash.xxh64_intdigest(hashes[8 * a : 8 * b]) - (1 << 63)) for a, b in sorted(runs) if near[a] <= b]


def repeated_chunks(docs: DataFrame, text: str) -> np.ndarray:
    """A bitmap of fixed size that marks every chunk that occurs twice.

    The more chunks repeat, the more others it marks as well; those cost a comparison, no more.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [h for t in batch["text"].to_pylist() for *_, h in _outline(t)[2]]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(hashes, np.uint64).view(np.int64))], ["chunk"])

    chunks = docs.select(F.col(text).alias("text")).mapInArrow(cut, "chunk bigint")
    twice = chunks.groupBy("chunk").count().where("count > 1").select(F.expr(f"chunk & {64 * MARK_WORDS - 1}L").alias("place"))
    words = twice.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    marks, found = np.zeros(MARK_WORDS, np.uint64), words.toPandas()
    marks[found["word"].to_numpy(int)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def marked_rows(rows: DataFrame, marking: DataFrame, row_key: list[Column], mark_key: list[Column]) -> DataFrame:
    """The rows whose key ``marking`` may hold, found without a shuffle of ``rows``.

    Every row with a key in ``marking`` is kept.  Others pass by chance, and more of them as
    ``marking`` grows beyond tens of millions of keys, so a join must follow.
    """
    place = lambda key: F.pmod(F.xxhash64(*key), F.lit(64 * MARK_WORDS))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    word = F.floor(F.col("_place") / 64)
    marks = marking.select(place(mark_key).alias("_place")).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks"))
    placed = rows.withColumn("_place", place(row_key)).withColumn("_word", word)
    return placed.join(F.broadcast(marks), "_word").where(F.col("_marks").bitwiseAND(bit) != 0).select(*rows.columns)


def drop_repeats(text: str | None, repeats: list[dict] | None) -> tuple[str | None, int]:
    """``text`` without the lines that ``repeats`` confirm, and their number."""
    if text is None or not repeats:
        return text, 0
    lines, gone = text.split("\n"), set()
    for r in repeats:
        if "\n".join(lines[r["at"] : r["at"] + r["n"]]) == r["original"]:
            gone.update(range(r["at"], r["at"] + r["n"]))
    for i in sorted(gone):
        if i - 1 not in gone:  # a run of repeated lines starts
            end = next(k for k in range(i, len(lines) + 1) if k not in gone)
            if sum(line_size(lines[k]) for k in range(i, end)) < LEAST_PASSAGE:
                gone.difference_update(range(i, end))
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated passages taken out of the texts, and the number of lines removed.

    The piece that stays is the one in the document with the smallest id, earliest in it.
    Null and empty texts stay as they are.  Of repeated rows one keeps its text; rows with
    the same id and the same text are treated alike, as one.
    """
    key = F.xxhash64(F.col(text))
    marks = docs.sparkSession.sparkContext.broadcast(repeated_chunks(docs, text))

    def repeated(chunks: np.ndarray) -> np.ndarray:
        place = chunks & np.uint64(64 * MARK_WORDS - 1)
        return marks.value[place // np.uint64(64)] >> place % np.uint64(64) & np.uint64(1) == 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_pieces(t, repeated) for t in batch["text"].to_pylist()]
            of = [i for i, p in enumerate(found) for _ in p]
            at, n, hashes = zip(*(p for pieces in found for p in pieces)) if of else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(of, pa.int64())), batch["key"].take(pa.array(of, pa.int64())),
                 pa.array(at, pa.int32()), pa.array(n, pa.int32()), pa.array(hashes, pa.int64())], ["doc_id", "key", "at", "n", "hash"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    plain = docs.select(F.col(doc_id).alias("doc_id"), key.alias("key"), F.col(text).alias("text"))
    pieces = cut_lineage(plain.mapInArrow(cut, f"doc_id {id_type}, key bigint, at int, n int, hash bigint"), "line-pieces")
    place = F.struct("doc_id", "key", "at", "n")
    first = pieces.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = cut_lineage(first.where(F.col("first") != F.col("last")).select("hash", "first"), "repeated-pieces")
    # The bytes of each original, cut from its document.
    wanted = first.groupBy(F.col("first.doc_id").alias("_id"), F.col("first.key").alias("_key")).agg(
        F.collect_list(F.struct("hash", F.col("first.at").alias("at"), F.col("first.n").alias("n"))).alias("wanted"))
    holders = marked_rows(plain, first, [F.col("doc_id"), F.col("key")], [F.col("first.doc_id"), F.col("first.key")])
    lines = holders.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))).select(F.split("text", "\n", -1).alias("lines"), F.explode("wanted").alias("w"))
    originals = lines.select(F.col("w.hash").alias("hash"), F.array_join(F.slice("lines", F.col("w.at") + 1, F.col("w.n")), "\n").alias("original")).dropDuplicates(["hash"])
    # Stored by piece, so that the join with its copies is a single one and a very common piece can be split.
    first = cut_lineage(first.join(originals, "hash"), "original-pieces")
    repeats = pieces.join(first, "hash").where(place != F.col("first"))
    per_doc = repeats.groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).agg(
        F.collect_set(F.struct("at", "n", "original")).alias("_repeats"))

    def clean(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        done = [drop_repeats(t, r) for t, r in zip(texts.to_pylist(), repeats.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["text", "n"])

    keyed = docs.withColumn("_text_key", key)
    joined = keyed.join(per_doc, keyed[doc_id].eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    edited = joined.withColumn("_clean", F.arrow_udf(clean, "text string, n bigint")(text, "_repeats"))
    return edited.withColumn(text, F.col("_clean.text")).withColumn(removed, F.col("_clean.n")).select(*docs.columns, removed)

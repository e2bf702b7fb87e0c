"""Shards of equal row counts along a Hilbert curve over document metadata.

Rows that are close in language, source and size get neighbouring curve positions, so each
shard, and each file of it, covers a small box of the metadata and filters can skip the rest.
"""

from __future__ import annotations

import os.path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.tables import cut_lineage

BITS = 4


def hilbert_order(dims: int, bits: int) -> list[int]:
    """Curve position of every cell of a grid with ``2**bits`` cells a side.

    The cell with coordinates ``x0, x1, ...`` is entry ``x0 + (x1 << bits) + ...``.
    """
    full = (1 << dims) - 1

    def turn_left(v: int, k: int) -> int:
        k %= dims
        return ((v << k) | (v >> (dims - k))) & full

    def position(cell: int) -> int:
        at = entry = axis = 0
        for level in reversed(range(bits)):
            corner = sum(((cell >> (d * bits + level)) & 1) << d for d in range(dims))
            step = turn_left(corner ^ entry, dims - (axis + 1) % dims)
            for shift in (1, 2, 4, 8, 16):  # from Gray code to its rank
                step ^= step >> shift
            at = (at << dims) | step
            start = 2 * ((step - 1) // 2) if step else 0
            entry ^= turn_left(start ^ (start >> 1), axis + 1)
            odd = step if step % 2 else max(step - 1, 0)
            axis = (axis + ((~odd & (odd + 1)).bit_length() - 1 if step else 0) + 1) % dims
        return at

    return [position(c) for c in range(1 << (dims * bits))]


def _as_number(df: DataFrame, name: str) -> Column:
    """An order-preserving number: strings by the six bytes after their common prefix."""
    if df.schema[name].dataType.typeName() != "string":
        return F.col(name).cast("double")
    low, high = df.agg(F.min(name), F.max(name)).first()
    skip = len(os.path.commonprefix([low or "", high or ""]).encode())
    part = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), skip + 1, 6)), 12, "0")
    return F.conv(part, 16, 10).cast("double")


def hilbert_shards(df: DataFrame, by: list[str], shards: int, ties: list[str], bits: int = BITS) -> DataFrame:
    """``df`` with ``curve`` (position on the curve), ``shard`` and ``slot``.

    Each column of ``by`` is cut into ``2**bits`` ranges of about equal counts (null counts
    as lowest).  Rows are sorted by curve position, then ``ties``, and cut into ``shards``
    runs whose row counts differ by one at most; ``slot`` counts from 0 inside a shard.
    ``ties`` should tell rows apart: then a cell with very many rows is sorted by many tasks.
    """
    numbers = df.select("*", *[_as_number(df, c).alias(f"_n{d}") for d, c in enumerate(by)])
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = numbers.agg(*[F.percentile_approx(f"_n{d}", share, 10_000).alias(f"c{d}") for d in range(len(by))]).first()
    cell = F.lit(0)
    for d in range(len(by)):
        bounds = F.array(*[F.lit(x) for x in sorted(set(cuts[d] or []))]).cast("array<double>")
        value = F.coalesce(F.col(f"_n{d}"), F.lit(float("-inf")))
        over = F.filter(bounds, lambda b: value > b)
        cell = cell + F.size(over) * (1 << (bits * d))
    curve = F.split(F.lit(",".join(map(str, hilbert_order(len(by), bits)))), ",").cast("array<int>")
    placed = numbers.withColumn("curve", F.get(curve, cell)).drop(*[f"_n{d}" for d in range(len(by))])
    # A stored row id holds the range and the place in it, so ranks need no global window.
    ranged = placed.repartitionByRange("curve", *ties).sortWithinPartitions("curve", *ties)
    stored = cut_lineage(ranged.withColumn("_at", F.monotonically_increasing_id()), "hilbert-order")
    in_range = stored.withColumn("_range", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND((1 << 33) - 1))
    ranges = in_range.groupBy("_range").agg(F.count("*").alias("_n"))
    before = ranges.select(
        F.col("_range").alias("_of"),
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_all"),
    )
    rank = F.col("_before") + F.col("_at")
    return (
        in_range.join(F.broadcast(before), F.col("_range") == F.col("_of"))
        .withColumn("shard", F.expr(f"int((_before + _at) * {shards} div _all)"))
        .withColumn("slot", rank - F.expr(f"(shard * _all + {shards - 1}) div {shards}"))
        .select(*df.columns, "curve", "shard", "slot")
    )


#: What documents are sharded by, and what orders those that agree in it.
METADATA, TIES = ["lang", "source", "size"], ["text_crc32", "doc_id"]


def _about(doc_id: str, text: str, lang: str, source: str) -> list[Column]:
    whole = F.coalesce(F.col(text), F.lit(""))
    return [
        F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
        (F.octet_length(whole) + 1).cast("bigint").alias("size"), F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"),
    ]


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang", source: str = "source") -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, curve, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.  Repeated rows
    get slots of their own.
    """
    about = docs.select(*_about(doc_id, text, lang, source))
    about = cut_lineage(about, "document-sizes")
    return hilbert_shards(about, METADATA, shards, TIES).drop("lang", "source")


def write_shards(docs: DataFrame, path: str, shards: int = 16, doc_id: str = "doc_id", text: str = "text",
                 lang: str = "lang", source: str = "source") -> None:
    """Write ``docs`` to one new folder per shard, its rows in slot order.

    They are the shards of ``shard_documents``.  Every row is written once, repeated ones too.  Columns of
    ``docs`` named ``shard`` or ``slot`` give way to the new ones.
    """
    rows = docs.select(*_about(doc_id, text, lang, source), F.struct(*docs.columns).alias("doc"))
    placed = hilbert_shards(rows, METADATA, shards, TIES)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    placed.select(*kept, "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)

"""Two-level ordered scans that split one hot key into bounded chunks.

A match period is a single ordered sequence that can hold a large share of all rows.
Window functions partitioned by the period alone would give all of it to one task.
Instead rows are windowed within ``(key, chunk)``, where the chunk is a range of arrival
positions, and every chunk receives a small carry from the chunks before (or after) it.
The carry is computed on a per-chunk summary table, which has one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arith import floor_div

CHUNK = "chunk"


def chunk_of(position: Column, chunk_rows: int) -> Column:
    """Chunk number of an arrival position."""
    return floor_div(position, chunk_rows)


def carry(
    summary: DataFrame,
    keys: Sequence[str],
    specs: Sequence[tuple[str, str, str]],
    chunk: str = CHUNK,
) -> DataFrame:
    """Add carries across chunks to a per-chunk summary.

    ``specs`` holds ``(out, source, kind)``:

    * ``sum``  – total of ``source`` over earlier chunks (0 if none)
    * ``max``  – largest ``source`` over earlier chunks (null if none)
    * ``last`` – latest non-null ``source`` of earlier chunks
    * ``next`` – earliest non-null ``source`` of later chunks
    """
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    after = (
        Window.partitionBy(*keys)
        .orderBy(F.col(chunk).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cols = []
    for out, source, kind in specs:
        if kind == "sum":
            expr = F.coalesce(F.sum(source).over(before), F.lit(0)).cast("bigint")
        elif kind == "max":
            expr = F.max(source).over(before)
        elif kind == "last":
            expr = F.last(source, ignorenulls=True).over(before)
        elif kind == "next":
            expr = F.last(source, ignorenulls=True).over(after)
        else:
            raise ValueError(f"unknown carry kind {kind!r}")
        cols.append(expr.alias(out))
    return summary.select("*", *cols)


def running(keys: Sequence[str], order: Sequence[Column | str], chunk: str = CHUNK):
    """Window over the rows of one chunk, from its first row to the current one."""
    return (
        Window.partitionBy(*keys, chunk)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def before_current(keys: Sequence[str], order: Sequence[Column | str], chunk: str = CHUNK):
    """Window over the rows of one chunk strictly before the current one."""
    return (
        Window.partitionBy(*keys, chunk)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def lag_across_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    chunk: str = CHUNK,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` in the previous row by ``order`` within ``keys``.

    The first row of a chunk takes the last row of the nearest earlier chunk that has
    rows; the first row overall gets nulls.
    """
    keys = list(keys)
    state = F.struct(*[F.col(c).alias(c) for c in columns])
    local = F.lag(state).over(Window.partitionBy(*keys, chunk).orderBy(order))
    summary = df.groupBy(*keys, chunk).agg(F.max_by(state, F.col(order)).alias("_c_last"))
    summary = carry(summary, keys, [("_prev_chunk", "_c_last", "last")]).select(
        *keys, chunk, "_prev_chunk"
    )
    out = df.withColumn("_prev_local", local).join(summary, [*keys, chunk], "inner")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_chunk"))
    for c in columns:
        out = out.withColumn(prefix + c, prev.getField(c))
    return out.drop("_prev_local", "_prev_chunk")

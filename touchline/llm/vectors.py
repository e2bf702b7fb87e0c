"""Exact inner-product search of many queries over all stored vectors, tile by tile.

Candidates lie in shards of a set size and queries in parts of a set size.  A tile is one shard
searched for one part, so that no task holds more than one of each, however many rows there are.
Shards are dealt by a hash of the id: copies of one vector spread over all of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.tables import cut_lineage

#: Candidates of a shard, and queries of a part, on average.
SHARD_ROWS, PART_ROWS = 8192, 1024
#: How many times the shards seen so far the next wave may add.
WIDER = 3
#: Sums below this are exact in double precision.
EXACT = 2.0**53

FOUND = "query_id bigint, slot int, vec_id bigint, score bigint"


def usable_vector(vector: str | Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_steps(vector: str | Column, scale: int) -> Column:
    """Every entry as the whole number of steps of ``1 / scale`` below it."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def stored_vectors(rows: DataFrame, scale: int, vector: str = "embedding", label: Column | None = None) -> DataFrame:
    """``vec_id, vec, label`` of all rows that take part, stored, one for each ``vec_id``.

    Rows without an id or a usable vector, and with ``label`` those whose label is null, take no
    part.  Of rows that share an id the one with the smallest vector, then label, counts.
    """
    label = F.lit(0) if label is None else label
    kept = rows.where(F.col("vec_id").isNotNull() & usable_vector(vector) & label.isNotNull())
    one = kept.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(F.struct(whole_steps(vector, scale).alias("vec"), label.cast("bigint").alias("label"))).alias("row"))
    return cut_lineage(one.select("vec_id", "row.vec", "row.label"), "vectors")


def dealt(rows: DataFrame, id_column: str, size: int) -> tuple[Column, int]:
    """A number for each row that deals them into groups of about ``size``, and how many groups."""
    n = max(1, -(-rows.count() // size))
    return F.pmod(F.xxhash64(id_column), F.lit(n)).cast("int"), n


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices, exact if they fit 64 bits."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    longest = [np.sqrt((m.astype(float) ** 2).sum(axis=1).max()) for m in (a, b)]
    if longest[0] * longest[1] < EXACT / 2:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


class Best:
    """The ``k`` best rows so far of every query of a tile, ties to smaller ids.

    ``low`` is the least score that still matters to each query: where it was to begin with, or
    the score of its last row once it has ``k``.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.query, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, query: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        """Take ``scores`` of ``rows`` for the queries numbered ``query``, a line for each."""
        which, column = np.nonzero((scores >= self.low[query, None]) & (scores <= self.high[query, None]))
        if not len(which):
            return
        query = np.concatenate([self.query, query[which]])
        score = np.concatenate([self.score, scores[which, column]])
        row = np.concatenate([self.row, rows[column]])
        order = np.lexsort((row, -score, query))
        query, score, row = query[order], score[order], row[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.low[query[last]] = score[last]
        self.query, self.score, self.row = (a[rank < self.k] for a in (query, score, row))


def search_in_waves(shards: DataFrame, n_shards: int, queries: DataFrame, k: int,
                    search: Callable[[pd.Series, pd.DataFrame, Best], None]) -> DataFrame:
    """The ``k`` best candidates of each query whose score lies in its range, as ``FOUND`` rows.

    ``shards (shard, ids, ...)`` are stored rows, one for each shard from 0; ``queries`` has
    ``query_id, slot, vec, label, low, high``.  ``search(shard, queries, best)`` offers to ``best``
    what a shard holds.  The first wave searches one shard, each later one up to three times as
    many as all before; the k-th score that a query has reached is then known to all shards of the
    next wave, which return only what beats it.
    """
    queries = cut_lineage(queries, "queries")
    part, n_parts = dealt(queries, "query_id", PART_ROWS)

    def tile(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({"query_id": [], "slot": [], "vec_id": [], "score": []})
        best = Best(asked["low"].to_numpy(np.int64), asked["high"].to_numpy(np.int64), k)
        search(shard.iloc[0], asked, best)
        at = asked.iloc[best.query]
        return pd.DataFrame({"query_id": at["query_id"].to_numpy(), "slot": at["slot"].to_numpy(), "vec_id": best.row, "score": best.score})

    best, done = None, 0
    key, first = ["query_id", "slot"], Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "vec_id")
    while done < n_shards:
        upto = min(n_shards, max(1, (1 + WIDER) * done))
        asked = queries.withColumn("part", part)
        if best is not None:
            reached = best.groupBy(key).agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
            asked = asked.join(reached, key, "left").withColumn("low", F.greatest("low", "reached")).drop("reached")
        asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(done), F.lit(upto - 1))))
        held = shards.where(F.col("shard").between(done, upto - 1)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
        found = held.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInPandas(tile, FOUND)
        found = found if best is None else found.unionByName(best)
        best = cut_lineage(found.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k).drop("_rank"), "best")
        done = upto
    return best

"""The most similar vectors of each query, exactly, by branch and bound over ball trees."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.vectors import SHARD_ROWS, Best, dealt, products, search_in_waves, stored_vectors
from touchline.sources.tables import cut_lineage

#: Rows of a leaf, at most.
LEAF_ROWS = 256
#: Allowance for rounding in the bounds, as a share of the lengths multiplied.
ROUNDING = 1e-11
#: Scores that no pair of vectors reaches.
LEAST, MOST = -(2**63) + 1, 2**63 - 1


def _edges(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin and end among ``n`` rows in tree order."""
    return n * np.arange(2**level + 1) // 2**level


def _levels(n: int) -> int:
    return max(0, int(np.ceil(np.log2(n / LEAF_ROWS))))


def grow_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows in a ball tree, and centre and radius of every node, level by level.

    Each node is halved along the line from its row farthest from the centre to the row farthest
    from that one.
    """
    n, order, points = len(vectors), np.arange(len(vectors)), vectors.astype(float)
    centres, radii = [], []
    for level in range(_levels(n) + 1):
        edges, halves = _edges(n, level), _edges(n, level + 1)[1::2]
        for start, half, end in zip(edges, halves, edges[1:]):
            own = points[order[start:end]]
            centre = own.mean(axis=0)
            away = np.sqrt(((own - centre) ** 2).sum(axis=1))
            centres.append(centre)
            radii.append(away.max())
            if level < _levels(n):
                one = own[away.argmax()]
                other = own[((own - one) ** 2).sum(axis=1).argmax()]
                order[start:end] = order[start:end][np.argpartition(own @ (other - one), half - start)]
    return order, np.array(centres), np.array(radii)


def _leaf_bounds(asked: np.ndarray, n: int, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """The most that any row of each leaf can score for each query: the least bound on its path."""
    length = np.sqrt((asked**2).sum(axis=1))[:, None]
    reach = np.sqrt((centres**2).sum(axis=1)) + radii
    own = asked @ centres.T + length * (radii + ROUNDING * reach)
    bounds = own[:, :1]
    for level in range(1, _levels(n) + 1):
        first = 2**level - 1
        bounds = np.minimum(np.repeat(bounds, 2, axis=1), own[:, first : first + 2**level])
    return bounds


def search_tree(tree: pd.Series, queries: pd.DataFrame, best: Best) -> None:
    """Each query visits the leaves from its highest bound down, until none can beat its k-th score."""
    ids, dim = tree["ids"], len(queries["vec"].iloc[0])
    rows, asked = tree["rows"].reshape(-1, dim), np.stack(queries["vec"].to_list())
    bounds = _leaf_bounds(asked.astype(float), len(ids), tree["centres"].reshape(-1, dim), tree["radii"])
    edges, turns, everyone = _edges(len(ids), _levels(len(ids))), np.argsort(-bounds, axis=1), np.arange(len(asked))
    for turn in turns.T:
        open_ = bounds[everyone, turn] >= best.low
        if not open_.any():
            return
        for leaf in np.unique(turn[open_]):
            now, span = np.flatnonzero(open_ & (turn == leaf)), slice(edges[leaf], edges[leaf + 1])
            best.offer(now, products(asked[now], rows[span]), ids[span])


def _tree_of_shard(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vec"].to_list())
    order, centres, radii = grow_tree(vectors)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "ids": [rows["vec_id"].to_numpy()[order]],
                         "rows": [vectors[order].ravel()], "centres": [centres.ravel()], "radii": [radii]})


def most_similar(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products of every query.

    ``vectors (vec_id, <vector>)`` holds queries and candidates; ``is_query`` is a condition on
    ``vec_id``.  Entries count as whole numbers of ``1 / scale``, rounded down, so that scores are
    exact while they fit 64 bits.  A query is no candidate of its own; equal scores go by the
    smaller id.  Null vectors and those with null or non-finite entries take no part, rows that
    share an id count once, and an empty table gives an empty result.  All vectors have one length.
    """
    stored = stored_vectors(vectors, scale, vector)
    shard, n_shards = dealt(stored, "vec_id", SHARD_ROWS)
    trees = stored.withColumn("shard", shard).groupBy("shard").applyInPandas(
        _tree_of_shard, "shard int, ids array<bigint>, rows array<bigint>, centres array<double>, radii array<double>")
    queries = stored.where(is_query).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("slot"), "vec", "label",
                                            F.lit(LEAST).alias("low"), F.lit(MOST).alias("high"))
    # A query finds itself too, so one row more is kept until the end.
    best = search_in_waves(cut_lineage(trees, "trees"), n_shards, queries, k + 1, search_tree)
    others = best.where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

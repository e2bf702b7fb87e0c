"""Hard negatives: rows of another label that score nearly as high as a positive.

Anchors of a cluster share one list of candidates, sorted once by the most that a candidate can
score for any of them: its length times the cosine of its angle to the cluster's centre less the
cluster's widest angle.  Each anchor walks the list from the top until nothing further down can
matter to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.vectors import SHARD_ROWS, Best, dealt, products, search_in_waves, stored_vectors
from touchline.sources.tables import cut_lineage

#: Anchors of a cluster, on average, and rounds of moving its centre.
CLUSTER_ROWS, ROUNDS = 64, 4
#: Candidates that a cluster's anchors look at before they check whether they are done.
STRIDE = 512
#: Allowance for rounding in the bounds: radians, and a share of the lengths multiplied.
ROUNDING = 1e-7
#: Scores that no pair of vectors reaches.
LEAST, MOST = -(2**63) + 1, 2**63 - 1


def _directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one (a null vector stays), and their lengths."""
    length = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
    return rows / np.maximum(length, 1e-300)[:, None], length


def cluster(directions: np.ndarray) -> np.ndarray:
    """A cluster number for every row: the nearest of some centres, moved to the middle of their rows."""
    n = -(-len(directions) // CLUSTER_ROWS)
    centres = directions[:: -(-len(directions) // n)]
    for _ in range(ROUNDS):
        own = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, directions)
        centres = _directions(sums)[0]
    return (directions @ centres.T).argmax(axis=1)


def score_bounds(members: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The most that each row, of direction ``rows``, can score for any member of length one."""
    centre = _directions(members.sum(axis=0, keepdims=True))[0][0]
    widest = np.arccos(np.clip(members @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(rows @ centre, -1, 1))
    return lengths * (np.cos(np.maximum(0, angle - widest - ROUNDING)) + ROUNDING)


def _walk(members: np.ndarray, query_of: list[np.ndarray], rows: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """All members of a cluster walk one list; ``query_of`` numbers the queries of each member."""
    directions, reach = _directions(members)
    rows_to, lengths = _directions(rows)
    bounds = score_bounds(directions, rows_to, lengths)
    order = np.argsort(-bounds)
    for start in range(0, len(order), STRIDE):
        least = np.array([best.low[q].min() for q in query_of])
        on = np.flatnonzero(reach * bounds[order[start]] >= least)
        if not len(on):
            return
        now = order[start : start + STRIDE]
        scores = products(members[on], rows[now])
        line = np.repeat(np.arange(len(on)), [len(query_of[i]) for i in on])
        best.offer(np.concatenate([query_of[i] for i in on]), scores[line], ids[now])


def _search_lists(same_label: bool):
    def search(shard: pd.Series, queries: pd.DataFrame, best: Best) -> None:
        """Walk the shard's rows of the anchors' own label, or those of all others."""
        rows = shard["rows"].reshape(len(shard["ids"]), -1)
        for label, asked in queries.reset_index(drop=True).groupby("label"):
            kept = np.flatnonzero((shard["labels"] == label) == same_label)
            if not len(kept):
                continue
            query_of = [g.index.to_numpy() for _, g in asked.groupby("query_id")]
            members = np.stack([queries["vec"].iloc[q[0]] for q in query_of])
            own = cluster(_directions(members)[0])
            for c in np.unique(own):
                inside = np.flatnonzero(own == c)
                _walk(members[inside], [query_of[i] for i in inside], rows[kept], shard["ids"][kept], best)
    return search


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "ids": [rows["vec_id"].to_numpy()], "labels": [rows["label"].to_numpy()],
                         "rows": [np.concatenate(rows["vec"].to_list())]})


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 5,
                   scale: int = 256, vector: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors (vec_id, <vector>)``; ``is_anchor`` is a condition on ``vec_id``, ``label`` a column of
    ``vectors``.  Entries count as whole numbers of ``1 / scale``, rounded down; a score is an inner
    product with the anchor, exact while it fits 64 bits.  An anchor's positives are its
    ``positives`` highest-scoring other rows of the same label.  Its negatives for a positive are
    the ``negatives`` highest of the other labels that score 80 to 100 % of the positive.  Equal
    scores go by the smaller id.  Null vectors and labels and non-finite entries take no part, rows
    that share an id count once, anchors without positives or negatives have no rows, and an empty
    table gives an empty result.  All vectors have one length.
    """
    stored = stored_vectors(vectors, scale, vector, label)
    shard, n_shards = dealt(stored, "vec_id", SHARD_ROWS)
    shards = cut_lineage(stored.withColumn("shard", shard).groupBy("shard").applyInPandas(
        _pack, "shard int, ids array<bigint>, labels array<bigint>, rows array<bigint>"), "shards")
    anchors = stored.where(is_anchor).select(F.col("vec_id").alias("query_id"), "vec", "label")

    # An anchor finds itself too, so one row more is kept.
    nearest = search_in_waves(shards, n_shards, anchors.select(
        "query_id", F.lit(0).alias("slot"), "vec", "label", F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")),
        positives + 1, _search_lists(same_label=True))
    slot = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = nearest.where(F.col("vec_id") != F.col("query_id")).select(
        "query_id", slot.alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = cut_lineage(found.where(F.col("slot") <= positives), "positives")

    ranges = found.where(F.col("positive_score") >= 0).select(
        "query_id", "slot", F.expr("(4 * positive_score + 4) div 5").alias("low"), F.col("positive_score").alias("high"))
    hard = search_in_waves(shards, n_shards, anchors.join(ranges, "query_id").select("query_id", "slot", "vec", "label", "low", "high"),
                           negatives, _search_lists(same_label=False))
    rank = F.row_number().over(Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return hard.withColumn("rank", rank).join(found, ["query_id", "slot"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

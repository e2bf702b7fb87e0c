"""Running ball possession from player/ball pairs.

Pairs are walked per match period in order of the leg reading's position, totals
starting at zero:

* an interrupted pair forgets the last hitter;
* a live hit by someone other than the last hitter adds a spell (``hits`` + 1) and makes
  them the last hitter;
* a live hit by the last hitter adds the gap since the previous hit's ball time to their
  ``time_ps``.

One update row is emitted per live hit.  Only hits and interrupted pairs matter, so the
walk is a ``lag`` over those *events* followed by running sums per player, both done as
chunked scans.  The walk can be keyed by more than the match period (for example by a
candidate setting) so that many variants run in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import seconds
from touchline.functions.constants import PERIOD_KEY
from touchline.operators.chunks import CHUNK, carry, lag_across_chunks, running

K = list(PERIOD_KEY)

UPDATE_COLUMNS = ["match_id", "period", "seq", "ts_ps", "player", "time_ps", "hits"]


def possession_events(hit_pairs: DataFrame) -> DataFrame:
    """Hits and interrupted pairs as events ``(…, pos, seq, who, ball_ts)``.

    ``who`` is the hitter for a live hit and null for an interrupted pair.
    """
    return hit_pairs.where(F.col("hit") | F.col("interrupted")).select(
        *K, CHUNK, "pos", "seq",
        F.when(~F.col("interrupted"), F.col("player")).alias("who"),
        F.col("ball.ts_ps").alias("ball_ts"),
    )


def updates_from_events(events: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """Possession updates from events, walked per ``keys`` in ``pos`` order."""
    keys = list(keys)
    ev = lag_across_chunks(events, keys, "pos", ["who", "ball_ts"])
    same = F.coalesce(F.col("prev_who") == F.col("who"), F.lit(False))
    hits = ev.where(F.col("who").isNotNull()).select(
        *keys, CHUNK, "pos", "seq", "ball_ts",
        F.col("who").alias("player"),
        F.when(same, F.col("ball_ts") - F.col("prev_ball_ts")).otherwise(F.lit(0)).cast("bigint").alias("_dt"),
        F.when(same, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("_dh"),
    )
    # Running totals per player: within the chunk, plus everything of earlier chunks.
    pk = [*keys, "player"]
    totals = hits.groupBy(*pk, CHUNK).agg(F.sum("_dt").alias("_c_t"), F.sum("_dh").alias("_c_h"))
    totals = carry(totals, pk, [("_base_t", "_c_t", "sum"), ("_base_h", "_c_h", "sum")]).select(
        *pk, CHUNK, "_base_t", "_base_h"
    )
    return (
        hits.withColumn("_lt", F.sum("_dt").over(running(pk, ["pos"])))
        .withColumn("_lh", F.sum("_dh").over(running(pk, ["pos"])))
        .join(totals, [*pk, CHUNK], "inner")
        .select(
            *keys, "seq",
            F.col("ball_ts").alias("ts_ps"),
            "player",
            (F.col("_lt") + F.col("_base_t")).cast("bigint").alias("time_ps"),
            (F.col("_lh") + F.col("_base_h")).cast("bigint").alias("hits"),
            "pos", CHUNK,
        )
    )


def possession_updates(hit_pairs: DataFrame) -> DataFrame:
    """Possession updates from pairs that carry ``hit`` (see ``align.with_hits``).

    Returns ``match_id, period, seq, ts_ps, player, time_ps, hits`` plus ``pos`` and
    ``chunk`` of the hitting leg reading.
    """
    return updates_from_events(possession_events(hit_pairs))


def possession_totals(updates: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """Each player's final update per match period (the one with the largest seq)."""
    keys = list(keys)
    last = updates.groupBy(*keys, "player").agg(
        F.max_by(F.struct("time_ps", "hits"), F.col("seq")).alias("_last")
    )
    return last.select(
        *keys, "player",
        F.col("_last.time_ps").alias("time_ps"),
        seconds(F.col("_last.time_ps")).alias("time_s"),
        F.col("_last.hits").alias("hits"),
    )

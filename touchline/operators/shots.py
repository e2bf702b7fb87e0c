"""Shots on goal: the ball's track while it heads for goal after a hit.

Per match period, pairs are walked in order, idle at the start:

* an interrupted pair makes the detector idle;
* idle: a live hit whose ball path is on target for the hitter's attacking goal starts
  a shot with that player as shooter and emits the ball;
* active: a ball no newer than the last emitted one does nothing; a newer ball still on
  target for the shooter's goal is emitted (a deflection keeps the shooter); a newer ball
  off target ends the shot, and that pair cannot start another.

All pairs of a frame share one ball, so the walk is done per frame, and per chunk of frames: see
``operators.shot_states`` for how chunks are walked side by side.  The frames are walked without
the ball's values, which are joined back later.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.constants import PERIOD_KEY
from touchline.functions.geometry import GoalBox, ground, on_target
from touchline.operators.chunks import CHUNK, carry, chunk_of
from touchline.operators.shot_states import LEAST, ChunkMap, Frames, walk
from touchline.sources.tables import cut_lineage, sized_broadcast

K = list(PERIOD_KEY)

SHOT_COLUMNS = [
    "match_id", "period", "ball_seq", "ts_ps", "shooter",
    "x", "y", "z", "vel", "vx", "vy", "vz", "acc", "ax", "ay", "az",
]


def attack_direction(players: DataFrame, periods: DataFrame) -> DataFrame:
    """The goal each player attacks in each period of their match."""
    p = periods.select("match_id", "period", "goal1_attacker")
    return players.join(p, "match_id", "inner").select(
        "match_id",
        F.col("period").cast("int").alias("period"),
        "player",
        F.col("team").cast("int").alias("team"),
        F.when(F.col("team") == F.col("goal1_attacker"), F.lit(1)).otherwise(F.lit(2)).cast("int").alias("goal"),
    )


def ball_on_target(ball: Column, boxes: list[GoalBox]) -> dict[int, Column]:
    """On-target flag of a ball struct for every goal box."""
    return {
        b.goal: on_target(
            b, ball["x_mm"], ball["y_mm"], ball["z_mm"], ball["vel_um"], ball["vx"], ball["vy"], ball["vz"]
        )
        for b in boxes
    }


def frames(hit_pairs: DataFrame, directions: DataFrame, boxes: list[GoalBox]) -> DataFrame:
    """One row per ball reading that received pairs.

    Columns: ``ball_seq``, ``ball`` (struct), ``interrupted``, ``n_pairs``, ``n_hits``,
    ``first_seq``, ``on1``/``on2`` and the shot candidates ``q1`` (first live hit on target
    for the hitter's goal) and ``q2`` (the same, skipping the frame's first pair).
    """
    goals = sized_broadcast(directions.select(*K, "player", "goal"))
    p = hit_pairs.join(goals, [*K, "player"], "left").withColumn("ball_seq", F.col("ball.seq"))
    p = p.withColumn("_first_pos", F.min("pos").over(Window.partitionBy(*K, "ball_seq")))
    live_hit = F.col("hit") & ~F.col("interrupted")
    cand = F.struct(F.col("pos").alias("pos"), F.col("player").alias("player"), F.col("goal").alias("goal"))
    aggs = [
        F.first("ball").alias("ball"),
        F.bool_or("interrupted").alias("interrupted"),
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("hit")).alias("n_hits"),
        F.min("seq").alias("first_seq"),
    ]
    for g in (1, 2):
        aggs.append(F.min(F.when(live_hit & (F.col("goal") == g), cand)).alias(f"_c{g}"))
        aggs.append(
            F.min(F.when(live_hit & (F.col("goal") == g) & (F.col("pos") > F.col("_first_pos")), cand)).alias(f"_d{g}")
        )
    f = p.groupBy(*K, "ball_seq").agg(*aggs)
    on = ball_on_target(F.col("ball"), boxes)
    f = f.withColumn("on1", on.get(1, F.lit(False))).withColumn("on2", on.get(2, F.lit(False)))
    f = f.withColumn("q1", F.least(F.when(F.col("on1"), F.col("_c1")), F.when(F.col("on2"), F.col("_c2"))))
    f = f.withColumn("q2", F.least(F.when(F.col("on1"), F.col("_d1")), F.when(F.col("on2"), F.col("_d2"))))
    return f.drop("_c1", "_c2", "_d1", "_d2")


def _lean(fr: DataFrame, chunk_rows: int) -> DataFrame:
    """What the walk needs of every frame, without the ball's other values."""
    return fr.select(
        *K, chunk_of(F.col("ball_seq"), chunk_rows).alias(CHUNK), "ball_seq", F.col("ball.ts_ps").alias("ts"),
        "interrupted", "on1", "on2",
        *[F.col(f"{q}.{c}").alias(f"{q}_{c}") for q in ("q1", "q2") for c in ("player", "goal")],
    )


def shot_rows(fr: DataFrame, chunk_rows: int) -> DataFrame:
    """Emitted shot rows: ``match_id, period, ball_seq, shooter, start, ball``.

    Two passes over the chunks: one sums each chunk up as a map from the state before it to the
    state after it, the other walks each chunk from the state that the maps before it lead to.
    """
    lean = cut_lineage(_lean(fr, chunk_rows), "shot-frames")
    before = lean.groupBy(*K, CHUNK).agg(F.max("ts").alias("_newest"))
    before = carry(before, K, [("newest_before", "_newest", "max")]).drop("_newest")

    def summed_up(frames: pd.DataFrame, newest: pd.DataFrame) -> pd.DataFrame:
        if not len(frames):
            return pd.DataFrame(columns=[*K, CHUNK, "map"])
        bound = newest["newest_before"].iloc[0]
        chunk_map = ChunkMap.of(Frames(frames), LEAST if pd.isna(bound) else int(bound))
        return frames[[*K, CHUNK]].head(1).assign(map=chunk_map.to_json())

    def lead_in(maps: pd.DataFrame) -> pd.DataFrame:
        maps, state, states = maps.sort_values(CHUNK), None, []
        for text in maps["map"]:
            states.append(json.dumps(state))
            state = ChunkMap.from_json(text).after(state)
        return maps[[*K, CHUNK]].assign(state=states)

    def walked(frames: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        emitted = []
        if len(frames):
            known = json.loads(state["state"].iloc[0])
            walk(Frames(frames), 0, None if known is None else tuple(known), emitted)
        out = pd.DataFrame(emitted, columns=["ball_seq", "shooter", "start"])
        for k in reversed(K):
            out.insert(0, k, frames[k].iloc[0] if len(frames) else None)
        return out

    key = f"match_id bigint, period int, {CHUNK} bigint"
    by_chunk = lean.groupBy(*K, CHUNK)
    maps = by_chunk.cogroup(before.groupBy(*K, CHUNK)).applyInPandas(summed_up, f"{key}, map string")
    states = cut_lineage(maps, "shot-maps").groupBy(*K).applyInPandas(lead_in, f"{key}, state string")
    emitted = by_chunk.cogroup(states.groupBy(*K, CHUNK)).applyInPandas(
        walked, "match_id bigint, period int, ball_seq bigint, shooter string, start boolean")
    return emitted.join(fr.select(*K, "ball_seq", "ball"), [*K, "ball_seq"]).select(
        *K, "ball_seq", "shooter", "start", "ball"
    )


def si_columns(ball: Column) -> list[Column]:
    """Ball values in SI units: metres, m/s, m/s^2 and unit directions."""
    return [
        (ball["x_mm"] / 1000.0).alias("x"),
        (ball["y_mm"] / 1000.0).alias("y"),
        (ground(ball["z_mm"]) / 1000.0).alias("z"),
        (ball["vel_um"] / 1e6).alias("vel"),
        (ball["vx"] / 1e4).alias("vx"),
        (ball["vy"] / 1e4).alias("vy"),
        (ball["vz"] / 1e4).alias("vz"),
        (ball["acc_um"] / 1e6).alias("acc"),
        (ball["ax"] / 1e4).alias("ax"),
        (ball["ay"] / 1e4).alias("ay"),
        (ball["az"] / 1e4).alias("az"),
    ]


def shot_log(rows: DataFrame) -> DataFrame:
    """Shot rows in their published layout."""
    return rows.select(
        *K, "ball_seq", F.col("ball.ts_ps").alias("ts_ps"), "shooter", *si_columns(F.col("ball"))
    )

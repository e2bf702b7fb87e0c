"""Detection jobs: pairs, hits, possession and shots, and the reports built on them.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The ``write_*`` helpers
write the text logs and curated tables that the live job would produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.arith import floor_div
from touchline.functions.clock import match_clock_ps, seconds
from touchline.functions.constants import BALL_SIDS, DROPPED_SIDS, HIT_DIST_SQ_MM, PERIOD_KEY, PS_PER_SECOND
from touchline.functions.geometry import ground, in_box_now, in_field
from touchline.operators.align import any_null_value, pair_columns
from touchline.operators.chunks import lag_across_chunks
from touchline.operators.possession import UPDATE_COLUMNS
from touchline.operators.prepare import assign_periods
from touchline.operators.shots import ball_on_target, shot_log
from touchline.plans.pipeline import MatchPipeline
from touchline.sources.tables import sized_broadcast

K = list(PERIOD_KEY)


def align_next_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leg reading with the next in-field ball and the interruption state there."""
    return pair_columns(MatchPipeline(spark, data_dir).pairs)


def ball_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where the leg hits the ball (interrupted ones included, flagged)."""
    hp = MatchPipeline(spark, data_dir).hit_pairs.where("hit")
    return hp.select(
        *K, "seq", "player", "leg",
        F.col("ball.seq").alias("ball_seq"),
        F.col("ball.ts_ps").alias("ball_ts_ps"),
        (F.sqrt(F.col("dist_sq").cast("double")) / 1000.0).alias("dist_m"),
        "interrupted",
    )


def player_ball_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in metres between every paired leg and its ball."""
    hp = MatchPipeline(spark, data_dir).hit_pairs
    return hp.select(
        *K, "seq",
        F.col("ball.seq").alias("ball_seq"),
        (F.sqrt(F.col("dist_sq").cast("double")) / 1000.0).alias("dist_m"),
        (F.col("dist_sq") < HIT_DIST_SQ_MM).alias("within_1m"),
    )


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ball reading that received pairs."""
    hp = MatchPipeline(spark, data_dir).hit_pairs
    return hp.groupBy(*K, F.col("ball.seq").alias("ball_seq")).agg(
        F.first("ball.ts_ps").alias("ball_ts_ps"),
        F.count("*").alias("n_pairs"),
        F.count_if("hit").alias("n_hits"),
        F.bool_or("interrupted").alias("interrupted"),
        F.min("seq").alias("first_seq"),
    )


def batch_possession_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every running possession update of every match period, as the live log has them."""
    return MatchPipeline(spark, data_dir).updates.select(*UPDATE_COLUMNS)


def possession_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final possession time and spells per player per match period."""
    return MatchPipeline(spark, data_dir).totals


def batch_shot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball readings of every shot on goal with its shooter, in SI units."""
    return shot_log(MatchPipeline(spark, data_dir).shots)


def _in_period_balls(p: MatchPipeline) -> DataFrame:
    r = p.tables.readings.where(F.col("sid").isin(*BALL_SIDS))
    return assign_periods(r, p.tables.periods)


def on_target_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each in-field ball reading, whether its straight path enters each goal box."""
    p = MatchPipeline(spark, data_dir)
    balls = _in_period_balls(p).where(~any_null_value()).where(in_field(F.col("x_mm"), F.col("y_mm")))
    ball = F.struct(*[F.col(c) for c in ("x_mm", "y_mm", "z_mm", "vel_um", "vx", "vy", "vz")])
    on = ball_on_target(ball, p.goal_boxes)
    return balls.select(
        "seq", *K,
        on.get(1, F.lit(False)).alias("on_goal1"),
        on.get(2, F.lit(False)).alias("on_goal2"),
    )


def goal_area_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball readings whose current position lies inside a goal box."""
    p = MatchPipeline(spark, data_dir)
    balls = _in_period_balls(p).where(
        F.col("x_mm").isNotNull() & F.col("y_mm").isNotNull() & F.col("z_mm").isNotNull()
    )
    inside = F.array_compact(
        F.array(*[F.when(in_box_now(b, F.col("x_mm"), F.col("y_mm"), F.col("z_mm")), F.lit(b.goal)) for b in p.goal_boxes])
    )
    return balls.select("seq", F.explode(inside).alias("goal"), *K, "sid", "ts_ps")


def attack_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goal each player attacks in each period of their match."""
    return MatchPipeline(spark, data_dir).directions


def _shot_runs(p: MatchPipeline) -> DataFrame:
    """Shot rows numbered into shots (``shot_no``) per match period."""
    rows = p.shots
    w = Window.partitionBy(*K).orderBy("ball_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("shot_no", F.sum(F.col("start").cast("bigint")).over(w))


def shot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shot: shooter, team, goal, duration and start and end positions."""
    return shots_of(MatchPipeline(spark, data_dir))


def shots_of(p: MatchPipeline) -> DataFrame:
    """The shot summary of a pipeline's shot rows."""
    runs = _shot_runs(p)
    first = F.min_by(F.col("ball"), F.col("ball_seq"))
    last = F.max_by(F.col("ball"), F.col("ball_seq"))
    shots = runs.groupBy(*K, "shot_no").agg(
        F.min_by("shooter", "ball_seq").alias("shooter"),
        F.count("*").alias("n_rows"),
        F.min("ball_seq").alias("first_ball_seq"),
        F.max("ball_seq").alias("last_ball_seq"),
        first.alias("_first"),
        last.alias("_last"),
    )
    dirs = sized_broadcast(p.directions.select(*K, F.col("player").alias("shooter"), "team", "goal"))
    return shots.join(dirs, [*K, "shooter"], "left").select(
        *K, "shot_no", "shooter", "team", "goal", "n_rows", "first_ball_seq", "last_ball_seq",
        F.col("_first.ts_ps").alias("start_ts_ps"),
        F.col("_last.ts_ps").alias("end_ts_ps"),
        (F.col("_first.x_mm") / 1000.0).alias("start_x"),
        (F.col("_first.y_mm") / 1000.0).alias("start_y"),
        (F.col("_last.x_mm") / 1000.0).alias("end_x"),
        (F.col("_last.y_mm") / 1000.0).alias("end_y"),
    )


def _team_possession(p: MatchPipeline) -> DataFrame:
    players = sized_broadcast(p.tables.players.select("match_id", "player", "team"))
    per_team = (
        p.totals.join(players, ["match_id", "player"], "inner")
        .groupBy(*K, "team")
        .agg(F.sum("time_s").alias("time_s"), F.sum("hits").cast("bigint").alias("hits"))
    )
    both = F.sum("time_s").over(Window.partitionBy(*K))
    return per_team.select(
        *K, F.col("team").cast("int").alias("team"), "time_s", "hits",
        F.when(both != 0, F.col("time_s") / both).alias("share"),
    )


def team_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possession time, spells and share per team per match period."""
    return _team_possession(MatchPipeline(spark, data_dir))


def possession_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possession time gained and spells started per player per match-clock minute."""
    p = MatchPipeline(spark, data_dir)
    u = lag_across_chunks(p.updates, [*K, "player"], "pos", ["time_ps", "hits"])
    per = sized_broadcast(p.tables.periods.select(*K, "start_ps", "delay_ps"))
    u = u.join(per, K, "inner")
    gain = F.when(F.col("prev_time_ps").isNull(), F.lit(0)).otherwise(F.col("time_ps") - F.col("prev_time_ps"))
    spell = F.col("prev_hits").isNull() | (F.col("hits") > F.col("prev_hits"))
    minute = floor_div(match_clock_ps(F.col("ts_ps"), F.col("start_ps"), F.col("delay_ps")), 60 * PS_PER_SECOND)
    return u.groupBy(*K, "player", minute.alias("minute")).agg(
        seconds(F.sum(gain)).alias("gain_s"),
        F.count_if(spell).alias("spells"),
    )


def possession_turnovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of possession between teams and spells per team, per match period."""
    p = MatchPipeline(spark, data_dir)
    u = lag_across_chunks(p.updates, [*K, "player"], "pos", ["hits"])
    starts = u.where(F.col("prev_hits").isNull() | (F.col("hits") > F.col("prev_hits")))
    players = sized_broadcast(p.tables.players.select("match_id", "player", "team"))
    starts = starts.join(players, ["match_id", "player"], "left").select(*K, "pos", "chunk", "team")
    starts = lag_across_chunks(starts, K, "pos", ["team"])
    turnover = F.col("prev_team").isNotNull() & ~F.col("team").eqNullSafe(F.col("prev_team"))
    return starts.groupBy(*K).agg(
        F.count_if(turnover).alias("turnovers"),
        F.count_if(F.col("team") == 1).alias("team1_spells"),
        F.count_if(F.col("team") == 2).alias("team2_spells"),
    )


def touches_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ball touches against possession spells per player."""
    p = MatchPipeline(spark, data_dir)
    hits = p.hit_pairs.where("hit")
    per = hits.groupBy(*K, "player").agg(
        F.count_if(~F.col("interrupted")).alias("touches"),
        F.count_if(F.col("interrupted")).alias("interrupted_touches"),
        F.count_distinct(F.when(~F.col("interrupted"), F.col("ball.seq"))).alias("distinct_balls"),
    )
    spells = p.totals.select(*K, "player", F.col("hits").alias("spells"))
    return per.join(spells, [*K, "player"], "left").select(
        *K, "player", "touches", "interrupted_touches",
        F.coalesce("spells", F.lit(0)).cast("bigint").alias("spells"),
        "distinct_balls",
    )


def possession_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten players with the most detected possession time over all matches."""
    t = MatchPipeline(spark, data_dir).totals
    per = t.groupBy("match_id", "player").agg(
        F.sum("time_s").alias("total_s"), F.sum("hits").cast("bigint").alias("spells")
    )
    order = [F.col("total_s").desc(), F.col("match_id").asc(), F.col("player").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
        "match_id", "player", "total_s", "spells",
    )


def known_readings(p: MatchPipeline) -> DataFrame:
    """In-period readings of balls and rostered players without null fields, in wire units."""
    r = assign_periods(p.tables.readings.where(~F.col("sid").isin(*DROPPED_SIDS)), p.tables.periods)
    roster = sized_broadcast(p.tables.sensors.select("match_id", "sid", "player", "leg"))
    r = r.where(~any_null_value()).join(roster, ["match_id", "sid"], "left")
    return r.where(F.col("sid").isin(*BALL_SIDS) | F.col("player").isNotNull())


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated readings: in-period, known sensors, no null fields, role and SI units."""
    is_ball = F.col("sid").isin(*BALL_SIDS)
    return known_readings(MatchPipeline(spark, data_dir)).select(
        "seq", *K, "sid", "ts_ps",
        F.when(is_ball, F.lit("ball")).otherwise(F.lit("player")).alias("role"),
        F.when(~is_ball, F.col("player")).alias("player"),
        F.when(~is_ball, F.col("leg")).alias("leg"),
        (F.col("x_mm") / 1000.0).alias("x"),
        (F.col("y_mm") / 1000.0).alias("y"),
        (ground(F.col("z_mm")) / 1000.0).alias("z"),
        (F.col("vel_um") / 1e6).alias("vel"),
        (F.col("acc_um") / 1e6).alias("acc"),
        *[(F.col(c) / 1e4).alias(c) for c in ("vx", "vy", "vz", "ax", "ay", "az")],
    )


def write_clean_readings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the curated readings as a new table partitioned by match and period."""
    clean_readings(spark, data_dir).write.partitionBy("match_id", "period").parquet(out_dir)


__all__ = [
    "align_next_ball",
    "attack_direction",
    "ball_hits",
    "batch_possession_job",
    "batch_shot_job",
    "clean_readings",
    "frames",
    "goal_area_membership",
    "on_target_projection",
    "player_ball_distance",
    "possession_by_minute",
    "possession_leaders",
    "possession_totals",
    "possession_turnovers",
    "shot_summary",
    "team_possession",
    "touches_per_player",
    "write_clean_readings",
]

"""Validation jobs: annotations, possession scores, calibration sweeps and the match report.

Sweeps over many settings (clock delays, hit thresholds) are run as one job keyed by the
setting, never as a loop of jobs: only the rows a setting changes are replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import parse_annotation_clock
from touchline.functions.constants import PAUSE_SID, PERIOD_KEY, PS_PER_SECOND
from touchline.functions.geometry import is_hit
from touchline.operators import validation as v
from touchline.operators.chunks import CHUNK, carry, chunk_of, lag_across_chunks, running
from touchline.operators.possession import possession_totals, updates_from_events
from touchline.operators.prepare import interruption_events as marker_events
from touchline.operators.prepare import marker_targets
from touchline.plans import detection, wire
from touchline.plans.pipeline import MatchPipeline
from touchline.sources.annotations import annotation_catalog, annotation_scan
from touchline.sources.tables import Tables, cut_lineage

K = list(PERIOD_KEY)


def annotation_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every annotation file with their five fields."""
    return annotation_scan(Tables(spark, data_dir).annotation_lines)


def annotation_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation files by match, period, kind and player, with marker counts."""
    return annotation_catalog(Tables(spark, data_dir).annotation_lines)


def annotation_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every annotation time as match-clock and sensor-clock picoseconds."""
    t = Tables(spark, data_dir)
    d = v.clocked_lines(t.annotation_lines, t.periods)
    return d.select(
        "path", "line_no", "clock_ps",
        (F.col("clock_ps") - F.col("delay_ps") + F.col("start_ps")).alias("ts_ps"),
    )


def annotation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Begin/End possession intervals per annotation file."""
    t = Tables(spark, data_dir)
    return v.annotation_intervals(t.annotation_lines, t.periods, t.aliases, t.players)


def annotated_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-annotated possession seconds per player per match period."""
    t = Tables(spark, data_dir)
    return v.annotated_possession(t.annotation_lines, t.periods, t.aliases, t.players)


def player_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation file names resolved to roster spellings."""
    t = Tables(spark, data_dir)
    cat = annotation_catalog(t.annotation_lines).where(F.col("kind") == "possession")
    names = cat.select("match_id", F.col("player").alias("name")).distinct()
    return v.resolve_names(names, t.aliases, t.players)


def _detected(p: MatchPipeline) -> DataFrame:
    return p.totals.select(*K, "player", F.col("time_s").alias("detected_s"))


def possession_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected against annotated possession per player per match period."""
    p = MatchPipeline(spark, data_dir)
    t = p.tables
    ann = v.annotated_possession(t.annotation_lines, t.periods, t.aliases, t.players)
    return v.score(ann, _detected(p))


def possession_error_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean absolute possession error per match period."""
    return v.error_totals(possession_validation(spark, data_dir))


def possession_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possession logs of an earlier detector run scored against the annotations."""
    t = Tables(spark, data_dir)
    ann = v.annotated_possession(t.annotation_lines, t.periods, t.aliases, t.players)
    det = wire.totals_from_logs(t.detector_logs).select(*K, "player", "detected_s")
    return v.score(ann, det)


def annotation_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotation file: odd counts, labels out of turn, decreasing and late markers."""
    t = Tables(spark, data_dir)
    return v.marker_audit(t.annotation_lines, t.periods)


def interruption_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupted time and pauses per match period from the referee annotations."""
    p = MatchPipeline(spark, data_dir)
    return v.interruption_durations(p.markers, p.tables.annotation_lines, p.tables.periods)


def unmatched_annotation_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players the possession scoring cannot compare, with the reason."""
    p = MatchPipeline(spark, data_dir)
    t = p.tables
    cat = annotation_catalog(t.annotation_lines)
    annotated_periods = cat.select(*K).where(F.col("period").isNotNull()).distinct()
    files = v.possession_files(t.annotation_lines, t.aliases, t.players)
    resolved = files.select(*K, "player", "in_roster").distinct()
    roster = t.players.select("match_id", "player").distinct().join(annotated_periods, "match_id", "inner")
    not_annotated = roster.join(resolved.select(*K, "player"), [*K, "player"], "left_anti").withColumn(
        "reason", F.lit("not_annotated")
    )
    not_in_roster = resolved.where(~F.col("in_roster")).select(*K, "player").withColumn("reason", F.lit("not_in_roster"))
    not_detected = (
        resolved.select(*K, "player")
        .join(p.totals.select(*K, "player"), [*K, "player"], "left_anti")
        .withColumn("reason", F.lit("not_detected"))
    )
    return not_annotated.select(*K, "player", "reason").unionByName(not_in_roster).unionByName(not_detected)


# ----- sweeps ---------------------------------------------------------------------

def _frame_events(p: MatchPipeline) -> DataFrame:
    """One row per frame: first leg position and chunk, ball seq and time."""
    return p.pairs.groupBy(*K, F.col("ball.seq").alias("ball_seq")).agg(
        F.min("pos").alias("pos"),
        F.min(CHUNK).alias(CHUNK),
        F.min_by("seq", "pos").alias("seq"),
        F.first("ball.ts_ps").alias("ball_ts"),
        F.bool_or("interrupted").alias("interrupted"),
    )


def _sweep_scores(p: MatchPipeline, events: DataFrame, key: str) -> DataFrame:
    """Possession errors per (match period, setting) from per-setting events."""
    keys = [*K, key]
    updates = updates_from_events(events, keys)
    totals = possession_totals(updates, keys).select(*keys, "player", F.col("time_s").alias("detected_s"))
    t = p.tables
    ann = v.annotated_possession(t.annotation_lines, t.periods, t.aliases, t.players)
    errors = v.score(ann, totals, keys)
    per = v.error_totals(errors, keys)
    n_updates = updates.groupBy(*keys).agg(F.count("*").alias("n_updates"))
    return per.join(n_updates, keys, "left")


# Candidate clock delays for calibration: 0 s to 6 s in steps of 0.25 s.
DELAY_STEP_PS = PS_PER_SECOND // 4
DELAY_CANDIDATES = 25
GIVEN_DELAY = -1


def _frames_after(frames: DataFrame, pauses: DataFrame, chunk_rows: int) -> DataFrame:
    """``pauses`` with ``frame``: the first frame at or after ``target_seq``, as a struct.

    An as-of join: frames and pauses are walked together, backwards, in chunks of feed positions.
    """
    frame = F.struct("ball_seq", "pos", "seq", CHUNK, "ball_ts")
    both = frames.select(*K, F.col("ball_seq").alias("_at"), F.lit(1).alias("_typ"), frame.alias("frame")).unionByName(
        pauses.withColumn("_at", F.col("target_seq")).withColumn("_typ", F.lit(0)), allowMissingColumns=True
    ).withColumn("_part", chunk_of(F.col("_at"), chunk_rows))
    first = both.groupBy(*K, "_part").agg(F.min("frame").alias("_first"))
    first = carry(first, K, [("_later", "_first", "next")], "_part").select(*K, "_part", "_later")
    backwards = running(K, [F.col("_at").desc(), F.col("_typ").desc()], "_part")
    near = both.withColumn("_near", F.last("frame", ignorenulls=True).over(backwards)).where("_typ = 0")
    return near.join(first, [*K, "_part"]).select(*pauses.columns, F.coalesce("_near", "_later").alias("frame"))


def delay_scores(p: MatchPipeline) -> DataFrame:
    """Possession errors of every candidate delay (``cand``; ``GIVEN_DELAY`` is the stored one).

    Pairs, hits and frames are computed once.  A candidate only decides which hits fall into a
    pause, and the one frame at which each pause makes the last hitter forgotten.
    """
    t = p.tables
    keys = [*K, "cand"]
    cands = F.explode(F.array(*[F.lit(i) for i in [GIVEN_DELAY, *range(DELAY_CANDIDATES)]]))
    base = marker_events(t.annotation_lines, t.periods)
    per = t.periods.select(*K, "start_ps", "delay_ps")
    m = base.select(*K, "n", "sid", "clock_ps").withColumn("cand", cands).join(per, K, "inner")
    delay = F.when(F.col("cand") == GIVEN_DELAY, F.col("delay_ps")).otherwise(F.col("cand") * F.lit(DELAY_STEP_PS))
    m = m.select(*K, "cand", "n", "sid", (F.col("clock_ps") - delay + F.col("start_ps")).alias("ts_ps"))
    placed = cut_lineage(marker_targets(t.readings, t.periods, m, "cand", p.chunk_rows))
    # A pause lasts until the reading before which the next marker stands.
    until = F.lead("target_seq").over(Window.partitionBy(*keys).orderBy("target_seq", "n"))
    pauses = placed.withColumn("until_seq", until).where(F.col("sid") == PAUSE_SID).select(*keys, "target_seq", "until_seq")

    inside = lambda seq: F.coalesce(seq < F.col("until_seq"), F.lit(True))
    stopped = _frames_after(_frame_events(p), pauses, p.chunk_rows).where(
        F.col("frame").isNotNull() & inside(F.col("frame.ball_seq"))
    ).select(*keys, "frame.chunk", "frame.pos", "frame.seq", F.lit(None).cast("string").alias("who"), "frame.ball_ts")
    hits = p.hit_pairs.where("hit").select(
        *K, CHUNK, "pos", "seq", F.col("player").alias("who"),
        F.col("ball.ts_ps").alias("ball_ts"), F.col("ball.seq").alias("ball_seq"),
    ).withColumn("cand", cands)
    of_pause = pauses.select(*[F.col(k).alias(f"_{k}") for k in keys], "target_seq", "until_seq")
    paused = (F.col("ball_seq") >= F.col("target_seq")) & inside(F.col("ball_seq"))
    for k in keys:
        paused = paused & (F.col(k) == F.col(f"_{k}"))
    hits = hits.join(of_pause, paused, "left_anti").drop("ball_seq")
    return _sweep_scores(p, cut_lineage(stopped.unionByName(hits)), "cand")


def clock_delay_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interruption clock delay that minimises possession error, per match period."""
    scores = cut_lineage(delay_scores(MatchPipeline(spark, data_dir)))
    given = scores.where(F.col("cand") == GIVEN_DELAY).select(*K, F.col("total_error_s").alias("error_at_given_s"))
    cand_scores = scores.where(F.col("cand") != GIVEN_DELAY).withColumn(
        "delay_ps", F.col("cand") * F.lit(DELAY_STEP_PS)
    )
    best = cand_scores.groupBy(*K).agg(
        F.min_by(
            F.struct("delay_ps", "total_error_s", "n_players"),
            F.struct("total_error_s", "delay_ps"),
        ).alias("_b")
    )
    return best.join(given, K, "left").select(
        *K,
        F.col("_b.delay_ps").cast("bigint").alias("best_delay_ps"),
        F.col("_b.total_error_s").alias("best_error_s"),
        "error_at_given_s",
        F.col("_b.n_players").alias("n_players"),
    )


# Hit rule grid: acceleration thresholds in m/s^2 and distance thresholds in m.
SWEEP_ACC_MIN = (45, 50, 55, 60, 65)
SWEEP_DIST_MAX = (0.8, 1.0, 1.2)


def hit_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possession error for a grid of hit acceleration and distance thresholds.

    Pairs and interruption states are computed once; each pair is expanded only into the
    settings under which it is a hit.
    """
    p = MatchPipeline(spark, data_dir)
    settings = [(i, a, d) for i, (a, d) in enumerate((a, d) for a in SWEEP_ACC_MIN for d in SWEEP_DIST_MAX)]
    hp = p.hit_pairs
    hit_in = F.array_compact(
        F.array(
            *[
                F.when(
                    is_hit(F.col("ball.acc_um"), F.col("dist_sq"), a * 1_000_000, round((d * 1000) ** 2)),
                    F.lit(i),
                )
                for i, a, d in settings
            ]
        )
    )
    hits = hp.where(~F.col("interrupted")).select(
        *K, CHUNK, "pos", "seq", F.col("player").alias("who"), F.col("ball.ts_ps").alias("ball_ts"),
        F.explode(hit_in).alias("setting"),
    )
    all_settings = F.explode(F.array(*[F.lit(i) for i, _, _ in settings]))
    # The first frame of a pause makes the last hitter forgotten; the others change nothing.
    stopped = (
        lag_across_chunks(_frame_events(p), K, "pos", ["interrupted"])
        .where("interrupted AND NOT coalesce(prev_interrupted, false)")
        .select(*K, CHUNK, "pos", "seq", F.lit(None).cast("string").alias("who"), "ball_ts")
        .withColumn("setting", all_settings)
    )
    scores = _sweep_scores(p, stopped.unionByName(hits), "setting")
    grid = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(a)).alias("a"), F.lit(float(d)).alias("d")) for i, a, d in settings])
    lookup = F.filter(grid, lambda s: s["i"] == F.col("setting"))[0]
    return scores.select(
        *K,
        lookup["a"].alias("acc_min"),
        lookup["d"].alias("dist_max"),
        "n_players",
        "total_error_s",
        F.coalesce("n_updates", F.lit(0)).cast("bigint").alias("n_updates"),
    )


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per match period: team possession, shots, interruptions, error."""
    p = MatchPipeline(spark, data_dir)
    base = p.periods_with_readings().select(*K)
    team = detection._team_possession(p).groupBy(*K).agg(
        F.sum(F.when(F.col("team") == 1, F.col("time_s"))).alias("team1_s"),
        F.sum(F.when(F.col("team") == 2, F.col("time_s"))).alias("team2_s"),
    )
    shots = detection.shots_of(p).groupBy(*K).agg(
        F.count_if(F.col("team") == 1).alias("team1_shots"),
        F.count_if(F.col("team") == 2).alias("team2_shots"),
    )
    pauses = v.interruption_durations(p.markers, p.tables.annotation_lines, p.tables.periods)
    t = p.tables
    ann = v.annotated_possession(t.annotation_lines, t.periods, t.aliases, t.players)
    errors = v.error_totals(v.score(ann, _detected(p)))
    return (
        base.join(team, K, "left")
        .join(shots, K, "left")
        .join(pauses, K, "left")
        .join(errors, K, "left")
        .select(
            *K,
            F.coalesce("team1_s", F.lit(0.0)).alias("team1_s"),
            F.coalesce("team2_s", F.lit(0.0)).alias("team2_s"),
            F.coalesce("team1_shots", F.lit(0)).cast("bigint").alias("team1_shots"),
            F.coalesce("team2_shots", F.lit(0)).cast("bigint").alias("team2_shots"),
            F.coalesce("n_pauses", F.lit(0)).cast("bigint").alias("n_pauses"),
            F.coalesce("paused_s", F.lit(0.0)).alias("paused_s"),
            "total_error_s",
        )
    )


__all__ = [
    "annotated_possession",
    "annotation_catalog_job",
    "annotation_clock",
    "annotation_intervals",
    "annotation_marker_audit",
    "annotation_scan_job",
    "clock_delay_calibration",
    "hit_threshold_sweep",
    "interruption_durations",
    "match_report",
    "player_alias",
    "possession_error_total",
    "possession_log_validation",
    "possession_validation",
    "unmatched_annotation_players",
    "parse_annotation_clock",
]

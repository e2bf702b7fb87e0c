"""Scoring detected shots on goal against the shots that annotators noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import match_clock_ps
from touchline.functions.constants import PERIOD_KEY, PS_PER_SECOND
from touchline.operators import validation as v
from touchline.operators.matching import match_events
from touchline.plans.pipeline import MatchPipeline
from touchline.plans.published import PublishedFeedPipeline
from touchline.sources.annotations import annotation_catalog

K = list(PERIOD_KEY)
#: How far a noted shot may lie from the detected one.
SHOT_TOLERANCE_PS = 2 * PS_PER_SECOND


def noted_shots(p: MatchPipeline) -> DataFrame:
    """Shots that annotators noted, with the roster spelling of the player and the match clock."""
    lines, label = p.tables.shot_annotation_lines, " Shot on Goal"
    shots = v.clocked_lines(lines, p.tables.periods).where(
        F.col("event_name").endswith(label) & (F.col("clock_ps") <= F.col("cutoff_ps")))
    shots = shots.select(*K, F.expr(f"left(event_name, length(event_name) - {len(label)})").alias("name"), "clock_ps")
    names = v.resolve_names(shots.select("match_id", "name").distinct(), p.tables.aliases, p.tables.players)
    return shots.join(names.select("match_id", "name", "player"), ["match_id", "name"]).select(*K, "player", "clock_ps")


def shot_validation(spark: SparkSession, data_dir: str, tolerance_ps: int = SHOT_TOLERANCE_PS) -> DataFrame:
    """Detected shots on goal against the noted ones, per player with any, match and period.

    The shots are detected in ``shot_messages``.  A noted shot counts as matched when a detected
    one of the same player lies within the tolerance; each is matched once at most.  Periods
    without an annotation file are left out.
    """
    p = PublishedFeedPipeline(spark, data_dir, table="shot_messages")
    clock = match_clock_ps(F.col("ball.ts_ps"), F.col("start_ps"), F.col("delay_ps"))
    detected = p.shots.where("start").join(p.tables.periods, K).select(*K, F.col("shooter").alias("player"), clock.alias("clock_ps"))
    files = annotation_catalog(p.tables.shot_annotation_lines).select(*K).distinct()
    matched = match_events(noted_shots(p), detected.join(files, K, "left_semi"), [*K, "player"], tolerance_ps)
    error_ps = F.abs(F.col("noted_ps") - F.col("detected_ps"))
    return matched.groupBy(*K, "player").agg(
        F.count("noted_ps").alias("annotated"),
        F.count("detected_ps").alias("detected"),
        F.count(error_ps).alias("matched"),
        (F.sum(error_ps) / F.count(error_ps) / float(PS_PER_SECOND)).alias("mean_error_s"),
    )

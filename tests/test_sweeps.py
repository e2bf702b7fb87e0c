"""The keyed sweeps reproduce the direct scoring at the given settings."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from touchline.operators import validation as ops
from touchline.operators.prepare import interruption_events
from touchline.plans import validation as V
from touchline.plans.pipeline import MatchPipeline


def by_period(rows, col):
    return {(r.match_id, r.period): round(r[col], 6) for r in rows}


@pytest.fixture(scope="module")
def direct(spark, small_dir):
    return by_period(V.possession_error_total(spark, small_dir).collect(), "total_error_s")


def test_delay_calibration_at_the_given_delay(spark, small_dir, direct):
    cal = V.clock_delay_calibration(spark, small_dir).collect()
    assert by_period(cal, "error_at_given_s") == direct
    assert all(r.best_error_s <= r.error_at_given_s + 1e-9 for r in cal)


def test_threshold_sweep_at_the_hit_rule(spark, small_dir, direct):
    sweep = V.hit_threshold_sweep(spark, small_dir).where("acc_min = 55 and dist_max = 1.0").collect()
    assert by_period(sweep, "total_error_s") == direct


def test_candidate_delays_equal_direct_runs(spark, mid_dir):
    p = MatchPipeline(spark, mid_dir)
    t = p.tables
    scores = V.cut_lineage(V.delay_scores(p))
    for cand in (0, 3):
        moved = t.periods.withColumn("delay_ps", F.lit(cand * V.DELAY_STEP_PS))
        direct = MatchPipeline(spark, mid_dir, skip_misplaced=True)
        direct.markers = V.cut_lineage(interruption_events(t.annotation_lines, moved))
        annotated = ops.annotated_possession(t.annotation_lines, t.periods, t.aliases, t.players)
        want = ops.error_totals(ops.score(annotated, V._detected(direct))).collect()
        assert direct.prepared.failed.count() == 0
        assert by_period(scores.where(F.col("cand") == cand).collect(), "total_error_s") == by_period(want, "total_error_s") != {}


def test_first_frame_of_each_pause(spark):
    """Frames and pauses made up here, in chunks of three positions."""
    frames = [(1, 1, b, b - 1, b - 1, 0, 10 * b) for b in (2, 3, 9, 14)]
    frames = spark.createDataFrame(frames, "match_id bigint, period int, ball_seq bigint, pos bigint, seq bigint, chunk bigint, ball_ts bigint")
    pauses = spark.createDataFrame([(1, 1, at) for at in range(17)], "match_id bigint, period int, target_seq bigint")
    got = {r.target_seq: r.frame and r.frame.ball_seq for r in V._frames_after(frames, pauses, 3).collect()}
    assert got == {at: next((b for b in (2, 3, 9, 14) if b >= at), None) for at in range(17)}

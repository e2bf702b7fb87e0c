"""The live detector against the batch chain.

The streaming pairs, possession updates and shots must equal the batch operators over
the same feed for any split into micro-batches, and across a stop and restart.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from touchline.functions.constants import WIRE_FIELDS
from touchline.operators.align import any_null_value, pair_columns
from touchline.operators.possession import UPDATE_COLUMNS
from touchline.operators.shots import shot_log
from touchline.plans.pipeline import MatchPipeline
from touchline.plans.published import PublishedFeedPipeline
from touchline.sources.wire import encode_wire
from touchline.streaming import jobs as J
from touchline.streaming import source as S

PAIR_COLS = ["match_id", "period", "seq", "player", "leg", "ts_ps", "ball_seq", "ball_ts_ps", "ball_acc_um", "interrupted"]
SHOT_COLS = ["match_id", "period", "ball_seq", "ts_ps", "shooter", "x", "y", "z", "vel", "vx", "vy", "vz", "acc", "ax", "ay", "az"]


def streamed(run):
    pairs = J._kind(run, "pair").select(*PAIR_COLS)
    poss = J._kind(run, "possession").select(*UPDATE_COLUMNS)
    shots = J.analysis_rows(J._kind(run, "shot")).select(
        "match_id", "period", F.col("seq").alias("ball_seq"), "ts_ps", F.col("player").alias("shooter"), *SHOT_COLS[5:]
    )
    return pairs, poss, shots


@pytest.mark.parametrize("slices", [1, 6])
def test_live_detector_equals_batch_on_published_feed(spark, small_dir, odd_dir, slices):
    for data_dir in (small_dir, odd_dir):
        batch = PublishedFeedPipeline(spark, data_dir)
        run = J.LiveRun(spark, data_dir, slices=slices, files_per_batch=1)
        run.land()
        J.start_analysis(run, emit_pairs=True)
        pairs, poss, shots = streamed(run)
        assert rows_of(pairs, PAIR_COLS) == rows_of(pair_columns(batch.pairs), PAIR_COLS)
        assert rows_of(poss, UPDATE_COLUMNS) == rows_of(batch.updates, UPDATE_COLUMNS)
        assert rows_of(shots, SHOT_COLS) == rows_of(shot_log(batch.shots), SHOT_COLS)
        assert pairs.count() > 0


def published_readings(spark, data_dir):
    """The recorded feed of ``readings``, prepared and published as wire messages.

    The recorded feed has shots on goal, so this exercises the shot state of the live
    detector.  Offsets number the rows of each topic in order; ``seq`` is kept to map
    results back.
    """
    feed = MatchPipeline(spark, data_dir).prepared.public().where(~any_null_value())
    order = Window.orderBy("match_id", "period", "pos")
    return feed.select(
        F.row_number().over(order).cast("bigint").alias("offset"),
        F.format_string("match-%d-period-%d", "match_id", "period").alias("topic"),
        "match_id", "period",
        encode_wire(*[F.col(c) for c in WIRE_FIELDS]).alias("value"),
        F.current_timestamp().alias("published_at"),
        "seq",
    )


def test_live_detector_on_recorded_feed_with_restart(spark, mid_dir):
    msgs = published_readings(spark, mid_dir).cache()
    seq_of = {r.offset: r.seq for r in msgs.select("offset", "seq").collect()}
    batch = MatchPipeline(spark, mid_dir)
    want_poss = rows_of(batch.updates, UPDATE_COLUMNS)
    want_shots = rows_of(shot_log(batch.shots), SHOT_COLS)
    assert len(want_shots) > 0 and len(want_poss) > 0

    run = J.LiveRun(spark, mid_dir, slices=5, files_per_batch=1)
    m = msgs.drop("seq")
    run.land(0, 1, messages=m)
    J.start_analysis(run)
    run.land(2, None, messages=m)
    J.start_analysis(run)

    def back(rows, i):
        return sorted(tuple(seq_of.get(v, v) if j == i else v for j, v in enumerate(r)) for r in rows)

    got_poss = rows_of(J._kind(run, "possession").select(*UPDATE_COLUMNS), UPDATE_COLUMNS)
    got_shots = rows_of(streamed(run)[2], SHOT_COLS)
    assert back(got_poss, 2) == sorted(want_poss)
    assert back(got_shots, 2) == sorted(want_shots)
    msgs.unpersist()


def test_growing_text_logs_hold_each_line_once(spark, mid_dir):
    """Stopped and restarted, with its last batch written a second time as after a failure."""
    from touchline.sources.tables import Tables

    t = Tables(spark, mid_dir)
    run = J.LiveRun(spark, mid_dir, slices=4, files_per_batch=1)
    run.land(0, 1, messages=t.shot_messages)
    J.start_analysis(run, text_logs=True)
    run.land(2, None, messages=t.shot_messages)
    J.start_analysis(run, text_logs=True)
    last = max(p["batchId"] for p in run.progress)
    batch = spark.read.schema(J.OUTPUT_SCHEMA).parquet(run.path("sinks", "detector", f"batch={last:012d}"))
    text = run.path("sinks", "text")
    J.append_lines(J.log_lines(J.analysis_rows(batch), t.periods), text, last)

    lines = J.log_lines(J.analysis_result(run), t.periods)
    backfill = PublishedFeedPipeline(spark, mid_dir, table="shot_messages")
    assert lines.where("kind = 'shot'").count() == 2 * backfill.shots.count() > 0
    assert lines.where("kind = 'possession'").count() == 2 * backfill.updates.count() > 0
    want = {}
    for r in lines.orderBy("seq").collect():
        assert r.line.startswith(r.ts_field + "," + r.player + ",")
        want.setdefault((r.kind, r.time_format, r.match_id, r.period), []).append(r.line)
    for (kind, time_format, match_id, period), log in want.items():
        folder = os.path.join(text, f"kind={kind}", f"time_format={time_format}", f"match_id={match_id}", f"period={period}")
        files = sorted(glob.glob(os.path.join(folder, "*", "*.txt")))
        assert [line for f in files for line in open(f, encoding="utf-8").read().splitlines()] == log

    rates = J.pair_rates(run).where("detector = 'shots'").collect()
    assert {r.batch for r in rates} == {p["batchId"] for p in run.progress}
    taken = {p["batchId"]: (p["observedMetrics"]["detector_meter"]["pairs"], p["durationMs"]["triggerExecution"]) for p in run.progress}
    assert {r.batch: (r.pairs, round(r.seconds * 1000)) for r in rates} == taken
    assert all(r.pairs_per_s == pytest.approx(r.pairs / r.seconds) for r in rates) and sum(r.pairs for r in rates) > 0


def test_slices_hold_the_next_messages_of_every_topic(spark, tmp_path):
    # Made-up messages of five topics that follow each other in the feed.
    feed = spark.range(1000).selectExpr(
        "id AS offset", "concat('topic-', id div 200) AS topic", "id div 200 AS match_id", "1 AS period",
        "'' AS value", "current_timestamp() AS published_at")
    assert S.stage_feed(feed, str(tmp_path), slices=2, slice_rows=50) == 4
    got = spark.read.parquet(str(tmp_path)).groupBy("slice", "topic").agg(F.count("*").alias("n"), F.min("offset").alias("lo"))
    assert {tuple(r) for r in got.collect()} == {(s, f"topic-{t}", 50, 200 * t + 50 * s) for s in range(4) for t in range(5)}

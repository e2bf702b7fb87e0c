"""Rules that must hold to the letter: integers, misplaced markers, lateness within a match.

The rows are made up for the tests.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.functions import geometry
from touchline.operators import validation
from touchline.sources.wire import decode_frame
from touchline.streaming import jobs, topic_state


def test_line_breaks_are_no_part_of_integers(spark):
    good = ["4", "100", *["1"] * 11]
    lines = [",".join(good)] + [",".join([*good[:i], good[i] + "\n", *good[i + 1 :]]) for i in (0, 1, 12)]
    got = decode_frame(spark.createDataFrame(list(enumerate(lines)), "offset bigint, value string"), ["offset"])
    assert {r.offset: r.status for r in got.collect()} == {0: "ok", 1: "bad_field", 2: "bad_field", 3: "bad_field"}


def test_an_unreadable_time_does_not_shift_later_intervals(spark):
    """An annotation file made up for the test."""
    path = "oracle/match_1/Ball Possession/1st Half/Ann.csv"
    times = ["00:00:01", "00:0x:02", "00:00:05", "00:00:09", "00:01:00"]
    text = ["event_id;event_name;event_time_real;event_counter;comment", *[f"{i};Ann;{t};1;" for i, t in enumerate(times)]]
    lines = spark.createDataFrame([(path, i, x) for i, x in enumerate(text, start=1)], "path string, line_no int, line string")
    periods = spark.createDataFrame([(1, 1, 0, 0, 30 * 10**12)], "match_id bigint, period int, start_ps bigint, delay_ps bigint, cutoff_ps bigint")
    names = spark.createDataFrame([(1, "x", "y")], "match_id bigint, alias string, player string")
    args = lines, periods, names, names.select("match_id", "player")
    got = {r.n: (r.begin_ps, r.end_ps) for r in validation.annotation_intervals(*args).collect()}
    assert got == {1: (10**12, None), 2: (5 * 10**12, 9 * 10**12)}
    assert [r.annotated_s for r in validation.annotated_possession(*args).collect()] == [4.0]


def test_late_limit_loses_no_match(spark, mid_dir, tmp_path):
    """A second match whose clock lags far behind keeps its rows."""
    for name in ("sensors", "players", "periods"):
        table = spark.read.parquet(os.path.join(mid_dir, f"{name}.parquet"))
        table.unionByName(table.withColumn("match_id", F.col("match_id") + 1000)).write.parquet(str(tmp_path / f"{name}.parquet"))
    os.symlink(os.path.join(mid_dir, "goals.parquet"), tmp_path / "goals.parquet")
    feed = spark.read.parquet(os.path.join(mid_dir, "feed_messages.parquet"))
    second = feed.withColumn("match_id", F.col("match_id") + 1000).withColumn("offset", F.col("offset") + 10**9).withColumn("topic", F.concat(F.lit("second-"), "topic"))
    feed.unionByName(second).write.parquet(str(tmp_path / "feed_messages.parquet"))
    whole, limited = (f(spark, str(tmp_path)) for f in (jobs.live_match_analysis, jobs.stream_watermarked_analysis))
    rows = lambda df: sorted(map(tuple, df.select(*whole.columns).collect()), key=str)
    assert rows(limited) == rows(whole) and whole.where("match_id >= 1000").count() > 0


@pytest.mark.parametrize("far", [4_000_000_000, -(2**62)])
def test_a_reading_far_off_changes_only_its_own_pairs(spark, far):
    ball = {"x_mm": 26000, "y_mm": 100, "z_mm": 0}
    legs = spark.createDataFrame([(1, 26300, 500, -7), (2, far, 100, 0), (3, 26000 + 2**31, 100 + 2**31, far)],
                                 "seq int, x_mm bigint, y_mm bigint, z_mm bigint")
    d = geometry.distance_sq_mm(F.col("x_mm"), F.col("y_mm"), F.col("z_mm"), *[F.lit(v).cast("bigint") for v in ball.values()])
    got = {r.seq: r.d for r in legs.select("seq", d.alias("d")).collect()}
    assert got[1] == 300**2 + 400**2 and got[2] == pytest.approx((far - 26000.0) ** 2) and got[3] > 1e18
    rows = pd.DataFrame([dict(ball, acc_um=90_000_000)])
    pairs = legs.toPandas().assign(b=0)
    assert list(topic_state._hits(pairs, rows)) == [True, False, False]


def test_a_ball_of_impossible_speed_does_not_end_the_job(spark):
    box = geometry.GoalBox(1, 20000.0, 32000.0, 33900.0, 35600.0, 2400.0)
    balls = spark.createDataFrame([(1, 25_000_000, 10000), (2, 2**60, 10000), (3, 2**60, -10000)], "seq int, vel bigint, vy bigint")
    zero = F.lit(0).cast("bigint")
    on = geometry.on_target(box, F.lit(26000), F.lit(30000), zero, F.col("vel"), zero, F.col("vy"), zero)
    assert dict(balls.select("seq", on).collect()) == {1: True, 2: False, 3: False}

"""Pair player leg readings with the ball.

In a prepared feed, each leg reading is paired with the next in-field ball reading after
it (a forward as-of join without tolerance), and each such ball carries the interruption
state at that ball: paused when the last marker before it is a pause (a backward as-of
join).  All pairs sharing a ball form a *frame*.

Both as-of joins are chunked scans over ``(match_id, period, chunk)`` with carries from a
per-chunk summary, so no task holds a whole period and no pairwise join is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.constants import (
    BALL_SIDS,
    CONTROL_SIDS,
    DROPPED_SIDS,
    PAUSE_SID,
    PERIOD_KEY,
    VALUE_FIELDS,
)
from touchline.functions.geometry import distance_sq_mm, in_field, is_hit
from touchline.operators.chunks import CHUNK, carry, running
from touchline.sources.tables import sized_broadcast

K = list(PERIOD_KEY)

BALL_FIELDS = ("seq", "sid", "ts_ps", *VALUE_FIELDS)

PAIR_COLUMNS = [
    "match_id", "period", "seq", "player", "leg", "ts_ps", "x_mm", "y_mm", "z_mm",
    "ball_seq", "ball_sid", "ball_ts_ps", "ball_x_mm", "ball_y_mm", "ball_z_mm",
    "ball_vel_um", "ball_acc_um", "ball_vx", "ball_vy", "ball_vz", "interrupted",
]


def any_null_value() -> F.Column:
    cond = F.lit(False)
    for c in VALUE_FIELDS:
        cond = cond | F.col(c).isNull()
    return cond


def classify(feed: DataFrame, sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a prepared feed into usable rows (with ``role``, ``player``, ``leg``) and
    rejects (null fields or sensor ids that are neither control, ball nor rostered).

    Arm and referee sensors are dropped without being rejects.
    """
    roster = sized_broadcast(sensors.select("match_id", "sid", "player", "leg"))
    f = feed.where(~F.col("sid").isin(*DROPPED_SIDS)).join(roster, ["match_id", "sid"], "left")
    role = (
        F.when(F.col("sid").isin(*CONTROL_SIDS), F.lit("marker"))
        .when(F.col("sid").isin(*BALL_SIDS), F.lit("ball"))
        .when(F.col("player").isNotNull(), F.lit("leg"))
    )
    f = f.withColumn("role", role)
    bad = any_null_value() | F.col("role").isNull()
    usable = f.where(~bad)
    rejects = f.where(bad).withColumn(
        "reason", F.when(any_null_value(), F.lit("null_field")).otherwise(F.lit("unknown_sensor"))
    )
    return usable, rejects


def align(usable: DataFrame) -> DataFrame:
    """Pairs of a classified prepared feed.

    Returns one row per paired leg reading with ``pos`` and ``chunk`` of the leg reading,
    its position, the ball as a struct ``ball`` (all wire fields) and ``interrupted``.
    """
    is_marker = F.col("role") == "marker"
    is_ball = (F.col("role") == "ball") & in_field(F.col("x_mm"), F.col("y_mm"))
    rows = usable.select(
        *K, CHUNK, "pos", "role", "seq", "sid", "ts_ps", *VALUE_FIELDS, "player", "leg",
        is_ball.alias("_in_field_ball"),
    )
    # Backward as-of join within the chunk: the latest marker up to this row.
    flag = F.when(is_marker, F.col("sid") == PAUSE_SID)
    rows = rows.withColumn("_local_flag", F.last(flag, ignorenulls=True).over(running(K, ["pos"])))

    ball_struct = F.struct(*[F.col(c).alias(c) for c in BALL_FIELDS])
    summary = rows.groupBy(*K, CHUNK).agg(
        F.max_by(F.when(is_marker, F.col("sid") == PAUSE_SID), F.when(is_marker, F.col("pos"))).alias("_c_flag"),
        F.min_by(
            F.struct(ball_struct.alias("b"), F.col("_local_flag").alias("f")),
            F.when(F.col("_in_field_ball"), F.col("pos")),
        ).alias("_c_first_ball"),
    )
    summary = carry(summary, K, [("_flag_before", "_c_flag", "last")])
    summary = summary.withColumn(
        "_c_first_ball",
        F.when(
            F.col("_c_first_ball.b").isNotNull(),
            F.struct(
                F.col("_c_first_ball.b").alias("b"),
                F.coalesce("_c_first_ball.f", "_flag_before", F.lit(False)).alias("f"),
            ),
        ),
    )
    summary = carry(summary, K, [("_ball_after", "_c_first_ball", "next")]).select(
        *K, CHUNK, "_flag_before", "_ball_after"
    )

    rows = rows.join(summary, [*K, CHUNK], "inner")
    resolved = F.struct(
        ball_struct.alias("b"),
        F.coalesce("_local_flag", "_flag_before", F.lit(False)).alias("f"),
    )
    rows = rows.withColumn("_ball_here", F.when(F.col("_in_field_ball"), resolved))
    # Forward as-of join within the chunk: the first in-field ball after this row.
    after = (
        Window.partitionBy(*K, CHUNK)
        .orderBy(F.col("pos").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.where(F.col("_in_field_ball") | (F.col("role") == "leg"))
    nxt = F.coalesce(F.last("_ball_here", ignorenulls=True).over(after), F.col("_ball_after"))
    pairs = (
        rows.withColumn("_next", nxt)
        .where((F.col("role") == "leg") & F.col("_next").isNotNull())
        .select(
            *K, CHUNK, "pos", "seq", "player", "leg", "sid", "ts_ps", "x_mm", "y_mm", "z_mm",
            F.col("_next.b").alias("ball"),
            F.col("_next.f").alias("interrupted"),
        )
    )
    return pairs


def with_hits(pairs: DataFrame, acc_min_um=None, dist_sq_max=None) -> DataFrame:
    """Add ``dist_sq`` (mm^2) and ``hit`` to pairs."""
    d = distance_sq_mm(
        F.col("x_mm"), F.col("y_mm"), F.col("z_mm"),
        F.col("ball.x_mm"), F.col("ball.y_mm"), F.col("ball.z_mm"),
    )
    kwargs = {}
    if acc_min_um is not None:
        kwargs["acc_min_um"] = acc_min_um
    if dist_sq_max is not None:
        kwargs["dist_sq_max"] = dist_sq_max
    return pairs.withColumn("dist_sq", d).withColumn(
        "hit", is_hit(F.col("ball.acc_um"), F.col("dist_sq"), **kwargs)
    )


def pair_columns(pairs: DataFrame) -> DataFrame:
    """Pairs in their published flat layout."""
    return pairs.select(
        *K, "seq", "player", "leg", "ts_ps", "x_mm", "y_mm", "z_mm",
        F.col("ball.seq").alias("ball_seq"),
        F.col("ball.sid").alias("ball_sid"),
        F.col("ball.ts_ps").alias("ball_ts_ps"),
        F.col("ball.x_mm").alias("ball_x_mm"),
        F.col("ball.y_mm").alias("ball_y_mm"),
        F.col("ball.z_mm").alias("ball_z_mm"),
        F.col("ball.vel_um").alias("ball_vel_um"),
        F.col("ball.acc_um").alias("ball_acc_um"),
        F.col("ball.vx").alias("ball_vx"),
        F.col("ball.vy").alias("ball_vy"),
        F.col("ball.vz").alias("ball_vz"),
        "interrupted",
    )

"""The published feed as a stream, and the replay of a recorded feed into a landing folder.

The live jobs take any stream of wire messages ``(offset, topic, match_id, period, value,
published_at)``, such as a message queue or a folder of Parquet files.  Jobs that judge each
message by itself read the files of a recorded feed directly (``recorded_stream``).  Jobs with
state need each topic's messages in offset order.  For them a recorded feed is cut into slices,
each holding the next messages of every topic (``stage_feed``), and the slices are landed one
after the other (``land_slices``).  A micro-batch thus has work for as many tasks as there are
topics.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.arith import floor_div, trunc_div
from touchline.functions.constants import BALL_SIDS, CONTROL_SIDS, DROPPED_SIDS, PERIOD_KEY
from touchline.functions.geometry import in_field, load_goal_boxes
from touchline.operators.shots import attack_direction, ball_on_target
from touchline.sources.tables import Tables, cut_lineage, path_exists, sized_broadcast
from touchline.sources.wire import decode_frame

K = list(PERIOD_KEY)

MESSAGE_SCHEMA = (
    "offset bigint, topic string, match_id bigint, period int, value string, published_at timestamp_ntz"
)

#: Offsets of one topic in a slice.
SLICE_ROWS = 1 << 17

#: Landed bytes in a micro-batch: about four million messages, all of one topic at the worst.  The
#: number of files is no measure, as a slice has more and smaller files the more topics there are.
BATCH_BYTES = 1 << 28


def stage_feed(messages: DataFrame, stage_dir: str, slices: int = 1, slice_rows: int = SLICE_ROWS) -> int:
    """Write the messages once into ``stage_dir/slice=N``; returns the number of slices.

    Slice ``N`` holds the ``N``-th range of offsets of every topic.  There are ``slices`` of
    them, or more where a range would otherwise exceed ``slice_rows`` offsets.
    """
    bounds = cut_lineage(messages.groupBy("topic").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi")))
    span = bounds.agg(F.max(F.col("_hi") - F.col("_lo") + 1)).first()[0]
    if span is None:
        return 0
    rows = min(slice_rows, -(-span // slices))
    m = messages.join(sized_broadcast(bounds), "topic", "left").select(
        "offset", "topic", "match_id", F.col("period").cast("int").alias("period"), "value",
        F.col("published_at").cast("timestamp_ntz").alias("published_at"),
        F.coalesce(floor_div(F.col("offset") - F.col("_lo"), rows), F.lit(0)).alias("slice"),
    )
    m.repartition("slice", "topic").sortWithinPartitions("slice").write.mode("overwrite").partitionBy(
        "slice"
    ).parquet(stage_dir)
    return -(-span // rows)


def land_slices(spark: SparkSession, stage_dir: str, landing_dir: str, first: int, last: int) -> None:
    """Append staged slices ``first..last`` to the landing folder, in order.

    Each slice is one parallel job, in which all messages of a topic go to one file.  A file
    stream takes older files first, so it meets every topic in offset order.
    """
    for s in range(first, last + 1):
        part = os.path.join(stage_dir, f"slice={s}")
        if path_exists(spark, part):
            staged = spark.read.schema(MESSAGE_SCHEMA).parquet(part)
            staged.repartition("topic").write.mode("append").parquet(landing_dir)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed messages as a stream, oldest files first.

    A micro-batch takes files of ``BATCH_BYTES`` together, or ``files_per_batch`` files.
    """
    stream = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch is None:
        stream = stream.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing_dir)


def recorded_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stored message table as a stream, for jobs that need no order.

    ``path`` is a Parquet file or a folder of them; large files are read by several tasks.
    """
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path}*")


def only_new(stream: DataFrame, published: DataFrame, work_dir: str) -> DataFrame:
    """Keep only messages published after now: offsets above each topic's current end.

    ``published`` holds what is there already.  The end offsets are taken at the first start
    and stored in ``work_dir``, so that a restart misses nothing that arrived in between.
    """
    spark = stream.sparkSession
    if not path_exists(spark, os.path.join(work_dir, "_SUCCESS")):
        published.groupBy("topic").agg(F.max("offset").alias("_end")).write.mode("overwrite").parquet(work_dir)
    snap = sized_broadcast(spark.read.parquet(work_dir))
    return stream.join(snap, "topic", "left").where(
        F.col("_end").isNull() | (F.col("offset") > F.col("_end"))
    ).drop("_end")


def decoded(stream: DataFrame) -> DataFrame:
    """Decode each message; keeps ``value`` and adds ``status`` and the 13 typed fields."""
    m = stream.withColumn("period", F.col("period").cast("int"))
    return decode_frame(m, ["offset", "topic", "match_id", "period", "value"])


def usable(dec: DataFrame) -> DataFrame:
    return dec.where(F.col("status").isin("ok", "extra_fields"))


def rejects(dec: DataFrame) -> DataFrame:
    return dec.where(F.col("status").isin("short", "bad_field")).select("offset", "topic", "status", "value")


def detector_input(spark: SparkSession, data_dir: str, dec: DataFrame) -> DataFrame:
    """Decoded rows ready for the live detector.

    Arm and referee sensors and unknown ids are left out; every row gets its role, leg
    rows their player, leg and attacking goal, in-field ball rows their on-target flags.
    """
    t = Tables(spark, data_dir)
    roster = sized_broadcast(t.sensors.select("match_id", "sid", "player", "leg"))
    goals = sized_broadcast(
        cut_lineage(attack_direction(t.players, t.periods).select(*K, "player", "goal"))
    )
    boxes = load_goal_boxes(t.goals)
    rows = (
        usable(dec).where(~F.col("sid").isin(*DROPPED_SIDS))
        .join(roster, ["match_id", "sid"], "left")
        .join(goals, [*K, "player"], "left")
    )
    role = (
        F.when(F.col("sid").isin(*CONTROL_SIDS), F.lit("marker"))
        .when(F.col("sid").isin(*BALL_SIDS), F.lit("ball"))
        .when(F.col("player").isNotNull(), F.lit("leg"))
    )
    ball = F.struct(*[F.col(c).alias(c) for c in ("x_mm", "y_mm", "z_mm", "vel_um", "vx", "vy", "vz")])
    is_ball = F.col("sid").isin(*BALL_SIDS)
    field = is_ball & in_field(F.col("x_mm"), F.col("y_mm"))
    on = ball_on_target(ball, boxes)
    return rows.withColumn("role", role).where(F.col("role").isNotNull()).select(
        *K, "offset", "sid", "ts_ps", "x_mm", "y_mm", "z_mm", "vel_um", "acc_um",
        "vx", "vy", "vz", "ax", "ay", "az", "role",
        field.alias("in_field"), "player", "leg", F.col("goal").cast("int").alias("goal"),
        (field & on.get(1, F.lit(False))).alias("on1"),
        (field & on.get(2, F.lit(False))).alias("on2"),
    )


def event_time(ts_ps: Column) -> Column:
    """Event time of a sensor timestamp: ``ts_ps div 10^6`` microseconds after the epoch."""
    return F.timestamp_micros(trunc_div(ts_ps, 10**6))

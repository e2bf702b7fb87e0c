"""Text logs of the live analysis, growing with every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.constants import PERIOD_KEY
from touchline.sources.logs import possession_lines, shot_lines

K = list(PERIOD_KEY)
LOG_KEY = ["kind", "time_format", *K]


def log_lines(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Two lines for every row of the live analysis: with raw sensor time, and with clock labels."""
    poss = possession_lines(rows.where(F.col("kind") == "possession"), periods, keep=("player", "time_ps", "hits"))
    shots = shot_lines(
        rows.where(F.col("kind") == "shot").withColumnsRenamed({"seq": "ball_seq", "player": "shooter"}), periods)
    shots = shots.withColumnsRenamed({"ball_seq": "seq", "shooter": "player"}).drop("ts_field")
    both = poss.withColumn("kind", F.lit("possession")).unionByName(
        shots.withColumn("kind", F.lit("shot")), allowMissingColumns=True)
    lines = F.array(*[F.struct(F.lit(f).alias("time_format"), F.col(f"line_{f}").alias("line")) for f in ("standard", "label")])
    return both.select("*", F.inline(lines)).select(
        *LOG_KEY, "seq", F.substring_index("line", ",", 1).alias("ts_field"), "player", "time_ps", "hits", "line")


def append_lines(lines: DataFrame, out_dir: str, batch_id: int) -> None:
    """Add one micro-batch to the logs, a folder for each kind, time format, match and period.

    A log is the text of its folder's files in the order of their paths.  Each batch has a folder of
    its own in every log, which it replaces when it is repeated after a failure, so that no line is
    lost or written twice.
    """
    order = [*LOG_KEY, "seq"]
    n = max(1, lines.sparkSession.sparkContext.defaultParallelism)
    batch = F.format_string("%012d", F.lit(batch_id)).alias("batch")
    lines.repartitionByRange(n, *order).sortWithinPartitions(*order).select(*LOG_KEY, batch, F.col("line").alias("value")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LOG_KEY, "batch").text(out_dir)

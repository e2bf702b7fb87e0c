"""A running scan of the feed's topics, one micro-batch after the other.

For every row, in offset order within its topic, the scan adds the timestamp of the row before
(``prev_ts``), the largest timestamp of all earlier rows (``max_before``) and that of the topic's
first row (``first_ts``).  A topic's rows are cut into chunks of offsets, so a busy topic keeps
many tasks at work.  What earlier micro-batches leave behind is one row for each topic, which
stands before the chunks of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.constants import DEFAULT_CHUNK_ROWS, PERIOD_KEY
from touchline.operators.chunks import CHUNK, before_current, carry, chunk_of

K = list(PERIOD_KEY)

STATE_SCHEMA = "match_id bigint, period int, first_ts bigint, last_ts bigint, max_ts bigint, last_offset bigint"


def scan_batch(batch: DataFrame, state: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """The scanned rows of a micro-batch, and the state of all topics after it.

    ``batch`` holds ``match_id, period, offset, ts_ps`` and any other columns, ``state`` what the
    micro-batch before returned (``STATE_SCHEMA``).  Writing the new state fails if a row arrives
    after one with a higher offset of its topic.
    """
    rows = batch.withColumn(CHUNK, chunk_of(F.col("offset"), chunk_rows))
    chunks = rows.groupBy(*K, CHUNK).agg(
        F.min_by("ts_ps", "offset").alias("first_ts"), F.max_by("ts_ps", "offset").alias("last_ts"),
        F.max("ts_ps").alias("max_ts"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
    )
    # The state has no chunk number, which sorts it first.
    parts = carry(chunks.unionByName(state, allowMissingColumns=True), K, [
        ("_prev", "last_ts", "last"), ("_high", "max_ts", "max"), ("_end", "last_offset", "max")])
    parts = parts.withColumn("_first", F.first("first_ts").over(Window.partitionBy(*K).orderBy(CHUNK)))

    earlier = before_current(K, ["offset"])
    scanned = rows.join(parts.select(*K, CHUNK, "_prev", "_high", "_first"), [*K, CHUNK]).select(
        *batch.columns,
        F.coalesce(F.last("ts_ps").over(earlier), "_prev").alias("prev_ts"),
        F.greatest(F.max("ts_ps").over(earlier), "_high").alias("max_before"),
        F.col("_first").alias("first_ts"),
    )
    misplaced = F.raise_error(F.format_string(
        "match %d, period %d: offset %d arrived after %d", *K, "first_offset", "_end")).cast("bigint")
    after = parts.withColumn("last_offset", F.when(F.col("first_offset") <= F.col("_end"), misplaced).otherwise(F.col("last_offset")))
    return scanned, after.groupBy(*K).agg(
        F.first("_first").alias("first_ts"), F.max_by("last_ts", "last_offset").alias("last_ts"),
        F.max("max_ts").alias("max_ts"), F.max("last_offset").alias("last_offset"))

"""Batch detection over the published feed.

The live jobs read wire messages, as those of ``feed_messages`` or ``shot_messages``; this pipeline applies the same
rules to the whole table at once with the chunked batch operators, the message offset
taking the place of the arrival position.  It is the batch backfill of the live
analysis: its pairs, possession updates and shots equal what the live jobs emit.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.constants import DEFAULT_CHUNK_ROWS, VALUE_FIELDS
from touchline.operators.chunks import CHUNK, chunk_of
from touchline.operators.prepare import PreparedFeed
from touchline.plans.pipeline import MatchPipeline
from touchline.sources.wire import decode_messages


class PublishedFeedPipeline(MatchPipeline):
    """``MatchPipeline`` whose feed is the decoded wire messages, in offset order."""

    def __init__(self, spark: SparkSession, data_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                 materialize: bool = True, table: str = "feed_messages"):
        self.table = table
        super().__init__(spark, data_dir, chunk_rows=chunk_rows, materialize=materialize)

    @cached_property
    def prepared(self) -> PreparedFeed:
        dec = decode_messages(getattr(self.tables, self.table)).where(F.col("status").isin("ok", "extra_fields"))
        rows = dec.select(
            "match_id", "period",
            chunk_of(F.col("offset"), self.chunk_rows).alias(CHUNK),
            F.col("offset").alias("pos"),
            F.lit("reading").alias("kind"),
            F.col("offset").alias("seq"),
            "sid", "ts_ps", *VALUE_FIELDS,
        )
        empty = rows.limit(0)
        return PreparedFeed(self._keep(rows), empty, empty, self.chunk_rows)


def live_analysis_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live analysis output (possession and shot rows) recomputed in batch.

    Same rows and layout as the live match analysis over the whole published feed, for
    re-running a day's feed after a rule change without replaying it through a stream.
    """
    from touchline.operators.shots import si_columns

    p = PublishedFeedPipeline(spark, data_dir)
    nulls = {c: F.lit(None).cast("double") for c in ("x", "y", "z", "vel", "vx", "vy", "vz", "acc", "ax", "ay", "az")}
    poss = p.updates.select(
        F.lit("possession").alias("kind"), "match_id", "period", "seq", "ts_ps", "player",
        "time_ps", "hits", *[v.alias(k) for k, v in nulls.items()],
    )
    shots = p.shots.select(
        F.lit("shot").alias("kind"), "match_id", "period", F.col("ball_seq").alias("seq"),
        F.col("ball.ts_ps").alias("ts_ps"), F.col("shooter").alias("player"),
        F.lit(None).cast("bigint").alias("time_ps"), F.lit(None).cast("bigint").alias("hits"),
        *si_columns(F.col("ball")),
    )
    return poss.unionByName(shots)

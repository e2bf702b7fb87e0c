"""Live jobs: Structured Streaming queries over the published feed.

Each job streams the stored ``feed_messages`` table until all of it is processed
(``availableNow``) and returns the sink's contents.  Jobs with state per topic first replay the
table into a landing folder, so that each topic arrives in order (see ``source``).  A deployment
gives ``LiveRun`` its own stream of messages as ``source``, and sets ``live`` for a query that
goes on with a processing-time trigger.

All folders lie under the session's ``spark.checkpoint.dir`` (``tables.work_dir``).
Sinks are exactly-once: Parquet file sinks commit through their own log, and
``foreachBatch`` sinks write each micro-batch to a folder named by its batch id, so a
batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from touchline.functions.clock import seconds
from touchline.functions.constants import CONTROL_SIDS, PAUSE_SID, PERIOD_KEY, PS_PER_SECOND, WIRE_FIELDS
from touchline.functions.arith import floor_div
from touchline.sources.tables import Tables, list_dir, path_exists, ship_package, work_dir
from touchline.streaming import source as S
from touchline.streaming import topic_scan
from touchline.streaming.rates import METER, RATE_SCHEMA, RateLog
from touchline.streaming.text_logs import append_lines, log_lines
from touchline.streaming.topic_state import BALL_VALUES, OUTPUT_SCHEMA, STATE_SCHEMA, detector

K = list(PERIOD_KEY)

# Live checkpoint cadence: one micro-batch, and so one state checkpoint, every 5 seconds.
LIVE_TRIGGER = "5 seconds"

# More leg readings than a topic brings in the ten seconds that they may wait for a ball.
MAX_WAITING = 1 << 18

ANALYSIS_COLUMNS = [
    "kind", "match_id", "period", "seq", "ts_ps", "player", "time_ps", "hits",
    "x", "y", "z", "vel", "vx", "vy", "vz", "acc", "ax", "ay", "az",
]


@dataclass
class LiveRun:
    """The source and the folders (landing, checkpoints and sinks) of one live run.

    ``source`` is any streaming DataFrame of wire messages; without one the landing is read.
    """

    spark: SparkSession
    data_dir: str
    root: str = ""
    slices: int = 4
    files_per_batch: int | None = None
    live: bool = False
    source: DataFrame | None = None
    progress: list = field(default_factory=list)
    _slices: int | None = field(default=None, repr=False)

    def __post_init__(self):
        ship_package(self.spark)
        if not self.root:
            self.root = work_dir(self.spark, "live")

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def landing(self) -> str:
        return self.path("landing")

    def land(self, first_slice: int = 0, last_slice: int | None = None, messages: DataFrame | None = None) -> int:
        """Replay the stored feed, or other messages, or some of their slices, into the landing.

        The messages are staged once per run; returns the number of the last slice landed.
        """
        if self._slices is None:
            msgs = Tables(self.spark, self.data_dir).feed_messages if messages is None else messages
            self._slices = S.stage_feed(msgs, self.path("staged"), self.slices)
        last = self._slices - 1 if last_slice is None else min(last_slice, self._slices - 1)
        S.land_slices(self.spark, self.path("staged"), self.landing, first_slice, last)
        return last

    def stream(self) -> DataFrame:
        if self.source is not None:
            return self.source
        return S.feed_stream(self.spark, self.landing, self.files_per_batch)

    def run(self, writer, name: str, metered: bool = False):
        """Start a query from its writer and, unless live, wait until the landing is drained.

        With ``metered`` the pairs a second of each micro-batch are stored (see ``pair_rates``).
        """
        full_name = f"{name}_{os.path.basename(self.root)}"
        writer = writer.option("checkpointLocation", self.path("checkpoints", name)).queryName(full_name)
        rates = RateLog(self.spark, self.path("sinks", "rates", name), full_name) if metered else None
        if rates:
            self.spark.streams.addListener(rates)
        if self.live:
            return writer.trigger(processingTime=LIVE_TRIGGER).start()
        q = writer.trigger(availableNow=True).start()
        try:
            q.awaitTermination()
            self.progress.extend(q.recentProgress)
            if rates and q.lastProgress:
                rates.wait_for(q.lastProgress.batchId)
        finally:
            if rates:
                self.spark.streams.removeListener(rates)
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {name} failed: {q.exception()}")
        return q

    def read(self, *parts: str, schema: str | None = None) -> DataFrame:
        r = self.spark.read
        if schema:
            r = r.schema(schema)
        return r.parquet(self.path(*parts))


def _fresh(spark: SparkSession, data_dir: str, **kw) -> LiveRun:
    run = LiveRun(spark, data_dir, **kw)
    run.land()
    return run


def _direct(spark: SparkSession, data_dir: str) -> LiveRun:
    """A run on the stored messages themselves, for jobs that need no order."""
    path = Tables(spark, data_dir).path("feed_messages")
    return LiveRun(spark, data_dir, source=S.recorded_stream(spark, path))


def _file_sink(df: DataFrame, run: LiveRun, name: str, partition_by: list[str] | None = None):
    w = df.writeStream.format("parquet").option("path", run.path("sinks", name)).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return run.run(w, name)


# ---------------------------------------------------------------- feed and decoding


def stream_feed_source(spark: SparkSession, data_dir: str, period: int = 1, from_earliest: bool = True) -> DataFrame:
    """The wire lines of one period's topics as a stream, unchanged.

    ``from_earliest`` reads everything already published; otherwise only messages
    published after the query starts.
    """
    run = _direct(spark, data_dir)
    s = run.stream()
    if not from_earliest:
        s = S.only_new(s, Tables(spark, data_dir).feed_messages, run.path("start_offsets"))
    out = s.where(F.col("period") == period).select("offset", "topic", "value")
    _file_sink(out, run, "feed_source")
    return run.read("sinks", "feed_source", schema="offset bigint, topic string, value string")


def stream_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable wire lines diverted to their own sink."""
    run = _direct(spark, data_dir)
    _file_sink(S.rejects(S.decoded(run.stream())), run, "rejects")
    return run.read("sinks", "rejects", schema="offset bigint, topic string, status string, value string")


INGEST_SCHEMA = (
    "offset bigint, match_id bigint, period int, "
    + ", ".join(f"{c} bigint" for c in WIRE_FIELDS)
    + ", extra boolean"
)


def start_ingest(run: LiveRun):
    """Two exactly-once queries on the feed: typed rows by match and period, and quarantine."""
    dec = S.decoded(run.stream())
    typed = S.usable(dec).select(
        "offset", "match_id", "period", *WIRE_FIELDS, (F.col("status") == "extra_fields").alias("extra")
    )
    q1 = _file_sink(typed, run, "readings", partition_by=["match_id", "period"])
    q2 = _file_sink(S.rejects(dec), run, "quarantine")
    return q1, q2


def live_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings table of the whole published feed, each offset exactly once."""
    run = _direct(spark, data_dir)
    start_ingest(run)
    return run.read("sinks", "readings").select(*[c.split(" ")[0] for c in INGEST_SCHEMA.split(", ")])


# ---------------------------------------------------------------- per-topic scans


def _scan(run: LiveRun, name: str, result: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """What ``result`` makes of the scanned rows of each micro-batch (see ``topic_scan``).

    The topics' state is a small table, with a version for each micro-batch.  One that is repeated
    after a failure starts from the same version and replaces its own output.
    """
    spark = run.spark
    sink, states = run.path("sinks", name), run.path("state", name)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            before = spark.read.schema(topic_scan.STATE_SCHEMA).parquet(os.path.join(states, f"v={batch_id - 1:012d}"))
        else:
            before = spark.createDataFrame([], topic_scan.STATE_SCHEMA)
        batch.persist()
        try:
            scanned, after = topic_scan.scan_batch(batch, before)
            after.write.mode("overwrite").parquet(os.path.join(states, f"v={batch_id:012d}"))
            result(scanned).write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id:012d}"))
        finally:
            batch.unpersist()

    rows = S.usable(S.decoded(run.stream())).select(*K, "offset", "sid", "ts_ps")
    run.run(rows.writeStream.foreachBatch(write).outputMode("append"), name)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch bigint").parquet(sink).drop("batch")


def stream_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings with event time and a lateness flag; nothing is dropped."""
    late = F.coalesce(F.col("ts_ps") <= F.col("max_before"), F.lit(False))
    return _scan(
        _fresh(spark, data_dir), "event_time",
        lambda rows: rows.select("offset", *K, "sid", "ts_ps", S.event_time(F.col("ts_ps")).alias("event_time"), late.alias("late")),
        "offset bigint, match_id bigint, period int, sid bigint, ts_ps bigint, event_time timestamp, late boolean",
    )


def stream_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed rows whose timestamp does not rise strictly over the previous row."""
    prev = F.coalesce(F.col("prev_ts"), F.lit(0))
    return _scan(
        _fresh(spark, data_dir), "order_audit",
        lambda rows: rows.where(F.col("ts_ps") <= prev).select(
            "offset", *K, "sid", "ts_ps", prev.alias("prev_ts_ps"), (prev - F.col("ts_ps")).alias("back_ps")),
        "offset bigint, match_id bigint, period int, sid bigint, ts_ps bigint, prev_ts_ps bigint, back_ps bigint",
    )


def stream_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per one-second bucket of sensor time since each topic's first row.

    Each micro-batch appends its own counts; the current profile is their sum.
    """
    bucket = floor_div(F.col("ts_ps") - F.col("first_ts"), PS_PER_SECOND) + 1
    counts = _scan(
        _fresh(spark, data_dir), "rate_profile",
        lambda rows: rows.groupBy(*K, bucket.alias("bucket")).agg(F.count("*").alias("n")),
        "match_id bigint, period int, bucket bigint, n bigint",
    )
    return counts.groupBy(*K, "bucket").agg(F.sum("n").alias("n"))


def stream_interruption_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current paused or live state of every topic, kept as markers stream in."""
    run = _direct(spark, data_dir)
    markers = S.usable(S.decoded(run.stream())).where(F.col("sid").isin(*CONTROL_SIDS))
    last = F.struct(F.col("offset").alias("offset"), F.col("sid").alias("sid"), F.col("ts_ps").alias("ts_ps"))
    state = markers.groupBy(*K).agg(
        F.max(last).alias("last"),
        F.count_if(F.col("sid") == PAUSE_SID).alias("n_pauses"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            *K,
            (F.col("last.sid") == PAUSE_SID).alias("paused"),
            F.col("n_pauses").cast("bigint").alias("n_pauses"),
            F.col("last.ts_ps").alias("last_marker_ts_ps"),
            F.col("last.offset").alias("last_offset"),
        ).write.mode("overwrite").parquet(run.path("sinks", "interruption_state", f"v={batch_id:012d}"))

    run.run(state.writeStream.foreachBatch(write).outputMode("complete"), "interruption_state")
    return _latest_version(run, "interruption_state")


def _latest_version(run: LiveRun, name: str) -> DataFrame:
    """The newest complete snapshot of an always-current table."""
    p = run.path("sinks", name)
    versions = sorted(d for d in list_dir(run.spark, p) if d.startswith("v="))
    if not versions:
        raise RuntimeError(f"no snapshot of {name} was written")
    return run.spark.read.parquet(os.path.join(p, versions[-1]))


# ---------------------------------------------------------------- the live detector


def detector_stream(run: LiveRun, emit_pairs: bool = False, max_waiting: int | None = None,
                    max_late_ps: int | None = None, max_wait_ps: int | None = None,
                    idle_ms: int | None = None) -> DataFrame:
    """The live detector's output rows (pairs, possession, shots, meters) as a stream.

    ``idle_ms`` drops the state of silent topics.  Such a query looks for them without end, so
    it is for runs that are stopped by hand, not for working off what is there.
    """
    rows = S.detector_input(run.spark, run.data_dir, S.decoded(run.stream()))
    # A watermark would be shared by all topics, whose sensor clocks are unrelated.
    timeout = GroupStateTimeout.NoTimeout if idle_ms is None else GroupStateTimeout.ProcessingTimeTimeout
    out = rows.groupBy(*K).applyInPandasWithState(
        detector(emit_pairs=emit_pairs, max_waiting=max_waiting, max_late_ps=max_late_ps,
                 max_wait_ps=max_wait_ps, idle_ms=idle_ms),
        OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout,
    )
    # Pairs consumed per batch, visible as observed metrics in every query progress.
    return out.observe(
        METER,
        F.coalesce(F.sum(F.when(F.col("kind") == "meter", F.col("n"))), F.lit(0)).alias("pairs"),
    )


def _si(c: str) -> F.Column:
    scale = {"x_mm": 1e3, "y_mm": 1e3, "z_mm": 1e3, "vel_um": 1e6, "acc_um": 1e6}.get(c, 1e4)
    v = F.greatest(F.col(c), F.lit(0)) if c == "z_mm" else F.col(c)
    return v / F.lit(scale)


_SI_NAMES = {"x_mm": "x", "y_mm": "y", "z_mm": "z", "vel_um": "vel", "acc_um": "acc"}


def analysis_rows(out: DataFrame) -> DataFrame:
    """Possession and shot rows in the live log layout (unused columns null)."""
    si = [
        F.when(F.col("kind") == "shot", _si(c)).alias(_SI_NAMES.get(c, c)) for c in BALL_VALUES
    ]
    cols = dict(zip([_SI_NAMES.get(c, c) for c in BALL_VALUES], si))
    return out.where(F.col("kind").isin("possession", "shot")).select(
        "kind", *K, "seq", "ts_ps", "player", "time_ps", "hits",
        *[cols[c] for c in ANALYSIS_COLUMNS[8:]],
    )


def start_analysis(run: LiveRun, emit_pairs: bool = False, max_waiting: int | None = None,
                   max_late_ps: int | None = None, name: str = "analysis", keep_totals: bool = False,
                   text_logs: bool = False, max_wait_ps: int | None = None, idle_ms: int | None = None):
    """The live match analysis: one stateful query whose batches go to their sinks.

    Per micro-batch the detector's rows are written once, split by kind into the pairs
    (when asked), the possession log, the shot log and the pair meters.  With
    ``keep_totals`` the always-current possession totals table also gets a new snapshot,
    built from the previous one and this batch's possession rows as written.  With
    ``text_logs`` the batch's possession and shot rows are also appended as text log lines,
    with raw sensor timestamps and with match-clock labels (``sinks/text``, see ``text_logs``).
    """
    spark = run.spark
    out = detector_stream(run, emit_pairs, max_waiting, max_late_ps, max_wait_ps, idle_ms)
    sinks = run.path("sinks")
    periods = Tables(spark, run.data_dir).periods

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(sinks, "detector", f"batch={batch_id:012d}")
        batch.write.mode("overwrite").partitionBy("kind").parquet(folder)
        if keep_totals or text_logs:
            written = spark.read.schema(OUTPUT_SCHEMA).parquet(folder)
        if keep_totals:
            _write_totals(spark, written.where(F.col("kind") == "possession"), sinks, batch_id)
        if text_logs:
            append_lines(log_lines(analysis_rows(written), periods), os.path.join(sinks, "text"), batch_id)

    return run.run(out.writeStream.foreachBatch(write).outputMode("append"), name, metered=True)


def pair_rates(run: LiveRun, name: str = "analysis") -> DataFrame:
    """Pairs, seconds and pairs a second of each micro-batch, for both detectors."""
    path = run.path("sinks", "rates", name)
    if not path_exists(run.spark, path):
        return run.spark.createDataFrame([], "detector string, " + RATE_SCHEMA).drop("query")
    rates = run.spark.read.schema(RATE_SCHEMA).parquet(path)
    return rates.select(F.explode(F.array(F.lit("possession"), F.lit("shots"))).alias("detector"), "batch", "pairs", "seconds", "pairs_per_s")


def _write_totals(spark: SparkSession, updates: DataFrame, sinks: str, batch_id: int) -> None:
    latest = updates.groupBy(*K, "player").agg(
        F.max_by(F.struct("time_ps", "hits", F.col("seq").alias("last_seq")), F.col("seq")).alias("t")
    ).select(*K, "player", "t.time_ps", "t.hits", "t.last_seq")
    prev_path = os.path.join(sinks, "totals", f"v={batch_id - 1:012d}")
    if batch_id > 0:  # a lost snapshot fails here instead of starting the totals anew
        prev = spark.read.parquet(prev_path).select(*K, "player", "time_ps", "hits", "last_seq")
        latest = prev.unionByName(latest).groupBy(*K, "player").agg(
            F.max_by(F.struct("time_ps", "hits", "last_seq"), F.col("last_seq")).alias("t")
        ).select(*K, "player", "t.time_ps", "t.hits", "t.last_seq")
    latest.write.mode("overwrite").parquet(os.path.join(sinks, "totals", f"v={batch_id:012d}"))


def _kind(run: LiveRun, kind: str) -> DataFrame:
    """The rows of one kind that the detector wrote over all micro-batches."""
    p = run.path("sinks", "detector")
    schema = OUTPUT_SCHEMA + ", batch bigint"
    if not path_exists(run.spark, p):
        return run.spark.createDataFrame([], schema).drop("batch")
    return run.spark.read.schema(schema).parquet(p).where(F.col("kind") == kind).drop("batch")


def analysis_result(run: LiveRun) -> DataFrame:
    both = _kind(run, "possession").unionByName(_kind(run, "shot"))
    return analysis_rows(both).select(*ANALYSIS_COLUMNS)


def live_match_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possession log and shot log of every topic, produced live from the published feed.

    Undecodable lines go to a rejects sink by a second query on the same feed.
    """
    run = _fresh(spark, data_dir)
    _file_sink(S.rejects(S.decoded(run.stream())), run, "rejects")
    start_analysis(run)
    return analysis_result(run)


def live_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possession and shot logs of a streamed feed as text lines, in both time formats.

    The feed is ``shot_messages``.  The logs themselves grow with every micro-batch under the run's
    ``sinks/text``; the result lists the same lines with what they were made from.
    """
    run = LiveRun(spark, data_dir)
    t = Tables(spark, data_dir)
    run.land(messages=t.shot_messages)
    start_analysis(run, text_logs=True)
    return log_lines(analysis_result(run), t.periods)


def stream_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live pairs of leg readings with their next in-field ball."""
    run = _fresh(spark, data_dir)
    start_analysis(run, emit_pairs=True)
    return _kind(run, "pair").select(
        *K, "seq", "player", "leg", "ts_ps", "ball_seq", "ball_ts_ps", "ball_acc_um", "interrupted"
    )


def stream_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live running possession updates per player."""
    run = _fresh(spark, data_dir)
    start_analysis(run)
    return _kind(run, "possession").select(*K, "seq", "ts_ps", "player", "time_ps", "hits")


def stream_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live shot-on-goal ball rows."""
    run = _fresh(spark, data_dir)
    start_analysis(run)
    s = analysis_rows(_kind(run, "shot"))
    return s.select(
        *K, F.col("seq").alias("ball_seq"), "ts_ps", F.col("player").alias("shooter"),
        "x", "y", "z", "vel", "vx", "vy", "vz", "acc", "ax", "ay", "az",
    )


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs consumed by each live detector per topic; ``pair_rates`` has them by the second."""
    run = _fresh(spark, data_dir)
    start_analysis(run)
    m = _kind(run, "meter").groupBy(*K).agg(F.sum("n").cast("bigint").alias("pairs"))
    return m.select(F.explode(F.array(F.lit("possession"), F.lit("shots"))).alias("detector"), *K, "pairs")


def stream_possession_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The always-current possession totals table after the whole feed."""
    run = _fresh(spark, data_dir)
    start_analysis(run, keep_totals=True)
    t = _latest_version(run, "totals")
    return t.select(*K, "player", "time_ps", seconds(F.col("time_ps")).alias("time_s"), "hits", "last_seq")


def stream_watermarked_analysis(spark: SparkSession, data_dir: str,
                                max_late_ps: int = 10 * PS_PER_SECOND) -> DataFrame:
    """Live possession and shots without very late readings.

    Readings more than ``max_late_ps`` behind the newest of their own topic are discarded.
    ``start_analysis`` can also drop the state of topics that have fallen silent (``idle_ms``).
    """
    run = _fresh(spark, data_dir)
    start_analysis(run, max_late_ps=max_late_ps)
    return analysis_result(run)


def stream_bounded_wait_alignment(spark: SparkSession, data_dir: str, max_waiting: int = MAX_WAITING,
                                  max_wait_ps: int = 10 * PS_PER_SECOND) -> DataFrame:
    """Live alignment where at most ``max_waiting`` leg readings wait for a ball, none longer
    than ``max_wait_ps`` of sensor time.

    Rows: the pairs (kind ``pair``) and, per topic, the readings evicted because no ball
    came (kind ``evicted``, count in ``n``).
    """
    run = _fresh(spark, data_dir)
    start_analysis(run, emit_pairs=True, max_waiting=max_waiting, max_wait_ps=max_wait_ps)
    pairs = _kind(run, "pair").select(
        "kind", *K, "seq", "player", "leg", "ts_ps", "ball_seq", "ball_ts_ps", "ball_acc_um", "interrupted",
        F.lit(None).cast("bigint").alias("n"),
    )
    ev = _kind(run, "evicted")
    ev = ev.groupBy("kind", *K).agg(F.sum("n").cast("bigint").alias("n"))
    return pairs.unionByName(ev, allowMissingColumns=True)

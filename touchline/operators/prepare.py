"""Feed preparation: cut readings into periods and merge referee interruption markers.

The prepared feed of a match period is its readings in arrival order with pause and
resume markers inserted.  A marker goes immediately before the first reading, in arrival
order, whose timestamp is strictly greater than the marker's, so readings win ties;
markers with no such reading are dropped.  ``pos`` numbers the rows from 1.

Every ordered step runs in chunks of arrival positions (see ``operators.chunks``), so a
period of any size is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.clock import parse_annotation_clock
from touchline.functions.constants import (
    DEFAULT_CHUNK_ROWS,
    PAUSE_SID,
    PERIOD_KEY,
    RESUME_SID,
    VALUE_FIELDS,
)
from touchline.operators.chunks import CHUNK, carry, chunk_of, running
from touchline.sources.annotations import annotation_scan, path_kind, path_match_id, path_period
from touchline.sources.tables import sized_broadcast

K = list(PERIOD_KEY)


def period_windows(periods: DataFrame) -> DataFrame:
    return periods.select("match_id", "period", "start_ps", "end_ps", "delay_ps")


def assign_periods(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Readings that lie inside a period window of their match, with the period added.

    ``start_ps <= ts_ps <= end_ps``; readings in no window are left out.  The period table
    has a couple of rows per match and is broadcast behind a size check.
    """
    p = sized_broadcast(periods.select("match_id", "period", "start_ps", "end_ps"))
    cond = (readings["match_id"] == p["match_id"]) & readings["ts_ps"].between(
        p["start_ps"], p["end_ps"]
    )
    return readings.join(p, cond, "inner").select(
        readings["*"], p["period"], p["start_ps"], p["end_ps"]
    )


def interruption_events(lines: DataFrame, periods: DataFrame, delay_ps=None) -> DataFrame:
    """Pause and resume markers on the sensor clock from the referee annotation files.

    The first two data lines of each file (the pre-kickoff pair) are dropped; the rest
    alternate pause (sid 1), resume (sid 0), ... by position, whatever their labels say.
    ``ts_ps = clock_ps - delay_ps + start_ps``.  ``delay_ps`` may override the periods'
    clock delay (a column expression over the joined period row).
    """
    scan = annotation_scan(lines).where(path_kind(F.col("path")) == "interruption")
    w = Window.partitionBy("path").orderBy("line_no")
    kept = scan.select(
        "path",
        path_match_id(F.col("path")).alias("match_id"),
        path_period(F.col("path")).alias("period"),
        (F.row_number().over(w) - 2).alias("n"),
        parse_annotation_clock(F.col("event_time_real")).alias("clock_ps"),
    ).where(F.col("n") >= 1)
    p = periods.select("match_id", "period", "start_ps", "delay_ps")
    joined = kept.join(p, K, "inner")
    delay = F.col("delay_ps") if delay_ps is None else delay_ps
    return joined.select(
        "match_id",
        "period",
        F.col("n").cast("int").alias("n"),
        F.when(F.col("n") % 2 == 1, F.lit(PAUSE_SID)).otherwise(F.lit(RESUME_SID)).cast("bigint").alias("sid"),
        "clock_ps",
        (F.col("clock_ps") - delay + F.col("start_ps")).alias("ts_ps"),
    )


@dataclass
class PreparedFeed:
    """The prepared feed and what was left out of it.

    ``rows`` carries ``chunk`` (the scan chunk of the row) besides the public columns, so
    later ordered scans can reuse the same split.  ``markers`` lists every interruption
    marker with the chunk it was merged into (null when dropped) and ``failed`` the match
    periods that have a marker before their start.
    """

    rows: DataFrame
    markers: DataFrame
    failed: DataFrame
    chunk_rows: int

    def public(self) -> DataFrame:
        return self.rows.select(*FEED_COLUMNS)


FEED_COLUMNS = ["match_id", "period", "pos", "kind", "seq", "sid", "ts_ps", *VALUE_FIELDS]


def _chunk_reach(r: DataFrame) -> DataFrame:
    """Rows of every chunk, and the largest reading timestamp up to its end."""
    summary = r.groupBy(*K, CHUNK).agg(F.max("ts_ps").alias("_c_max"), F.count("*").alias("_c_rows"))
    summary = carry(summary, K, [("_carry_max", "_c_max", "max")])
    return summary.withColumn("_reach", F.greatest("_c_max", "_carry_max"))


def place_markers(readings: DataFrame, periods: DataFrame, markers: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every timed interruption marker with the chunk it merges into.

    ``chunk`` is null for a marker after the last reading that could follow it;
    ``before_start`` flags one that lies before its period.
    """
    r = assign_periods(readings.select("match_id", "seq", "ts_ps"), periods).withColumn(CHUNK, chunk_of(F.col("seq"), chunk_rows))
    summary = _chunk_reach(r)
    # Each marker goes to the first chunk whose reach exceeds its timestamp.
    m = markers.select(*K, "n", "sid", "ts_ps").where(F.col("ts_ps").isNotNull())
    probe = summary.select(
        *K,
        F.col(CHUNK),
        F.col("_reach").alias("_val"),
        F.lit(0).alias("_typ"),
        F.col(CHUNK).alias("_tb"),
        F.lit(None).cast("int").alias("n"),
    ).unionByName(
        m.select(
            *K,
            F.lit(None).cast("bigint").alias(CHUNK),
            F.col("ts_ps").alias("_val"),
            F.lit(1).alias("_typ"),
            F.col("n").cast("bigint").alias("_tb"),
            "n",
        )
    )
    later = (
        Window.partitionBy(*K)
        .orderBy(F.col("_val").desc(), F.col("_typ").desc(), F.col("_tb").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        probe.select("*", F.last(CHUNK, ignorenulls=True).over(later).alias("_target_chunk"))
        .where(F.col("_typ") == 1)
        .select(*K, "n", F.col("_target_chunk").alias(CHUNK))
    )
    marker_info = m.join(placed, [*K, "n"], "left").join(
        sized_broadcast(periods.select(*K, "start_ps", "end_ps")), K, "left"
    )
    return marker_info.select(
        *K,
        "n",
        "sid",
        "ts_ps",
        CHUNK,
        (F.col("ts_ps") < F.col("start_ps")).alias("before_start"),
    )


def periods_not_prepared(places: DataFrame) -> DataFrame:
    """Match periods with a marker that would merge although it lies before their start."""
    return places.where(F.col("before_start") & F.col(CHUNK).isNotNull()).select(*K).distinct()


def prepare_feed(
    readings: DataFrame,
    periods: DataFrame,
    places: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    strict: bool = True,
) -> PreparedFeed:
    """Build the prepared feed of every match period.

    ``places`` is the stored output of :func:`place_markers` for the same chunks.  A marker due for
    merging that lies before its period start is an error for that match period: the job raises
    and names it.  With ``strict=False`` the period is left out of the feed and listed in ``failed``.
    """
    failed = periods_not_prepared(places)
    if strict:
        bad = failed.limit(1).collect()
        if bad:
            raise ValueError(
                f"interruption marker before the start of match {bad[0]['match_id']} "
                f"period {bad[0]['period']}"
            )
    r = assign_periods(readings, periods).withColumn(CHUNK, chunk_of(F.col("seq"), chunk_rows))
    # Running maximum of reading timestamps in arrival order, within the chunk.
    r = r.withColumn("_run_max", F.max("ts_ps").over(running(K, ["seq"])))
    merged_markers = places.where(F.col(CHUNK).isNotNull())
    marker_counts = merged_markers.groupBy(*K, CHUNK).agg(F.count("*").alias("_m_rows"))
    summary = r.groupBy(*K, CHUNK).agg(F.count("*").alias("_c_rows"))
    summary = summary.join(marker_counts, [*K, CHUNK], "left").withColumn(
        "_rows", F.col("_c_rows") + F.coalesce(F.col("_m_rows"), F.lit(0))
    )
    summary = carry(summary, K, [("_pos_base", "_rows", "sum")]).select(*K, CHUNK, "_pos_base")

    zeros = [F.lit(0).cast("bigint").alias(c) for c in VALUE_FIELDS]
    rows = r.select(
        *K,
        CHUNK,
        F.lit("reading").alias("kind"),
        "seq",
        "sid",
        "ts_ps",
        *VALUE_FIELDS,
        F.col("_run_max").alias("_val"),
        F.lit(0).alias("_typ"),
        F.col("seq").alias("_tb"),
        F.lit(None).cast("int").alias("n"),
    ).unionByName(
        merged_markers.select(
            *K,
            CHUNK,
            F.lit("marker").alias("kind"),
            F.lit(None).cast("bigint").alias("seq"),
            "sid",
            "ts_ps",
            *zeros,
            F.col("ts_ps").alias("_val"),
            F.lit(1).alias("_typ"),
            F.col("n").cast("bigint").alias("_tb"),
            "n",
        )
    )
    # Within its chunk a marker precedes the first reading whose running max exceeds it.
    later_in_chunk = (
        Window.partitionBy(*K, CHUNK)
        .orderBy(F.col("_val").desc(), F.col("_typ").desc(), F.col("_tb").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn(
        "_target",
        F.when(F.col("_typ") == 0, F.col("seq")).otherwise(
            F.last("seq", ignorenulls=True).over(later_in_chunk)
        ),
    )
    order = Window.partitionBy(*K, CHUNK).orderBy(
        "_target", F.col("_typ").desc(), F.col("n")
    )
    rows = rows.withColumn("_local", F.row_number().over(order))
    rows = rows.join(summary, [*K, CHUNK], "inner").withColumn(
        "pos", (F.col("_local") + F.col("_pos_base")).cast("bigint")
    )
    rows = rows.join(failed, K, "left_anti") if not strict else rows
    rows = rows.select(*FEED_COLUMNS, CHUNK)
    return PreparedFeed(rows=rows, markers=places, failed=failed, chunk_rows=chunk_rows)


def marker_targets(
    readings: DataFrame,
    periods: DataFrame,
    markers: DataFrame,
    variant: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """The reading each marker would be merged before, for many marker variants at once.

    ``markers`` carries a ``variant`` column (for example a candidate clock delay); every
    variant is placed against the same readings in one pass.  Returns the markers that
    merge, with ``target_seq`` (the seq of the reading they precede) and its ``chunk``.
    """
    r = assign_periods(readings.select("match_id", "seq", "ts_ps"), periods)
    r = r.withColumn(CHUNK, chunk_of(F.col("seq"), chunk_rows))
    r = r.withColumn("_run_max", F.max("ts_ps").over(running(K, ["seq"])))
    summary = r.groupBy(*K, CHUNK).agg(F.max("ts_ps").alias("_c_max"))
    summary = carry(summary, K, [("_carry_max", "_c_max", "max")])
    summary = summary.withColumn("_reach", F.greatest("_c_max", "_carry_max"))
    m = markers.select(*K, variant, "n", "sid", "ts_ps").where(F.col("ts_ps").isNotNull())
    probe = summary.select(
        *K, F.col(CHUNK), F.col("_reach").alias("_val"), F.lit(0).alias("_typ"),
        F.lit(None).cast(m.schema[variant].dataType).alias(variant), F.lit(None).cast("int").alias("n"),
    ).unionByName(
        m.select(*K, F.lit(None).cast("bigint").alias(CHUNK), F.col("ts_ps").alias("_val"), F.lit(1).alias("_typ"), variant, "n")
    )
    later = (
        Window.partitionBy(*K)
        .orderBy(F.col("_val").desc(), F.col("_typ").desc(), F.col(CHUNK).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        probe.select("*", F.last(CHUNK, ignorenulls=True).over(later).alias("_target_chunk"))
        .where((F.col("_typ") == 1) & F.col("_target_chunk").isNotNull())
        .select(*K, variant, "n", F.col("_target_chunk").alias(CHUNK))
    )
    placed = m.join(placed, [*K, variant, "n"], "inner")
    both = r.select(
        *K, CHUNK, "seq", F.col("_run_max").alias("_val"), F.lit(0).alias("_typ"),
        F.lit(None).cast(m.schema[variant].dataType).alias(variant), F.lit(None).cast("int").alias("n"),
        F.lit(None).cast("bigint").alias("sid"), F.lit(None).cast("bigint").alias("ts_ps"),
    ).unionByName(
        placed.select(
            *K, CHUNK, F.lit(None).cast("bigint").alias("seq"), F.col("ts_ps").alias("_val"), F.lit(1).alias("_typ"),
            variant, "n", "sid", "ts_ps",
        )
    )
    later_in_chunk = (
        Window.partitionBy(*K, CHUNK)
        .orderBy(F.col("_val").desc(), F.col("_typ").desc(), F.col("seq").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        both.withColumn("target_seq", F.last("seq", ignorenulls=True).over(later_in_chunk))
        .where(F.col("_typ") == 1)
        .select(*K, variant, "n", "sid", "ts_ps", "target_seq", CHUNK)
    )

"""Scoring detected possession against human annotations.

Possession annotation files list Begin/End markers per player and period.  Markers past
the end of sensor coverage (``cutoff_ps``) are cut, the rest are paired 1-2, 3-4, ... by
position (an unpaired last marker is dropped), and the intervals add up to the annotated
possession time.  Annotation names are resolved to roster spellings through ``aliases``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.clock import parse_annotation_clock, seconds
from touchline.functions.constants import PERIOD_KEY
from touchline.sources.annotations import annotation_catalog, annotation_scan, path_kind

K = list(PERIOD_KEY)


def clocked_lines(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Annotation data lines with ``match_id``, ``period``, ``kind``, ``clock_ps``,
    ``cutoff_ps`` and ``idx`` (position of the line in its file, from 1)."""
    scan = annotation_scan(lines)
    cat = annotation_catalog(lines).select("path", "match_id", "period", "kind", F.col("player").alias("name"))
    w = Window.partitionBy("path").orderBy("line_no")
    d = scan.join(cat, "path", "inner").select(
        "path", "line_no", "match_id", "period", "kind", "name", "event_name", "event_time_real",
        parse_annotation_clock(F.col("event_time_real")).alias("clock_ps"),
        F.row_number().over(w).alias("idx"),
    )
    return d.join(periods.select(*K, "cutoff_ps", "start_ps", "delay_ps"), K, "left")


def resolve_names(names: DataFrame, aliases: DataFrame, players: DataFrame) -> DataFrame:
    """Map ``(match_id, name)`` to the roster spelling, flagging unknown names."""
    a = aliases.select("match_id", F.col("alias").alias("name"), F.col("player").alias("_aliased"))
    roster = players.select("match_id", "player").distinct().withColumn("_in", F.lit(True))
    r = names.join(a, ["match_id", "name"], "left").select(
        "*",
        F.coalesce("_aliased", "name").alias("player"),
        F.col("_aliased").isNotNull().alias("aliased"),
    )
    return r.join(roster, ["match_id", "player"], "left").select(
        "match_id", "name", "player", "aliased", F.coalesce("_in", F.lit(False)).alias("in_roster")
    )


def possession_files(lines: DataFrame, aliases: DataFrame, players: DataFrame) -> DataFrame:
    """Every possession annotation file with its resolved player."""
    cat = annotation_catalog(lines).where(F.col("kind") == "possession")
    names = cat.select("match_id", F.col("player").alias("name")).distinct()
    resolved = resolve_names(names, aliases, players)
    return cat.select("path", "match_id", "period", F.col("player").alias("name")).join(
        resolved, ["match_id", "name"], "left"
    )


def annotation_intervals(lines: DataFrame, periods: DataFrame, aliases: DataFrame, players: DataFrame) -> DataFrame:
    """Begin/End intervals of every possession file, after the coverage cutoff.

    A marker whose time cannot be read keeps its place, so that the ones after it still pair up;
    its own interval has a null there and adds nothing to the player's time.
    """
    d = clocked_lines(lines, periods).where((F.col("kind") == "possession") & F.col("cutoff_ps").isNotNull())
    kept = d.where(F.col("clock_ps").isNull() | (F.col("clock_ps") <= F.col("cutoff_ps")))
    w = Window.partitionBy("path").orderBy("line_no")
    kept = kept.withColumn("_i", F.row_number().over(w))
    kept = kept.withColumn("n", ((F.col("_i") + 1) / 2).cast("int"))
    pairs = kept.groupBy("path", "match_id", "period", "n").agg(
        F.count("*").alias("_c"),
        F.min_by("clock_ps", "_i").alias("begin_ps"),
        F.max_by("clock_ps", "_i").alias("end_ps"),
    ).where(F.col("_c") == 2)
    files = possession_files(lines, aliases, players).select("path", "player")
    return pairs.join(files, "path", "inner").select(
        *K, "path", F.col("n").cast("int").alias("n"), "player", "begin_ps", "end_ps"
    )


def annotated_possession(lines: DataFrame, periods: DataFrame, aliases: DataFrame, players: DataFrame) -> DataFrame:
    """Annotated possession time per resolved player and match period (0 without intervals)."""
    iv = annotation_intervals(lines, periods, aliases, players)
    per_file = iv.groupBy("path").agg(F.sum(F.col("end_ps") - F.col("begin_ps")).alias("_ps"))
    files = possession_files(lines, aliases, players)
    return (
        files.join(per_file, "path", "left")
        .groupBy(*K, "player")
        .agg(F.sum(F.coalesce("_ps", F.lit(0))).cast("bigint").alias("annotated_ps"))
        .select(*K, "player", "annotated_ps", seconds(F.col("annotated_ps")).alias("annotated_s"))
    )


def score(annotated: DataFrame, detected: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """Absolute error per player present in both (``detected`` carries ``detected_s``)."""
    keys = list(keys)
    return annotated.join(detected, [*K, "player"], "inner").select(
        *keys, "player", "annotated_s", "detected_s",
        F.abs(F.col("annotated_s") - F.col("detected_s")).alias("error_s"),
    )


def error_totals(errors: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """Players compared and their summed error; whole picoseconds add up alike in any order."""
    keys = list(keys)
    error_ps = F.round(F.col("error_s") * 1e12).cast("bigint")
    return errors.groupBy(*keys).agg(
        F.count("*").alias("n_players"),
        (F.sum(error_ps) / 1e12).alias("total_error_s"),
    ).withColumn("mean_error_s", F.col("total_error_s") / F.col("n_players"))


def interruption_durations(markers: DataFrame, lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Interrupted time and interruptions per match period with an interruption file."""
    w = Window.partitionBy(*K).orderBy("n")
    m = markers.withColumn("_next_sid", F.lead("sid").over(w)).withColumn("_next_ts", F.lead("ts_ps").over(w))
    p = periods.select(*K, "start_ps", "end_ps")
    m = m.join(p, K, "inner")
    pauses = m.where(F.col("sid") == 1)
    closed = F.col("_next_sid") == 0
    stop = F.when(closed, F.col("_next_ts")).otherwise(F.col("end_ps"))
    length = F.least(stop, F.col("end_ps")) - F.greatest(F.col("ts_ps"), F.col("start_ps"))
    length = F.greatest(length, F.lit(0))
    last_pause = F.max_by(F.coalesce(closed, F.lit(False)), F.col("n"))
    per = pauses.groupBy(*K).agg(
        F.count("*").alias("n_pauses"),
        F.sum(length).alias("_paused_ps"),
        last_pause.alias("_last_closed"),
    )
    files = annotation_catalog(lines).where(F.col("kind") == "interruption").select(*K).distinct()
    return files.join(per, K, "left").select(
        *K,
        F.coalesce("n_pauses", F.lit(0)).cast("bigint").alias("n_pauses"),
        seconds(F.coalesce("_paused_ps", F.lit(0))).alias("paused_s"),
        F.coalesce(~F.col("_last_closed"), F.lit(False)).alias("open_at_end"),
    )


def marker_audit(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Per annotation file: markers, after-cutoff, odd count, label and order problems."""
    d = clocked_lines(lines, periods)
    w = Window.partitionBy("path").orderBy("line_no")
    d = d.withColumn("_prev_clock", F.lag("clock_ps").over(w))
    pos = F.when(F.col("kind") == "interruption", F.col("idx") - 2).otherwise(F.col("idx"))
    checked = pos >= 1
    odd_pos = pos % 2 == 1
    name = F.coalesce(F.col("event_name"), F.lit(""))
    mismatch = checked & F.when(odd_pos, ~name.endswith(" Begin")).otherwise(~name.endswith(" End"))
    after = F.col("clock_ps") > F.col("cutoff_ps")
    at_or_before = F.col("clock_ps") <= F.col("cutoff_ps")
    per_file = d.groupBy("path").agg(
        F.count("*").alias("n_markers"),
        F.count_if(after).alias("after_cutoff"),
        (F.count_if(at_or_before) % 2 == 1).alias("odd"),
        F.count_if(mismatch).alias("label_mismatch"),
        F.count_if(F.col("clock_ps") < F.col("_prev_clock")).alias("decreasing"),
        F.count_if(F.col("clock_ps").isNull()).alias("unparsable"),
    )
    # Files without data lines still get their row, with zero counts.
    files = lines.select("path").distinct()
    zero = F.lit(0).cast("bigint")
    return files.join(per_file, "path", "left").select(
        "path",
        F.coalesce("n_markers", zero).alias("n_markers"),
        F.coalesce("after_cutoff", zero).alias("after_cutoff"),
        F.coalesce("odd", F.lit(False)).alias("odd"),
        F.coalesce("label_mismatch", zero).alias("label_mismatch"),
        F.coalesce("decreasing", zero).alias("decreasing"),
        F.coalesce("unparsable", zero).alias("unparsable"),
    )

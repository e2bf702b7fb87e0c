"""Human annotation files stored line by line: ``(path, line_no, line)``.

Each file is a ``;``-separated export with a header line, data lines, then a statistics
footer.  Files are small and many; everything here is per-file work keyed by ``path``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MATCH = r"match_([0-9]+)"
_HALF = r"/(1st|2nd) Half"
_POSSESSION_NAME = r"/Ball Possession/[^/]*/([^/]*)\.csv$"


def path_match_id(path: Column) -> Column:
    return F.regexp_extract(path, _MATCH, 1).try_cast("bigint")


def path_period(path: Column) -> Column:
    half = F.regexp_extract(path, _HALF, 1)
    return F.when(half == "1st", F.lit(1)).when(half == "2nd", F.lit(2)).cast("int")


def path_kind(path: Column) -> Column:
    return (
        F.when(path.contains("/Game Interruption/"), F.lit("interruption"))
        .when(path.contains("/Ball Possession/"), F.lit("possession"))
    )


def path_player(path: Column) -> Column:
    """The annotated player of a possession file: its file name without ``.csv``."""
    name = F.regexp_extract(path, _POSSESSION_NAME, 1)
    return F.when(path.contains("/Ball Possession/") & (name != ""), name)


def annotation_scan(lines: DataFrame) -> DataFrame:
    """Data lines of every annotation file, with their five fields.

    Line 1 (the header) and blank lines are skipped; the data part ends before the first
    line whose first field is ``Statistic:`` or empty, so the footer (even rows naming
    Begin or End) is excluded.
    """
    fields = F.split(F.col("line"), ";", 5)
    blank = F.col("line").rlike(r"^\s*$")
    first = F.get(fields, 0)
    ends = (F.col("line_no") > 1) & ~blank & ((first == "Statistic:") | (first == ""))
    end_line = F.min(F.when(ends, F.col("line_no"))).over(Window.partitionBy("path"))
    kept = (
        lines.select("path", "line_no", "line", end_line.alias("_end"))
        .where((F.col("line_no") > 1) & ~blank)
        .where(F.col("_end").isNull() | (F.col("line_no") < F.col("_end")))
    )
    parts = F.split(F.col("line"), ";", 5)
    return kept.select(
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        F.trim(F.get(parts, 0)).try_cast("int").alias("event_id"),
        F.get(parts, 1).alias("event_name"),
        F.get(parts, 2).alias("event_time_real"),
        F.trim(F.get(parts, 3)).try_cast("int").alias("event_counter"),
        F.get(parts, 4).alias("comment"),
    )


def annotation_catalog(lines: DataFrame) -> DataFrame:
    """One row per annotation file: match, period, kind, annotated player and marker count."""
    counts = annotation_scan(lines).groupBy("path").agg(F.count("*").alias("n_markers"))
    paths = lines.select("path").distinct()
    path = F.col("path")
    return paths.join(counts, "path", "left").select(
        path,
        path_match_id(path).alias("match_id"),
        path_period(path).alias("period"),
        path_kind(path).alias("kind"),
        path_player(path).alias("player"),
        F.coalesce(F.col("n_markers"), F.lit(0)).cast("bigint").alias("n_markers"),
    )

"""Recorded feeds: text files of wire records, in one folder ``match_id=<id>`` per match.

A match's files continue each other in name order.  The position of a line in the whole
recording is its arrival position, which every ordered scan of the readings relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.constants import WIRE_FIELDS
from touchline.sources.tables import cut_lineage, sized_broadcast
from touchline.sources.wire import decode_frame


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """``match_id, seq, value``: every line with its position in its match, from 1.

    Large files are read by many tasks.  Each counts the lines of its own blocks, and only
    these counts are put in order, so no task sees a whole match.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("match_id").cast("bigint").alias("match_id"), "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    lines = cut_lineage(lines, "recorded-lines")
    blocks = lines.groupBy("match_id", "file", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("match_id").orderBy("file", "block")) - F.col("n")
    starts = cut_lineage(blocks.select("file", "block", (before - F.col("first") + 1).alias("shift")), "recorded-blocks")
    return lines.join(sized_broadcast(starts), ["file", "block"]).select("match_id", (F.col("at") + F.col("shift")).alias("seq"), "value")


def scan_recording(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(readings ``match_id, seq`` and the 13 fields, rejected lines ``match_id, seq, status, value``).

    A line with missing, unreadable or extra fields is rejected, but keeps its position.
    """
    decoded = decode_frame(number_lines(spark, path), ["match_id", "seq", "value"])
    readings = decoded.where("status = 'ok'").select("match_id", "seq", *WIRE_FIELDS)
    return readings, decoded.where("status <> 'ok'").select("match_id", "seq", "status", "value")


def store_recording(spark: SparkSession, path: str, readings_dir: str, rejects_dir: str) -> None:
    """Store the readings of a recording, and its rejected lines, as two new tables."""
    for rows, out_dir in zip(scan_recording(spark, path), (readings_dir, rejects_dir)):
        rows.write.parquet(out_dir)

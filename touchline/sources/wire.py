"""Wire records: comma-separated sensor readings as published to the message queue.

A record has 13 integer fields in the order ``sid, ts_ps, x_mm, ..., az``.  Decoding is
by position with a status per message:

* ``short``        – fewer than 13 fields;
* ``bad_field``    – one of the first 13 fields is not a 64-bit decimal integer
  (``sid`` and ``ts_ps`` must be exact; the value fields may carry surrounding spaces,
  tabs or carriage returns);
* ``extra_fields`` – more than 13 fields, the first 13 valid (fused or over-long lines:
  the first 13 are kept, the rest is lost);
* ``ok``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.constants import WIRE_FIELDS

#: A line that starts with 13 integers.  In Java patterns, \z is the very end; $ would also match
#: before a last line break.
_RECORD = r"\A-?[0-9]++,-?[0-9]++(?:,[ \t\r]*+-?[0-9]++[ \t\r]*+){11}(?:,|\z)"

#: A marker that something follows without a line break: sid 0 or 1, a timestamp, ten zeros and the last 0.
#: \\G continues where the marker before it ended.
_FUSED_MARKER = r"\G(?:-?0+|0*1),-?[0-9]+(?:,[ \t\r]*-?0+[ \t\r]*){10},[ \t\r]*0(?=[0-9-])"

DECODE_STATUSES = ("ok", "extra_fields", "short", "bad_field")


def _field_count(value: Column) -> Column:
    """Number of comma-separated fields, without splitting the line."""
    return F.length(value) - F.length(F.regexp_replace(value, ",", "")) + 1


def decode_frame(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``status`` and the 13 typed fields (null unless decodable).

    The decoded fields come out of a generator.  The optimizer moves no filter on them below it,
    where it would repeat the decoding for each condition, so every line is decoded once.
    """
    n_fields = len(WIRE_FIELDS)
    value = F.col("value")
    # One more cell than fields takes the rest of an over-long line.
    cells = messages.select(
        *keep, value.alias("_line"), F.when(value.rlike(_RECORD), F.split(value, ",", n_fields + 1)).alias("_cells"))
    typed = cells.select(
        *keep, "_line", F.size("_cells").alias("_n"),
        *[F.get("_cells", F.lit(i)).try_cast("bigint").alias(f"_{name}") for i, name in enumerate(WIRE_FIELDS)])
    numbers = [F.col(f"_{name}").alias(name) for name in WIRE_FIELDS]
    complete = reduce(and_, [F.col(f"_{name}").isNotNull() for name in WIRE_FIELDS])
    status = F.when(F.col("_n") > n_fields, F.lit("extra_fields")).otherwise(F.lit("ok"))
    reason = (
        F.when(F.col("_line").isNull(), F.lit("ok"))
        .when(_field_count(F.col("_line")) < n_fields, F.lit("short"))
        .otherwise(F.lit("bad_field"))
    )
    nothing = [F.lit(None).cast("bigint").alias(name) for name in WIRE_FIELDS]
    record = F.when(complete, F.struct(status.alias("status"), *numbers)).otherwise(
        F.struct(reason.alias("status"), *nothing))
    return typed.select(*keep, F.inline(F.array(record)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One decoded row per message: offset, topic, match_id, period, status, 13 fields."""
    m = messages.withColumn("period", F.col("period").cast("int"))
    return decode_frame(m, ["offset", "topic", "match_id", "period"])


def split_fused(messages: DataFrame) -> DataFrame:
    """One row per record of each line: ``part`` is its place in the line, ``value`` its text.

    A control marker may share its line with the record after it, and that may again be such a
    marker.  Each marker ends with its thirteenth field, a single 0; the rest of the line is the
    next record.  Lines that are not fused keep their text and get part 1.
    """
    markers = F.regexp_extract_all("value", F.lit(_FUSED_MARKER), 0)
    timed = F.transform(markers, lambda m: F.get(F.split(m, ",", 3), 1).try_cast("bigint").isNotNull())
    # A timestamp beyond 64 bits makes no marker: from there on the line is one record.
    bad = F.array_position(timed, False)
    markers = F.when(bad > 0, F.slice(markers, 1, (bad - 1).cast("int"))).otherwise(markers)
    staged = messages.select("*", markers.alias("_markers"))
    taken = F.length(F.array_join("_markers", ""))
    rest = F.substring("value", taken + 1, F.length("value"))
    records = F.concat("_markers", F.array(rest))
    kept = [c for c in messages.columns if c != "value"]
    return staged.select(*kept, F.posexplode(records).alias("_at", "value")).select(
        *kept, (F.col("_at") + 1).cast("int").alias("part"), "value")


def repaired_records(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable records, rejected ones with status and text) of messages whose lines may be fused."""
    m = split_fused(messages.withColumn("period", F.col("period").cast("int")))
    d = decode_frame(m, ["offset", "part", "topic", "match_id", "period", "value"])
    good = F.col("status").isin("ok", "extra_fields")
    return d.where(good).drop("value", "status"), d.where(~good).select("offset", "part", "topic", "status", "value")


def split_decoded(messages: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(decoded rows, rejected lines with their status and text).

    With ``strict`` the first rejected line raises instead.
    """
    m = messages.withColumn("period", F.col("period").cast("int"))
    d = decode_frame(m, ["offset", "topic", "match_id", "period", "value"])
    rejects = d.where(F.col("status").isin("short", "bad_field")).select("offset", "topic", "status", "value")
    if strict:
        bad = rejects.orderBy("offset").limit(1).collect()
        if bad:
            raise ValueError(f"undecodable wire line at offset {bad[0]['offset']} ({bad[0]['status']})")
    return d.drop("value"), rejects


def encode_wire(*fields: Column) -> Column:
    """A wire record: decimal integers joined by commas."""
    return F.concat_ws(",", *[f.cast("string") for f in fields])

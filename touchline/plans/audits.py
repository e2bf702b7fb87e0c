"""Feed quality audits over the recorded readings.

Ordered audits (late readings, coverage gaps) run as chunked scans; the rest are plain
aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.constants import (
    BALL_SIDS,
    CONTROL_SIDS,
    DEFAULT_CHUNK_ROWS,
    DROPPED_SIDS,
    PERIOD_KEY,
    VALUE_FIELDS,
)
from touchline.operators.align import any_null_value
from touchline.operators.chunks import CHUNK, before_current, carry, chunk_of, lag_across_chunks
from touchline.operators.prepare import assign_periods
from touchline.sources.tables import Tables, sized_broadcast

K = list(PERIOD_KEY)

# Width of a timestamp chunk for gap scans: about 1.1 s of sensor time.
TS_CHUNK_PS = 1 << 40


def sensor_coverage(spark: SparkSession, data_dir: str, ts_chunk_ps: int = TS_CHUNK_PS) -> DataFrame:
    """Per sensor and period: readings, first/last timestamps, largest gap, null-field rows."""
    t = Tables(spark, data_dir)
    r = assign_periods(t.readings, t.periods)
    keys = [*K, "sid"]
    stats = r.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min("ts_ps").alias("first_ts_ps"),
        F.max("ts_ps").alias("last_ts_ps"),
        F.count_if(any_null_value()).alias("null_rows"),
    )
    # Gaps between consecutive distinct timestamps, scanned in timestamp chunks.
    distinct_ts = r.select(*keys, "ts_ps").distinct().withColumn(CHUNK, chunk_of(F.col("ts_ps"), ts_chunk_ps))
    gaps = lag_across_chunks(distinct_ts, keys, "ts_ps", ["ts_ps"])
    max_gap = gaps.groupBy(*keys).agg(F.max(F.col("ts_ps") - F.col("prev_ts_ps")).alias("max_gap_ps"))
    return stats.join(max_gap, keys, "left").select(
        *K, "sid", "n", "first_ts_ps", "last_ts_ps", "max_gap_ps", "null_rows"
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once: identical in every field but arrival position."""
    t = Tables(spark, data_dir)
    group = ["match_id", "sid", "ts_ps", *VALUE_FIELDS]
    return (
        t.readings.groupBy(*group)
        .agg(F.count("*").alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("copies") > 1)
        .select("match_id", "first_seq", "sid", "ts_ps", "copies", "last_seq")
    )


def late_readings_of(readings: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Readings older than an earlier arrival of the same sensor, with the lag."""
    keys = ["match_id", "sid"]
    r = readings.select("seq", *keys, "ts_ps").withColumn(CHUNK, chunk_of(F.col("seq"), chunk_rows))
    r = r.withColumn("_prior_local", F.max("ts_ps").over(before_current(keys, ["seq"])))
    summary = r.groupBy(*keys, CHUNK).agg(F.max("ts_ps").alias("_c_max"))
    summary = carry(summary, keys, [("_prior_chunk", "_c_max", "max")]).select(*keys, CHUNK, "_prior_chunk")
    r = r.join(summary, [*keys, CHUNK], "inner")
    prior = F.greatest("_prior_local", "_prior_chunk")
    return r.where(F.col("ts_ps") < prior).select(
        "seq", *keys, "ts_ps", (prior - F.col("ts_ps")).alias("lag_ps")
    )


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived after a later-timestamped reading of the same sensor."""
    return late_readings_of(Tables(spark, data_dir).readings)


def late_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of how far back late readings lie, per match."""
    late = late_readings(spark, data_dir)
    return late.groupBy("match_id").agg(
        F.count("*").alias("n_late"),
        F.max("lag_ps").alias("max_lag_ps"),
        F.percentile_approx("lag_ps", 0.5, 10000).cast("bigint").alias("p50_lag_ps"),
        F.percentile_approx("lag_ps", 0.99, 10000).cast("bigint").alias("p99_lag_ps"),
    )


def unknown_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-period readings from ids that are neither control, ball, dropped nor rostered."""
    t = Tables(spark, data_dir)
    windows = sized_broadcast(t.periods.select("match_id", "start_ps", "end_ps"))
    r = t.readings.alias("r").join(
        windows.alias("p"),
        (F.col("r.match_id") == F.col("p.match_id")) & F.col("r.ts_ps").between(F.col("p.start_ps"), F.col("p.end_ps")),
        "left_semi",
    )
    known = (*CONTROL_SIDS, *BALL_SIDS, *DROPPED_SIDS)
    roster = sized_broadcast(t.sensors.select("match_id", "sid").distinct())
    unknown = r.where(~F.col("sid").isin(*known)).join(roster, ["match_id", "sid"], "left_anti")
    return unknown.groupBy("match_id", "sid").agg(F.count("*").alias("n"), F.min("seq").alias("first_seq"))


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null value fields per match and field, zero counts included."""
    t = Tables(spark, data_dir)
    counts = t.readings.groupBy("match_id").agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in VALUE_FIELDS],
    )
    long = counts.unpivot(["match_id", "rows"], list(VALUE_FIELDS), "field", "nulls")
    return long.select("match_id", "field", F.col("nulls").cast("bigint").alias("nulls"), "rows")


__all__ = [
    "duplicate_readings",
    "late_lag_quantiles",
    "late_readings",
    "late_readings_of",
    "missing_values_report",
    "sensor_coverage",
    "unknown_sensors",
]

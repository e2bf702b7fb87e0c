"""Reference SQL (DuckDB dialect) for the final results of the live feed jobs.

Each constant states, over the whole ``feed_messages`` table, what a live job has written
once every message has streamed through it; the tests compare the two.
"""

from touchline.plans.reference_sql import _DECODE, _DIMS, _PAIRS, _POSSESSION, _SHOTS, _WIRE_NAMES, _with

_USABLE = "WITH " + _DECODE.strip() + """,
usable AS (
    SELECT "offset", topic, match_id, period, status,
""" + ",\n".join(f"           CAST(c[{i + 1}] AS BIGINT) AS {n}" for i, n in enumerate(_WIRE_NAMES)) + """
    FROM decoded WHERE status IN ('ok', 'extra_fields')
)
"""

FEED_SOURCE_PERIOD_1_SQL = """
SELECT "offset", topic, value FROM feed_messages WHERE period = 1
"""

STREAMED_REJECTS_SQL = "WITH " + _DECODE.strip() + """
SELECT "offset", topic, status, value FROM decoded WHERE status IN ('short', 'bad_field')
"""

INGESTED_READINGS_SQL = _USABLE + """
SELECT "offset", match_id, period, """ + ", ".join(_WIRE_NAMES) + """, status = 'extra_fields' AS extra
FROM usable
"""

EVENT_TIME_SQL = _USABLE + """
SELECT "offset", match_id, period, sid, ts_ps, make_timestamp(ts_ps // 1000000) AS event_time,
       coalesce(ts_ps <= max(ts_ps) OVER (PARTITION BY topic ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
FROM usable
"""

STREAM_ORDER_AUDIT_SQL = _USABLE + """
SELECT "offset", match_id, period, sid, ts_ps, prev_ts_ps, prev_ts_ps - ts_ps AS back_ps
FROM (SELECT *, coalesce(lag(ts_ps) OVER (PARTITION BY topic ORDER BY "offset"), 0) AS prev_ts_ps FROM usable)
WHERE ts_ps <= prev_ts_ps
"""

STREAM_RATE_PROFILE_SQL = _USABLE + """
SELECT match_id, period, CAST(floor((ts_ps - first_ts) / 1e12) AS BIGINT) + 1 AS bucket, count(*) AS n
FROM (SELECT *, first_value(ts_ps) OVER (PARTITION BY topic ORDER BY "offset") AS first_ts FROM usable)
GROUP BY ALL
"""

INTERRUPTION_STATE_SQL = _USABLE + """
SELECT match_id, period, arg_max(sid, "offset") = 1 AS paused, count(*) FILTER (WHERE sid = 1) AS n_pauses,
       arg_max(ts_ps, "offset") AS last_marker_ts_ps, max("offset") AS last_offset
FROM usable WHERE sid IN (0, 1)
GROUP BY match_id, period
"""


# The live detector's rules over the whole published feed: each topic is one match period
# in offset order, the offset standing for both arrival position and seq.

_PUBLISHED_FEED = """
pub AS (
    SELECT "offset", match_id, period,
""" + ",\n".join(f"           CAST(c[{i + 1}] AS BIGINT) AS {n}" for i, n in enumerate(_WIRE_NAMES)) + """
    FROM decoded WHERE status IN ('ok', 'extra_fields')
),
feed AS (
    SELECT match_id, period, "offset" AS pos, 'reading' AS kind, "offset" AS seq, sid, ts_ps,
           x_mm, y_mm, z_mm, vel_um, acc_um, vx, vy, vz, ax, ay, az
    FROM pub
)
"""

_LIVE = (_DIMS, _DECODE, _PUBLISHED_FEED, _PAIRS)

LIVE_PAIRS_SQL = _with(*_LIVE) + """
SELECT match_id, period, seq, player, leg, ts_ps, ball_seq, ball_ts_ps, ball_acc_um, interrupted FROM pairs
"""

LIVE_POSSESSION_SQL = _with(*_LIVE, _POSSESSION) + """
SELECT match_id, period, seq, ts_ps, player, time_ps, hits FROM updates
"""

LIVE_SHOTS_SQL = _with(*_LIVE, _SHOTS) + """
SELECT match_id, period, ball_seq, ts_ps, shooter, x, y, z, vel, vx, vy, vz, acc, ax, ay, az FROM shots
"""

LIVE_ANALYSIS_SQL = _with(*_LIVE, _POSSESSION, _SHOTS) + """
SELECT 'possession' AS kind, match_id, period, seq, ts_ps, player, time_ps, hits,
       NULL::DOUBLE AS x, NULL::DOUBLE AS y, NULL::DOUBLE AS z, NULL::DOUBLE AS vel, NULL::DOUBLE AS vx,
       NULL::DOUBLE AS vy, NULL::DOUBLE AS vz, NULL::DOUBLE AS acc, NULL::DOUBLE AS ax, NULL::DOUBLE AS ay,
       NULL::DOUBLE AS az
FROM updates
UNION ALL
SELECT 'shot', match_id, period, ball_seq, ts_ps, shooter, NULL, NULL, x, y, z, vel, vx, vy, vz, acc, ax, ay, az
FROM shots
"""

LIVE_POSSESSION_TOTALS_SQL = _with(*_LIVE, _POSSESSION) + """
SELECT match_id, period, player, arg_max(time_ps, seq) AS time_ps, arg_max(time_ps, seq) / 1e12 AS time_s,
       arg_max(hits, seq) AS hits, max(seq) AS last_seq
FROM updates GROUP BY ALL
"""

LIVE_THROUGHPUT_SQL = _with(*_LIVE) + """
SELECT d.detector, p.match_id, p.period, count(*) AS pairs
FROM pairs p CROSS JOIN (VALUES ('possession'), ('shots')) d(detector)
GROUP BY ALL
"""

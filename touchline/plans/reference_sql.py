"""Reference SQL (DuckDB dialect) for the batch jobs, used by the tests.

Each constant is a complete query over views named after the stored tables.  They are
written in a different style from the Spark jobs on purpose: plain unchunked windows,
correlated subqueries and ``ASOF`` joins, so that they check the chunked plans rather
than repeat them.
"""

# Common table expressions shared by several queries.

_DIMS = """
periods_ AS (SELECT DISTINCT * FROM periods),
sensors_ AS (SELECT DISTINCT * FROM sensors),
players_ AS (SELECT DISTINCT * FROM players),
aliases_ AS (SELECT DISTINCT * FROM aliases)
"""

_SCAN = """
lines_ AS (
    SELECT path, line_no, line, string_split(line, ';') AS f,
           regexp_matches(line, '^\\s*$') AS blank
    FROM (SELECT DISTINCT * FROM annotation_lines)
),
ends_ AS (
    SELECT path, min(line_no) AS end_no FROM lines_
    WHERE line_no > 1 AND NOT blank AND (f[1] = 'Statistic:' OR f[1] = '')
    GROUP BY path
),
scan AS (
    SELECT l.path, l.line_no,
           TRY_CAST(trim(f[1]) AS INTEGER) AS event_id,
           f[2] AS event_name,
           f[3] AS event_time_real,
           TRY_CAST(trim(f[4]) AS INTEGER) AS event_counter,
           CASE WHEN len(f) >= 5 THEN array_to_string(f[5:], ';') END AS comment
    FROM lines_ l LEFT JOIN ends_ e USING (path)
    WHERE l.line_no > 1 AND NOT l.blank AND (e.end_no IS NULL OR l.line_no < e.end_no)
),
clocked AS (
    SELECT s.*,
           CAST(regexp_extract(path, 'match_([0-9]+)', 1) AS BIGINT) AS match_id,
           CASE regexp_extract(path, '/(1st|2nd) Half', 1) WHEN '1st' THEN 1 WHEN '2nd' THEN 2 END AS period,
           CASE
             WHEN event_time_real = '0' THEN CAST(0 AS BIGINT)
             WHEN regexp_matches(event_time_real, '^[0-9]+:[0-9]+:[0-9]+(\\.[0-9]+)?$') THEN
               ((CAST(split_part(event_time_real, ':', 1) AS BIGINT) * 60
                 + CAST(split_part(event_time_real, ':', 2) AS BIGINT)) * 60
                 + CAST(split_part(split_part(event_time_real, ':', 3), '.', 1) AS BIGINT))
               * CAST(1000000000000 AS BIGINT)
               + CASE WHEN split_part(split_part(event_time_real, ':', 3), '.', 2) = '' THEN 0
                      ELSE CAST(rpad(split_part(split_part(event_time_real, ':', 3), '.', 2), 12, '0') AS BIGINT) END
           END AS clock_ps
    FROM scan s
),
ie AS (
    SELECT x.match_id, x.period, CAST(x.n AS INTEGER) AS n,
           CAST(CASE WHEN x.n % 2 = 1 THEN 1 ELSE 0 END AS BIGINT) AS sid,
           x.clock_ps, x.clock_ps - p.delay_ps + p.start_ps AS ts_ps
    FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) - 2 AS n
          FROM clocked WHERE path LIKE '%/Game Interruption/%') x
    JOIN periods_ p USING (match_id, period)
    WHERE x.n >= 1
)
"""

_FEED = """
rp AS (
    SELECT r.*, p.period FROM readings r
    JOIN periods_ p ON r.match_id = p.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps
),
tgt AS (
    SELECT m.*, (SELECT min(r.seq) FROM rp r
                 WHERE r.match_id = m.match_id AND r.period = m.period AND r.ts_ps > m.ts_ps) AS target
    FROM ie m WHERE m.ts_ps IS NOT NULL
),
feed AS (
    SELECT match_id, period,
           row_number() OVER (PARTITION BY match_id, period ORDER BY target, typ, n) AS pos,
           kind, seq, sid, ts_ps, x_mm, y_mm, z_mm, vel_um, acc_um, vx, vy, vz, ax, ay, az
    FROM (
        SELECT match_id, period, seq AS target, 1 AS typ, NULL AS n, 'reading' AS kind, seq, sid,
               ts_ps, x_mm, y_mm, z_mm, vel_um, acc_um, vx, vy, vz, ax, ay, az
        FROM rp
        UNION ALL
        SELECT match_id, period, target, 0, n, 'marker', NULL, sid, ts_ps,
               0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0
        FROM tgt WHERE target IS NOT NULL
    )
)
"""

_PAIRS = """
cls AS (
    SELECT f.*, s.player, s.leg FROM feed f
    LEFT JOIN sensors_ s ON f.match_id = s.match_id AND f.sid = s.sid
    WHERE f.sid NOT IN (97, 98, 99, 100, 105, 106)
      AND x_mm IS NOT NULL AND y_mm IS NOT NULL AND z_mm IS NOT NULL AND vel_um IS NOT NULL
      AND acc_um IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL
      AND ax IS NOT NULL AND ay IS NOT NULL AND az IS NOT NULL
      AND (f.sid IN (0, 1, 4, 8, 10, 12) OR s.player IS NOT NULL)
),
balls AS (
    SELECT * FROM cls WHERE sid IN (4, 8, 10, 12)
      AND x_mm > 0 AND x_mm < 52483 AND y_mm > -33960 AND y_mm < 33965
),
marks AS (SELECT match_id, period, pos, sid FROM cls WHERE sid IN (0, 1)),
flagged AS (
    SELECT b.*, coalesce(m.sid = 1, false) AS interrupted
    FROM balls b ASOF LEFT JOIN marks m
      ON b.match_id = m.match_id AND b.period = m.period AND b.pos > m.pos
),
legs AS (SELECT * FROM cls WHERE sid NOT IN (0, 1, 4, 8, 10, 12)),
pairs AS (
    SELECT l.match_id, l.period, l.pos, l.seq, l.player, l.leg, l.ts_ps, l.x_mm, l.y_mm, l.z_mm,
           b.seq AS ball_seq, b.sid AS ball_sid, b.ts_ps AS ball_ts_ps, b.x_mm AS ball_x_mm,
           b.y_mm AS ball_y_mm, b.z_mm AS ball_z_mm, b.vel_um AS ball_vel_um,
           b.acc_um AS ball_acc_um, b.vx AS ball_vx, b.vy AS ball_vy, b.vz AS ball_vz,
           b.ax AS ball_ax, b.ay AS ball_ay, b.az AS ball_az, b.interrupted,
           (l.x_mm - b.x_mm) * (l.x_mm - b.x_mm) + (l.y_mm - b.y_mm) * (l.y_mm - b.y_mm)
             + (greatest(l.z_mm, 0) - greatest(b.z_mm, 0)) * (greatest(l.z_mm, 0) - greatest(b.z_mm, 0)) AS dsq
    FROM legs l ASOF JOIN flagged b
      ON l.match_id = b.match_id AND l.period = b.period AND l.pos < b.pos
)
"""

_POSSESSION = """
ev AS (
    SELECT match_id, period, pos, seq, ball_ts_ps,
           CASE WHEN NOT interrupted THEN player END AS who
    FROM pairs WHERE (ball_acc_um > 55000000 AND dsq < 1000000) OR interrupted
),
lagged AS (
    SELECT *, lag(who) OVER w AS prev_who, lag(ball_ts_ps) OVER w AS prev_ts
    FROM ev WINDOW w AS (PARTITION BY match_id, period ORDER BY pos)
),
inc AS (
    SELECT match_id, period, pos, seq, ball_ts_ps AS ts_ps, who AS player,
           CASE WHEN prev_who = who THEN ball_ts_ps - prev_ts ELSE 0 END AS dt,
           CASE WHEN prev_who = who THEN 0 ELSE 1 END AS dh
    FROM lagged WHERE who IS NOT NULL
),
updates AS (
    SELECT match_id, period, seq, ts_ps, player,
           CAST(sum(dt) OVER w AS BIGINT) AS time_ps, CAST(sum(dh) OVER w AS BIGINT) AS hits, pos
    FROM inc WINDOW w AS (PARTITION BY match_id, period, player ORDER BY pos ROWS UNBOUNDED PRECEDING)
)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


INTERRUPTION_EVENTS_SQL = _with(_DIMS, _SCAN) + """
SELECT match_id, period, n, sid, clock_ps, ts_ps FROM ie
"""

PREPARED_FEED_SQL = _with(_DIMS, _SCAN, _FEED) + """
SELECT * FROM feed
"""

PAIRS_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS) + """
SELECT match_id, period, seq, player, leg, ts_ps, x_mm, y_mm, z_mm, ball_seq, ball_sid,
       ball_ts_ps, ball_x_mm, ball_y_mm, ball_z_mm, ball_vel_um, ball_acc_um, ball_vx, ball_vy,
       ball_vz, interrupted
FROM pairs
"""

POSSESSION_UPDATES_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION) + """
SELECT match_id, period, seq, ts_ps, player, time_ps, hits FROM updates
"""

_SHOTS = """
goals_ AS (SELECT * FROM goals),
dirs AS (
    SELECT pl.match_id, pe.period, pl.player, pl.team,
           CASE WHEN pl.team = pe.goal1_attacker THEN 1 ELSE 2 END AS goal
    FROM players_ pl JOIN periods_ pe USING (match_id)
),
fb AS (SELECT DISTINCT match_id, period, ball_seq, ball_x_mm, ball_y_mm, ball_z_mm, ball_vel_um,
                       ball_vx, ball_vy, ball_vz FROM pairs),
ontarget AS (
    SELECT b.match_id, b.period, b.ball_seq, g.goal,
           bool_or(
             CAST(b.ball_x_mm * 1000000000 + b.ball_vel_um * b.ball_vx * k.k AS DOUBLE) >= g.x_min * 1000000000
             AND CAST(b.ball_x_mm * 1000000000 + b.ball_vel_um * b.ball_vx * k.k AS DOUBLE) <= g.x_max * 1000000000
             AND CAST(b.ball_y_mm * 1000000000 + b.ball_vel_um * b.ball_vy * k.k AS DOUBLE) >= g.y_min * 1000000000
             AND CAST(b.ball_y_mm * 1000000000 + b.ball_vel_um * b.ball_vy * k.k AS DOUBLE) <= g.y_max * 1000000000
             AND CAST(greatest(b.ball_z_mm, 0) * 1000000000 + b.ball_vel_um * b.ball_vz * k.k AS DOUBLE) < g.z_max * 1000000000
           ) AS hit_box
    FROM fb b CROSS JOIN goals_ g CROSS JOIN range(0, 161) k(k)
    GROUP BY ALL
),
steps AS (
    SELECT p.match_id, p.period, p.pos, p.player, p.ball_seq, p.ball_ts_ps, p.interrupted,
           (p.ball_acc_um > 55000000 AND p.dsq < 1000000) AS hit,
           d.goal AS player_goal, o1.hit_box AS on1, o2.hit_box AS on2,
           row_number() OVER (PARTITION BY p.match_id, p.period ORDER BY p.pos) AS rn
    FROM pairs p
    LEFT JOIN dirs d ON d.match_id = p.match_id AND d.period = p.period AND d.player = p.player
    JOIN ontarget o1 ON o1.match_id = p.match_id AND o1.period = p.period AND o1.ball_seq = p.ball_seq AND o1.goal = 1
    JOIN ontarget o2 ON o2.match_id = p.match_id AND o2.period = p.period AND o2.ball_seq = p.ball_seq AND o2.goal = 2
),
walk AS (
    WITH RECURSIVE w(match_id, period, rn, active, shooter, goal, last_ts, emit, ball_seq) AS (
        SELECT DISTINCT match_id, period, CAST(0 AS BIGINT), false, CAST(NULL AS VARCHAR),
               CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), false, CAST(NULL AS BIGINT)
        FROM steps
        UNION ALL
        SELECT s.match_id, s.period, s.rn,
          CASE WHEN s.interrupted THEN false
               WHEN NOT w.active THEN s.hit AND coalesce(CASE s.player_goal WHEN 1 THEN s.on1 ELSE s.on2 END, false)
               WHEN s.ball_ts_ps <= w.last_ts THEN true
               ELSE CASE w.goal WHEN 1 THEN s.on1 ELSE s.on2 END END,
          CASE WHEN s.interrupted THEN NULL
               WHEN NOT w.active THEN CASE WHEN s.hit AND coalesce(CASE s.player_goal WHEN 1 THEN s.on1 ELSE s.on2 END, false) THEN s.player END
               WHEN s.ball_ts_ps <= w.last_ts THEN w.shooter
               WHEN CASE w.goal WHEN 1 THEN s.on1 ELSE s.on2 END THEN w.shooter END,
          CASE WHEN s.interrupted THEN NULL
               WHEN NOT w.active THEN CASE WHEN s.hit AND coalesce(CASE s.player_goal WHEN 1 THEN s.on1 ELSE s.on2 END, false) THEN s.player_goal END
               WHEN s.ball_ts_ps <= w.last_ts THEN w.goal
               WHEN CASE w.goal WHEN 1 THEN s.on1 ELSE s.on2 END THEN w.goal END,
          CASE WHEN s.interrupted THEN w.last_ts
               WHEN NOT w.active THEN CASE WHEN s.hit AND coalesce(CASE s.player_goal WHEN 1 THEN s.on1 ELSE s.on2 END, false) THEN s.ball_ts_ps ELSE w.last_ts END
               WHEN s.ball_ts_ps <= w.last_ts THEN w.last_ts
               WHEN CASE w.goal WHEN 1 THEN s.on1 ELSE s.on2 END THEN s.ball_ts_ps
               ELSE w.last_ts END,
          CASE WHEN s.interrupted THEN false
               WHEN NOT w.active THEN s.hit AND coalesce(CASE s.player_goal WHEN 1 THEN s.on1 ELSE s.on2 END, false)
               WHEN s.ball_ts_ps <= w.last_ts THEN false
               ELSE CASE w.goal WHEN 1 THEN s.on1 ELSE s.on2 END END,
          s.ball_seq
        FROM w JOIN steps s ON s.match_id = w.match_id AND s.period = w.period AND s.rn = w.rn + 1
    )
    SELECT * FROM w WHERE emit
),
shots AS (
    SELECT DISTINCT w.match_id, w.period, w.ball_seq, p.ball_ts_ps AS ts_ps, w.shooter,
           p.ball_x_mm / 1000.0 AS x, p.ball_y_mm / 1000.0 AS y, greatest(p.ball_z_mm, 0) / 1000.0 AS z,
           p.ball_vel_um / 1e6 AS vel, p.ball_vx / 1e4 AS vx, p.ball_vy / 1e4 AS vy, p.ball_vz / 1e4 AS vz,
           p.ball_acc_um / 1e6 AS acc, p.ball_ax / 1e4 AS ax, p.ball_ay / 1e4 AS ay, p.ball_az / 1e4 AS az
    FROM walk w JOIN pairs p ON p.match_id = w.match_id AND p.period = w.period AND p.ball_seq = w.ball_seq
)
"""

SHOT_ROWS_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _SHOTS) + """
SELECT * FROM shots
"""


# Feed-quality audits over the stored readings.

DUPLICATE_READINGS_SQL = """
SELECT match_id, min(seq) AS first_seq, sid, ts_ps, count(*) AS copies, max(seq) AS last_seq
FROM readings
GROUP BY match_id, sid, ts_ps, x_mm, y_mm, z_mm, vel_um, acc_um, vx, vy, vz, ax, ay, az
HAVING count(*) > 1
"""

LATE_READINGS_SQL = """
SELECT seq, match_id, sid, ts_ps, prior_max - ts_ps AS lag_ps
FROM (
    SELECT seq, match_id, sid, ts_ps,
           max(ts_ps) OVER (PARTITION BY match_id, sid ORDER BY seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM readings
)
WHERE ts_ps < prior_max
"""

UNKNOWN_SENSORS_SQL = """
WITH periods_ AS (SELECT DISTINCT * FROM periods),
inside AS (
    SELECT r.* FROM readings r
    JOIN periods_ p ON r.match_id = p.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps
)
SELECT i.match_id, i.sid, count(*) AS n, min(i.seq) AS first_seq
FROM inside i
WHERE i.sid NOT IN (0, 1, 4, 8, 10, 12, 97, 98, 99, 100, 105, 106)
  AND NOT EXISTS (SELECT 1 FROM sensors s WHERE s.match_id = i.match_id AND s.sid = i.sid)
GROUP BY i.match_id, i.sid
"""

SENSOR_COVERAGE_SQL = """
WITH periods_ AS (SELECT DISTINCT * FROM periods),
inside AS (
    SELECT r.*, p.period FROM readings r
    JOIN periods_ p ON r.match_id = p.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps
),
gaps AS (
    SELECT match_id, period, sid,
           max(ts_ps - prev_ts) AS max_gap_ps
    FROM (
        SELECT match_id, period, sid, ts_ps,
               lag(ts_ps) OVER (PARTITION BY match_id, period, sid ORDER BY ts_ps) AS prev_ts
        FROM (SELECT DISTINCT match_id, period, sid, ts_ps FROM inside)
    )
    GROUP BY match_id, period, sid
)
SELECT i.match_id, i.period, i.sid, count(*) AS n, min(i.ts_ps) AS first_ts_ps, max(i.ts_ps) AS last_ts_ps,
       any_value(g.max_gap_ps) AS max_gap_ps,
       count(*) FILTER (WHERE x_mm IS NULL OR y_mm IS NULL OR z_mm IS NULL OR vel_um IS NULL
                        OR acc_um IS NULL OR vx IS NULL OR vy IS NULL OR vz IS NULL
                        OR ax IS NULL OR ay IS NULL OR az IS NULL) AS null_rows
FROM inside i JOIN gaps g USING (match_id, period, sid)
GROUP BY i.match_id, i.period, i.sid
"""

MISSING_VALUES_SQL = """
SELECT match_id, field, count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) AS rows
FROM (
    SELECT match_id, 'x_mm' AS field, x_mm AS v FROM readings
    UNION ALL
    SELECT match_id, 'y_mm' AS field, y_mm AS v FROM readings
    UNION ALL
    SELECT match_id, 'z_mm' AS field, z_mm AS v FROM readings
    UNION ALL
    SELECT match_id, 'vel_um' AS field, vel_um AS v FROM readings
    UNION ALL
    SELECT match_id, 'acc_um' AS field, acc_um AS v FROM readings
    UNION ALL
    SELECT match_id, 'vx' AS field, vx AS v FROM readings
    UNION ALL
    SELECT match_id, 'vy' AS field, vy AS v FROM readings
    UNION ALL
    SELECT match_id, 'vz' AS field, vz AS v FROM readings
    UNION ALL
    SELECT match_id, 'ax' AS field, ax AS v FROM readings
    UNION ALL
    SELECT match_id, 'ay' AS field, ay AS v FROM readings
    UNION ALL
    SELECT match_id, 'az' AS field, az AS v FROM readings
)
GROUP BY match_id, field
"""

POSSESSION_LOG_LINES_SQL = """
SELECT CAST(regexp_extract(path, 'match_([0-9]+)', 1) AS BIGINT) AS match_id,
       CAST(regexp_extract(path, 'possession_period_([0-9]+)', 1) AS INTEGER) AS period,
       line_no, f[1] AS ts_text, f[2] AS player,
       CAST(f[3] AS BIGINT) AS time_ps, CAST(f[4] AS BIGINT) AS hits
FROM (SELECT path, line_no, string_split(line, ',') AS f FROM detector_logs)
WHERE len(f) = 4 AND f[2] <> '' AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""


# Human annotations: possession files, aliases, intervals and the possession scores.

_ANNOTATED = """
files AS (
    SELECT DISTINCT path,
           CAST(regexp_extract(path, 'match_([0-9]+)', 1) AS BIGINT) AS match_id,
           CASE regexp_extract(path, '/(1st|2nd) Half', 1) WHEN '1st' THEN 1 WHEN '2nd' THEN 2 END AS period,
           regexp_extract(path, '([^/]*)\\.csv$', 1) AS name
    FROM annotation_lines WHERE path LIKE '%/Ball Possession/%'
),
resolved AS (
    SELECT f.*, coalesce(a.player, f.name) AS player, a.player IS NOT NULL AS aliased
    FROM files f LEFT JOIN aliases_ a ON a.match_id = f.match_id AND a.alias = f.name
),
kept AS (
    SELECT c.path, c.line_no, c.clock_ps, r.match_id, r.period, r.player,
           row_number() OVER (PARTITION BY c.path ORDER BY c.line_no) AS k
    FROM clocked c
    JOIN resolved r ON r.path = c.path
    JOIN periods_ p ON p.match_id = r.match_id AND p.period = r.period
    WHERE c.clock_ps IS NULL OR c.clock_ps <= p.cutoff_ps
),
intervals AS (
    SELECT b.match_id, b.period, b.path, CAST((b.k + 1) / 2 AS INTEGER) AS n, b.player,
           b.clock_ps AS begin_ps, e.clock_ps AS end_ps
    FROM kept b JOIN kept e ON e.path = b.path AND e.k = b.k + 1
    WHERE b.k % 2 = 1
),
annotated AS (
    SELECT r.match_id, r.period, r.player,
           CAST(coalesce(sum(i.end_ps - i.begin_ps), 0) AS BIGINT) AS annotated_ps
    FROM resolved r LEFT JOIN intervals i ON i.path = r.path
    GROUP BY r.match_id, r.period, r.player
)
"""

_SCORES = """
detected AS (
    SELECT match_id, period, player, arg_max(time_ps, seq) AS time_ps
    FROM updates GROUP BY match_id, period, player
),
scores AS (
    SELECT a.match_id, a.period, a.player, a.annotated_ps / 1e12 AS annotated_s,
           d.time_ps / 1e12 AS detected_s, abs(a.annotated_ps - d.time_ps) / 1e12 AS error_s
    FROM annotated a JOIN detected d USING (match_id, period, player)
)
"""

PLAYER_ALIAS_SQL = _with(_DIMS, _SCAN, _ANNOTATED) + """
SELECT DISTINCT r.match_id, r.name, r.player, r.aliased,
       EXISTS (SELECT 1 FROM players_ p WHERE p.match_id = r.match_id AND p.player = r.player) AS in_roster
FROM resolved r
"""

ANNOTATION_INTERVALS_SQL = _with(_DIMS, _SCAN, _ANNOTATED) + """
SELECT match_id, period, path, n, player, begin_ps, end_ps FROM intervals
"""

ANNOTATED_POSSESSION_SQL = _with(_DIMS, _SCAN, _ANNOTATED) + """
SELECT match_id, period, player, annotated_ps, annotated_ps / 1e12 AS annotated_s FROM annotated
"""

POSSESSION_VALIDATION_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION, _ANNOTATED, _SCORES) + """
SELECT match_id, period, player, annotated_s, detected_s, error_s FROM scores
"""

POSSESSION_ERROR_TOTAL_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION, _ANNOTATED, _SCORES) + """
SELECT match_id, period, count(*) AS n_players, sum(error_s) AS total_error_s, avg(error_s) AS mean_error_s
FROM scores GROUP BY match_id, period
"""


# Reports on the prepared feed and on the possession updates.

FEED_ORDER_AUDIT_SQL = _with(_DIMS, _SCAN, _FEED) + """
SELECT match_id, period, pos, kind, sid, ts_ps, prev_ts_ps, prev_ts_ps - ts_ps AS back_ps
FROM (
    SELECT *, coalesce(lag(ts_ps) OVER (PARTITION BY match_id, period ORDER BY pos), 0) AS prev_ts_ps
    FROM feed
)
WHERE ts_ps <= prev_ts_ps
"""

FEED_RATE_PROFILE_SQL = _with(_DIMS, _SCAN, _FEED) + """
SELECT match_id, period, CAST(floor((ts_ps - first_ts) / 1e12) AS BIGINT) + 1 AS bucket, count(*) AS n
FROM (SELECT *, first_value(ts_ps) OVER (PARTITION BY match_id, period ORDER BY pos) AS first_ts FROM feed)
GROUP BY ALL
"""

INTERRUPTION_TIMELINE_SQL = _with(_DIMS, _SCAN, _FEED) + """
SELECT f.match_id, f.period, f.pos, CASE f.sid WHEN 1 THEN 'pause' ELSE 'resume' END AS kind,
       (f.ts_ps - p.start_ps) / 1e12 AS elapsed_s
FROM feed f JOIN periods_ p USING (match_id, period)
WHERE f.kind = 'marker'
"""

SPLIT_COUNTS_SQL = _with(_DIMS, _SCAN, _FEED) + """,
per AS (
    SELECT p.match_id, p.period,
           (SELECT count(*) FROM readings r
            WHERE r.match_id = p.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps) AS n_readings,
           (SELECT count(*) FROM feed f
            WHERE f.match_id = p.match_id AND f.period = p.period AND f.kind = 'marker') AS n_markers,
           (SELECT count(*) FROM ie WHERE ie.match_id = p.match_id AND ie.period = p.period) AS n_events
    FROM periods_ p WHERE p.match_id IN (SELECT match_id FROM readings)
)
SELECT match_id, period, n_readings, n_markers, n_events - n_markers AS n_markers_dropped FROM per
UNION ALL
SELECT r.match_id, 0,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM periods_ p WHERE p.match_id = r.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps)),
       0, 0
FROM readings r GROUP BY r.match_id
"""

POSSESSION_TURNOVERS_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION) + """,
starts AS (
    SELECT u.match_id, u.period, u.seq, pl.team
    FROM (SELECT *, lag(hits) OVER (PARTITION BY match_id, period, player ORDER BY seq) AS prev_hits
          FROM updates) u
    JOIN players_ pl ON pl.match_id = u.match_id AND pl.player = u.player
    WHERE u.prev_hits IS NULL OR u.hits > u.prev_hits
),
turns AS (SELECT *, lag(team) OVER (PARTITION BY match_id, period ORDER BY seq) AS prev_team FROM starts)
SELECT match_id, period,
       count(*) FILTER (WHERE prev_team IS NOT NULL AND team <> prev_team) AS turnovers,
       count(*) FILTER (WHERE team = 1) AS team1_spells,
       count(*) FILTER (WHERE team = 2) AS team2_spells
FROM turns GROUP BY match_id, period
"""

POSSESSION_BY_MINUTE_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION) + """,
steps AS (
    SELECT *, coalesce(lag(time_ps) OVER w, 0) AS prev_t, lag(hits) OVER w AS prev_h
    FROM updates
    WINDOW w AS (PARTITION BY match_id, period, player ORDER BY seq)
)
SELECT s.match_id, s.period, s.player, (s.ts_ps - p.start_ps + p.delay_ps) // 60000000000000 AS minute,
       sum(s.time_ps - s.prev_t) / 1e12 AS gain_s,
       count(*) FILTER (WHERE s.prev_h IS NULL OR s.hits > s.prev_h) AS spells
FROM steps s JOIN periods_ p USING (match_id, period)
GROUP BY ALL
"""

TEAM_POSSESSION_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION) + """,
last_rows AS (
    SELECT match_id, period, player, arg_max(time_ps, seq) AS time_ps, arg_max(hits, seq) AS hits
    FROM updates GROUP BY ALL
),
teams AS (
    SELECT l.match_id, l.period, pl.team, sum(l.time_ps / 1e12) AS time_s, sum(l.hits) AS hits
    FROM last_rows l JOIN players_ pl ON pl.match_id = l.match_id AND pl.player = l.player
    GROUP BY ALL
)
SELECT match_id, period, team, time_s, hits,
       CASE WHEN sum(time_s) OVER (PARTITION BY match_id, period) = 0 THEN NULL
            ELSE time_s / sum(time_s) OVER (PARTITION BY match_id, period) END AS share
FROM teams
"""


# Pair-level reports, attacking directions, goal areas and the annotation catalogue.

BALL_HITS_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS) + """
SELECT match_id, period, seq, player, leg, ball_seq, ball_ts_ps, sqrt(dsq) / 1000 AS dist_m, interrupted
FROM pairs WHERE ball_acc_um > 55000000 AND dsq < 1000000
"""

PLAYER_BALL_DISTANCE_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS) + """
SELECT match_id, period, seq, ball_seq, sqrt(dsq) / 1000 AS dist_m, dsq < 1000000 AS within_1m FROM pairs
"""

POSSESSION_TOTALS_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION) + """
SELECT match_id, period, player, arg_max(time_ps, seq) AS time_ps, arg_max(time_ps, seq) / 1e12 AS time_s,
       arg_max(hits, seq) AS hits
FROM updates GROUP BY ALL
"""

TOUCHES_PER_PLAYER_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION) + """,
hits_ AS (SELECT * FROM pairs WHERE ball_acc_um > 55000000 AND dsq < 1000000),
finals AS (SELECT match_id, period, player, arg_max(hits, seq) AS spells FROM updates GROUP BY ALL)
SELECT h.match_id, h.period, h.player,
       count(*) FILTER (WHERE NOT h.interrupted) AS touches,
       count(*) FILTER (WHERE h.interrupted) AS interrupted_touches,
       coalesce(any_value(f.spells), 0) AS spells,
       count(DISTINCT h.ball_seq) FILTER (WHERE NOT h.interrupted) AS distinct_balls
FROM hits_ h LEFT JOIN finals f USING (match_id, period, player)
GROUP BY h.match_id, h.period, h.player
"""

ATTACK_DIRECTION_SQL = _with(_DIMS) + """
SELECT pl.match_id, CAST(p.period AS INTEGER) AS period, pl.player, CAST(pl.team AS INTEGER) AS team,
       CASE WHEN pl.team = p.goal1_attacker THEN 1 ELSE 2 END AS goal
FROM players_ pl JOIN periods_ p ON p.match_id = pl.match_id
"""

GOAL_AREA_MEMBERSHIP_SQL = _with(_DIMS) + """
SELECT r.seq, g.goal, r.match_id, p.period, r.sid, r.ts_ps
FROM readings r
JOIN periods_ p ON p.match_id = r.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps
JOIN (SELECT DISTINCT * FROM goals) g
  ON r.x_mm >= g.x_min AND r.x_mm <= g.x_max AND r.y_mm >= g.y_min AND r.y_mm <= g.y_max
 AND greatest(r.z_mm, 0) < g.z_max
WHERE r.sid IN (4, 8, 10, 12) AND r.x_mm IS NOT NULL AND r.y_mm IS NOT NULL AND r.z_mm IS NOT NULL
"""

ANNOTATION_CATALOG_SQL = _with(_SCAN) + """
SELECT d.path,
       CAST(regexp_extract(d.path, 'match_([0-9]+)', 1) AS BIGINT) AS match_id,
       CASE regexp_extract(d.path, '/(1st|2nd) Half', 1) WHEN '1st' THEN 1 WHEN '2nd' THEN 2 END AS period,
       CASE WHEN d.path LIKE '%/Game Interruption/%' THEN 'interruption'
            WHEN d.path LIKE '%/Ball Possession/%' THEN 'possession' END AS kind,
       CASE WHEN d.path LIKE '%/Ball Possession/%' THEN regexp_extract(d.path, '([^/]*)\\.csv$', 1) END AS player,
       (SELECT count(*) FROM scan s WHERE s.path = d.path) AS n_markers
FROM (SELECT DISTINCT path FROM annotation_lines) d
"""


# Frames, shot projection, leaders and the annotation scan.

FRAMES_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS) + """
SELECT match_id, period, ball_seq, any_value(ball_ts_ps) AS ball_ts_ps, count(*) AS n_pairs,
       count(*) FILTER (WHERE ball_acc_um > 55000000 AND dsq < 1000000) AS n_hits,
       bool_or(interrupted) AS interrupted, min(seq) AS first_seq
FROM pairs GROUP BY match_id, period, ball_seq
"""

ON_TARGET_PROJECTION_SQL = _with(_DIMS) + """,
balls AS (
    SELECT r.seq, r.match_id, p.period, r.x_mm, r.y_mm, greatest(r.z_mm, 0) AS z0, r.vel_um, r.vx, r.vy, r.vz
    FROM readings r
    JOIN periods_ p ON p.match_id = r.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps
    WHERE r.sid IN (4, 8, 10, 12)
      AND r.x_mm IS NOT NULL AND r.y_mm IS NOT NULL AND r.z_mm IS NOT NULL AND r.vel_um IS NOT NULL
      AND r.acc_um IS NOT NULL AND r.vx IS NOT NULL AND r.vy IS NOT NULL AND r.vz IS NOT NULL
      AND r.ax IS NOT NULL AND r.ay IS NOT NULL AND r.az IS NOT NULL
      AND r.x_mm > 0 AND r.x_mm < 52483 AND r.y_mm > -33960 AND r.y_mm < 33965
),
samples AS (
    SELECT b.seq, k,
           CAST(b.x_mm AS HUGEINT) * 1000000000 + CAST(b.vel_um AS HUGEINT) * b.vx * k AS sx,
           CAST(b.y_mm AS HUGEINT) * 1000000000 + CAST(b.vel_um AS HUGEINT) * b.vy * k AS sy,
           CAST(b.z0 AS HUGEINT) * 1000000000 + CAST(b.vel_um AS HUGEINT) * b.vz * k AS sz
    FROM balls b, range(0, 161) t(k)
),
hits AS (
    SELECT s.seq, g.goal FROM samples s JOIN goals g
      ON CAST(s.sx AS DOUBLE) >= g.x_min * 1e9 AND CAST(s.sx AS DOUBLE) <= g.x_max * 1e9
     AND CAST(s.sy AS DOUBLE) >= g.y_min * 1e9 AND CAST(s.sy AS DOUBLE) <= g.y_max * 1e9
     AND CAST(s.sz AS DOUBLE) < g.z_max * 1e9
    GROUP BY s.seq, g.goal
)
SELECT b.seq, b.match_id, b.period,
       EXISTS (SELECT 1 FROM hits h WHERE h.seq = b.seq AND h.goal = 1) AS on_goal1,
       EXISTS (SELECT 1 FROM hits h WHERE h.seq = b.seq AND h.goal = 2) AS on_goal2
FROM balls b
"""

POSSESSION_LEADERS_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION) + """,
totals AS (
    SELECT match_id, period, player, arg_max(time_ps, seq) / 1e12 AS time_s, arg_max(hits, seq) AS hits
    FROM updates GROUP BY ALL
),
per AS (SELECT match_id, player, sum(time_s) AS total_s, sum(hits) AS spells FROM totals GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_s DESC, match_id, player) AS INTEGER) AS place,
       match_id, player, total_s, spells
FROM per
QUALIFY place <= 10
"""

ANNOTATION_SCAN_SQL = _with(_SCAN) + """
SELECT path, line_no, event_id, event_name, event_time_real, event_counter, comment FROM scan
"""


# Curated readings, annotation clocks and the interruption reports.

CLEAN_READINGS_SQL = _with(_DIMS) + """
SELECT r.seq, r.match_id, p.period, r.sid, r.ts_ps,
       CASE WHEN r.sid IN (4, 8, 10, 12) THEN 'ball' ELSE 'player' END AS role, s.player, s.leg,
       r.x_mm / 1e3 AS x, r.y_mm / 1e3 AS y, greatest(r.z_mm, 0) / 1e3 AS z,
       r.vel_um / 1e6 AS vel, r.acc_um / 1e6 AS acc,
       r.vx / 1e4 AS vx, r.vy / 1e4 AS vy, r.vz / 1e4 AS vz, r.ax / 1e4 AS ax, r.ay / 1e4 AS ay, r.az / 1e4 AS az
FROM readings r
JOIN periods_ p ON p.match_id = r.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps
LEFT JOIN sensors_ s ON s.match_id = r.match_id AND s.sid = r.sid
WHERE r.x_mm IS NOT NULL AND r.y_mm IS NOT NULL AND r.z_mm IS NOT NULL AND r.vel_um IS NOT NULL
  AND r.acc_um IS NOT NULL AND r.vx IS NOT NULL AND r.vy IS NOT NULL AND r.vz IS NOT NULL
  AND r.ax IS NOT NULL AND r.ay IS NOT NULL AND r.az IS NOT NULL
  AND r.sid NOT IN (97, 98, 99, 100, 105, 106)
  AND (r.sid IN (4, 8, 10, 12) OR s.player IS NOT NULL)
"""

ANNOTATION_CLOCK_SQL = _with(_DIMS, _SCAN) + """
SELECT c.path, c.line_no, c.clock_ps, c.clock_ps - p.delay_ps + p.start_ps AS ts_ps
FROM clocked c LEFT JOIN periods_ p ON p.match_id = c.match_id AND p.period = c.period
"""

INTERRUPTION_BOUNDS_AUDIT_SQL = _with(_DIMS, _SCAN) + """
SELECT * FROM (
    SELECT ie.match_id, ie.period, ie.n, ie.sid, ie.ts_ps,
           CASE WHEN ie.ts_ps < p.start_ps THEN 'before_start'
                WHEN ie.ts_ps > p.end_ps THEN 'after_end'
                WHEN NOT EXISTS (SELECT 1 FROM readings r
                                 WHERE r.match_id = ie.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps
                                   AND r.ts_ps > ie.ts_ps) THEN 'no_later_reading' END AS problem
    FROM ie JOIN periods_ p USING (match_id, period)
)
WHERE problem IS NOT NULL
"""

INTERRUPTION_DURATIONS_SQL = _with(_DIMS, _SCAN) + """,
files AS (
    SELECT DISTINCT CAST(regexp_extract(path, 'match_([0-9]+)', 1) AS BIGINT) AS match_id,
           CASE regexp_extract(path, '/(1st|2nd) Half', 1) WHEN '1st' THEN 1 WHEN '2nd' THEN 2 END AS period
    FROM annotation_lines WHERE path LIKE '%/Game Interruption/%'
),
spans AS (
    SELECT a.match_id, a.period, a.n, a.ts_ps AS begin_ps,
           (SELECT b.ts_ps FROM ie b WHERE b.match_id = a.match_id AND b.period = a.period AND b.sid = 0
              AND b.n > a.n ORDER BY b.n LIMIT 1) AS resume_ps,
           EXISTS (SELECT 1 FROM ie b WHERE b.match_id = a.match_id AND b.period = a.period AND b.sid = 0
                     AND b.n > a.n) AS resumed
    FROM ie a WHERE a.sid = 1
),
clipped AS (
    SELECT s.*, greatest(0, least(CASE WHEN s.resumed THEN s.resume_ps ELSE p.end_ps END, p.end_ps)
                            - greatest(s.begin_ps, p.start_ps)) AS len_ps
    FROM spans s JOIN periods_ p USING (match_id, period)
)
SELECT f.match_id, f.period, count(c.n) AS n_pauses, coalesce(sum(c.len_ps), 0) / 1e12 AS paused_s,
       coalesce(bool_or(NOT c.resumed AND c.n = (SELECT max(n) FROM spans x
                                                   WHERE x.match_id = f.match_id AND x.period = f.period)), false)
           AS open_at_end
FROM files f LEFT JOIN clipped c ON c.match_id = f.match_id AND c.period = f.period
GROUP BY f.match_id, f.period
"""


# Wire decoding, publishing and the possession text log.

_WIRE_NAMES = ["sid", "ts_ps", "x_mm", "y_mm", "z_mm", "vel_um", "acc_um", "vx", "vy", "vz", "ax", "ay", "az"]

_DECODE = """
msgs AS (
    SELECT "offset", topic, match_id, CAST(period AS INTEGER) AS period, value, string_split(value, ',') AS f
    FROM feed_messages
),
cells AS (
    SELECT *, len(f) AS n, f[1:2] || [trim(x, ' ' || chr(9) || chr(13)) FOR x IN f[3:13]] AS c FROM msgs
),
decoded AS (
    SELECT *,
           CASE WHEN n < 13 THEN 'short'
                WHEN NOT list_bool_and([regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
                                        FOR x IN c]) THEN 'bad_field'
                WHEN n > 13 THEN 'extra_fields'
                ELSE 'ok' END AS status
    FROM cells
)
"""

FEED_DECODE_SQL = "WITH " + _DECODE.strip() + """
SELECT "offset", topic, match_id, period, status,
""" + ",\n".join(
    f"       CASE WHEN status IN ('ok', 'extra_fields') THEN CAST(c[{i + 1}] AS BIGINT) END AS {name}"
    for i, name in enumerate(_WIRE_NAMES)
) + """
FROM decoded
"""

DECODE_REJECTS_REPORT_SQL = "WITH " + _DECODE.strip() + """
SELECT topic, status, count(*) AS n, min("offset") AS first_offset
FROM decoded WHERE status <> 'ok' GROUP BY topic, status
"""

FEED_PUBLISH_SQL = _with(_DIMS, _SCAN, _FEED) + """
SELECT 'match-' || match_id || '-period-' || period AS topic, pos,
       concat_ws(',', sid, ts_ps, x_mm, y_mm, z_mm, vel_um, acc_um, vx, vy, vz, ax, ay, az) AS value
FROM feed
WHERE x_mm IS NOT NULL AND y_mm IS NOT NULL AND z_mm IS NOT NULL AND vel_um IS NOT NULL
  AND acc_um IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL
  AND ax IS NOT NULL AND ay IS NOT NULL AND az IS NOT NULL
"""

POSSESSION_LOG_SINK_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION) + """,
clock AS (
    SELECT u.*, u.ts_ps - p.start_ps + p.delay_ps AS clock_ps
    FROM updates u JOIN periods_ p USING (match_id, period)
),
parts AS (
    SELECT *, clock_ps // 1000000000000 AS s,
           (clock_ps % 1000000000000 + 500000000) // 1000000000 AS ms
    FROM clock
)
SELECT match_id, period, seq,
       concat_ws(',', ts_ps, player, time_ps, hits) AS line_standard,
       concat_ws(',', lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0')
                      || ':' || lpad(CAST(s % 60 AS VARCHAR), 2, '0') || ':' || CAST(ms AS VARCHAR),
                 player, time_ps, hits) AS line_label
FROM parts
"""


# Scoring a detector run's possession logs, and the players that cannot be scored.

_LOG_TOTALS = """
log_lines AS (
    SELECT path, CAST(regexp_extract(path, 'match_([0-9]+)', 1) AS BIGINT) AS match_id,
           CAST(regexp_extract(path, 'possession_period_([0-9]+)', 1) AS INTEGER) AS period,
           line_no, f[2] AS player, CAST(f[3] AS BIGINT) AS time_ps, CAST(f[4] AS BIGINT) AS hits
    FROM (SELECT path, line_no, string_split(line, ',') AS f FROM detector_logs)
    WHERE len(f) = 4 AND f[2] <> '' AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
      AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
),
log_totals AS (
    SELECT match_id, period, player,
           arg_max(time_ps, {'p': path, 'l': line_no}) / 1e12 AS detected_s,
           arg_max(hits, {'p': path, 'l': line_no}) AS hits
    FROM log_lines GROUP BY match_id, period, player
)
"""

POSSESSION_TOTALS_FROM_LOGS_SQL = _with(_LOG_TOTALS) + """
SELECT match_id, period, player, detected_s, hits FROM log_totals
"""

POSSESSION_LOG_VALIDATION_SQL = _with(_DIMS, _SCAN, _ANNOTATED, _LOG_TOTALS) + """
SELECT a.match_id, a.period, a.player, a.annotated_ps / 1e12 AS annotated_s, t.detected_s,
       abs(a.annotated_ps / 1e12 - t.detected_s) AS error_s
FROM annotated a JOIN log_totals t USING (match_id, period, player)
"""

UNMATCHED_ANNOTATION_PLAYERS_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS, _POSSESSION, _ANNOTATED) + """,
annotated_periods AS (
    SELECT DISTINCT CAST(regexp_extract(path, 'match_([0-9]+)', 1) AS BIGINT) AS match_id,
           CASE regexp_extract(path, '/(1st|2nd) Half', 1) WHEN '1st' THEN 1 WHEN '2nd' THEN 2 END AS period
    FROM annotation_lines
    WHERE path LIKE '%/Game Interruption/%' OR path LIKE '%/Ball Possession/%'
),
detected AS (SELECT DISTINCT match_id, period, player FROM updates)
SELECT ap.match_id, ap.period, pl.player, 'not_annotated' AS reason
FROM annotated_periods ap JOIN players_ pl ON pl.match_id = ap.match_id
WHERE NOT EXISTS (SELECT 1 FROM resolved r
                  WHERE r.match_id = ap.match_id AND r.period = ap.period AND r.player = pl.player)
UNION
SELECT r.match_id, r.period, r.player, 'not_in_roster'
FROM resolved r JOIN annotated_periods ap ON ap.match_id = r.match_id AND ap.period = r.period
WHERE NOT EXISTS (SELECT 1 FROM players_ pl WHERE pl.match_id = r.match_id AND pl.player = r.player)
UNION
SELECT r.match_id, r.period, r.player, 'not_detected'
FROM resolved r JOIN annotated_periods ap ON ap.match_id = r.match_id AND ap.period = r.period
WHERE NOT EXISTS (SELECT 1 FROM detected d
                  WHERE d.match_id = r.match_id AND d.period = r.period AND d.player = r.player)
"""

ANNOTATION_MARKER_AUDIT_SQL = _with(_DIMS, _SCAN) + """,
marks AS (
    SELECT c.*, p.cutoff_ps,
           row_number() OVER (PARTITION BY c.path ORDER BY c.line_no)
             - CASE WHEN c.path LIKE '%/Game Interruption/%' THEN 2 ELSE 0 END AS k,
           lag(c.clock_ps) OVER (PARTITION BY c.path ORDER BY c.line_no) AS prev_clock
    FROM clocked c LEFT JOIN periods_ p ON p.match_id = c.match_id AND p.period = c.period
),
per_file AS (
    SELECT path, count(*) AS n_markers,
           count(*) FILTER (WHERE clock_ps > cutoff_ps) AS after_cutoff,
           count(*) FILTER (WHERE clock_ps <= cutoff_ps) % 2 = 1 AS odd,
           count(*) FILTER (WHERE k >= 1 AND CASE WHEN k % 2 = 1 THEN NOT coalesce(event_name, '') LIKE '% Begin'
                                                  ELSE NOT coalesce(event_name, '') LIKE '% End' END) AS label_mismatch,
           count(*) FILTER (WHERE clock_ps < prev_clock) AS decreasing,
           count(*) FILTER (WHERE clock_ps IS NULL) AS unparsable
    FROM marks GROUP BY path
)
SELECT d.path, coalesce(f.n_markers, 0) AS n_markers, coalesce(f.after_cutoff, 0) AS after_cutoff,
       coalesce(f.odd, false) AS odd, coalesce(f.label_mismatch, 0) AS label_mismatch,
       coalesce(f.decreasing, 0) AS decreasing, coalesce(f.unparsable, 0) AS unparsable
FROM (SELECT DISTINCT path FROM annotation_lines) d LEFT JOIN per_file f USING (path)
"""

_PLAYER_READINGS = """
player_readings AS (
    SELECT r.*, p.period, s.player
    FROM readings r
    JOIN periods_ p ON p.match_id = r.match_id AND r.ts_ps BETWEEN p.start_ps AND p.end_ps
    JOIN sensors_ s ON s.match_id = r.match_id AND s.sid = r.sid
    WHERE r.x_mm + r.y_mm + r.z_mm + r.vel_um + r.acc_um + r.vx + r.vy + r.vz + r.ax + r.ay + r.az IS NOT NULL
      AND r.sid NOT IN (4, 8, 10, 12, 97, 98, 99, 100, 105, 106)
)
"""

PLAYER_HEAT_MAP_SQL = _with(_DIMS, _PLAYER_READINGS) + """,
once AS (
    SELECT DISTINCT * EXCLUDE (seq) FROM player_readings
    WHERE x_mm > 0 AND x_mm < 52483 AND y_mm > -33960 AND y_mm < 33965
),
cells AS (
    SELECT match_id, period, player, CAST(floor(x_mm / 1000.0) AS BIGINT) AS cell_x,
           CAST(floor(y_mm / 1000.0) AS BIGINT) AS cell_y, count(*) AS n
    FROM once GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY match_id, period, player) AS share FROM cells
"""

RUNNING_INTENSITY_SQL = _with(_DIMS, _PLAYER_READINGS) + """,
newest AS (
    SELECT match_id, period, player, sid, ts_ps, arg_max(vel_um, seq) AS vel_um
    FROM player_readings GROUP BY ALL
),
steps AS (
    SELECT *, coalesce(lead(ts_ps) OVER (PARTITION BY match_id, period, player, sid ORDER BY ts_ps) - ts_ps, 0) / 1e12 AS held,
           vel_um / 1e6 AS speed
    FROM newest
),
sensor_numbers AS (SELECT match_id, period, player, count(DISTINCT sid) AS n FROM newest GROUP BY ALL)
SELECT match_id, period, player,
       CASE WHEN vel_um * 36 <= 10000000 THEN 'standing' WHEN vel_um * 36 <= 110000000 THEN 'trot'
            WHEN vel_um * 36 <= 140000000 THEN 'low' WHEN vel_um * 36 <= 170000000 THEN 'medium'
            WHEN vel_um * 36 <= 240000000 THEN 'high' ELSE 'sprint' END AS intensity,
       sum(held) / any_value(n) AS time_s, sum(speed * held) / any_value(n) AS distance_m
FROM steps JOIN sensor_numbers USING (match_id, period, player)
GROUP BY ALL HAVING sum(held) > 0
"""

PASS_NETWORK_SQL = _with(_DIMS, _SCAN, _FEED, _PAIRS) + """,
touches AS (
    SELECT p.*, t.team, CASE WHEN NOT interrupted THEN p.player END AS who
    FROM pairs p LEFT JOIN players_ t ON t.match_id = p.match_id AND t.player = p.player
    WHERE (ball_acc_um > 55000000 AND dsq < 1000000) OR interrupted
),
passed AS (
    SELECT *, lag(who) OVER w AS passer, lag(team) OVER w AS passer_team, lag(ball_seq) OVER w AS from_seq,
           lag(ball_ts_ps) OVER w AS from_ts, lag(ball_x_mm) OVER w AS from_x, lag(ball_y_mm) OVER w AS from_y
    FROM touches WINDOW w AS (PARTITION BY match_id, period ORDER BY pos)
)
SELECT match_id, period, CAST(team AS INTEGER) AS team, passer, who AS receiver, count(*) AS passes,
       avg(sqrt((ball_x_mm - from_x) ** 2 + (ball_y_mm - from_y) ** 2) / 1000) AS mean_length_m,
       avg((ball_ts_ps - from_ts) / 1e12) AS mean_time_s
FROM passed WHERE who <> passer AND team = passer_team AND ball_seq <> from_seq
GROUP BY ALL
"""

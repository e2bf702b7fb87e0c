"""Fixed values of the tracking system.

All distances are in millimetres and all times in picoseconds, as on the wire, so that
thresholds compare exactly in integer arithmetic.
"""

# Control marker ids merged into a prepared feed: 1 pauses play, 0 resumes it.
PAUSE_SID = 1
RESUME_SID = 0
CONTROL_SIDS = (RESUME_SID, PAUSE_SID)

# Ball sensor ids.
BALL_SIDS = (4, 8, 10, 12)

# Goalkeeper arm sensors and referee sensors: tracked but never analysed.
DROPPED_SIDS = (97, 98, 99, 100, 105, 106)

# Pitch bounds in mm; a ball is in the field only strictly inside them.
FIELD_X_MIN_MM = 0
FIELD_X_MAX_MM = 52483
FIELD_Y_MIN_MM = -33960
FIELD_Y_MAX_MM = 33965

# Hit rule: ball acceleration above 55 m/s^2 with the leg closer than 1 m.
HIT_ACC_UM = 55_000_000
HIT_DIST_SQ_MM = 1_000_000

# Straight-line shot projection: samples k = 0..160 at 0.01 s, i.e. 1.6 s ahead.
PROJECTION_STEPS = 160
# Sample k lies at x_mm + vel_um * vx * k / PROJECTION_DIVISOR (um/s * 1e-4 * 0.01 s -> mm).
PROJECTION_DIVISOR = 1_000_000_000

PS_PER_SECOND = 10**12
PS_PER_MS = 10**9
PS_PER_US = 10**6

# The 11 value fields of a sensor reading, in wire order after sid and ts_ps.
VALUE_FIELDS = ("x_mm", "y_mm", "z_mm", "vel_um", "acc_um", "vx", "vy", "vz", "ax", "ay", "az")
WIRE_FIELDS = ("sid", "ts_ps") + VALUE_FIELDS

# A match period: every ordered job runs per (match_id, period).
PERIOD_KEY = ("match_id", "period")

# Rows of one ordered scan chunk.  A match period is split into chunks of this many
# arrival positions so that no single task has to hold a whole period; a million rows of
# a few hundred bytes keep each window task to a few hundred megabytes.
DEFAULT_CHUNK_ROWS = 1 << 20

# Largest dimension table that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000

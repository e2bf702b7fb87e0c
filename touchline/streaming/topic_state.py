"""The live detector: one stateful pass per topic (a match period) over the decoded feed.

Rows reach the operator grouped by ``(match_id, period)``; within a micro-batch they are
put in offset order.  Everything that can be decided by a column expression (decoding,
roster lookup, attacking goal, in-field test, on-target projection) is done by Spark
before the operator, so the Python side only keeps what is inherently sequential:

* alignment: leg readings still waiting for their next in-field ball, and the pause flag
  of the last marker;
* possession: the last hitter, the ball time of the previous hit and each player's totals;
* shots: whether a shot is active, its shooter and goal, and the last emitted ball time.

Alignment is vectorised with ``numpy.searchsorted``; only the pairs are walked one by one.
The state is saved after every micro-batch in the query's checkpoint, so a restarted
query continues exactly where it stopped, and the rows emitted do not depend on how the
feed is split into micro-batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd

from touchline.functions.constants import HIT_ACC_UM, HIT_DIST_SQ_MM, PAUSE_SID

BALL_VALUES = ("x_mm", "y_mm", "z_mm", "vel_um", "acc_um", "vx", "vy", "vz", "ax", "ay", "az")

INPUT_COLUMNS = (
    "match_id", "period", "offset", "sid", "ts_ps", *BALL_VALUES,
    "role", "in_field", "player", "leg", "goal", "on1", "on2",
)

OUTPUT_SCHEMA = (
    "kind string, match_id bigint, period int, seq bigint, ts_ps bigint, player string, "
    "leg string, time_ps bigint, hits bigint, ball_seq bigint, ball_ts_ps bigint, "
    "ball_acc_um bigint, interrupted boolean, "
    + ", ".join(f"{c} bigint" for c in BALL_VALUES)
    + ", n bigint"
)

OUTPUT_COLUMNS = [part.strip().split(" ")[0] for part in OUTPUT_SCHEMA.split(",")]

STATE_SCHEMA = (
    "paused boolean, waiting string, last_who string, last_hit_ts bigint, totals string, "
    "shot_active boolean, shooter string, shot_goal int, shot_last bigint, watermark_ts bigint, "
    "last_offset bigint, n_legs bigint"
)

#: ``nth`` numbers the leg readings of a topic.
_WAIT_FIELDS = ("offset", "ts_ps", "x_mm", "y_mm", "z_mm", "player", "leg", "goal", "nth")


class TopicState:
    """Plain-value view of one topic's saved state."""

    def __init__(self, saved: tuple | None):
        if saved is None:
            saved = (False, "[]", None, None, "{}", False, None, None, None, None, None, 0)
        (self.paused, waiting, self.last_who, self.last_hit_ts, totals, self.shot_active,
         self.shooter, self.shot_goal, self.shot_last, self.watermark_ts, self.last_offset, self.n_legs) = saved
        self.paused = bool(self.paused)
        self.shot_active = bool(self.shot_active)
        self.waiting = pd.DataFrame(json.loads(waiting), columns=list(_WAIT_FIELDS))
        self.totals = {k: list(v) for k, v in json.loads(totals).items()}

    def saved(self) -> tuple:
        w = self.waiting[list(_WAIT_FIELDS)]
        waiting = json.dumps([
            [None if pd.isna(v) else (v if isinstance(v, str) else int(v)) for v in row]
            for row in w.itertuples(index=False)
        ])
        return (
            self.paused, waiting, self.last_who,
            None if self.last_hit_ts is None else int(self.last_hit_ts),
            json.dumps(self.totals), self.shot_active, self.shooter,
            None if self.shot_goal is None else int(self.shot_goal),
            None if self.shot_last is None else int(self.shot_last),
            None if self.watermark_ts is None else int(self.watermark_ts),
            None if self.last_offset is None else int(self.last_offset), int(self.n_legs),
        )


def _empty_output() -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series(dtype="object") for c in OUTPUT_COLUMNS})


def _rows(kind: str, key: tuple, count: int, **cols) -> pd.DataFrame:
    out = {c: [None] * count for c in OUTPUT_COLUMNS}
    out["kind"] = [kind] * count
    out["match_id"] = [key[0]] * count
    out["period"] = [key[1]] * count
    for c, v in cols.items():
        out[c] = list(v)
    return pd.DataFrame(out, columns=OUTPUT_COLUMNS)


def _align(rows: pd.DataFrame, st: TopicState):
    """Pairs of the waiting legs and this batch's rows (both in offset order).

    Returns the pairs as a frame of leg columns plus ``b`` (row index of the ball in
    ``rows``) and ``interrupted``, and updates the waiting legs and pause flag.
    """
    legs_now = rows[rows["role"] == "leg"]
    legs_now = legs_now.assign(nth=st.n_legs + np.arange(len(legs_now)))
    parts = [legs_now[list(_WAIT_FIELDS)].assign(_pos=legs_now.index.to_numpy())]
    if len(st.waiting):
        parts.insert(0, st.waiting.assign(_pos=-1))
    legs = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0].reset_index(drop=True)
    ball_pos = np.flatnonzero(((rows["role"] == "ball") & rows["in_field"]).to_numpy())
    marker_pos = np.flatnonzero((rows["role"] == "marker").to_numpy())
    marker_pause = (rows["sid"].to_numpy()[marker_pos] == PAUSE_SID) if len(marker_pos) else np.array([], bool)

    # Forward as-of: the first in-field ball after each leg (waiting legs come before all).
    nxt = np.searchsorted(ball_pos, legs["_pos"].to_numpy(), side="right")
    has_ball = nxt < len(ball_pos)
    pairs = legs[has_ball].copy()
    pairs["b"] = ball_pos[nxt[has_ball]]
    # Backward as-of: the last marker before that ball, else the carried flag.
    m = np.searchsorted(marker_pos, pairs["b"].to_numpy(), side="left") - 1
    flag = np.where(m >= 0, marker_pause[np.maximum(m, 0)] if len(marker_pos) else False, st.paused)
    pairs["interrupted"] = flag.astype(bool)

    st.waiting = legs[~has_ball][list(_WAIT_FIELDS)].reset_index(drop=True)
    if len(marker_pos):
        st.paused = bool(marker_pause[-1])
    return pairs


def _evict(pairs: pd.DataFrame, rows: pd.DataFrame, st: TopicState, newest_before: np.ndarray, max_waiting: int | None,
           max_wait_ps: int | None) -> tuple[pd.DataFrame, int]:
    """Pairs whose leg reading was still waiting when the ball came, and how many readings were not.

    A reading stops waiting once ``max_waiting`` later ones have come, or one more than
    ``max_wait_ps`` newer.  Both are judged at the row before the ball, or at the batch's last row
    for readings that have no ball yet, so the split into batches does not matter.
    """
    legs_before = st.n_legs + np.append(0, np.cumsum((rows["role"] == "leg").to_numpy()))

    def waits(legs: pd.DataFrame, at: np.ndarray) -> np.ndarray:
        keep = np.ones(len(legs), bool)
        if max_waiting is not None:
            keep &= legs_before[at] - legs["nth"].to_numpy(np.int64) <= max_waiting
        if max_wait_ps is not None:
            keep &= newest_before[at] - legs["ts_ps"].to_numpy(np.int64) <= max_wait_ps
        return keep

    paired = waits(pairs, pairs["b"].to_numpy(np.int64))
    waiting = waits(st.waiting, np.full(len(st.waiting), len(rows)))
    st.waiting = st.waiting[waiting].reset_index(drop=True)
    return pairs[paired], int((~paired).sum() + (~waiting).sum())


def _hits(pairs: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    b = pairs["b"].to_numpy()
    bx, by, bz = (rows[c].to_numpy()[b].astype(float) for c in ("x_mm", "y_mm", "z_mm"))
    px, py, pz = (pairs[c].to_numpy().astype(float) for c in ("x_mm", "y_mm", "z_mm"))
    dz = np.maximum(pz, 0) - np.maximum(bz, 0)
    dist_sq = (px - bx) ** 2 + (py - by) ** 2 + dz * dz
    acc = rows["acc_um"].to_numpy()[b].astype(np.int64)
    return (acc > HIT_ACC_UM) & (dist_sq < HIT_DIST_SQ_MM)


def _walk(pairs: pd.DataFrame, rows: pd.DataFrame, hit: np.ndarray, st: TopicState):
    """Possession updates and shot balls, walking the pairs in leg-offset order."""
    b_idx = pairs["b"].to_numpy()
    ball_ts = rows["ts_ps"].to_numpy()[b_idx]
    on1 = rows["on1"].to_numpy()[b_idx]
    on2 = rows["on2"].to_numpy()[b_idx]
    players = pairs["player"].to_numpy()
    goals = pairs["goal"].to_numpy()
    seqs = pairs["offset"].to_numpy()
    interrupted = pairs["interrupted"].to_numpy()

    poss = []   # (seq, ts, player, time, hits)
    shots = []  # (row index of the ball, shooter)
    # Other pairs than hits and the first ones of a pause only matter while a shot is active.
    events = np.flatnonzero(hit | (interrupted & ~np.append(False, interrupted[:-1])))
    i = -1
    while True:
        i += 1
        if not st.shot_active:
            at = np.searchsorted(events, i)
            if at == len(events):
                break
            i = int(events[at])
        elif i >= len(pairs):
            break
        ts = int(ball_ts[i])
        if interrupted[i]:
            st.last_who = None
            st.shot_active = False
            continue
        player = players[i]
        if hit[i]:
            t = st.totals.setdefault(player, [0, 0])
            if player == st.last_who:
                t[0] += ts - int(st.last_hit_ts)
            else:
                t[1] += 1
                st.last_who = player
            st.last_hit_ts = ts
            poss.append((int(seqs[i]), ts, player, t[0], t[1]))
        if st.shot_active:
            if ts <= st.shot_last:
                continue
            if bool(on1[i] if st.shot_goal == 1 else on2[i]):
                st.shot_last = ts
                shots.append((int(b_idx[i]), st.shooter))
            else:
                st.shot_active = False
        elif hit[i] and not pd.isna(goals[i]):
            g = int(goals[i])
            if bool(on1[i] if g == 1 else on2[i]):
                st.shot_active, st.shooter, st.shot_goal, st.shot_last = True, player, g, ts
                shots.append((int(b_idx[i]), player))
    return poss, shots


def detector(emit_pairs: bool = False, max_waiting: int | None = None, max_wait_ps: int | None = None,
             max_late_ps: int | None = None, idle_ms: int | None = None):
    """The per-topic function for ``applyInPandasWithState``.

    ``max_waiting`` caps the leg readings that wait for a ball: the oldest beyond the cap
    are evicted and counted in an ``evicted`` row.  ``max_wait_ps`` also evicts waiting
    readings older than that much sensor time before the topic's newest reading, when no
    ball has come for that long (see ``_evict``).  With ``max_late_ps`` readings that lie further back than that
    behind their own topic's newest are discarded, markers never.  With ``idle_ms`` the state of a topic is
    dropped when nothing has arrived for so many milliseconds.
    """

    def run(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield _empty_output()
            return
        st = TopicState(state.get if state.exists else None)
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.sort_values("offset", kind="stable").reset_index(drop=True)
        if len(rows) and st.last_offset is not None and int(rows["offset"].iloc[0]) <= st.last_offset:
            # Rows of a topic must arrive in offset order across micro-batches.
            raise ValueError(
                f"topic {key}: offset {int(rows['offset'].iloc[0])} arrived after {st.last_offset}"
            )
        if len(rows):
            st.last_offset = int(rows["offset"].iloc[-1])

        newest_before = None
        if (max_late_ps is not None or max_wait_ps is not None) and len(rows):
            # Each match has its own sensor clock, so lateness is judged within the topic.
            ts = rows["ts_ps"].to_numpy(dtype=np.int64)
            before = ts[0] if st.watermark_ts is None else st.watermark_ts
            newest = np.maximum.accumulate(np.maximum(ts, before))
            st.watermark_ts = int(newest[-1])
            if max_late_ps is not None:
                on_time = (rows["role"] == "marker").to_numpy() | (ts >= newest - max_late_ps)
                rows, newest = rows[on_time].reset_index(drop=True), newest[on_time]
            newest_before = np.append(before, newest)

        pairs = _align(rows, st)
        out = []
        evicted = 0
        if (max_waiting is not None or max_wait_ps is not None) and len(rows):
            pairs, evicted = _evict(pairs, rows, st, newest_before, max_waiting, max_wait_ps)
        st.n_legs += int((rows["role"] == "leg").sum())
        pairs = pairs.sort_values("offset", kind="stable").reset_index(drop=True)
        hit = _hits(pairs, rows) if len(pairs) else np.array([], bool)
        poss, shots = _walk(pairs, rows, hit, st)

        if emit_pairs and len(pairs):
            b = pairs["b"].to_numpy()
            out.append(_rows(
                "pair", key, len(pairs),
                seq=pairs["offset"], ts_ps=pairs["ts_ps"], player=pairs["player"], leg=pairs["leg"],
                ball_seq=rows["offset"].to_numpy()[b], ball_ts_ps=rows["ts_ps"].to_numpy()[b],
                ball_acc_um=rows["acc_um"].to_numpy()[b], interrupted=pairs["interrupted"],
            ))
        if poss:
            s, t, p, tp, h = zip(*poss)
            out.append(_rows("possession", key, len(poss), seq=s, ts_ps=t, player=p, time_ps=tp, hits=h))
        if shots:
            b = np.array([s[0] for s in shots])
            cols = {c: rows[c].to_numpy()[b] for c in BALL_VALUES}
            out.append(_rows(
                "shot", key, len(shots), seq=rows["offset"].to_numpy()[b],
                ts_ps=rows["ts_ps"].to_numpy()[b], player=[s[1] for s in shots], **cols,
            ))
        if len(pairs):
            out.append(_rows("meter", key, 1, n=[len(pairs)]))
        if evicted:
            out.append(_rows("evicted", key, 1, n=[evicted]))

        state.update(st.saved())
        if idle_ms is not None:
            state.setTimeoutDuration(idle_ms)
        yield pd.concat(out, ignore_index=True) if out else _empty_output()

    return run

"""The chunked alignment, possession and shot operators against a plain Python model.

Random match periods are built by the test: pause and resume markers, balls inside and
outside the pitch (some heading for a goal), leg readings near and far from the ball,
timestamps with ties and late rows.  The model walks each period row by row, as the rules
are stated, with exact rational arithmetic for the goal projection.  All periods run in one
Spark job, with a chunk size small enough to put many chunk borders inside each period.
"""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from touchline.functions.constants import VALUE_FIELDS
from touchline.functions.geometry import GoalBox
from touchline.operators import align as A
from touchline.operators import possession as P
from touchline.operators import shots as S
from touchline.operators.chunks import CHUNK

PLAYERS = {"Ann": 1, "Bo": 2, "Cy": 1}
# Made-up goal boxes for the test, roughly where real goals lie beyond +y and -y.
BOXES = [
    GoalBox(1, 20000.0, 32000.0, 33900.0, 35600.0, 2400.0),
    GoalBox(2, 20000.0, 32000.0, -35600.0, -33900.0, 2400.0),
]
CHUNK_ROWS = 7


def shot_template(rng: random.Random):
    """A kick toward a goal: a leg at the ball, then balls along the path, then a turn away."""
    y0 = rng.choice([30000, -30000])
    toward = 10000 if y0 > 0 else -10000
    out = [("leg", dict(x_mm=26000 + rng.choice([0, 400]), y_mm=y0, z_mm=0))]
    for i in range(rng.randint(1, 4)):
        y = y0 + (toward // 10000) * 500 * i
        out.append(("ball", dict(x_mm=26000, y_mm=y, z_mm=rng.choice([0, 200]), vel_um=25_000_000,
                                 acc_um=rng.choice([60_000_000, 90_000_000]), vx=0, vy=toward, vz=0)))
        if rng.random() < 0.4:
            out.append(("leg", dict(x_mm=26000, y_mm=y + rng.choice([0, 900, 3000]), z_mm=0)))
    out.append(("ball", dict(x_mm=26000, y_mm=y0, z_mm=0, vel_um=25_000_000, acc_um=60_000_000,
                             vx=0, vy=-toward, vz=0)))
    return out


def make_period(rng: random.Random, n: int):
    rows = []
    ts = 10**15
    bx, by = 26000, 0
    plan = []
    while len(plan) < n:
        if rng.random() < 0.08:
            plan += shot_template(rng)
        else:
            plan.append((rng.choices(["marker", "ball", "leg"], [1, 5, 6])[0], None))
    for pos, (kind, fixed) in enumerate(plan, start=1):
        ts += rng.choice([-2, -1, 0, 1, 1, 2, 3]) * 10**10
        vals = dict.fromkeys(VALUE_FIELDS, 0)
        if fixed is not None:
            vals.update(fixed)
            sid = 4 if kind == "ball" else rng.choice([11, 12, 21, 22, 31])
            rows.append(dict(pos=pos, seq=pos * 10, sid=sid, role=kind, ts_ps=ts, **vals))
            continue
        if kind == "marker":
            sid, role = rng.choice([0, 1]), "marker"
        elif kind == "ball":
            sid, role = 4, "ball"
            by = rng.choice([by, by, 30000, -30000, 0, rng.randint(-34500, 34500)])
            bx = rng.choice([bx, 26000, rng.randint(-500, 53000)])
            toward = 10000 if by > 0 else -10000
            vy = rng.choice([toward, toward, -toward, 0, 7071])
            vals.update(
                x_mm=bx, y_mm=by, z_mm=rng.choice([-5, 0, 300, 3000]),
                vel_um=rng.choice([0, 5_000_000, 25_000_000, 25_000_000]),
                acc_um=rng.choice([10_000_000, 55_000_000, 55_000_001, 90_000_000]),
                vx=rng.choice([0, 7071]), vy=vy, vz=rng.choice([0, 1000]),
                ax=1, ay=2, az=3,
            )
        else:
            sid, role = rng.choice([11, 12, 21, 22, 31]), "leg"
            near = rng.random() < 0.6
            vals.update(
                x_mm=bx + (rng.choice([0, 300, 999, 1000]) if near else 5000),
                y_mm=by + (rng.choice([0, 200]) if near else 4000),
                z_mm=rng.choice([0, -10, 100]),
            )
        rows.append(dict(pos=pos, seq=pos * 10, sid=sid, role=role, ts_ps=ts, **vals))
    return rows


LEGS = {11: ("Ann", "left"), 12: ("Ann", "right"), 21: ("Bo", "left"), 22: ("Bo", "right"), 31: ("Cy", "left")}


def in_field(r):
    return 0 < r["x_mm"] < 52483 and -33960 < r["y_mm"] < 33965


def on_target(ball, box: GoalBox) -> bool:
    z0 = max(ball["z_mm"], 0)
    for k in range(161):
        step = Fraction(ball["vel_um"] * k, 10**9)
        x, y, z = ball["x_mm"] + step * ball["vx"], ball["y_mm"] + step * ball["vy"], z0 + step * ball["vz"]
        if box.x_min <= x <= box.x_max and box.y_min <= y <= box.y_max and z < box.z_max:
            return True
    return False


def model(rows, goal_of):
    """Pairs, possession updates and shot balls of one period, walked row by row."""
    waiting, paused, pairs = [], False, []
    for r in rows:
        if r["role"] == "marker":
            paused = r["sid"] == 1
        elif r["role"] == "ball" and in_field(r):
            pairs += [(leg, r, paused) for leg in waiting]
            waiting = []
        elif r["role"] == "leg":
            waiting.append(r)
    updates, shots = [], []
    last_who, last_ts, totals = None, None, {}
    active, shooter, goal, last_emit = False, None, None, None
    for leg, ball, stopped in pairs:
        player = LEGS[leg["sid"]][0]
        d2 = (leg["x_mm"] - ball["x_mm"]) ** 2 + (leg["y_mm"] - ball["y_mm"]) ** 2
        d2 += (max(leg["z_mm"], 0) - max(ball["z_mm"], 0)) ** 2
        hit = ball["acc_um"] > 55_000_000 and d2 < 1_000_000
        if stopped:
            last_who, active = None, False
            continue
        if hit:
            t = totals.setdefault(player, [0, 0])
            if player == last_who:
                t[0] += ball["ts_ps"] - last_ts
            else:
                t[1] += 1
                last_who = player
            last_ts = ball["ts_ps"]
            updates.append((leg["seq"], ball["ts_ps"], player, t[0], t[1]))
        if active:
            if ball["ts_ps"] <= last_emit:
                continue
            if on_target(ball, BOXES[goal - 1]):
                last_emit = ball["ts_ps"]
                shots.append((ball["seq"], shooter))
            else:
                active = False
        elif hit:
            g = goal_of[player]
            if on_target(ball, BOXES[g - 1]):
                active, shooter, goal, last_emit = True, player, g, ball["ts_ps"]
                shots.append((ball["seq"], player))
    pair_keys = [(leg["seq"], ball["seq"], stopped) for leg, ball, stopped in pairs]
    return pair_keys, updates, shots


def test_operators_follow_the_rules(spark):
    rng = random.Random(20240607)
    periods = []
    for match in range(1, 121):
        periods.append((match, 1 + match % 2, make_period(rng, rng.randint(5, 90))))
        if match % 4 == 0:  # a made-up early ball with a timestamp beyond all others
            next((r for r in periods[-1][2] if r["role"] == "ball"), {"ts_ps": 0})["ts_ps"] += 10**14
    flat = []
    for m, p, rows in periods:
        for r in rows:
            player, leg = LEGS.get(r["sid"], (None, None))
            flat.append((m, p, r["pos"] // CHUNK_ROWS, r["pos"], r["role"], r["seq"], r["sid"], r["ts_ps"],
                         *[r[c] for c in VALUE_FIELDS], player, leg))
    schema = (
        f"match_id bigint, period int, {CHUNK} bigint, pos bigint, role string, seq bigint, sid bigint, ts_ps bigint, "
        + ", ".join(f"{c} bigint" for c in VALUE_FIELDS)
        + ", player string, leg string"
    )
    usable = spark.createDataFrame(flat, schema)
    # Team 1 attacks goal 1 in period 1 and goal 2 in period 2.
    dirs = spark.createDataFrame(
        [(m, p, pl, t, 1 if (t == 1) == (p == 1) else 2) for m, p, _ in periods for pl, t in PLAYERS.items()],
        "match_id bigint, period int, player string, team int, goal int",
    )
    hit_pairs = A.with_hits(A.align(usable))
    got_pairs = {(r.match_id, r.period, r.seq, r.ball_seq, r.interrupted)
                 for r in hit_pairs.select("match_id", "period", "seq", F.col("ball.seq").alias("ball_seq"), "interrupted").collect()}
    got_updates = sorted(tuple(r) for r in P.possession_updates(hit_pairs).select(*P.UPDATE_COLUMNS).collect())
    shots = S.shot_rows(S.frames(hit_pairs, dirs, BOXES), CHUNK_ROWS)
    got_shots = sorted(tuple(r) for r in shots.select("match_id", "period", "ball_seq", "shooter").collect())

    want_pairs, want_updates, want_shots = set(), [], []
    for m, p, rows in periods:
        goal_of = {pl: (1 if (t == 1) == (p == 1) else 2) for pl, t in PLAYERS.items()}
        pk, up, sh = model(rows, goal_of)
        want_pairs |= {(m, p, *k) for k in pk}
        want_updates += [(m, p, *u) for u in up]
        want_shots += [(m, p, *s) for s in sh]
    assert got_pairs == want_pairs
    assert got_updates == sorted(want_updates)
    assert got_shots == sorted(want_shots)
    # The random periods do reach every rule.
    assert len(want_updates) > 20 and len(want_shots) > 3
    assert any(u[5] > 0 for u in want_updates)


class _State:
    """Stand-in for the group state of one topic, kept across calls."""

    def __init__(self):
        self.value = None
        self.hasTimedOut = False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, v):
        self.value = v

    def setTimeoutTimestamp(self, ms):
        pass


def detector_rows(rows, goal_of):
    """The live detector's input for one period, with flags from the model's geometry."""
    import pandas as pd

    out = []
    for r in rows:
        player, leg = LEGS.get(r["sid"], (None, None))
        ball = r["role"] == "ball"
        field = ball and in_field(r)
        out.append(dict(
            match_id=1, period=1, offset=r["seq"], sid=r["sid"], ts_ps=r["ts_ps"],
            **{c: r[c] for c in VALUE_FIELDS}, role=r["role"], in_field=field, player=player, leg=leg,
            goal=goal_of.get(player), on1=field and on_target(r, BOXES[0]), on2=field and on_target(r, BOXES[1]),
        ))
    return pd.DataFrame(out)


def test_live_detector_follows_the_rules_for_any_batch_split():
    from touchline.streaming.topic_state import detector

    rng = random.Random(77)
    run = detector(emit_pairs=True)
    n_shots = 0
    for _ in range(60):
        rows = make_period(rng, rng.randint(5, 90))
        goal_of = {pl: (1 if t == 1 else 2) for pl, t in PLAYERS.items()}
        pk, updates, shots = model(rows, goal_of)
        pdf = detector_rows(rows, goal_of)
        cuts = sorted(rng.sample(range(1, len(pdf)), min(3, len(pdf) - 1))) if len(pdf) > 1 else []
        state, got = _State(), []
        for part in (pdf.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(pdf)])):
            got += [o for o in run((1, 1), iter([part]), state) if len(o)]
        import pandas as pd

        out = pd.concat(got) if got else pd.DataFrame(columns=["kind"])
        poss = out[out["kind"] == "possession"]
        assert sorted(zip(poss["seq"], poss["ts_ps"], poss["player"], poss["time_ps"], poss["hits"])) == sorted(updates)
        sh = out[out["kind"] == "shot"]
        assert sorted(zip(sh["seq"], sh["player"])) == sorted(shots)
        pairs = out[out["kind"] == "pair"]
        assert sorted(zip(pairs["seq"], pairs["ball_seq"], pairs["interrupted"])) == sorted(pk)
        n_shots += len(shots)
    assert n_shots > 3


def test_bounded_wait_evicts_and_counts():
    from touchline.streaming.topic_state import detector

    rng = random.Random(5)
    rows = [r for r in make_period(rng, 60)]
    # Made-up stretch without any ball: legs keep arriving for 30 s of sensor time.
    last = rows[-1]
    for i in range(1, 31):
        rows.append(dict(last, pos=last["pos"] + i, seq=last["seq"] + 10 * i, sid=11, role="leg",
                         ts_ps=last["ts_ps"] + i * 10**12))
    goal_of = {pl: 1 for pl in PLAYERS}
    pdf = detector_rows(rows, goal_of)
    state = _State()
    out = [o for o in detector(emit_pairs=True, max_wait_ps=5 * 10**12, max_waiting=8)((1, 1), iter([pdf]), state)]
    evicted = sum(int(o.loc[o["kind"] == "evicted", "n"].sum()) for o in out)
    waiting_after = len(__import__("json").loads(state.value[1]))
    assert waiting_after <= 8
    assert evicted > 0
    # Without limits nothing is evicted and the same pairs are formed.
    plain = [o for o in detector(emit_pairs=True)((1, 1), iter([pdf]), _State())]
    pairs_plain = sum(int((o["kind"] == "pair").sum()) for o in plain)
    pairs_bounded = sum(int((o["kind"] == "pair").sum()) for o in out)
    assert pairs_plain == pairs_bounded


def test_bounded_wait_does_not_depend_on_the_batches():
    import pandas as pd

    from touchline.streaming.topic_state import detector

    rng, evicted = random.Random(9), 0
    for limits in [dict(max_waiting=2), dict(max_wait_ps=3 * 10**10), dict(max_waiting=3, max_wait_ps=5 * 10**10)]:
        run = detector(emit_pairs=True, **limits)
        for _ in range(8):
            rows = make_period(rng, rng.randint(5, 90))
            pdf = detector_rows(rows, {pl: 1 for pl in PLAYERS})
            # Plain rule: walk the rows, dropping what has waited too long after each one.
            waiting, newest, want, dropped = [], -1, [], 0
            for r in rows:
                if r["role"] == "ball" and in_field(r):
                    want += [(leg["seq"], r["seq"]) for leg in waiting]
                    waiting = []
                waiting += [r] if r["role"] == "leg" else []
                newest = max(newest, r["ts_ps"])
                kept = [leg for leg in waiting if newest - leg["ts_ps"] <= limits.get("max_wait_ps", 10**18)
                        and sum(o["role"] == "leg" and o["seq"] > leg["seq"] for o in rows[: r["pos"]]) < limits.get("max_waiting", 10**9)]
                dropped, waiting = dropped + len(waiting) - len(kept), kept
            for size in (len(pdf), 7, 1):
                state, out = _State(), []
                for start in range(0, len(pdf), size):
                    out += list(run((1, 1), iter([pdf.iloc[start : start + size]]), state))
                out = pd.concat([o for o in out if len(o)] or [pd.DataFrame(columns=["kind", "seq", "ball_seq", "n"])])
                pairs = out[out["kind"] == "pair"]
                assert sorted(zip(pairs["seq"], pairs["ball_seq"])) == sorted(want)
                assert out.loc[out["kind"] == "evicted", "n"].sum() == dropped
            evicted += dropped
    assert evicted > 20

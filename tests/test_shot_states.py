"""Shots over composed chunks against one walk over all frames, on frames made up here."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from touchline.operators.shot_states import LEAST, ChunkMap, Frames, walk


def made_up_frames(draw: random.Random, n: int, on_target: float) -> pd.DataFrame:
    ts, rows = 1000, []
    for i in range(n):
        ts += draw.choice([-6, -1, 0, 1, 1, 2, 3])
        stop = draw.random() < 0.03
        on = [draw.random() < on_target for _ in "ab"]
        who = [(draw.choice("xyz"), g) if not stop and on[g - 1] and draw.random() < 0.3 else (None, None) for g in (draw.choice([1, 2]), draw.choice([1, 2]))]
        rows.append((i, ts, stop, *on, *who[0], *who[1]))
    return pd.DataFrame(rows, columns=["ball_seq", "ts", "interrupted", "on1", "on2", "q1_player", "q1_goal", "q2_player", "q2_goal"])


@pytest.mark.parametrize("on_target", [0.2, 0.5, 0.9, 1.0])
def test_composed_chunks_equal_one_walk(on_target):
    """With 1.0 the ball rests on target, so that shots last over many chunks."""
    draw, shots = random.Random(int(on_target * 10)), 0
    for _ in range(150):
        frames, size = made_up_frames(draw, draw.randint(1, 80), on_target), draw.randint(1, 12)
        whole, parts = [], []
        end = walk(Frames(frames), 0, None, whole)
        state, newest = None, LEAST
        for start in range(0, len(frames), size):
            chunk = frames.iloc[start : start + size]
            after = ChunkMap.from_json(ChunkMap.of(Frames(chunk), newest).to_json()).after(state)
            state = walk(Frames(chunk), 0, state, parts)
            assert (after and tuple(after)) == state
            newest = max(newest, int(chunk["ts"].max()))
        assert parts == whole and state == end
        shots += len(whole)
    assert shots > 100


def test_a_map_stays_small_when_the_ball_stays_off_target():
    frames = pd.DataFrame({"ball_seq": range(5000), "ts": range(5000), "interrupted": False, "on1": False, "on2": False,
                           "q1_player": None, "q1_goal": None, "q2_player": None, "q2_goal": None})
    assert len(ChunkMap.of(Frames(frames), 3).to_json()) < 300

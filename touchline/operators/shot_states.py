"""The shot detector's states over one chunk of frames, and over many chunks.

A detector is idle (``None``) or follows a shot: ``(goal, last, shooter)`` with the timestamp of the
last emitted ball.  What a chunk does to a state can be said without knowing that state: a shot
that comes in ends at the first frame off target that is newer than its last ball, and everything
after that frame is fixed.  ``ChunkMap`` holds these ends, so that chunks can be summed up side by
side and their maps applied one after the other.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass

import pandas as pd

State = tuple[int, int, str] | None

#: Below and above every timestamp.
LEAST, MOST = -(2**63), 2**63


class Frames:
    """Frames of one chunk in order, as plain lists.

    ``first`` and ``second`` hold, by position, who can start a shot there and on which goal:
    from idle, and right after a shot has ended with the frame's first pair.
    """

    def __init__(self, frames: pd.DataFrame):
        frames = frames.sort_values("ball_seq")
        self.seq, self.ts, self.stop = (frames[c].tolist() for c in ("ball_seq", "ts", "interrupted"))
        self.on = {1: frames["on1"].tolist(), 2: frames["on2"].tolist()}
        self.first, self.second = (
            {i: (int(g), p) for i, (g, p) in enumerate(zip(frames[f"{q}_goal"], frames[f"{q}_player"])) if not pd.isna(g)}
            for q in ("q1", "q2"))
        self.starts = sorted(self.first)

    def __len__(self) -> int:
        return len(self.seq)


def walk(frames: Frames, at: int, state: State, emitted: list | None = None) -> State:
    """The state after the frames from ``at`` on; ``emitted`` takes ``(ball_seq, shooter, start)``."""
    emit = (lambda *row: None) if emitted is None else (lambda *row: emitted.append(row))
    n = len(frames)
    while at < n:
        if state is None:
            next_start = bisect_left(frames.starts, at)
            if next_start == len(frames.starts):
                return None
            at = frames.starts[next_start]
            state = _started(frames, at, frames.first, emit)
        else:
            goal, last, shooter = state
            if frames.stop[at]:
                state = None
            elif frames.ts[at] > last:
                if frames.on[goal][at]:
                    state = (goal, frames.ts[at], shooter)
                    emit(frames.seq[at], shooter, False)
                else:
                    state = _started(frames, at, frames.second, emit)
        at += 1
    return state


def _started(frames: Frames, at: int, who: dict, emit) -> State:
    if at not in who:
        return None
    goal, player = who[at]
    emit(frames.seq[at], player, True)
    return goal, frames.ts[at], player


@dataclass
class ChunkMap:
    """State after a chunk by the state before it.

    ``idle`` is the state after the chunk if it was idle before.  For a shot on goal ``g``,
    ``ends[g]`` lists ``(newer_than, after)``: the first one whose timestamp lies above the shot's
    last ball says how the chunk ends.  Without any the shot goes on, and its last ball is no older
    than ``newest[g]``.
    """

    idle: State
    ends: dict[int, list[tuple[int, State]]]
    newest: dict[int, int]

    @classmethod
    def of(cls, frames: Frames, newest_before: int) -> ChunkMap:
        """``newest_before`` is the highest timestamp of all earlier frames: no last ball lies above it."""
        ends, newest = {1: [], 2: []}, {}
        for goal in (1, 2):
            high = reached = LEAST
            for i in range(len(frames)):
                ts = frames.ts[i]
                if frames.stop[i]:
                    ends[goal].append((MOST, walk(frames, i + 1, None)))
                    break
                if frames.on[goal][i]:
                    high = max(high, ts)
                elif ts > max(high, reached):
                    reached = ts
                    ends[goal].append((ts, walk(frames, i + 1, _started(frames, i, frames.second, lambda *row: None))))
                    if ts > newest_before:
                        break
            newest[goal] = high
        return cls(walk(frames, 0, None), ends, newest)

    def after(self, state: State) -> State:
        if state is None:
            return self.idle
        goal, last, shooter = state
        for ts, after in self.ends[goal]:
            if ts > last:
                return after
        return goal, max(last, self.newest[goal]), shooter

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ChunkMap:
        idle, ends, newest = json.loads(text).values()
        return cls(idle, {int(g): e for g, e in ends.items()}, {int(g): t for g, t in newest.items()})

"""XXH64 of many short pieces of one buffer at once."""

from __future__ import annotations

import numpy as np
import xxhash

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
#: Longer pieces are hashed one by one.
SHORT = 256


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _mix(x: np.ndarray) -> np.ndarray:
    return _turn(x * P2, 31) * P1


def hash_slices(data: np.ndarray, start: np.ndarray, size: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64, as ``uint64``, of ``data[start : start + size]`` for every pair of the arrays."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded.tobytes(), strides=(1,))
    out, seed = np.empty(len(start), np.uint64), np.uint64(seed)
    with np.errstate(over="ignore"):
        small = np.flatnonzero(size < 32)
        out[small] = _finish(words, start[small], size[small], seed + P5 + size[small].astype(np.uint64))
        large = np.flatnonzero((size >= 32) & (size <= SHORT))
        if len(large):
            out[large] = _striped(words, start[large], size[large], seed)
    for i in np.flatnonzero(size > SHORT).tolist():
        out[i] = xxhash.xxh64_intdigest(data[start[i] : start[i] + size[i]], int(seed))
    return out


def _striped(words: np.ndarray, start: np.ndarray, size: np.ndarray, seed: np.uint64) -> np.ndarray:
    """The four lanes of pieces of 32 bytes or more, then their last bytes."""
    lanes = [np.full(len(start), s, np.uint64) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
    for stripe in range(int(size.max()) // 32):
        on = np.flatnonzero(size >= 32 * (stripe + 1))
        for k, lane in enumerate(lanes):
            lane[on] = _turn(lane[on] + words[start[on] + 32 * stripe + 8 * k] * P2, 31) * P1
    h = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
    for lane in lanes:
        h = (h ^ _mix(lane)) * P1 + P4
    return _finish(words, start + size // 32 * 32, size % 32, h + size.astype(np.uint64))


def _finish(words: np.ndarray, start: np.ndarray, size: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The last, at most 31, bytes and the final mixing."""
    start = start.copy()
    for step in range(3):
        on = np.flatnonzero(size >= 8 * (step + 1))
        h[on] = _turn(h[on] ^ _mix(words[start[on] + 8 * step]), 27) * P1 + P4
    start += size // 8 * 8
    on = np.flatnonzero(size & 4)
    h[on] = _turn(h[on] ^ ((words[start[on]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
    start += size & 4
    last = words[start]
    for step in range(3):
        on = np.flatnonzero((size & 3) > step)
        h[on] = _turn(h[on] ^ (((last[on] >> np.uint64(8 * step)) & np.uint64(0xFF)) * P5), 11) * P1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))

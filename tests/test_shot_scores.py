"""Matching of timed events, shot scores and the repair of fused lines against plain Python."""

from __future__ import annotations

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from touchline.functions.constants import WIRE_FIELDS
from touchline.operators.matching import match_events
from touchline.plans import shot_scores
from touchline.plans.published import PublishedFeedPipeline
from touchline.sources.wire import repaired_records

SECOND = 10**12


def greedy(noted: list[int], detected: list[int], tolerance: int) -> list[tuple[int, int]]:
    """Every noted event, in order, takes the earliest free detected one within the tolerance."""
    free, out = sorted(detected), []
    for a in sorted(noted):
        near = [b for b in free if abs(a - b) <= tolerance]
        if near:
            free.remove(near[0])
            out.append((a, near[0]))
    return out


def test_matching_equals_the_plain_greedy_rule(spark):
    draw, lists = random.Random(3), {}
    for key in range(60):
        span = draw.choice([5, 20, 200])
        lists[key] = [[draw.randint(0, span) for _ in range(draw.randint(0, 25))] for _ in "ab"]
    noted, detected = (spark.createDataFrame([(k, c) for k, both in lists.items() for c in both[i]], "key int, clock_ps bigint") for i in (0, 1))
    got = collections.defaultdict(list)
    for r in match_events(noted, detected, ["key"], 3).collect():
        got[r.key].append((r.noted_ps, r.detected_ps))
    for key, (a, b) in lists.items():
        assert sorted(p for p in got[key] if None not in p) == sorted(greedy(a, b, 3))
        assert sorted(x for x, _ in got[key] if x is not None) == sorted(a)
        assert sorted(x for _, x in got[key] if x is not None) == sorted(b)


def test_shot_scores_follow_the_rules(spark, mid_dir):
    p = PublishedFeedPipeline(spark, mid_dir, table="shot_messages")
    periods = {(r.match_id, r.period): r for r in p.tables.periods.collect()}
    aliases = {(r.match_id, r.alias): r.player for r in p.tables.aliases.collect()}
    both, files = collections.defaultdict(lambda: ([], [])), collections.defaultdict(dict)
    for r in p.tables.shot_annotation_lines.collect():
        files[int(r.path.split("match_")[1].split("/")[0]), 1 if "1st Half" in r.path else 2][r.line_no] = r.line
    for key, lines in files.items():
        for _, line in sorted(lines.items())[1:]:
            first, *rest = line.split(";")
            if line.strip() and first in ("", "Statistic:"):
                break
            if len(rest) > 1 and rest[0].endswith(" Shot on Goal") and rest[1].count(":") == 2:
                h, m, s = rest[1].split(":")
                whole, _, part = s.partition(".")
                clock = ((int(h) * 60 + int(m)) * 60 + int(whole)) * SECOND + int(part.ljust(12, "0"))
                name = rest[0].removesuffix(" Shot on Goal")
                if clock <= periods[key].cutoff_ps:
                    both[*key, aliases.get((key[0], name), name)][0].append(clock)
    for r in p.shots.where("start").select("match_id", "period", "shooter", F.col("ball.ts_ps").alias("ts")).collect():
        key = r.match_id, r.period
        if key in files:
            both[*key, r.shooter][1].append(r.ts - periods[key].start_ps + periods[key].delay_ps)
    want = {}
    for key, (noted, detected) in both.items():
        pairs = greedy(noted, detected, 2 * SECOND)
        error = sum(abs(a - b) for a, b in pairs) / len(pairs) / SECOND if pairs else None
        want[key] = (len(noted), len(detected), len(pairs), error and pytest.approx(error))
    got = {(r.match_id, r.period, r.player): tuple(r)[3:] for r in shot_scores.shot_validation(spark, mid_dir).collect()}
    assert got == want and sum(w[2] for w in want.values()) > 3


def decoded(text: str) -> tuple[str, list[int]]:
    """Status and values of one record, as published feeds are decoded."""
    fields = text.split(",")
    if len(fields) < 13:
        return "short", []
    values = []
    for i, f in enumerate(fields[:13]):
        f = f if i < 2 else f.strip(" \t\r")
        if not f.removeprefix("-").isdigit() or not f.isascii() or not -(2**63) <= int(f) < 2**63:
            return "bad_field", []
        values.append(int(f))
    return "ok" if len(fields) == 13 else "extra_fields", values


def records(line: str) -> list[str]:
    """The records of a line: a marker ends with its thirteenth field's 0 if more follows on it."""
    fields = line.split(",", 12)
    if len(fields) == 13 and fields[12].lstrip(" \t\r")[:1] == "0":
        at = len(line) - len(fields[12].lstrip(" \t\r")) + 1
        status, values = decoded(line[:at])
        if status == "ok" and values[0] in (0, 1) and not any(values[2:]) and (line[at : at + 1].isdigit() or line[at : at + 1] == "-"):
            return [line[:at], *records(line[at:])]
    return [line]


def check_repair(messages, good, rejects):
    want, bad = {}, {}
    for r in messages.collect():
        for part, text in enumerate(records(r.value), start=1):
            status, values = decoded(text)
            (want if values else bad)[r.offset, part] = tuple(values) or status
    assert {(r.offset, r.part): tuple(r[c] for c in WIRE_FIELDS) for r in good.collect()} == want
    assert {(r.offset, r.part): r.status for r in rejects.collect()} == bad
    return want, bad


def test_fused_lines_are_split_into_their_records(spark):
    """Lines made up for the test."""
    pause, resume = "1,500" + ",0" * 11, "0,600" + ",0" * 11
    reading, broken = "13,700" + ",5" * 11, "13,x" + ",5" * 11
    lines = [pause, pause + reading, pause + resume + pause + reading, pause + resume + broken, pause + broken, reading, broken,
             pause + "-4,1", pause + " 7", pause + resume, "1," + "9" * 30 + ",0" * 11 + reading, pause + "1," + "9" * 30 + ",0" * 11 + reading,
             "2,500" + ",0" * 11 + reading, "1,500" + ", 0\t" * 10 + ", 0" + reading, pause.replace(",0,", ",1,", 1) + reading, "", ",",
             reading + ",8", pause + reading + "\r", pause + "0"]
    messages = spark.createDataFrame([(i, "t", 1, 1, x) for i, x in enumerate(lines)], "offset bigint, topic string, match_id bigint, period int, value string")
    want, bad = check_repair(messages, *repaired_records(messages))
    assert len([k for k in want if k[0] == 2]) == 4 and {(3, 3), (4, 2)} <= set(bad) and {(3, 1), (3, 2), (4, 1)} <= set(want)

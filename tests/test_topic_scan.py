"""The running scan of the topics over several micro-batches, against plain Python."""

from __future__ import annotations

import random

import pytest

from touchline.streaming.topic_scan import STATE_SCHEMA, scan_batch

SCHEMA = "match_id bigint, period int, offset bigint, ts_ps bigint"


def made_up_feed(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    topics = [(1, 1), (1, 2), (2, 1)]
    return [(*draw.choice(topics[: 2 if i < 20 else 3]), i, draw.randrange(50)) for i in range(60)]


def scanned_in_python(rows):
    seen, out = {}, []
    for m, p, offset, ts in rows:
        before = seen.setdefault((m, p), [])
        out.append((m, p, offset, ts, before[-1] if before else None, max(before, default=None), before[0] if before else ts))
        before.append(ts)
    return out


@pytest.mark.parametrize("ends", [[60], [7, 31, 60]])
def test_any_split_gives_the_same_rows(spark, ends):
    rows = made_up_feed(len(ends))
    state, got, start = spark.createDataFrame([], STATE_SCHEMA), [], 0
    for end in ends:
        out, after = scan_batch(spark.createDataFrame(rows[start:end], SCHEMA), state, chunk_rows=4)
        got += [tuple(r) for r in out.collect()]
        state, start = spark.createDataFrame(after.collect(), STATE_SCHEMA), end
    assert sorted(got, key=lambda r: r[2]) == scanned_in_python(rows)


@pytest.mark.parametrize("offset", [0, 5, 9])
def test_rows_out_of_order_fail(spark, offset):
    state = spark.createDataFrame([(1, 1, 10, 20, 30, 9)], STATE_SCHEMA)
    late = spark.createDataFrame([(1, 1, offset, 40)], SCHEMA)
    with pytest.raises(Exception, match=f"offset {offset} arrived after 9"):
        scan_batch(late, state)[1].collect()

"""Feed decoding and the streamed feed audits against plain Python over the same messages."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from touchline.sources.wire import decode_messages
from touchline.streaming import jobs as J
from touchline.streaming import source as S

_INT = re.compile(r"-?[0-9]+")


def py_decode(value: str):
    """Field-by-position decoding written out in plain Python."""
    parts = value.split(",")
    if len(parts) < 13:
        return "short", None
    vals = []
    for i, p in enumerate(parts[:13]):
        t = p if i < 2 else p.strip(" \t\r")
        if not _INT.fullmatch(t) or not (-(2**63) <= int(t) < 2**63):
            return "bad_field", None
        vals.append(int(t))
    return ("extra_fields" if len(parts) > 13 else "ok"), vals


def messages(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/feed_messages.parquet")


def decoded_frame(spark, data_dir) -> pd.DataFrame:
    rows = []
    for r in messages(spark, data_dir).collect():
        status, vals = py_decode(r.value)
        rows.append((r.offset, r.topic, r.match_id, r.period, status, *(vals or [None] * 13)))
    cols = ["offset", "topic", "match_id", "period", "status", "sid", "ts_ps"]
    cols += [f"v{i}" for i in range(11)]
    df = pd.DataFrame(rows, columns=cols, dtype=object)
    for c in ["offset", "match_id", "period", *cols[5:]]:
        df[c] = df[c].astype("Int64")
    return df.sort_values("offset").reset_index(drop=True)


# Made-up wire lines covering each decoding rule.
ODD_LINES = [
    "4,100,1,2,3,4,5,6,7,8,9,10,11",
    "4,100,1,2,3,4,5,6,7,8,9,10,11,12",
    "4,100,1,2,3,4,5,6,7,8,9,10",
    "4,100, 1,2 ,3,4,5,6,7,8,9,10,11\r",
    " 4,100,1,2,3,4,5,6,7,8,9,10,11",
    "4,100,NaN,2,3,4,5,6,7,8,9,10,11",
    "4,100,1e3,2,3,4,5,6,7,8,9,10,11",
    "4,100,0x1F,2,3,4,5,6,7,8,9,10,11",
    "4,100,26000.5,2,3,4,5,6,7,8,9,10,11",
    "4,100,,2,3,4,5,6,7,8,9,10,11",
    "4,100,-,2,3,4,5,6,7,8,9,10,11",
    "1,100,0,0,0,0,0,0,0,0,0,0,013,200,1,2,3,4,5,6,7,8,9,10,11",
    "4,99999999999999999999,1,2,3,4,5,6,7,8,9,10,11",
    "4,100,-5,2,3,4,5,6,7,8,9,10,11",
    "",
]


def test_decode_rules_on_made_up_lines(spark):
    df = spark.createDataFrame(
        [(i, "match-1-period-1", 1, 1, v) for i, v in enumerate(ODD_LINES)],
        "offset bigint, topic string, match_id bigint, period int, value string",
    )
    got = {r.offset: (r.status, r.sid, r.ts_ps, r.x_mm) for r in decode_messages(df).collect()}
    for i, line in enumerate(ODD_LINES):
        status, vals = py_decode(line)
        want = (status, *(vals[:3] if vals else [None] * 3))
        assert got[i] == want, line


def test_conditions_on_decoded_fields_do_not_repeat_the_decoding(spark):
    lines = spark.createDataFrame(list(enumerate(ODD_LINES)), "offset bigint, value string")
    feed = lines.selectExpr("offset", "'t' AS topic", "1L AS match_id", "1 AS period", "value")
    live = S.usable(S.decoded(feed)).where("sid > 3 AND x_mm > 0")
    plan = live._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    want = [i for i, line in enumerate(ODD_LINES) if (v := py_decode(line)[1]) and v[0] > 3 and v[2] > 0]
    assert sorted(r.offset for r in live.collect()) == want and want


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    # Made-up messages, landed as a feed of many topics would be.
    feed = spark.range(0, 600, 1, 60).selectExpr(
        "id AS offset", "concat('topic-', id div 10) AS topic", "id div 10 AS match_id", "1 AS period",
        "'' AS value", "current_timestamp()::timestamp_ntz AS published_at")
    run = J.LiveRun(spark, str(tmp_path), root=str(tmp_path / "run"))
    feed.write.parquet(run.landing)
    run.run(run.stream().writeStream.format("parquet").option("path", run.path("sink")), "copy")
    assert [p["numInputRows"] for p in run.progress] == [600]
    assert run.read("sink").count() == 600


def test_decode_matches_python_on_dirty_feed(spark, odd_dir):
    want = decoded_frame(spark, odd_dir)
    got = sorted(decode_messages(messages(spark, odd_dir)).select("offset", "status", "ts_ps", "az").collect())
    assert [r.status for r in got] == list(want["status"])
    assert [r.ts_ps for r in got] == [None if pd.isna(v) else int(v) for v in want["ts_ps"]]
    assert [r.az for r in got] == [None if pd.isna(v) else int(v) for v in want["v10"]]
    assert set(want["status"]) >= {"ok", "extra_fields", "bad_field"}


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    d = decoded_frame(spark, odd_dir)
    return d[d["status"].isin(["ok", "extra_fields"])].reset_index(drop=True)


def test_stream_event_time_and_order_audit(spark, odd_dir, feed):
    late, audit = {}, {}
    for _, g in feed.groupby("topic"):
        high, prev = None, 0
        for r in g.itertuples():
            late[r.offset] = high is not None and r.ts_ps <= high
            if r.ts_ps <= prev:
                audit[r.offset] = (prev, prev - r.ts_ps)
            high = r.ts_ps if high is None else max(high, r.ts_ps)
            prev = r.ts_ps
    et = J.stream_event_time(spark, odd_dir).toPandas()
    assert len(et) == len(feed) and et["offset"].is_unique
    assert dict(zip(et["offset"], et["late"])) == late
    micros = (et["ts_ps"] // 10**6).tolist()
    epoch = pd.Timestamp("1970-01-01")
    assert [int((t - epoch) / pd.Timedelta(microseconds=1)) for t in et["event_time"]] == micros
    oa = J.stream_order_audit(spark, odd_dir).toPandas()
    assert {r.offset: (r.prev_ts_ps, r.back_ps) for r in oa.itertuples()} == audit
    assert len(audit) > 0


def test_stream_rate_profile_and_interruption_state(spark, odd_dir, feed):
    want = {}
    state = {}
    for (m, p), g in feed.groupby(["match_id", "period"]):
        first = g["ts_ps"].iloc[0]
        for ts in g["ts_ps"]:
            b = (ts - first) // 10**12 + 1
            want[(m, p, b)] = want.get((m, p, b), 0) + 1
        mk = g[g["sid"].isin([0, 1])]
        if len(mk):
            last = mk.iloc[-1]
            state[(m, p)] = (bool(last.sid == 1), int((mk["sid"] == 1).sum()), int(last.ts_ps), int(last.offset))
    rp = J.stream_rate_profile(spark, odd_dir).collect()
    assert {(r.match_id, r.period, r.bucket): r.n for r in rp} == want
    st = J.stream_interruption_state(spark, odd_dir).collect()
    got = {(r.match_id, r.period): (r.paused, r.n_pauses, r.last_marker_ts_ps, r.last_offset) for r in st}
    assert got == state and len(state) > 0


def test_stream_rejects_ingest_and_source(spark, odd_dir, feed):
    all_rows = decoded_frame(spark, odd_dir)
    bad = all_rows[all_rows["status"].isin(["short", "bad_field"])]
    rj = J.stream_decode_rejects(spark, odd_dir).toPandas()
    assert sorted(rj["offset"]) == sorted(bad["offset"])
    ing = J.live_feed_ingest(spark, odd_dir).toPandas()
    assert sorted(ing["offset"]) == sorted(feed["offset"])
    assert dict(zip(ing["offset"], ing["extra"])) == dict(zip(feed["offset"], feed["status"] == "extra_fields"))
    src = J.stream_feed_source(spark, odd_dir, period=2).toPandas()
    assert sorted(src["offset"]) == sorted(all_rows.loc[all_rows["period"] == 2, "offset"])
    assert J.stream_feed_source(spark, odd_dir, period=1, from_earliest=False).count() == 0

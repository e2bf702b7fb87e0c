"""The chunked Spark chain against plain reference SQL.

Every stage is checked with the default chunk size (one chunk per period at this scale)
and with tiny chunks, so that carries across many chunk borders are exercised.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from touchline.operators.align import pair_columns
from touchline.operators.possession import UPDATE_COLUMNS
from touchline.operators.shots import shot_log
from touchline.plans import reference_sql as R
from touchline.plans.pipeline import MatchPipeline

CHUNKINGS = [None, 700]


def pipeline(spark, data_dir, chunk_rows):
    if chunk_rows is None:
        return MatchPipeline(spark, data_dir)
    return MatchPipeline(spark, data_dir, chunk_rows=chunk_rows)


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_interruption_events(spark, data_dir):
    p = pipeline(spark, data_dir, None)
    n = assert_same_rows(p.markers, data_dir, R.INTERRUPTION_EVENTS_SQL)
    assert n > 0


@pytest.mark.parametrize("chunk_rows", CHUNKINGS)
def test_prepared_feed(spark, data_dir, chunk_rows):
    p = pipeline(spark, data_dir, chunk_rows)
    assert_same_rows(p.prepared.public(), data_dir, R.PREPARED_FEED_SQL)


@pytest.mark.parametrize("chunk_rows", CHUNKINGS)
def test_pairs(spark, data_dir, chunk_rows):
    p = pipeline(spark, data_dir, chunk_rows)
    assert assert_same_rows(pair_columns(p.pairs), data_dir, R.PAIRS_SQL) > 0


@pytest.mark.parametrize("chunk_rows", CHUNKINGS)
def test_possession_updates(spark, data_dir, chunk_rows):
    p = pipeline(spark, data_dir, chunk_rows)
    got = p.updates.select(*UPDATE_COLUMNS)
    assert assert_same_rows(got, data_dir, R.POSSESSION_UPDATES_SQL) > 0


@pytest.mark.parametrize("chunk_rows", CHUNKINGS)
def test_shot_rows(spark, data_dir, chunk_rows):
    p = pipeline(spark, data_dir, chunk_rows)
    assert_same_rows(shot_log(p.shots), data_dir, R.SHOT_ROWS_SQL)


def test_totals_are_last_updates(spark, small_dir):
    p = pipeline(spark, small_dir, None)
    totals = {(r.match_id, r.period, r.player): (r.time_ps, r.hits) for r in p.totals.collect()}
    last = {}
    for r in p.updates.orderBy("seq").collect():
        last[(r.match_id, r.period, r.player)] = (r.time_ps, r.hits)
    assert totals == last
    # Running totals never decrease along a player's updates.
    w = p.updates.groupBy("match_id", "period", "player").agg(
        F.sort_array(F.collect_list(F.struct("seq", "time_ps", "hits"))).alias("u")
    )
    for r in w.collect():
        times = [u.time_ps for u in r.u]
        hits = [u.hits for u in r.u]
        assert times == sorted(times) and hits == sorted(hits)
